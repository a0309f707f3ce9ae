"""Sessionize a stream of trips into driver duty sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.times import local_timestamp_literal
from haulhouse.operators.frames import cached
from haulhouse.operators.intervals import merge_intervals
from haulhouse.operators.joins import lookup
from haulhouse.plans.trips import filter_positive_duration
from haulhouse.schemas import LOCAL_TIME, Table
from haulhouse.sources.tables import KeyedTable
from haulhouse.streaming.runner import StreamingTable, start_foreach_batch

DUTY_SESSIONS = Table(
    "duty_spells",
    driver_id="bigint",
    spell_start=LOCAL_TIME,
    spell_end=LOCAL_TIME,
    trips="bigint",
)

MIN_REST_PERIOD = timedelta(hours=8)


def merge_duty_sessions(
    sessions_df: DataFrame, min_rest: timedelta = MIN_REST_PERIOD
) -> DataFrame:
    """Merge each driver's sessions that are less than ``min_rest`` apart."""
    padded_intervals_df = sessions_df.select(
        "driver_id",
        F.col("spell_start").alias("starts_at"),
        (F.col("spell_end") + min_rest).alias("ends_at"),
        F.col("trips").alias("parts"),
    )
    return merge_intervals(padded_intervals_df, "driver_id").select(
        "driver_id",
        F.col("starts_at").alias("spell_start"),
        (F.col("ends_at") - min_rest).alias("spell_end"),
        F.col("parts").alias("trips"),
    )


def _find_merge_candidates(
    sessions_table: KeyedTable, incoming_df: DataFrame, min_rest: timedelta
) -> DataFrame:
    """Return the stored sessions that end after their driver's earliest incoming start time minus ``min_rest``."""
    cutoff = (F.min("spell_start") - min_rest).alias("horizon")
    (earliest_cutoff,) = incoming_df.agg(cutoff).first()
    recent_df = sessions_table.read(
        where=F.col("spell_end") > local_timestamp_literal(earliest_cutoff)
    )
    cutoffs_df = incoming_df.groupBy("driver_id").agg(cutoff)
    return (
        lookup(recent_df, cutoffs_df, "driver_id")
        .filter(F.col("spell_end") > F.col("horizon"))
        .drop("horizon")
    )


def track_duty_sessions(
    trips_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    min_rest: timedelta = MIN_REST_PERIOD,
) -> StreamingTable:
    """Start a stream that maintains each driver's duty sessions.

    Each trip starts as its own session, and a late-arriving trip may merge two stored sessions. Session windows are
    not used because they emit a session only after the watermark closes it, and drop trips that arrive later.
    """
    # Key by end time so that a batch can skip sessions that ended before its first trip.
    sessions_table = KeyedTable(
        trips_df.sparkSession, output_dir, DUTY_SESSIONS, ["spell_end", "driver_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            existing_df = _find_merge_candidates(sessions_table, batch_df, min_rest)
            sessions_table.exchange(
                existing_df,
                merge_duty_sessions(existing_df.unionByName(batch_df), min_rest),
                batch_id,
            )

    trip_sessions_df = filter_positive_duration(trips_df).select(
        "driver_id",
        F.col("departure_datetime").alias("spell_start"),
        F.col("arrival_datetime").alias("spell_end"),
        F.lit(1).alias("trips"),
    )
    return start_foreach_batch(
        trip_sessions_df.filter(F.isnotnull("driver_id")),
        sessions_table,
        process_batch,
        trigger_interval,
    )
