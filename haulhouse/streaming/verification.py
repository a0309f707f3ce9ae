"""Verify a stream of reported deliveries against a stream of trips.

Only deliveries whose trip record has not arrived are buffered, with no timeout. A stream-stream join would keep
every delivery in state indefinitely.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.columns import first_matching_label
from haulhouse.functions.text import is_null_or_empty
from haulhouse.operators.frames import (
    cached,
    run_concurrently,
    select_with_flag,
    union_all,
)
from haulhouse.operators.joins import build_id_range_filter, lookup
from haulhouse.plans.trips import filter_delivered
from haulhouse.schemas import DELIVERIES, TRIPS, Table
from haulhouse.sources.tables import KeyedTable, StoredTable
from haulhouse.streaming.runner import StreamingTable, start_foreach_batch

VERDICTS = Table(
    "delivery_verdicts", delivery_id="bigint", trip_id="bigint", verdict="string"
)
SEEN_TRIPS = Table(
    "seen_trips", **TRIPS.pick("trip_id", "departure_datetime", "arrival_datetime")
)
DELIVERIES_AWAITING_TRIP = Table(
    "deliveries_awaiting_trip",
    **DELIVERIES.pick(
        "delivery_id", "trip_id", "delivered_datetime", "recipient_signature"
    ),
    is_untracked="boolean",
)


def _classify_delivery() -> Column:
    """Return the first failed check for a delivery joined to its trip, or 'verified' if none fails."""
    delivered_at = F.col("delivered_datetime")
    failure_conditions = {
        "no_tracking": F.col("is_untracked"),
        "no_time": delivered_at.isNull(),
        "before_departure": delivered_at < F.col("departure_datetime"),
        "after_arrival": delivered_at > F.col("arrival_datetime"),
        "unsigned": ~F.col("recipient_signature").eqNullSafe(True),
    }
    return first_matching_label(failure_conditions, otherwise="verified")


class DeliveryVerifier:
    """Maintains the tables of verdicts, trips seen so far and deliveries still awaiting their trip."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.verdicts = StoredTable(
            spark, base_path, VERDICTS, order_by=["delivery_id"]
        )
        self.seen_trips = StoredTable(
            spark, base_path, SEEN_TRIPS, order_by=["trip_id"]
        )
        self.waiting = KeyedTable(
            spark, base_path, DELIVERIES_AWAITING_TRIP, ["trip_id", "delivery_id"]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of deliveries and trips (rows with no ``delivery_id``). Verdicts are written last."""
        new_trips_df = batch_df.filter(F.isnull("delivery_id"))
        new_deliveries_df = batch_df.filter(F.isnotnull("delivery_id")).select(
            DELIVERIES_AWAITING_TRIP.columns
        )
        trip_id_filter, _ = run_concurrently(
            self.spark,
            lambda: build_id_range_filter(batch_df, "trip_id"),
            lambda: self.seen_trips.append(new_trips_df, batch_id),
        )

        new_trip_ids_df = self.seen_trips.read_batch(batch_id).select("trip_id")
        matched_pending_df = self.waiting.read(
            batch_id - 1, trip_id_filter, among=new_trip_ids_df
        )
        deliveries_df = union_all(
            [
                select_with_flag(matched_pending_df, "was_waiting", "*"),
                new_deliveries_df,
            ]
        )
        known_trips_df = select_with_flag(
            self.seen_trips.read().filter(trip_id_filter), "has_trip", "*"
        )
        classified_df = lookup(deliveries_df, known_trips_df, "trip_id", "left").select(
            *DELIVERIES_AWAITING_TRIP.columns,
            "was_waiting",
            F.when(F.col("has_trip"), _classify_delivery()).alias("verdict"),
        )
        with cached(classified_df):
            pending_changes_df = classified_df.filter(
                F.isnull("verdict") | F.col("was_waiting")
            )
            self.waiting.upsert(
                pending_changes_df.withColumnRenamed("was_waiting", "is_deleted"),
                batch_id,
            )
            self.verdicts.append(classified_df.filter(F.isnotnull("verdict")), batch_id)


def verify_deliveries(
    deliveries_df: DataFrame,
    trips_df: DataFrame,
    base_path: str,
    every: str | None = None,
) -> StreamingTable:
    """Append one verdict per completed delivery as soon as both the delivery and its trip have been received."""
    verifier = DeliveryVerifier(trips_df.sparkSession, base_path)
    delivered_df = (
        filter_delivered(deliveries_df)
        .filter(F.isnotnull("trip_id"))
        .withColumn("is_untracked", is_null_or_empty("tracking_number"))
    )
    events_df = union_all(
        [
            delivered_df.select(DELIVERIES_AWAITING_TRIP.columns),
            trips_df.select(SEEN_TRIPS.columns),
        ]
    )
    return start_foreach_batch(events_df, verifier.verdicts, verifier.update, every)
