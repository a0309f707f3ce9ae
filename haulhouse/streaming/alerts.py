"""Active alerts from the stream of landed records: 'late' if delivered past the deadline, 'overdue' if still pending.

The event-time clock is the maximum ``updated_at`` seen. Pending packages that are not yet overdue are kept on a watch
list, so they can trigger an alert without a new record. Each batch writes only the entries that changed or became
overdue. The delay of an overdue package is computed at read time, so alerts need no rewriting as the clock advances.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.columns import first_matching_label
from haulhouse.functions.measures import STANDARD_TERMS, BusinessTerms, deadline
from haulhouse.functions.times import local_timestamp_literal, minutes_between
from haulhouse.operators.frames import run_concurrently, create_literal_df, union_all
from haulhouse.schemas import LOCAL_TIME, Table
from haulhouse.sources.scratch import scratch_space
from haulhouse.sources.tables import KeyedTable, StoredTable
from haulhouse.staging.records import RECORD, get_latest_versions, get_valid_records
from haulhouse.streaming.runner import StreamingTable, start_foreach_batch

ALERTS = Table(
    "alerts",
    **RECORD.pick("delivery_id", "scheduled_datetime", "delivered_datetime"),
    alert="string"
)
WATCH_LIST = Table(
    "alert_watch_list",
    **RECORD.pick("delivery_id", "scheduled_datetime", "delivery_status")
)
ALERT_CLOCK = Table("alert_clock", clock=LOCAL_TIME)


def _classify_alert(event_time: Column, terms: BusinessTerms) -> Column:
    """Return the alert type for a package's latest version as of ``event_time``, or null if none applies."""
    status = F.col("delivery_status")
    return first_matching_label(
        {
            "late": (status == "delivered")
            & (F.col("delivered_datetime") > deadline(terms)),
            "overdue": (status == "pending") & (event_time > deadline(terms)),
        }
    )


class AlertStore:
    """Persistent alert state: the alerts, the watch list and the event-time clock."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        terms: BusinessTerms = STANDARD_TERMS,
    ) -> None:
        self.spark = spark
        self.terms = terms
        self.alerts = KeyedTable(spark, output_dir, ALERTS, ["delivery_id"])
        self.watch_list = KeyedTable(spark, output_dir, WATCH_LIST, ["delivery_id"])
        self.clock = StoredTable(spark, output_dir, ALERT_CLOCK)

    def update(self, versions_df: DataFrame, batch_id: int) -> None:
        """Re-evaluate alerts for changed and newly overdue packages. The clock is written last to commit the batch."""
        with scratch_space(self.spark) as scratch:
            changed_df = scratch.write(versions_df.drop("raw_data")).rows
            (max_event_time,) = (
                self.clock.read()
                .union(changed_df.select("updated_at"))
                .agg(F.max("clock"))
                .first()
            )
            overdue_df = self.watch_list.read(batch_id - 1).filter(
                local_timestamp_literal(max_event_time) > deadline(self.terms)
            )
            candidates_df = union_all(
                [overdue_df.join(changed_df, "delivery_id", "left_anti"), changed_df]
            )

            alert = _classify_alert(local_timestamp_literal(max_event_time), self.terms)
            is_watched = (
                alert.isNull()
                & (F.col("delivery_status") == "pending")
                & F.isnotnull("scheduled_datetime")
            )
            alert_changes_df = candidates_df.withColumns(
                {"alert": alert, "is_deleted": alert.isNull()}
            )
            watch_list_changes_df = candidates_df.withColumn(
                "is_deleted", ~is_watched.eqNullSafe(True)
            )
            run_concurrently(
                self.spark,
                lambda: self.alerts.upsert(alert_changes_df, batch_id),
                lambda: self.watch_list.upsert(watch_list_changes_df, batch_id),
            )
        self.clock.replace(
            create_literal_df(
                self.spark, clock=[local_timestamp_literal(max_event_time)]
            ),
            batch_id,
        )

    def standing(self) -> DataFrame:
        """Return the active alerts as of the last committed batch, with each package's minutes behind schedule."""
        last_batch_id = max(self.clock.batches(), default=-1)
        max_event_time = self.clock.read(last_batch_id).agg(F.max("clock")).scalar()
        delay_end = F.when(
            F.col("alert") == "late", F.col("delivered_datetime")
        ).otherwise(max_event_time)
        minutes_behind = minutes_between("scheduled_datetime", delay_end).alias(
            "minutes_behind"
        )
        return self.alerts.read(last_batch_id).select(
            "delivery_id", "alert", "scheduled_datetime", minutes_behind
        )


def start_alert_stream(
    landed_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    terms: BusinessTerms = STANDARD_TERMS,
) -> StreamingTable:
    """Start a stream that updates an ``AlertStore`` from each package's latest valid record."""
    store = AlertStore(landed_df.sparkSession, output_dir, terms)
    versions_df = get_latest_versions(
        get_valid_records(
            landed_df, ["delivery_status", "scheduled_datetime", "delivered_datetime"]
        )
    )
    return start_foreach_batch(
        versions_df, store.clock, store.update, trigger_interval, store.standing
    )
