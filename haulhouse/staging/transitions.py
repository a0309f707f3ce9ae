"""Delivery status transition metrics computed from landed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.times import minutes_between
from haulhouse.operators.ordering import get_consecutive_pairs, with_previous_row
from haulhouse.staging.records import get_valid_records


def summarize_status_transitions(landed_df: DataFrame) -> DataFrame:
    """Return the count of each status transition and the average minutes spent in the previous status.

    A status starts at the first of the consecutive versions that share it. Records with the same ``delivery_id`` and
    ``updated_at`` are deduplicated with the same tie-breaker as the merge, so duplicates do not affect the result.
    """
    versions_df = (
        get_valid_records(landed_df, ["delivery_status"])
        .groupBy("delivery_id", "updated_at")
        .agg(F.max_by("delivery_status", "raw_data").alias("status"))
    )
    is_status_change = F.isnull("previous") | ~F.equal_null("status", "previous.status")
    status_changes_df = (
        with_previous_row(versions_df, "delivery_id", ["updated_at"])
        .filter(is_status_change)
        .drop("previous")
    )
    return (
        get_consecutive_pairs(status_changes_df, "delivery_id", ["updated_at"])
        .groupBy(
            F.col("previous.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(minutes_between("previous.updated_at", "updated_at")).alias(
                "avg_minutes"
            ),
        )
    )
