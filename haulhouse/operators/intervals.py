"""Time interval operators that avoid pairwise self-joins.

Intervals are half-open, [``starts_at``, ``ends_at``), with the end after the start. Adjacent intervals do not overlap.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.operators.ordering import (
    PARTITION_ID_COL,
    repartition_by_partition_id,
    compute_running_totals,
    range_partition,
)


def explode_boundaries(intervals: DataFrame) -> DataFrame:
    """Explode each interval into two rows: ``step`` is 1 at its start ``instant`` and -1 at its end ``instant``."""
    boundaries = F.stack(F.lit(2), "starts_at", F.lit(1), "ends_at", F.lit(-1))
    return intervals.select("*", boundaries.alias("instant", "step")).drop(
        "starts_at", "ends_at"
    )


def count_overlaps(
    intervals: DataFrame, group_by: Sequence[str], id_col: str
) -> DataFrame:
    """For each interval, count the other intervals in its group that overlap it, as ``others``.

    These are the intervals that start before it ends, minus those that have ended by its start. Both counts come from
    one sweep-line pass over all boundaries. Earlier groups add the same amount to both, so the sweep does not need to
    reset per group and can be partitioned anywhere.
    """
    is_start = F.col("step") > 0
    running_counts = compute_running_totals(
        explode_boundaries(intervals).select(*group_by, id_col, "instant", "step"),
        [*group_by, "instant", "step", id_col],
        {"started": is_start.cast("int"), "ended": (~is_start).cast("int")},
    ).rows
    count_including_self = F.sum(
        F.when(is_start, -F.col("ended")).otherwise(F.col("started"))
    )
    return running_counts.groupBy(*group_by, id_col).agg(
        (count_including_self - 1).alias("others")
    )


def _merge_equal_starts(intervals: DataFrame, *group_by: str) -> DataFrame:
    return intervals.groupBy(*group_by, "starts_at").agg(
        F.max("ends_at").alias("ends_at"), F.sum("parts").alias("parts")
    )


def _merge_within_groups(intervals: DataFrame, *group_by: str) -> DataFrame:
    """Merge overlapping intervals per group. Each group must have distinct starts and fit in one task."""
    window = Window.partitionBy(*group_by).orderBy("starts_at")
    previous_max_end = F.max("ends_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = F.when(F.col("starts_at") < F.col("covered_until"), None).otherwise(
        F.col("starts_at")
    )
    merged_start = F.max(island_start).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aligned = intervals.withColumn("covered_until", previous_max_end).withColumn(
        "starts_at", merged_start
    )
    return _merge_equal_starts(aligned, *group_by)


def merge_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Merge the overlapping intervals of each non-null key, summing their ``parts``.

    Intervals are first merged within range partitions on (key, start), which spreads a hot key over many tasks. Only
    a partition's last interval can extend into later partitions. These are merged into bridge intervals, and every
    interval that starts within a bridge is merged into it.
    """
    partitioned = range_partition(
        _merge_equal_starts(intervals, key), [key, "starts_at"]
    )
    locally_merged = _merge_within_groups(
        repartition_by_partition_id(partitioned), PARTITION_ID_COL, key
    )
    last_intervals = locally_merged.groupBy(PARTITION_ID_COL).agg(
        F.max(F.struct(key, "starts_at", "ends_at", "parts")).alias("last")
    )
    bridges = _merge_within_groups(last_intervals.select("last.*"), key).select(
        F.struct(key, "starts_at", "ends_at").alias("bridge")
    )
    start = F.col("starts_at")
    bridge = F.col("bridge")
    join_condition = (
        (F.col(key) == bridge[key])
        & (start >= bridge["starts_at"])
        & (start < bridge["ends_at"])
    )
    # Safe to broadcast: there is at most one bridge per shuffle partition, regardless of data size.
    joined = locally_merged.join(F.broadcast(bridges), join_condition, "left")
    return _merge_equal_starts(
        joined.withColumn("starts_at", F.coalesce(bridge["starts_at"], start)), key
    )


def daily_open_totals(
    intervals: DataFrame, key: str, amounts: Mapping[str, Column]
) -> DataFrame:
    """Count open intervals as ``open_spans`` and sum their non-null ``amounts``, per key and ``day`` with any open.

    Here ``starts_at`` and ``ends_at`` are dates. Each interval produces two boundary rows regardless of its length, and
    each key's window has at most one row per calendar day.
    """
    amounts = {"open_spans": F.lit(1), **amounts}
    deltas = (
        explode_boundaries(intervals)
        .groupBy(key, "instant")
        .agg(
            *(
                F.sum(F.col("step") * amount).alias(name)
                for name, amount in amounts.items()
            )
        )
    )
    window = Window.partitionBy(key).orderBy("instant")
    running_totals = deltas.withColumns(
        {
            "next_change": F.lead("instant").over(window),
            **{name: F.sum(name).over(window) for name in amounts},
        }
    )
    days = F.explode(F.sequence("instant", F.date_sub("next_change", 1)))
    return running_totals.filter(F.col("open_spans") > 0).select(
        key, days.alias("day"), *amounts
    )
