"""Distributed row numbers, running totals, lag and medians for tables too large for one task.

A window over a whole table, or over one hot key, runs in a single task. These operators split the rows into range
partitions of roughly equal size. Each partition is processed independently and then offset by the totals of the
preceding partitions. Only those totals, one row per shuffle partition, are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from haulhouse.functions.columns import ColumnOrName, item_at
from haulhouse.operators.frames import get_num_partitions, union_all
from haulhouse.operators.joins import lookup, disable_broadcast
from haulhouse.sources.scratch import checkpoint_df

PARTITION_ID_COL = "_slice"
_CARRIED_OVER_COL = "_borrowed"
_SAMPLES_PER_PARTITION = 100

SortColumns = Sequence[ColumnOrName]


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    size: int


class RunningTotals(NamedTuple):
    """A DataFrame with running totals, and the grand total of each."""

    rows: DataFrame
    grand_totals: dict[str, int | Decimal]


def _assign_range_partitions(rows: DataFrame, order_by: SortColumns) -> DataFrame:
    """Assign range partition ids. Checkpoint the result before reuse, as Spark resamples the bounds on every action."""
    return rows.repartitionByRange(*order_by).withColumn(
        PARTITION_ID_COL, F.spark_partition_id()
    )


def range_partition(rows: DataFrame, order_by: SortColumns) -> DataFrame:
    """Range partition the rows by ``order_by``, add each row's partition id, and checkpoint the result."""
    return checkpoint_df(_assign_range_partitions(rows, order_by))


def _count_partitions(partitioned: DataFrame) -> int:
    return max(partitioned.rdd.getNumPartitions(), 1)


def repartition_by_partition_id(partitioned: DataFrame) -> DataFrame:
    """Repartition the output of ``range_partition`` for a window by partition id.

    Otherwise the window's hash partitioning would send several ranges to the same task.
    """
    return partitioned.repartitionById(_count_partitions(partitioned), PARTITION_ID_COL)


def _aggregate_per_partition(
    rows: DataFrame, *aggregates: Column
) -> list[list[int | Decimal]]:
    """Return the per-partition values of each aggregate, with 0 for empty partitions."""
    values_by_id = {
        row[0]: row[1:]
        for row in rows.groupBy(PARTITION_ID_COL).agg(*aggregates).collect()
    }
    zeros = [0] * len(aggregates)
    per_partition = [
        values_by_id.get(partition_id, zeros)
        for partition_id in range(max(values_by_id, default=0) + 1)
    ]
    return [
        [value or 0 for value in values] for values in zip(*per_partition, strict=True)
    ]


def number_rows(
    rows: DataFrame, order_by: SortColumns, name: str, start: int = 1
) -> NumberedRows:
    """Add consecutive row numbers from ``start`` in column ``name``. Deterministic if ``order_by`` has no ties."""
    # The generated ids are consecutive within a partition, so one offset per partition turns them into row numbers.
    with_ids = checkpoint_df(
        _assign_range_partitions(rows, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(name, F.monotonically_increasing_id())
    )
    row_counts, min_ids = _aggregate_per_partition(with_ids, F.count("*"), F.min(name))
    first_row_numbers = accumulate(row_counts[:-1], initial=start)
    offsets = [
        row_number - min_id
        for row_number, min_id in zip(first_row_numbers, min_ids, strict=True)
    ]
    return NumberedRows(
        with_ids.withColumn(
            name, F.col(name) + item_at(offsets, PARTITION_ID_COL)
        ).drop(PARTITION_ID_COL),
        sum(row_counts),
    )


def compute_running_totals(
    rows: DataFrame, order_by: SortColumns, totals: Mapping[str, ColumnOrName]
) -> RunningTotals:
    """For each name in ``totals``, add the running sum of its integer or decimal amount, including the current row."""
    partitioned = range_partition(rows, order_by)
    partition_totals = _aggregate_per_partition(
        partitioned, *(F.sum(amount) for amount in totals.values())
    )
    offsets = {
        name: list(accumulate(sums, initial=0))
        for name, sums in zip(totals, partition_totals, strict=True)
    }

    window = (
        Window.partitionBy(PARTITION_ID_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_totals = repartition_by_partition_id(partitioned).withColumns(
        {
            name: F.sum(F.zeroifnull(totals[name])).over(window)
            + item_at(offsets[name], PARTITION_ID_COL)
            for name in totals
        }
    )
    return RunningTotals(
        with_totals.drop(PARTITION_ID_COL),
        {name: sums[-1] for name, sums in offsets.items()},
    )


def with_previous_row(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a ``previous`` struct with the preceding row of the same key, or null if none. Null keys are dropped.

    This is ``lag`` for keys with too many rows for one task. It runs within each range partition, after carrying over
    the last row of the preceding partition.
    """
    row_struct = F.struct(*rows.columns)
    partitioned = range_partition(rows.dropna(subset=key), [key, *order_by])
    carried_over = (
        partitioned.groupBy(PARTITION_ID_COL)
        .agg(F.max_by(row_struct, F.struct(key, *order_by)).alias("last"))
        .select(
            "last.*",
            F.lead(PARTITION_ID_COL)
            .over(Window.orderBy(PARTITION_ID_COL))
            .alias(PARTITION_ID_COL),
            F.lit(True).alias(_CARRIED_OVER_COL),
        )
        .dropna(subset=PARTITION_ID_COL)
    )
    return (
        union_all([partitioned, carried_over])
        .repartitionById(_count_partitions(partitioned), PARTITION_ID_COL)
        .withColumn(
            "previous",
            F.lag(row_struct).over(
                Window.partitionBy(PARTITION_ID_COL, key).orderBy(*order_by)
            ),
        )
        .filter(F.isnull(_CARRIED_OVER_COL))
        .drop(PARTITION_ID_COL, _CARRIED_OVER_COL)
    )


def get_consecutive_pairs(
    rows: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows that have a preceding row of the same key, with that row in the ``previous`` struct."""
    return with_previous_row(rows, key, order_by).filter(F.isnotnull("previous"))


def _sample_partition_bounds(sort_keys: DataFrame) -> list[Row]:
    """Sample the lower bound of every range partition after the first, ordering by all columns with nulls first."""
    row_count = sort_keys.count()
    num_partitions = get_num_partitions(sort_keys.sparkSession, row_count)
    if num_partitions == 1 or not row_count:
        return []
    sample = sort_keys.sample(
        min(1.0, _SAMPLES_PER_PARTITION * num_partitions / row_count), seed=0
    ).collect()
    sample.sort(key=lambda row: [(value is not None, value) for value in row])
    return [
        sample[len(sample) * partition_id // num_partitions]
        for partition_id in range(1, num_partitions)
    ]


def _with_partition_ids(
    rows: DataFrame, order_by: Sequence[str], bounds: Sequence[Row]
) -> DataFrame:
    """Add each row's range partition id, found by a binary search of the bounds."""
    sort_key = F.struct(*order_by)
    partition_id = F.col(PARTITION_ID_COL)
    sort_key_type = rows.select(*order_by).schema.simpleString()
    lower_bounds = F.array(
        *(F.struct(*map(F.lit, bound)).cast(sort_key_type) for bound in bounds)
    )
    rows = rows.withColumn(PARTITION_ID_COL, F.lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        candidate_id = partition_id + 2**power
        rows = rows.withColumn(
            PARTITION_ID_COL,
            F.when(
                F.get(lower_bounds, candidate_id - 1) <= sort_key, candidate_id
            ).otherwise(partition_id),
        )
    return rows


def lookup_and_sort(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    order_by: Sequence[str],
    keys_df: DataFrame,
) -> DataFrame:
    """Run an inner ``lookup`` and sort on integer columns, shuffling ``rows`` once instead of twice.

    Rows are shuffled directly to their range partition, and each row of ``table`` is replicated to the partitions that
    need it, so hot keys do not cause skew. ``keys_df`` must match ``rows`` in the ``on`` and ``order_by`` columns. It
    is scanned instead of ``rows`` to plan the partitions, so it should be cheap to read.
    """
    bounds = _sample_partition_bounds(keys_df.select(*order_by))
    if not bounds:
        # The rows fit in one task. Spark would drop the constant partition id from the join and shuffle them again.
        return (
            rows.join(disable_broadcast(table), on)
            .coalesce(1)
            .sortWithinPartitions(*order_by)
        )
    replicated = (
        _with_partition_ids(keys_df, order_by, bounds)
        .select(on, PARTITION_ID_COL)
        .distinct()
        .join(disable_broadcast(table), on)
    )
    num_partitions = len(bounds) + 1
    left, right = (
        side.repartitionById(num_partitions, PARTITION_ID_COL)
        for side in (_with_partition_ids(rows, order_by, bounds), replicated)
    )
    return (
        left.join(disable_broadcast(right), [on, PARTITION_ID_COL])
        .drop(PARTITION_ID_COL)
        .sortWithinPartitions(*order_by)
    )


def compute_exact_medians(
    rows: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``size`` and exact ``median``, averaging the two middle values when the size is even.

    Spark's built-in ``median`` holds all of a group's values in one task. This counts and ranks the distinct values
    across tasks, then selects those that cover the middle ranks. Group columns and values must not be null.
    """
    histogram = rows.groupBy(*group_by, value_col).agg(F.count("*").alias("copies"))
    ranked = compute_running_totals(
        histogram, [*group_by, value_col], {"last_rank": "copies"}
    ).rows
    group_stats = ranked.groupBy(*group_by).agg(
        F.sum("copies").alias("size"),
        F.min(F.col("last_rank") - F.col("copies")).alias("ranks_before"),
    )
    cumulative_count = F.col("last_rank") - F.col("ranks_before")
    count_below = cumulative_count - F.col("copies")
    median_rows = lookup(ranked, group_stats, group_by).filter(
        F.col("size").between(count_below * 2, cumulative_count * 2)
    )
    return median_rows.groupBy(*group_by, "size").agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )
