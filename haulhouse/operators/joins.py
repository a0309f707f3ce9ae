"""Skew-tolerant joins, and id range filters for data skipping ahead of a join."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from haulhouse.functions.columns import any_of
from haulhouse.operators.frames import ROWS_PER_TASK, run_concurrently

# Ids are bucketed into blocks that widen with distance from zero, so that all 64-bit ids fit in 46,000 blocks.
_MIN_BLOCK_WIDTH = 1_000_000
_BLOCK_GROWTH = 0.001

_MAX_PARTITIONS = 2**31 - 1

# Limit broadcasts to the number of rows that one task would hold.
MAX_BROADCAST_ROWS = ROWS_PER_TASK


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    final: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key, to a lookup ``table`` that has few rows per key.

    The result matches a plain join. Adaptive query execution (AQE) broadcasts the table if it is small enough, and
    otherwise splits skewed partitions of ``rows`` over many tasks. But it splits only if both sides come directly
    from a shuffle and no later step relies on the join's partitioning. A plain join loses this optimization when the
    table is an aggregate on the join key, or the result is grouped by it. So both partitionings are hidden from the
    planner: the table's by a no-op ``coalesce``, and the result's by ``greatest(key, key)``.

    Set ``final`` if nothing downstream groups or joins on the key. The key is then left unchanged, so filters on it
    can be pushed down to the scans.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    joined = rows.join(table.coalesce(_MAX_PARTITIONS), join_keys, how)
    return (
        joined
        if final
        else joined.withColumns({key: F.greatest(key, key) for key in join_keys})
    )


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that a table that grows with delivery volume is not broadcast in its next join.

    Spark estimates table size from compressed files, and a few megabytes of those can hold millions of ids or names.
    """
    return table.hint("merge")


def exceeds_broadcast_limit(*tables: DataFrame) -> list[bool]:
    """Return whether each table has too many rows to broadcast. Tables should be cheap to count, like file scans."""
    row_counts = run_concurrently(
        tables[0].sparkSession, *(table.count for table in tables)
    )
    return [row_count > MAX_BROADCAST_ROWS for row_count in row_counts]


def disable_broadcast_if_large(*tables: DataFrame) -> list[DataFrame]:
    """Return the tables, applying ``disable_broadcast`` to those over the row limit regardless of file size."""
    flagged_tables = zip(tables, exceeds_broadcast_limit(*tables), strict=True)
    return [
        disable_broadcast(table) if is_large else table
        for table, is_large in flagged_tables
    ]


def _collect_id_blocks(rows: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Collect the ``low`` and ``high`` id of each non-empty block, sorted, with its column index as ``place``."""
    ids = F.col("id")
    magnitude = F.log1p(F.abs(ids * (_BLOCK_GROWTH / _MIN_BLOCK_WIDTH))) / _BLOCK_GROWTH
    bounds = (
        rows.select(F.posexplode(F.array(*columns)).alias("place", "id"))
        .filter(ids.isNotNull())
        .groupBy("place", F.floor(F.signum(ids) * magnitude))
        .agg(F.min(ids).alias("low"), F.max(ids).alias("high"))
    )
    return sorted(bounds.select("low", "high", "place").collect())


def _build_range_filter(column: str, blocks: Sequence[Row], max_ranges: int) -> Column:
    gap_before = {
        index: blocks[index].low - blocks[index - 1].high
        for index in range(1, len(blocks))
    }
    widest_gap_indices = sorted(gap_before, key=gap_before.get, reverse=True)[
        : max_ranges - 1
    ]
    split_indices = sorted(
        index for index in widest_gap_indices if gap_before[index] > _MIN_BLOCK_WIDTH
    )
    runs = (
        blocks[start:end] for start, end in pairwise([0, *split_indices, len(blocks)])
    )
    return any_of(
        F.col(column).between(run[0].low, max(block.high for block in run))
        for run in runs
        if run
    )


def build_id_range_filters(
    rows: DataFrame, *columns: str, max_ranges: int = 8
) -> list[Column]:
    """Build an id range filter for each column in one pass over the rows. See ``build_id_range_filter``."""
    blocks = _collect_id_blocks(rows, columns)
    return [
        _build_range_filter(
            column,
            [block for block in blocks if block.place == column_index],
            max_ranges,
        )
        for column_index, column in enumerate(columns)
    ]


def build_id_range_filter(rows: DataFrame, column: str, max_ranges: int = 8) -> Column:
    """Build a filter of at most ``max_ranges`` ranges that covers every id that ``rows`` has in ``column``.

    Ids mostly follow insertion order, so this filter lets Parquet statistics skip most of a large table before a
    small batch is joined to it. The filter is only an optimization: it allows false positives, never false negatives.
    Ranges are split at the widest gaps, so that an outlier id does not widen them.
    """
    return build_id_range_filters(rows, column, max_ranges=max_ranges)[0]
