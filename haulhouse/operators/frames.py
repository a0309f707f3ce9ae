"""Helpers for combining DataFrames and running Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 15_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_all(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row with all of their columns."""
    unioned = union_all(single_row_dfs)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def create_literal_df(spark: SparkSession, **columns: Sequence[object]) -> DataFrame:
    """Create a small DataFrame from literal values given per column, such as the rules that a report must list."""
    arrays = (
        F.array(*map(F.lit, values)).alias(name) for name, values in columns.items()
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(*arrays)))
        .toDF(*columns)
    )


def select_with_flag(rows: DataFrame, flag_col: str, *columns: str) -> DataFrame:
    """Select ``columns`` and a constant true ``flag_col``, which is null for unmatched rows after a left join."""
    return rows.select(*columns, F.lit(True).alias(flag_col))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is kept, so it can be recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results.

    All actions finish before the first failure is raised, so none is still writing when the caller cleans up.
    """
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a partition count that scales with ``row_count``, keeping memory per task bounded.

    Smaller inputs follow the session's shuffle settings: up to the default parallelism if adaptive partition
    coalescing is enabled, or the configured number of shuffle partitions otherwise.
    """
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        default_partitions = min(
            spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
        )
    else:
        default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, default_partitions, ceil(row_count / rows_per_task))
