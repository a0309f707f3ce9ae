"""Partitioned, sorted file layouts that replace database indexes.

Tables are partitioned by status and sorted by common filter columns. Partition pruning limits a status filter to one
directory, and min/max statistics let a range filter skip files and row groups.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.schemas import DELIVERIES, MAINTENANCE, TRIPS, Table
from haulhouse.sources.files import table_path

STATUS_FOLDER = "status_folder"


class Layout(NamedTuple):
    """A table's partition column, sort columns and date column."""

    table: Table
    split_by: str | None
    sort_by: Sequence[str]
    dated_by: str


LAYOUTS = (
    Layout(TRIPS, "status", ["departure_datetime"], "departure_datetime"),
    Layout(DELIVERIES, "delivery_status", ["scheduled_datetime"], "scheduled_datetime"),
    Layout(MAINTENANCE, None, ["vehicle_id", "cost"], "maintenance_date"),
)


def _folder_of(status: Column) -> Column:
    """Map a status to a partition value that is safe on any file system, hashing all but simple lowercase names."""
    return (
        F.when(status.rlike(r"\A[a-z_]{1,40}\z"), status)
        .when(status != "", F.concat(F.lit("other-"), F.md5(status)))
        .otherwise("no-status")
    )


def write_clustered(df: DataFrame, layout: Layout, directory: str) -> None:
    """Write a new clustered copy of the table, keeping the status column so null and empty values stay distinct.

    Most rows share one status, so tasks get equal ranges of the sort order rather than one status each to avoid skew.
    """
    partition_columns = []
    if layout.split_by:
        df = df.withColumn(STATUS_FOLDER, _folder_of(F.col(layout.split_by)))
        partition_columns.append(STATUS_FOLDER)
    sorted_df = df.sort(*partition_columns, *layout.sort_by, layout.table.key)
    sorted_df.write.partitionBy(*partition_columns).parquet(
        table_path(directory, layout.table.name)
    )


def read_clustered(
    spark: SparkSession, layout: Layout, directory: str, status: str | None = None
) -> DataFrame:
    """Read a clustered table, optionally filtered to an exact status. An empty string also matches null."""
    path = table_path(directory, layout.table.name)
    df = spark.read.schema(f"{layout.table.ddl}, {STATUS_FOLDER} string").parquet(path)
    if status is not None:
        df = df.filter(F.col(STATUS_FOLDER) == _folder_of(F.lit(status)))
    return df.drop(STATUS_FOLDER)


def inventory(df: DataFrame, layout: Layout) -> DataFrame:
    """Compute the row count, ID range and date range per status. A null status is reported as an empty string."""
    status = F.coalesce(layout.split_by, F.lit("")) if layout.split_by else F.lit("")
    return df.groupBy(
        F.lit(layout.table.name).alias("table_name"), status.alias("status")
    ).agg(
        F.count("*").alias("row_count"),
        F.min(layout.table.key).alias("min_id"),
        F.max(layout.table.key).alias("max_id"),
        F.to_date(F.min(layout.dated_by)).alias("first_date"),
        F.to_date(F.max(layout.dated_by)).alias("last_date"),
    )
