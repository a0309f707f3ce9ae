"""Star schema audits for fact table foreign keys and dimension history."""

from collections.abc import Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.operators.frames import create_literal_df, union_all
from haulhouse.operators.intervals import merge_intervals
from haulhouse.plans.deliveries import OperationalTables
from haulhouse.sources.tables import StoredTable
from haulhouse.warehouse.star import Warehouse


class DimensionRef(NamedTuple):
    """A fact table foreign key, its dimension, and the natural key expressions for the dimension and source rows."""

    key_column: str
    dimension: StoredTable
    stored_member: Column
    source_member: Column


def _get_package_dimension_refs(warehouse: Warehouse) -> list[DimensionRef]:
    def get_minute_of_day(timestamp_column: str) -> Column:
        return F.hour(timestamp_column) * 60 + F.minute(timestamp_column)

    stored_minute = F.col("hour") * 60 + F.col("minute")
    return [
        DimensionRef(
            "date_key",
            warehouse.dim_date,
            F.unix_date("full_date"),
            F.unix_date(F.to_date("scheduled_datetime")),
        ),
        DimensionRef(
            "scheduled_time_key",
            warehouse.dim_time,
            stored_minute,
            get_minute_of_day("scheduled_datetime"),
        ),
        DimensionRef(
            "delivered_time_key",
            warehouse.dim_time,
            stored_minute,
            get_minute_of_day("delivered_datetime"),
        ),
        DimensionRef(
            "customer_key",
            warehouse.dim_customer,
            F.col("customer_name"),
            F.col("customer_name"),
        ),
    ]


def _get_trip_dimension_refs(warehouse: Warehouse) -> list[DimensionRef]:
    is_current = F.col("is_current")
    return [
        DimensionRef(
            "route_key", warehouse.dim_route, F.col("route_id"), F.col("route_id")
        ),
        DimensionRef(
            "vehicle_key",
            warehouse.dim_vehicle,
            F.when(is_current, F.col("vehicle_id")),
            F.col("vehicle_id"),
        ),
        DimensionRef(
            "driver_key",
            warehouse.dim_driver,
            F.when(is_current, F.col("driver_id")),
            F.col("driver_id"),
        ),
    ]


def _get_expected_members(df: DataFrame, refs: Sequence[DimensionRef]) -> DataFrame:
    """Unpivot each row's dimension keys, pairing each with its expected natural key and the row's ``facts`` count."""
    stack_args = []
    for ref in refs:
        stack_args += [
            F.lit(ref.key_column),
            F.col(ref.key_column).cast("bigint"),
            ref.source_member.cast("string"),
        ]
    return df.select(
        F.stack(F.lit(len(refs)), *stack_args).alias("key_column", "key", "member"),
        "facts",
    )


def _read_stored_members(link: DimensionRef) -> DataFrame:
    return link.dimension.read().select(
        F.lit(link.key_column).alias("key_column"),
        F.col(link.dimension.schema.key).cast("bigint").alias("key"),
        link.stored_member.cast("string").alias("member"),
        link.stored_member.isNotNull().alias("is_stored"),
    )


def audit_dimension_keys(
    warehouse: Warehouse, operations: OperationalTables, batch_id: int
) -> DataFrame:
    """For each dimension key, count the batch's fact rows that do and do not resolve to the expected member.

    A fallback key also identifies a real member, so checking that it exists in the dimension is not enough. The
    dimension row must also match the natural key from the source delivery. Expected and stored members for all
    seven keys are unioned and compared in a single aggregation instead of seven joins.
    """
    batch_facts = warehouse.facts.read_batch(batch_id)
    package_refs = _get_package_dimension_refs(warehouse)
    trip_refs = _get_trip_dimension_refs(warehouse)
    refs = package_refs + trip_refs
    packages = batch_facts.select(
        "delivery_id",
        *(ref.key_column for ref in package_refs),
        F.lit(1).alias("facts")
    )
    trips = batch_facts.groupBy("trip_id", *(ref.key_column for ref in trip_refs)).agg(
        F.count("*").alias("facts")
    )
    member_dfs = [
        _get_expected_members(
            packages.join(operations.deliveries, "delivery_id", "left"), package_refs
        ),
        _get_expected_members(
            trips.join(operations.trips, "trip_id", "left"), trip_refs
        ),
        create_literal_df(warehouse.spark, key_column=[ref.key_column for ref in refs]),
        *map(_read_stored_members, refs),
    ]
    resolved_count = F.sum(F.when(F.col("resolves"), F.col("facts")).otherwise(0))
    return (
        union_all(member_dfs)
        .groupBy("key_column", "key", "member")
        .agg(
            F.zeroifnull(F.sum("facts")).alias("facts"),
            F.bool_or("is_stored").alias("resolves"),
        )
        .groupBy("key_column")
        .agg(
            resolved_count.alias("resolved_rows"),
            (F.sum("facts") - resolved_count).alias("fallback_rows"),
        )
    )


def find_history_violations(history: DataFrame, id_column: str) -> DataFrame:
    """Find SCD Type 2 members with gaps, overlaps, empty versions, or not exactly one current version.

    A gap is an uncovered period between two versions. A version is empty if ``valid_to <= valid_from``.
    """
    intervals = history.select(
        F.col(id_column).alias("member_id"),
        "is_current",
        F.coalesce(F.unix_date("valid_from"), F.lit(-inf)).alias("starts_at"),
        F.coalesce(F.unix_date("valid_to"), F.lit(inf)).alias("ends_at"),
        F.lit(1).alias("parts"),
    )
    is_empty = F.col("ends_at") <= F.col("starts_at")
    version_counts = intervals.groupBy("member_id").agg(
        F.count("*").alias("versions"),
        F.count_if("is_current").alias("current_versions"),
        F.count_if(is_empty).alias("empty_versions"),
    )
    # Merged intervals are disjoint, so each member's window partition has at most one row per calendar day.
    previous_end = F.lag("ends_at").over(
        Window.partitionBy("member_id").orderBy("starts_at")
    )
    continuity_stats = (
        merge_intervals(intervals.filter(~is_empty), "member_id")
        .withColumn("follows_gap", F.col("starts_at") > previous_end)
        .groupBy("member_id")
        .agg(
            F.sum(F.when(F.col("parts") > 1, F.col("parts"))).alias(
                "overlapping_versions"
            ),
            F.count_if("follows_gap").alias("gaps"),
        )
    )
    has_violation = (F.col("current_versions") != 1) | (
        F.greatest("empty_versions", "overlapping_versions", "gaps") > 0
    )
    return (
        version_counts.join(continuity_stats, "member_id", "left")
        .fillna(0)
        .filter(has_violation)
    )
