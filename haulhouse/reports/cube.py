"""KPI cube over scheduled month, destination city and vehicle type, including all subtotals.

A plain ``cube`` with two distinct counts would expand each fact to 24 rows before the shuffle. Instead, facts are
pre-aggregated separately by trip and by customer, and only those rows are expanded across the grouping sets.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.measures import STANDARD_TERMS, BusinessTerms
from haulhouse.functions.numbers import sum_or_zero
from haulhouse.functions.times import month_key
from haulhouse.operators.buckets import Buckets
from haulhouse.operators.frames import get_num_partitions, union_all
from haulhouse.operators.joins import lookup, disable_broadcast
from haulhouse.plans.deliveries import (
    OperationalTables,
    compute_package_measures,
    join_trip_details,
)
from haulhouse.sources.scratch import checkpoint_df, scratch_space

# These columns are never null in the facts, so a null in the cube indicates a total.
DIMENSIONS = ("month_key", "destination_city", "vehicle_type")

# A task holds up to eight rows per package, one for each grouping set.
_PACKAGES_PER_TASK = 100_000


def _cube_sums_and_trips(packages: DataFrame, trips: DataFrame) -> DataFrame:
    """Build the cube of additive measures and distinct trip counts.

    A trip has one destination and one vehicle type, so trip counts are additive across those dimensions. Totals
    across months count each trip only in its first month to avoid double counting.
    """
    # Each trip's window partition has one row per calendar month.
    is_first_month = F.col("month_key") == F.min("month_key").over(
        Window.partitionBy("trip_id")
    )
    trip_months = (
        packages.groupBy("trip_id", "month_key")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(~F.col("is_on_time")).alias("late_deliveries"),
            F.sum("revenue_per_delivery").alias("revenue"),
        )
        .withColumn("is_first_month", is_first_month)
    )
    sum_exprs = [
        F.sum(column).alias(column)
        for column in ("deliveries", "late_deliveries", "revenue")
    ]
    distinct_trips = F.when(
        F.grouping("month_key") == 1, F.sum("trips_begun")
    ).otherwise(F.sum("trips_seen"))
    return (
        lookup(trip_months, disable_broadcast(trips), "trip_id")
        .groupBy(*DIMENSIONS)
        .agg(
            *sum_exprs,
            F.count("*").alias("trips_seen"),
            F.count_if("is_first_month").alias("trips_begun"),
        )
        .cube(*DIMENSIONS)
        .agg(*sum_exprs, distinct_trips.alias("trips"))
    )


def _cube_distinct_customers(
    package_buckets: Buckets, trips: DataFrame, num_partitions: int
) -> DataFrame:
    """Build the cube of distinct customer counts.

    Even the largest customer has at most one row per cube cell. After repartitioning by customer, expanding the
    grouping sets and deduplicating needs no further shuffle. ``num_partitions`` is explicit because Spark would
    size partitions from the data before expansion. Packages are bucketed by trip for a similar reason: Spark would
    size the join partitions by compressed bytes rather than by the number of cells each task aggregates.
    """
    customer_cells = (
        package_buckets.joined(trips, partial(lookup, on="trip_id"))
        .select("customer_name", *DIMENSIONS)
        .distinct()
    )
    grouping_set_columns = (
        F.when(F.getbit("subset", F.lit(bit)) == 1, F.col(dimension)).alias(dimension)
        for bit, dimension in enumerate(DIMENSIONS)
    )
    return (
        customer_cells.repartition(num_partitions, "customer_name")
        .withColumn("subset", F.explode(F.lit(list(range(2 ** len(DIMENSIONS))))))
        .select("customer_name", *grouping_set_columns)
        .distinct()
        .groupBy(*DIMENSIONS)
        .agg(F.count("*").alias("customers"))
    )


def build_kpi_cube(
    operations: OperationalTables, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Aggregate deliveries, distinct trips and customers, late deliveries and revenue for every grouping set."""
    packages = compute_package_measures(operations.deliveries, terms).withColumn(
        "month_key", month_key("scheduled_datetime")
    )
    count_exprs = (
        F.sum(column).alias(column)
        for column in ("deliveries", "trips", "customers", "late_deliveries")
    )
    row_count = operations.deliveries.count()
    num_partitions = get_num_partitions(
        packages.sparkSession, row_count, _PACKAGES_PER_TASK
    )
    with scratch_space(packages.sparkSession) as scratch:
        trip_attributes = join_trip_details(operations).select(
            "trip_id", "destination_city", "vehicle_type"
        )
        trips = scratch.write(trip_attributes).rows
        package_buckets = Buckets(
            scratch,
            packages.select("trip_id", "customer_name", "month_key"),
            "trip_id",
            row_count,
        )
        partial_cubes = union_all(
            [
                _cube_sums_and_trips(packages, trips),
                _cube_distinct_customers(package_buckets, trips, num_partitions),
            ]
        )
        return checkpoint_df(
            partial_cubes.groupBy(*DIMENSIONS).agg(
                *count_exprs, sum_or_zero("revenue").alias("revenue")
            )
        )
