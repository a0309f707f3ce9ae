"""Entry points for the approximate aggregation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.estimates import sketches
from haulhouse.operators.frames import union_all
from haulhouse.sources.files import read_table, read_tables
from haulhouse.sources.scratch import resolve_output_dir
from haulhouse.sources.tables import StoredTable

PROFILED_MEASURES = {
    "trips": ["fuel_consumed_liters", "total_weight_kg"],
    "deliveries": ["package_weight_kg"],
    "maintenance": ["cost"],
}


def approx_customer_reach(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers per destination city and month, per city, and overall.

    One small sketch per city and month is stored in ``output``. Totals are computed by merging the stored sketches,
    so any other combination of months and cities can also be aggregated without rescanning the deliveries.
    """
    table = StoredTable(
        spark, resolve_output_dir(spark, output), sketches.REACH_SKETCHES_TABLE
    )
    table.replace(
        sketches.build_reach_sketches(
            *read_tables(spark, source, "deliveries", "trips", "routes")
        )
    )
    return sketches.rollup_reach_sketches(table.read())


def approx_delay_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 lateness per route, exposing tail delays that a mean would hide."""
    return sketches.estimate_lateness_percentiles(
        *read_tables(spark, source, "deliveries", "trips", "routes")
    )


def approx_heavy_customers(
    spark: SparkSession, source: str, share: float = 0.005
) -> DataFrame:
    """Find customers with at least ``share`` of all deliveries and estimate their counts in a single pass."""
    return sketches.find_frequent_customers(
        read_table(spark, source, "deliveries"), share
    )


def approx_table_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts and quartiles of the large tables' measures as a low-cost post-load profile."""

    def profile_table(table_name: str) -> DataFrame:
        profile = sketches.profile_measures(
            read_table(spark, source, table_name), PROFILED_MEASURES[table_name]
        )
        return profile.select(F.lit(table_name).alias("table_name"), "*")

    return union_all(map(profile_table, PROFILED_MEASURES))
