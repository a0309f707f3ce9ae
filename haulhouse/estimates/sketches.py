"""Approximate distinct counts, quantiles and frequent items without shuffling the raw values."""

from collections.abc import Sequence
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from haulhouse.functions.measures import lateness_minutes
from haulhouse.functions.numbers import HUNDREDTH
from haulhouse.functions.times import month_key
from haulhouse.plans.deliveries import with_destinations
from haulhouse.schemas import AMOUNT, Table

# HyperLogLog precision: 2^14 registers, at most 16 kB per sketch, give a standard error of 0.8%.
DISTINCT_PRECISION = 14

# Quantile sketch size. Keeps the rank error within about 0.1%.
QUANTILE_ACCURACY = 2_000

REACH_SKETCHES_TABLE = Table(
    "customer_reach_sketches",
    destination_city="string",
    month_key="int",
    deliveries="bigint",
    customers="binary",
)


def _hashed(column: str) -> Column:
    """Hash non-null values for an HLL sketch, which would otherwise reject decimals and skip empty strings."""
    return F.when(F.isnotnull(column), F.xxhash64(column))


def _percentiles(column: str, percents: Sequence[int], suffix: str) -> list[Column]:
    """Build percentile aggregates named ``p<percent><suffix>`` that share one sketch."""
    estimates = F.percentile_approx(
        column, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}{suffix}")
        for index, percent in enumerate(percents)
    ]


def build_reach_sketches(
    deliveries: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count deliveries and build an HLL sketch of customers per destination city and scheduled month."""
    # Hash before joining so the join carries eight bytes instead of the full customer name.
    hashed_deliveries = deliveries.select(
        "trip_id",
        month_key("scheduled_datetime").alias("month_key"),
        _hashed("customer_name").alias("customer"),
    )
    return (
        with_destinations(hashed_deliveries, trips, routes)
        .groupBy("destination_city", "month_key")
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg("customer", DISTINCT_PRECISION).alias("customers"),
        )
    )


def rollup_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per city and month, per city, and across all given sketches. Null marks a total."""
    return sketches.rollup("destination_city", "month_key").agg(
        F.sum("deliveries").alias("deliveries"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
    )


def estimate_lateness_percentiles(
    deliveries: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Count deliveries with both timestamps per route and estimate percentiles of their signed lateness in minutes."""
    timed_deliveries = deliveries.dropna(
        subset=["scheduled_datetime", "delivered_datetime"]
    )
    return (
        with_destinations(
            timed_deliveries.select("trip_id", lateness_minutes().alias("lateness")),
            trips,
            routes,
        )
        .groupBy("route_id")
        .agg(
            F.count("*").alias("deliveries"),
            *_percentiles("lateness", percents, "_minutes"),
        )
    )


def _group_by_partition_bucket(df: DataFrame) -> GroupedData:
    """Group rows by partition bucket for the first level of a two-level tree aggregation.

    A global aggregate would send the sketches of all n scan tasks to a single task. With about sqrt(n) buckets,
    no task at either level merges more than about sqrt(n) sketches.
    """
    num_buckets = isqrt(df.rdd.getNumPartitions()) + 1
    return df.withColumn("group", F.spark_partition_id() % num_buckets).groupBy("group")


def find_frequent_customers(deliveries: DataFrame, share: float) -> DataFrame:
    """Return every customer with at least ``share`` of the deliveries, and none below 80% of that threshold.

    A frequent-items sketch with k counters has an error of at most 3.5/k of the row count, regardless of merge order.
    It is sized to keep that error below 10% of ``share``, and estimates of at least 90% of ``share`` are reported.
    """
    num_candidates = F.lit(ceil(1.25 / share))
    num_counters = F.lit(ceil(40 / share))
    partial_sketches = _group_by_partition_bucket(deliveries).agg(
        F.call_function("approx_top_k_accumulate", "customer_name", num_counters).alias(
            "names"
        ),
        F.count("*").alias("rows"),
    )
    merged_sketch = F.call_function("approx_top_k_combine", "names", num_counters)
    most_frequent = F.call_function("approx_top_k_estimate", "names", num_candidates)
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(merged_sketch.alias("names"), F.sum("rows").alias("total_deliveries"))
        .select(
            F.inline(most_frequent).alias("customer_name", "estimated_deliveries"),
            "total_deliveries",
        )
        .filter(
            F.col("estimated_deliveries") >= F.col("total_deliveries") * (0.9 * share)
        )
    )


def profile_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Profile each measure in one scan: exact value and null counts, approximate distinct count and quartiles."""

    def build_partial_agg(column: str) -> Column:
        return F.struct(
            F.count(column).alias("values"),
            F.count_if(F.isnull(column)).alias("nulls"),
            F.hll_sketch_agg(_hashed(column), DISTINCT_PRECISION).alias("distinct"),
            F.kll_sketch_agg_bigint(
                (F.col(column) * 100).cast("bigint"), QUANTILE_ACCURACY
            ).alias("hundredths"),
        ).alias(column)

    def build_final_agg(column: str) -> Column:
        partial = F.col(column)
        value_count = F.sum(partial["values"])
        kll_sketch = F.kll_merge_agg_bigint(partial["hundredths"], QUANTILE_ACCURACY)
        quartiles = {
            f"p{percent}": F.kll_sketch_get_quantile_bigint(
                kll_sketch, F.lit(percent / 100)
            )
            for percent in (25, 50, 75)
        }
        return F.struct(
            F.lit(column).alias("column_name"),
            F.zeroifnull(value_count).alias("value_count"),
            F.zeroifnull(F.sum(partial["nulls"])).alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg(partial["distinct"])).alias(
                "distinct_values"
            ),
            *(
                F.when(value_count > 0, value * HUNDREDTH).cast(AMOUNT).alias(name)
                for name, value in quartiles.items()
            ),
        )

    partial_aggs = _group_by_partition_bucket(df).agg(*map(build_partial_agg, measures))
    return partial_aggs.agg(
        F.array(*map(build_final_agg, measures)).alias("profiles")
    ).select(F.inline("profiles"))
