"""Test that approximate aggregations stay within their stated error bounds."""

import math
from collections import Counter

import pytest

from haulhouse.estimates import jobs, sketches
from tests.support import connect_duckdb, get_physical_plan, rows

DELIVERY_ROUTE_JOIN = (
    "deliveries JOIN trips USING (trip_id) JOIN routes USING (route_id)"
)


@pytest.fixture(params=["medium", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_approx_count(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_approx_quantile(estimate, sorted_values, quantile, rank_error):
    size = len(sorted_values)
    min_rank = max(math.floor((quantile - rank_error) * size), 1)
    max_rank = min(math.ceil((quantile + rank_error) * size), size)
    assert (
        sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
        if sorted_values
        else estimate is None
    )


def test_customer_reach_within_error_bounds(spark, source):
    exact = connect_duckdb(source).sql(
        f"""
        SELECT destination_city, m, count(*), count(DISTINCT customer_name)
        FROM (SELECT *, coalesce(strftime(scheduled_datetime, '%Y%m')::INT, 0) AS m FROM {DELIVERY_ROUTE_JOIN})
        GROUP BY ROLLUP (destination_city, m) HAVING count(*) > 0 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
    )
    for actual, expected in zip(
        rows(jobs.approx_customer_reach(spark, source)), exact.fetchall(), strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3] >= 1
        assert_approx_count(actual[3], expected[3])


def test_delay_percentiles_within_error_bounds(spark, source):
    exact = connect_duckdb(source).sql(f"""
        SELECT route_id, list(late ORDER BY late)
        FROM (SELECT *, (epoch_us(delivered_datetime) - epoch_us(scheduled_datetime)) / 1e6 / 60 AS late FROM {DELIVERY_ROUTE_JOIN})
        WHERE late IS NOT NULL GROUP BY 1 ORDER BY 1""")
    estimates = rows(jobs.approx_delay_percentiles(spark, source))
    for actual, (route_id, delays) in zip(estimates, exact.fetchall(), strict=True):
        assert actual[:2] == (route_id, len(delays))
        for estimate, quantile in zip(actual[2:], (0.5, 0.9, 0.99), strict=True):
            assert_approx_quantile(estimate, delays, quantile, 0.005)


def test_table_profile_within_error_bounds(spark, source):
    profiles = jobs.approx_table_profile(spark, source).collect()
    assert len(profiles) == 4
    for profile in profiles:
        column_rows = (
            connect_duckdb(source)
            .sql(f"SELECT {profile.column_name} FROM {profile.table_name}")
            .fetchall()
        )
        values = sorted(value for (value,) in column_rows if value is not None)
        assert (profile.value_count, profile.null_count) == (
            len(values),
            len(column_rows) - len(values),
        )
        assert_approx_count(profile.distinct_values, len(set(values)))
        for estimate, quantile in (
            (profile.p25, 0.25),
            (profile.p50, 0.5),
            (profile.p75, 0.75),
        ):
            assert_approx_quantile(estimate, values, quantile, 0.01)


def assert_heavy_hitters(actual, exact_counts):
    expected_total = sum(exact_counts.values())
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * expected_total
    } <= {name for name, *_ in actual}
    for name, estimate, total in actual:
        assert (
            total == expected_total
            and exact_counts[name] >= 0.004 * expected_total
            and abs(estimate - exact_counts[name]) <= 0.001 * expected_total
        )


def test_heavy_hitters_within_error_bounds(spark, source):
    exact_counts = dict(
        connect_duckdb(source)
        .sql("SELECT customer_name, count(*) FROM deliveries GROUP BY 1")
        .fetchall()
    )
    assert_heavy_hitters(rows(jobs.approx_heavy_customers(spark, source)), exact_counts)


def test_finds_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    name_expr = "CASE WHEN id % 200 < 20 THEN id % 200 WHEN id % 251 = 0 THEN -1 ELSE id + 1000 END"
    deliveries_df = spark.range(0, 400_000, numPartitions=9).selectExpr(
        f"string({name_expr}) AS customer_name"
    )
    exact_counts = dict(
        connect_duckdb(made=deliveries_df)
        .sql("SELECT customer_name, count(*) FROM made GROUP BY 1")
        .fetchall()
    )
    actual = rows(sketches.find_frequent_customers(deliveries_df, 0.005))
    assert len(actual) == 20
    assert_heavy_hitters(actual, exact_counts)


def test_sketches_are_merged_with_tree_aggregation(spark):
    columns = (
        "string(IF(id % 10 = 0, 0, id)) AS customer_name",
        "CAST(id / 100 AS decimal(10,2)) AS cost",
    )
    df = spark.range(0, 100_000, numPartitions=100).selectExpr(*columns)
    heavy_hitters_df = sketches.find_frequent_customers(df, 0.005)
    profiles_df = sketches.profile_measures(df, ["cost"])
    for result_df in (heavy_hitters_df, profiles_df):
        plan = get_physical_plan(result_df)
        assert (
            "(SPARK_PARTITION_ID() % 11) AS group" in plan
            and "hashpartitioning(group" in plan
        )

    assert_heavy_hitters(
        rows(heavy_hitters_df),
        Counter(str(number * bool(number % 10)) for number in range(100_000)),
    )
    (profile,) = profiles_df.collect()
    assert_approx_count(profile.distinct_values, 100_000)
    assert [
        round(quartile / 10) for quartile in (profile.p25, profile.p50, profile.p75)
    ] == [25, 50, 75]
