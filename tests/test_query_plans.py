"""Tests that query plans for large tables push down filters, prune columns and never assume a table is small."""

import re

import pytest
from pyspark.sql import functions as F

from haulhouse.plans import jobs as plans
from haulhouse.plans.deliveries import OperationalTables, extract, transform
from haulhouse.quality import jobs as quality
from haulhouse.reports import jobs as reports
from haulhouse.warehouse import jobs as warehouse
from tests.support import get_physical_plan


def get_table_scans(table, plan):
    """Return the pushed filters and the columns read for each scan of a table."""
    pattern = (
        rf"/{table}\.parquet]\n(?:PushedFilters: \[(.*)]\n)?ReadSchema: struct<(.*)>"
    )
    return [
        (filters, set(re.findall(r"(\w+):", schema)))
        for filters, schema in re.findall(pattern, plan)
    ]


def test_report_pushes_down_status_and_date_filters(cluster_like, small):
    plan = get_physical_plan(reports.report_deliveries_by_city(cluster_like, small))
    ((filters, columns),) = get_table_scans("deliveries", plan)
    assert "EqualTo(delivery_status,delivered)" in filters
    assert "GreaterThanOrEqual(scheduled_datetime,2025-01-01T00:00)" in filters
    assert "LessThan(scheduled_datetime,2026-01-01T00:00)" in filters
    assert columns == {
        "trip_id",
        "package_weight_kg",
        "scheduled_datetime",
        "delivery_status",
    }


def test_transform_counts_all_deliveries_from_one_column_and_prunes_text_columns(
    cluster_like, small
):
    scans = get_table_scans(
        "deliveries", get_physical_plan(plans.transform_deliveries(cluster_like, small))
    )
    (count_scan_filters, count_scan_columns), (filters, columns) = sorted(
        scans, key=lambda scan: len(scan[1])
    )
    assert (
        count_scan_columns == {"trip_id"}
        and "package_weight_kg" not in count_scan_filters
    )
    assert "GreaterThan(package_weight_kg,0.00)" in filters
    assert columns == {
        "delivery_id",
        "trip_id",
        "package_weight_kg",
        "scheduled_datetime",
        "delivered_datetime",
    }


@pytest.mark.parametrize("job", [plans.extract_deliveries, plans.transform_deliveries])
def test_trip_id_filter_is_pushed_down_to_deliveries_and_trips(
    cluster_like, small, job
):
    plan = get_physical_plan(job(cluster_like, small).where("trip_id = 5"))
    for table, column in (("deliveries", "delivery_id"), ("trips", "route_id")):
        (filters,) = (
            filters
            for filters, columns in get_table_scans(table, plan)
            if column in columns
        )
        assert "EqualTo(trip_id,5)" in filters


@pytest.fixture
def steps(cluster_like, monkeypatch):
    """Capture the physical plan of each checkpointed or written DataFrame, since the final plan omits them."""
    captured_plans = []
    df_class = type(cluster_like.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_plans.append(get_physical_plan(df))
        or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df: captured_plans.append(get_physical_plan(df))
            or original_write(df)
        ),
    )
    return captured_plans


def test_full_load_scans_deliveries_twice_and_text_columns_once(
    cluster_like, small, steps
):
    warehouse.run_etl(cluster_like, small)
    assert [
        "customer_name" in columns
        for _, columns in get_table_scans("deliveries", "".join(steps))
    ] == [False, True]


@pytest.mark.parametrize(
    "job", [quality.dq_report, quality.dq_offending_rows, quality.dq_column_constraints]
)
def test_quality_checks_scan_deliveries_once(cluster_like, small, job):
    assert (
        len(get_table_scans("deliveries", get_physical_plan(job(cluster_like, small))))
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        plans.transform_deliveries,
        warehouse.resolve_surrogate_keys,
        warehouse.resolve_keys_at_departure,
        quality.duplicate_deliveries,
        reports.customer_revenue_concentration,
        reports.double_bookings,
        reports.driver_monthly_ranking,
        reports.fuel_outliers,
        reports.kpi_cube,
        reports.service_intervals,
        reports.trip_compliance,
    ],
)
def test_large_table_plans_avoid_broadcast_cartesian_product_and_single_partition(
    cluster_like, small, steps, job
):
    combined_plan = get_physical_plan(job(cluster_like, small)) + "".join(steps)
    assert get_table_scans("deliveries", combined_plan) or get_table_scans(
        "trips", combined_plan
    )
    assert not re.findall("Broadcast|CartesianProduct|SinglePartition", combined_plan)


@pytest.mark.parametrize("plan", [extract, transform])
def test_skewed_trip_is_split_across_partitions(spark, small, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "30")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    tables = OperationalTables.read(session, small)
    hot_trip_id = extract(tables).first().trip_id
    replicated_df = tables.deliveries.withColumn(
        "copy", F.explode(F.lit(list(range(30))))
    ).repartition(10)
    skewed_df = replicated_df.withColumn(
        "trip_id", F.when(F.col("copy") < 10, hot_trip_id).otherwise(F.col("trip_id"))
    )

    result_pdf = (
        plan(tables._replace(deliveries=skewed_df))
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (result_pdf.trip_id == hot_trip_id).mean() > 0.3
    assert result_pdf.task.value_counts(normalize=True).max() < 0.1
