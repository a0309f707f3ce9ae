"""Test shuffles and broadcasts in the loads, views and cube, and that reducing them preserves results."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from haulhouse.operators.ordering import lookup_and_sort
from haulhouse.plans.deliveries import OperationalTables
from haulhouse.reports.cube import build_kpi_cube
from haulhouse.schemas import DELIVERIES, DRIVERS
from haulhouse.sources.files import conform_to_schema
from haulhouse.staging.merge import upsert_deliveries
from haulhouse.warehouse import jobs
from haulhouse.warehouse.ranges import DayRange
from haulhouse.warehouse.star import Warehouse
from tests.support import make_single_trip_tables, get_physical_plan, rows, write_source


@pytest.fixture
def steps(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that is checkpointed or written."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or write(df)),
    )
    return plans


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path / "source",
        **make_single_trip_tables([{}, {"scheduled_datetime": "2025-03-02 10:00"}]),
    )


def get_broadcast_join_keys(*plans):
    return set(
        re.findall(
            r"\) BroadcastHashJoin.*\nLeft keys \[\d+]: \[(\w+)#", "".join(plans)
        )
    )


def test_range_loads_report_per_batch_without_broadcasting_customers_or_facts(
    spark, source, steps
):
    loads = [jobs.RangeLoad(day, DayRange(None, date(2025, 3, day))) for day in (1, 2)]
    reports_df = jobs.incremental_star_load(spark, source, loads=loads)
    assert "route_id" in get_broadcast_join_keys(*steps)
    assert not get_broadcast_join_keys(*steps) & {
        "customer_name",
        "customer_key",
        "delivery_id",
    }
    assert "Join" not in get_physical_plan(reports_df)
    assert rows(
        reports_df, "batch_id", "new_customers", "sales_rows", "operations_rows"
    ) == [(1, 1, 1, 1), (2, 0, 2, 2)]


def test_range_load_does_not_broadcast_trips_or_large_driver_table_in_small_files(
    spark, source, output, steps
):
    extra_drivers_df = conform_to_schema(
        spark.range(2, 510_000).withColumnRenamed("id", "driver_id"), DRIVERS
    )
    extra_drivers_df.write.parquet(f"{source}/drivers.parquet", mode="append")
    report_df = jobs.incremental_star_load(
        spark, source, output, [jobs.RangeLoad(1, DayRange())]
    )
    assert {"vehicle_id", "vehicle_key"} <= get_broadcast_join_keys(*steps)
    assert not get_broadcast_join_keys(*steps) & {"trip_id", "driver_id", "driver_key"}
    assert rows(report_df, "total_deliveries", "sales_rows", "operations_rows") == [
        (2, 2, 2)
    ]


def find_shuffles_with_column(column, *plans):
    """Return the input columns of each shuffle that includes ``column``."""
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+]: \[(.*)]", "".join(plans))
    return [
        columns
        for shuffle_input in shuffle_inputs
        if column in (columns := re.findall(r"(\w+)#", shuffle_input))
    ]


def make_skewed_join_inputs(spark):
    """Return a skewed DataFrame and its label lookup. A third of the rows have join key 7; some keys are null or unmatched."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 500 END AS key"
    skewed_df = spark.range(3000).selectExpr(
        "id DIV 2 AS id", key_expr, "nullif(int(id * 31 % 4), 0) AS day"
    )
    return skewed_df, spark.range(450).selectExpr(
        "nullif(id % 400, 0) AS key", "string(id) AS label"
    )


def test_etl_restart_shuffles_deliveries_once_per_stored_batch(
    cluster_like, source, steps
):
    assert rows(
        jobs.run_etl_restart(cluster_like, source), "fact_rows", "customer_rows"
    ) == [(2, 1), (2, 1)]
    shuffles = find_shuffles_with_column("tracking_number", *steps)
    assert len(shuffles) == 2
    assert not {"customer_name", "cost_per_delivery", "revenue_per_delivery"} & {
        *shuffles[0],
        *shuffles[1],
    }


def test_lookup_and_sort_matches_sorted_join_with_balanced_partitions(cluster_like):
    left_df, labels_df = make_skewed_join_inputs(cluster_like)
    result_df = lookup_and_sort(left_df, labels_df, "key", ["day", "id"], left_df)
    assert rows(result_df) == rows(left_df.join(labels_df, "key"))
    partitioned_rows = result_df.select(
        F.zeroifnull("day"), "id", F.spark_partition_id().alias("task")
    ).collect()
    assert partitioned_rows == sorted(partitioned_rows)
    assert all(
        0.2
        < sum(row.task == partition_id for row in partitioned_rows)
        / len(partitioned_rows)
        < 0.5
        for partition_id in range(3)
    )


def test_history_compaction_compares_customers_by_name_without_shuffling_load_column(
    cluster_like, source, output, steps
):
    jobs.run_etl(cluster_like, source, output, batch_id=1, run_date=date(2025, 4, 1))
    warehouse = Warehouse(cluster_like, output)
    warehouse.dim_customer.append(
        cluster_like.sql(
            "VALUES (2, 'Ana'), (3, 'Eva') AS t(customer_key, customer_name)"
        )
    )
    warehouse.facts.replace(
        warehouse.facts.read().withColumn("customer_key", F.col("delivery_id") + 1), 2
    )
    jobs.create_batch_load(
        warehouse, source, date(2025, 4, 2), batch_id=2
    ).store_summary()
    steps.clear()

    versions_df = jobs.compact_fact_history(cluster_like, output, date(2025, 4, 2))
    actual = rows(
        versions_df, "delivery_id", "day(valid_from)", "day(valid_to)", "customer_name"
    )
    assert actual == [(1, 1, None, "Ana"), (2, 1, 2, "Ana"), (2, 2, None, "Eva")]
    assert len(
        find_shuffles_with_column("tracking_number", *steps)
    ) == 1 and not find_shuffles_with_column("load", *steps)


def test_cube_scales_customer_partitions_with_delivery_count(
    cluster_like, source, steps
):
    tables = OperationalTables.read(cluster_like, source)
    replicated_df = tables.deliveries.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("trip_id") * 300_000))
    )
    deliveries_df = replicated_df.withColumn(
        "customer_name", (F.col("copy") % 50).cast("string")
    )
    cube_df = build_kpi_cube(tables._replace(deliveries=deliveries_df))
    assert rows(cube_df, "deliveries", "trips", "customers") == [(600_000, 1, 50)] * 8
    assert re.findall(
        r"hashpartitioning\(customer_name#\d+, (\d+)\), REPARTITION_BY_NUM",
        "".join(steps),
    ) == ["6"]


def test_cube_scales_trip_join_partitions_with_delivery_count(spark, source, steps):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    tables = OperationalTables.read(session, source)
    trip_ids = F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(1000)))
    customer_names = F.explode(F.lit([f"Ana {number}" for number in range(300)]))
    deliveries_df = tables.deliveries.withColumn("trip_id", trip_ids).withColumn(
        "customer_name", customer_names
    )
    cube_df = build_kpi_cube(
        tables._replace(
            deliveries=deliveries_df, trips=tables.trips.withColumn("trip_id", trip_ids)
        )
    )
    assert (
        rows(cube_df, "deliveries", "trips", "customers") == [(600_000, 1000, 300)] * 8
    )
    assert re.findall(
        r"hashpartitioning\(trip_id#\d+L, (\d+)\), REPARTITION_BY_NUM", "".join(steps)
    ) == ["2"]
    assert not any(
        "trip_id" in columns
        for columns in find_shuffles_with_column("customer_name", *steps)
    )


def test_build_star_uses_large_table_join_strategy_on_small_input(spark, source, steps):
    plan = get_physical_plan(jobs.build_star(spark, source))
    assert not get_broadcast_join_keys(plan, *steps) & {
        "trip_id",
        "customer_name",
        "customer_key",
    }
    assert (
        len(find_shuffles_with_column("tracking_number", *steps))
        == len(find_shuffles_with_column("delivery_id", plan))
        == 1
    )


def count_shuffled_rows(df):
    """Return the total number of rows shuffled by the DataFrame's last action."""
    stage_row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)\)",
        get_physical_plan(df),
    )
    return sum(map(float, stage_row_counts))


def test_inventory_counts_distinct_deliveries_exactly_without_shuffling_every_row(
    cluster_like, output
):
    warehouse = Warehouse(cluster_like, output)
    edge_case_ids_df = cluster_like.range(1).select(
        F.explode(F.lit([-(2**63), 2**63 - 1, 63, 63, -1, None]))
    )
    ids_df = cluster_like.range(-3200, 3200).union(edge_case_ids_df)
    warehouse.facts.replace(
        ids_df.selectExpr("id AS delivery_id", "2 AS revenue_per_delivery"), 1
    )
    inventory_df = warehouse.inventory([1, 2]).select(
        "batch_id", "fact_rows", "distinct_deliveries", "total_revenue"
    )
    assert sorted(inventory_df.collect()) == [(1, 6406, 6402, 12812), (2, 0, 0, None)]
    assert 0 < count_shuffled_rows(inventory_df) < 200


def test_upsert_shuffles_only_deliveries_near_updated_keys(cluster_like):
    existing_df = cluster_like.range(5000).selectExpr(
        "nullif(id, 0) AS delivery_id", "'old' AS delivery_status"
    )
    updates_df = cluster_like.sql(
        "VALUES (4990, 'new'), (4995, 'new'), (6000, 'new') AS t(delivery_id, delivery_status)"
    )
    merged_df = upsert_deliveries(
        conform_to_schema(existing_df, DELIVERIES),
        conform_to_schema(updates_df, DELIVERIES),
    )
    result_df = merged_df.select("delivery_id", "delivery_status")
    expected = dict.fromkeys([None, *range(1, 5000)], "old") | dict.fromkeys(
        [4990, 4995, 6000], "new"
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(
        expected.items(), key=str
    )
    assert 0 < count_shuffled_rows(result_df) < 20
