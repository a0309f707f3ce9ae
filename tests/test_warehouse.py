"""Tests for warehouse state after repeated, interrupted and incremental loads."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from haulhouse.schemas import HOLIDAYS
from haulhouse.sources.files import create_empty_df
from haulhouse.staging.jobs import upsert_staged_deliveries
from haulhouse.warehouse import calendar, jobs, ledger
from haulhouse.warehouse.equivalent_sql import OPERATIONS_VIEW_SQL, SALES_VIEW_SQL
from haulhouse.warehouse.star import Warehouse
from tests.support import write_table_file, make_single_trip_tables, rows, write_source


def make_delivery_version(delivery_id, day, **fields):
    record = {
        "delivery_id": delivery_id,
        "trip_id": 1,
        "updated_at": f"2025-03-{day:02} 00:00:00",
        **fields,
    }
    return {"raw_data": json.dumps(record)}


def test_empty_extract_populates_only_time_dimension(spark, tmp_path, output):
    source = write_source(tmp_path, **make_single_trip_tables([{"trip_id": 99}]))
    assert rows(
        jobs.run_etl(spark, source, output),
        "total_deliveries",
        "total_revenue",
        "errors",
    ) == [(0, None, 0)]
    warehouse = Warehouse(spark, output)
    assert [
        name for name, table in warehouse.tables.items() if not table.is_empty()
    ] == ["dim_time"]
    assert all(Path(table.path).is_dir() for table in warehouse.tables.values())


def test_summary_is_written_when_extract_yields_no_facts(spark, tmp_path, output):
    report_df = jobs.run_etl(
        spark,
        write_source(tmp_path, **make_single_trip_tables([{"package_weight_kg": 0}])),
        output,
    )
    assert rows(report_df, "records_extracted", "records_transformed") == [(1, 0)]
    assert rows(
        Warehouse(spark, output).summaries.read(),
        "total_deliveries",
        "avg_delay_minutes",
    ) == [(0, None)]


def test_facts_are_written_in_date_order_with_load_timestamp(
    cluster_like, small, output
):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    ((loaded_at,),) = rows(
        jobs.load_facts(cluster_like, small, output).select("etl_timestamp").distinct()
    )
    assert started_at < loaded_at < datetime.now(UTC).replace(tzinfo=None)
    files = sorted(Path(output, "fact_deliveries").rglob("part-*"))
    date_keys = [
        key
        for file in files
        for key in pq.ParquetFile(file).read(["date_key"])["date_key"].to_pylist()
    ]
    assert len(files) > 1 and date_keys == sorted(date_keys)


def test_derived_attributes_are_updated_without_new_scd2_versions(
    spark, tmp_path, output
):
    tables = make_single_trip_tables([{}])
    tables["vehicles"][0]["acquisition_date"] = "2025-01-01"
    query = """
        SELECT vehicle_key, age_months, driver_key, performance_category, count(*)
        FROM fact_deliveries JOIN dim_vehicle USING (vehicle_key) JOIN dim_driver USING (driver_key) GROUP BY ALL"""
    source = write_source(tmp_path / "first", **tables)
    for month, age_months in ((4, 3), (4, 3), (6, 5)):
        jobs.build_star(spark, source, output, run_date=date(2025, month, 1))
        assert rows(jobs.run_sql(spark, query, output=output)) == [
            (1, age_months, 1, "Alto", 1)
        ]

    tables["drivers"][0]["phone"] = "300"
    source = write_source(
        tmp_path / "second",
        **tables | {"deliveries": make_single_trip_tables([{}, {}])["deliveries"]},
    )
    jobs.load_star_range(spark, source, output, run_date=date(2025, 6, 2))
    assert rows(spark.sql(query)) == [(1, 5, 1, "Alto", 1), (1, 5, 2, "Alto", 1)]


@pytest.mark.parametrize("job", [jobs.load_date_range, jobs.load_star_range])
def test_reused_batch_id_raises_instead_of_skipping_facts(spark, tmp_path, output, job):
    source = write_source(
        tmp_path,
        **make_single_trip_tables([{}, {"scheduled_datetime": "2025-03-02 10:00"}]),
    )
    job(spark, source, output, batch_id=1, last_day=date(2025, 3, 1))
    with pytest.raises(ValueError, match="1 facts of the range are not"):
        job(spark, source, output, batch_id=1, last_day=date(2025, 3, 2))


def test_full_loads_are_compacted_into_version_history(spark, tmp_path, output):
    for day, weights in ((1, (10, 10, 10)), (2, (20, 10, None)), (3, (10, 10, None))):
        source = write_source(
            tmp_path / str(day),
            **make_single_trip_tables([{"package_weight_kg": kg} for kg in weights]),
        )
        jobs.run_etl(spark, source, output, run_date=date(2025, 4, day))

    def compact_history(retention_days):
        versions_df = jobs.compact_fact_history(
            spark, output, date(2025, 4, 3), retention_days
        )
        return rows(
            versions_df,
            "delivery_id",
            "day(valid_from)",
            "day(valid_to)",
            "package_weight_kg",
        )

    assert compact_history(30) == [
        (1, 1, 2, 10),
        (1, 2, 3, 20),
        (1, 3, None, 10),
        (2, 1, None, 10),
        (3, 1, 2, 10),
    ]
    assert (
        compact_history(1)
        == compact_history(1)
        == [(1, 2, 3, 20), (1, 3, None, 10), (2, 1, None, 10)]
    )
    assert jobs.compact_fact_history(spark, output, date(2025, 3, 31)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        jobs.dim_customer_merge,
        jobs.dim_vehicle_merge,
        jobs.scd2_vehicles,
        jobs.scd2_drivers,
    ],
)
def test_dimension_merge_is_idempotent(spark, awkward, output, job):
    first_df, second_df = (job(spark, awkward, output) for _ in range(2))
    assert not first_df.filter("prior_key IS NULL").isEmpty()
    assert second_df.filter("prior_key IS NULL").isEmpty()
    assert rows(second_df.drop("prior_key", "row_action")) == rows(
        first_df.drop("prior_key", "row_action")
    )


def test_route_surrogate_keys_are_stable_across_loads(spark, tmp_path, output):
    (route,) = make_single_trip_tables([])["routes"]
    initial_routes = [route | {"route_id": 5}, route | {"route_id": 6}]
    updated_routes = [
        route | {"route_id": 2},
        route | {"route_id": 6, "distance_km": 900},
    ]
    jobs.dim_route(
        spark, write_source(tmp_path / "earlier", routes=initial_routes), output
    )
    result_df = jobs.dim_route(
        spark, write_source(tmp_path / "later", routes=updated_routes), output
    )
    expected = [(1, 5, "Medio"), (2, 6, "Difícil"), (3, 2, "Medio")]
    assert rows(result_df, "route_key", "route_id", "difficulty_level") == expected


def test_unmatched_dimension_lookup_uses_configured_missing_key(spark, tmp_path):
    result_df = jobs.resolve_surrogate_keys(
        spark, write_source(tmp_path, **make_single_trip_tables([{}])), missing_key=-1
    )
    assert rows(result_df) == [(1, *(-1, False) * 3)]


def test_trip_cost_is_allocated_across_date_ranges(spark, tmp_path, output):
    times = ["2025-03-01 23:59:59.999999", "2025-03-02 00:00", None, None]
    source = write_source(
        tmp_path,
        **make_single_trip_tables([{"scheduled_datetime": time} for time in times]),
    )
    day = date(2025, 3, 1)
    load_args = [(1, day, day), (2, day, None), (3, None, None)]
    batch_dfs = [
        jobs.load_date_range(spark, source, output, *args) for args in load_args
    ]
    assert [rows(df, "delivery_id", "cost_per_delivery") for df in batch_dfs] == [
        [(1, 65_000)],
        [(2, 65_000)],
        [],
    ]


def test_daily_snapshots_match_time_travel_reads(spark, awkward, output):
    snapshots = rows(jobs.facts_as_of_batch(spark, awkward, output))
    for day, *metrics in (snapshots[0], snapshots[1], snapshots[-1]):
        as_of_df = jobs.read_daily_ledger(spark, output, day)
        assert rows(
            as_of_df,
            "count(*)",
            "count(DISTINCT customer_name)",
            "sum(revenue_per_delivery)",
        ) == [tuple(metrics)]
    assert ledger.open_daily_ledger(spark, output).read().count() == snapshots[-1][1]


def test_daily_snapshots_ignore_mistyped_year_and_numbered_batches_in_same_directory(
    spark, tmp_path, output
):
    tables = make_single_trip_tables([{}, {"trip_id": 2}, {"trip_id": 3}])
    mistyped_year, next_day = (
        {"departure_datetime": f"{year}-03-02 08:00"} for year in (2035, 2025)
    )
    (trip,) = tables["trips"]
    source = write_source(
        tmp_path, **tables | {"trips": [trip, trip | mistyped_year | {"trip_id": 2}]}
    )
    jobs.load_date_range(spark, source, output, 1)
    assert rows(
        jobs.facts_as_of_batch(spark, source, output, as_of=date(2025, 3, 2), days=1),
        "fact_rows",
    ) == [(1,)]
    write_table_file(source, "trips", [trip | next_day | {"trip_id": 3}])
    snapshots_df = jobs.facts_as_of_batch(
        spark, source, output, as_of=date(2025, 3, 3), days=2
    )
    assert rows(snapshots_df, "day(as_of_date)", "fact_rows") == [(1, 1), (2, 2)]
    assert rows(jobs.read_ledger(spark, output), "delivery_id") == [(1,), (2,)]


def test_late_arriving_fact_loads_into_next_daily_batch_without_duplicates(
    spark, tmp_path, output
):
    tables = make_single_trip_tables([{}, {}])
    late_record = tables["deliveries"].pop()
    source = write_source(tmp_path, **tables)
    jobs.facts_as_of_batch(spark, source, output, as_of=date(2025, 3, 2), days=1)
    write_table_file(source, "deliveries", [late_record])
    snapshots_df = jobs.facts_as_of_batch(
        spark, source, output, as_of=date(2025, 3, 3), days=3
    )
    assert rows(snapshots_df, "string(as_of_date)", "fact_rows") == [
        ("2025-02-28", 0),
        ("2025-03-01", 1),
        ("2025-03-02", 2),
    ]
    assert rows(jobs.facts_as_of_batch(spark, source, output, days=1), "fact_rows") == [
        (2,)
    ]


def test_restatement_reallocates_costs_and_is_idempotent(spark, tmp_path, output):
    tables = make_single_trip_tables([{}, {}, {}, {"trip_id": 3}])
    tables["trips"] += [tables["trips"][0] | {"trip_id": trip_id} for trip_id in (2, 3)]
    changes = [
        {"delivery_id": 1, "trip_id": 2, "package_weight_kg": 5},
        {"delivery_id": 2, "trip_id": 1},
    ]
    staging_rows = [
        {"raw_data": json.dumps(change | {"updated_at": "2025-03-02 00:00:00"})}
        for change in changes
    ]
    source = write_source(tmp_path, **tables, staging_daily_load=staging_rows)
    actual = rows(
        jobs.restate_changed_facts(spark, source, output),
        "delivery_id",
        "trip_id",
        "cost_per_delivery",
    )
    assert actual == [
        (1, 2, Decimal(260_000)),
        (3, 1, Decimal(130_000)),
        (4, 3, Decimal(260_000)),
    ]
    table = ledger.open_upsert_ledger(spark, output)
    assert (3,) not in rows(table.read_batch(1), "trip_id")
    jobs.restate_changed_facts(spark, source, output)
    assert table.batches() == [0, 1, 2] and table.read_batch(2).isEmpty()


@pytest.mark.parametrize(
    ("job", "weight"),
    [
        (upsert_staged_deliveries, "package_weight_kg"),
        (jobs.restate_changed_facts, "revenue_per_delivery / 500 - 40"),
    ],
)
def test_corrections_persist_across_loads_and_stale_versions_are_ignored(
    spark, tmp_path, output, job, weight
):
    def load_and_get_weights(run_name, *staging_rows):
        source = write_source(
            tmp_path / run_name,
            **make_single_trip_tables([{}, {}]),
            staging_daily_load=staging_rows,
        )
        return rows(job(spark, source, output), "delivery_id", weight)

    first_batch = make_delivery_version(
        1, 5, package_weight_kg=99
    ), make_delivery_version(7, 5, package_weight_kg=7)
    assert load_and_get_weights("first", *first_batch) == [(1, 99), (2, 10), (7, 7)]
    second_batch = make_delivery_version(
        2, 6, package_weight_kg=22
    ), make_delivery_version(1, 4, package_weight_kg=11)
    assert load_and_get_weights("second", *second_batch) == [(1, 99), (2, 22), (7, 7)]


def test_restatement_applies_versions_upserted_by_staging_job(spark, tmp_path, output):
    tables = make_single_trip_tables([{}, {}])
    tables["trips"].append(tables["trips"][0] | {"trip_id": 2})
    unchanged_source = write_source(tmp_path / "quiet", **tables)
    jobs.restate_changed_facts(spark, unchanged_source, output)
    staging_rows = [make_delivery_version(1, 5, trip_id=2, package_weight_kg=5)]
    upsert_staged_deliveries(
        spark,
        write_source(tmp_path / "busy", **tables, staging_daily_load=staging_rows),
        output,
    )
    result_df = jobs.restate_changed_facts(spark, unchanged_source, output)
    assert rows(result_df, "delivery_id", "trip_id", "deliveries_in_trip") == [
        (1, 2, 1),
        (2, 1, 1),
    ]


def test_reassigning_delivery_again_removes_it_from_previous_trip(
    spark, tmp_path, output
):
    tables = make_single_trip_tables([{}, {"trip_id": 2}])
    tables["trips"] += [tables["trips"][0] | {"trip_id": trip_id} for trip_id in (2, 3)]
    source = write_source(tmp_path, **tables)

    def reassign_and_restate(trip_id):
        change = {"delivery_id": 1, "trip_id": trip_id, "package_weight_kg": 5}
        payload = json.dumps(change | {"updated_at": f"2025-03-0{trip_id} 00:00:00"})
        write_table_file(source, "staging_daily_load", [{"raw_data": payload}])
        return rows(
            jobs.restate_changed_facts(spark, source, output),
            "delivery_id",
            "trip_id",
            "deliveries_in_trip",
        )

    assert reassign_and_restate(2) == [(1, 2, 2), (2, 2, 2)]
    assert reassign_and_restate(3) == [(1, 3, 1), (2, 2, 1)]


def test_time_dimension_grain_and_attributes(spark):
    time_df = calendar.build_time_dimension(spark)
    assert rows(time_df, "count(DISTINCT time_key)", "count_if(is_business_hour)") == [
        (86_400, 39_600)
    ]
    assert {
        row_count for _, row_count in rows(time_df.groupBy("time_of_day").count())
    } == {21_600}
    assert rows(
        time_df.filter("time_key IN (0, 60000, 120500, 185959)").drop(
            "hour", "minute", "second"
        )
    ) == [
        (0, "Madrugada", "00:00", "12:00 AM", "AM", False, "Turno 3"),
        (60000, "Mañana", "06:00", "06:00 AM", "AM", False, "Turno 1"),
        (120500, "Tarde", "12:05", "12:05 PM", "PM", True, "Turno 1"),
        (185959, "Noche", "18:59", "06:59 PM", "PM", True, "Turno 2"),
    ]


def test_date_dimension_covers_mistyped_year(spark):
    date_df = calendar.build_date_dimension(204, 205, create_empty_df(spark, HOLIDAYS))
    assert rows(date_df, "min(date_key)", "max(date_key)", "count(*)") == [
        (2040101, 2051231, 731)
    ]


def test_fiscal_year_is_labeled_by_end_year(spark):
    date_df = calendar.build_date_dimension(
        2024, 2024, create_empty_df(spark, HOLIDAYS), fiscal_start_month=4
    )
    actual = rows(
        date_df.filter("date_key IN (20240331, 20240401, 20241231)"),
        "date_key",
        "fiscal_year",
        "fiscal_quarter",
    )
    assert actual == [(20240331, 2024, 4), (20240401, 2025, 1), (20241231, 2025, 3)]
