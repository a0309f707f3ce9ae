"""Tests that generated tables match their constraints and distributions regardless of partitioning."""

import json
import math
from pathlib import Path

import pytest

from haulhouse.defaults import AS_OF, HUB
from haulhouse.generation import fleet, jobs, maintenance
from haulhouse.generation.dataset import DatasetSizes
from haulhouse.quality.jobs import dq_column_constraints, dq_foreign_keys
from haulhouse.quality.profile import SUMMARY_FILE
from haulhouse.sources.files import read_table
from tests.support import connect_duckdb, rows

NUM_ROWS = 20_000


def assert_rows_satisfy_rules(db, *rules, table="made"):
    """Assert that the table is non-empty and every row satisfies every rule. A null result is a violation."""
    assert db.sql(f"SELECT count(*) FROM {table}").fetchall() != [(0,)]
    for rule in rules:
        assert (
            db.sql(
                f"SELECT * FROM {table} WHERE ({rule}) IS NOT TRUE LIMIT 1"
            ).fetchall()
            == []
        ), rule


def assert_unique(db, *columns):
    for column in columns:
        assert db.sql(
            f"SELECT count(*) = count(DISTINCT {column}) FROM made"
        ).fetchall() == [(True,)], column


def assert_weighted_distribution(db, category_expr, weights, table="made"):
    counts = dict(
        db.sql(f"SELECT {category_expr}, count(*) FROM {table} GROUP BY 1").fetchall()
    )
    assert set(counts) <= set(weights)
    total = sum(counts.values())
    for value, weight in weights.items():
        prob = weight / sum(weights.values())
        assert (
            abs(counts.get(value, 0) - total * prob)
            <= 5 * math.sqrt(total * prob * (1 - prob)) + 1
        ), value


def assert_uniform_distribution(db, value_expr, low, high, table="made"):
    bucket_expr = f"least(greatest(floor(5 * (({value_expr}) - {low}) / ({high} - {low})), 0), 4)::INT"
    assert_weighted_distribution(db, bucket_expr, dict.fromkeys(range(5), 1), table)


def test_vehicles(spark, small):
    db = connect_duckdb(made=jobs.gen_vehicles(spark, small, NUM_ROWS))
    assert_unique(db, "vehicle_id", "license_plate")
    assert_rows_satisfy_rules(
        db,
        f"vehicle_id BETWEEN 1 AND {NUM_ROWS}",
        "license_plate ~ '[A-Z]{3}[1-9][0-9]{2}'",
        "acquisition_date BETWEEN '2021-01-01' AND '2025-12-31'",
    )
    vehicle_specs = [
        "Camión Grande 5000 diesel",
        "Camión Mediano 3000 diesel",
        "Van 1500 gasolina",
        "Motocicleta 50 gasolina",
    ]
    assert_weighted_distribution(
        db,
        "concat_ws(' ', vehicle_type, capacity_kg::INT, fuel_type)",
        dict(zip(vehicle_specs, [3, 3, 3, 1])),
    )
    assert_weighted_distribution(db, "status", {"active": 9, "maintenance": 1})
    assert_uniform_distribution(db, "acquisition_date - DATE '2021-01-01'", 0, 1826)


def test_plates_stay_unique_and_well_formed_beyond_three_letter_capacity(spark):
    plate_capacity = 26**3 * 900
    vehicles_df = fleet.generate_vehicles(
        spark, plate_capacity + 500, 1, AS_OF, 4
    ).filter(f"vehicle_id % {plate_capacity} <= 500")
    valid_count_expr = "count_if(license_plate RLIKE '^[A-Z]{4}[1-9][0-9]{2}$')"
    assert rows(
        vehicles_df, "count(*)", "count(DISTINCT license_plate)", valid_count_expr
    ) == [(1001, 1001, 1001)]


def test_plates_and_licenses_are_fixed_width_and_reject_insufficient_width(
    spark, small
):
    db = connect_duckdb(made=jobs.gen_vehicles(spark, small, 26 * 900, plate_letters=1))
    assert_unique(db, "license_plate")
    assert_rows_satisfy_rules(
        db, "regexp_full_match(license_plate, '[A-Z][1-9][0-9]{2}')"
    )
    assert_rows_satisfy_rules(
        connect_duckdb(made=jobs.gen_vehicles(spark, small, 100, plate_letters=11)),
        "length(license_plate) = 14",
    )
    assert [
        fleet.required_plate_letters(size) for size in (0, 15_818_400, 15_818_401)
    ] == [3, 3, 4]
    with pytest.raises(ValueError, match="plate_letters of 4"):
        jobs.gen_vehicles(spark, small, 15_818_401)

    assert_unique(
        connect_duckdb(made=jobs.gen_drivers(spark, small, 90, license_digits=2)),
        "license_number",
    )
    with pytest.raises(ValueError, match="license_digits"):
        jobs.gen_drivers(spark, small, 91, license_digits=2)


def test_drivers(spark, small):
    db = connect_duckdb(made=jobs.gen_drivers(spark, small, NUM_ROWS))
    assert_unique(db, "driver_id", "license_number")
    assert_rows_satisfy_rules(
        db,
        "employee_code = printf('EMP%04d', driver_id)",
        "first_name != '' AND last_name != ''",
        "license_number ~ '[1-9][0-9]{9}' AND phone ~ '3[0-9]{9}'",
        "license_expiry BETWEEN '2026-01-01' AND '2029-01-01'",
        "hire_date BETWEEN '2021-01-01' AND '2025-12-25'",
    )
    assert_weighted_distribution(db, "status", {"active": 19, "inactive": 1})
    assert_uniform_distribution(db, "license_expiry - DATE '2026-01-01'", 0, 1096)


@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_routes(spark, request, folder):
    source = request.getfixturevalue(folder)
    db = connect_duckdb(source, made=jobs.gen_routes(spark, source))
    distance_rows = db.sql("FROM city_distances").fetchall()
    cities = sorted({city for row in distance_rows for city in row[:2]})
    km_by_pair = {(a, b): distance for a, b, distance in distance_rows}
    expected = [
        (
            a,
            b,
            min(
                (km_by_pair[pair] for pair in ((a, b), (b, a)) if pair in km_by_pair),
                default=500,
            ),
        )
        for a in cities
        for b in cities
        if a != b
        for _ in range(3 if HUB in (a, b) else 2)
    ]
    assert (
        db.sql(
            "SELECT origin_city, destination_city, base_km FROM made ORDER BY route_id"
        ).fetchall()
        == expected
    )
    assert_unique(db, "route_id")
    assert_rows_satisfy_rules(
        db,
        f"route_id BETWEEN 1 AND {len(expected)} AND route_code = printf('R%03d', route_id)",
        "if(base_km > -50, distance_km > 0 AND abs(distance_km - base_km) <= 50, distance_km = 1)",
        "estimated_duration_hours BETWEEN distance_km / 80 - 0.01 AND distance_km / 60 + 0.01",
        "toll_cost = 15000 * floor(distance_km / 100)",
    )
    assert_uniform_distribution(
        db, "distance_km - base_km + 50", 0, 100, "made WHERE base_km > 50"
    )


def test_trips(spark, medium):
    db = connect_duckdb(medium, made=jobs.gen_trips(spark, medium, NUM_ROWS))
    joined_sql = """(
        SELECT made.*, v.status AS vehicle_status, d.status AS driver_status, capacity_kg, distance_km,
               estimated_duration_hours AS planned, epoch(arrival_datetime - departure_datetime) / 3600 AS hours
        FROM made LEFT JOIN vehicles v USING (vehicle_id) LEFT JOIN drivers d USING (driver_id)
             LEFT JOIN routes USING (route_id))"""
    id_stats = db.sql(
        "SELECT count(DISTINCT trip_id), min(trip_id), max(trip_id) FROM made"
    ).fetchall()
    assert id_stats == [(NUM_ROWS, 1, NUM_ROWS)]
    assert_rows_satisfy_rules(
        db,
        "vehicle_status = 'active' AND driver_status = 'active'",
        "capacity_kg > 0 AND distance_km > 0 AND planned > 0",
        f"departure_date = DATE '2024-01-02' + ((trip_id - 1) * 730 // {NUM_ROWS})::INT",
        "departure_datetime::DATE = departure_date",
        "status = if(arrival_datetime IS NULL, 'in_progress', 'completed')",
        "arrival_datetime IS NULL OR arrival_datetime < '2026-01-01'",
        "coalesce(hours BETWEEN planned * 0.8 - 0.001 AND planned * 1.3 + 0.001, departure_date > '2025-12-28')",
        "fuel_consumed_liters BETWEEN distance_km * 0.08 - 0.01 AND distance_km * 0.15 + 0.01",
        "total_weight_kg BETWEEN capacity_kg * 0.4 - 0.01 AND capacity_kg * 0.9 + 0.01",
        table=joined_sql,
    )
    hour_weights = {
        h: 8 if 8 <= h <= 11 else 7 if 14 <= h <= 17 else 6 if 6 <= h <= 19 else 2
        for h in range(24)
    }
    assert_weighted_distribution(db, "hour(departure_datetime)", hour_weights)
    assert_weighted_distribution(
        db, "minute(departure_datetime)", dict.fromkeys(range(60), 1)
    )
    active_drivers = db.sql(
        "SELECT driver_id, 1 FROM drivers WHERE status = 'active'"
    ).fetchall()
    assert_weighted_distribution(db, "driver_id", dict(active_drivers))
    assert_uniform_distribution(
        db, "total_weight_kg / capacity_kg", 0.4, 0.9, joined_sql
    )


def test_empty_source_generates_no_trips(spark, empty):
    assert jobs.gen_trips(spark, empty, size=10).isEmpty()


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_deliveries(spark, request, folder):
    source = request.getfixturevalue(folder)
    db = connect_duckdb(source, made=jobs.gen_deliveries(spark, source))
    stops_sql = """(
        SELECT *, count(*) OVER trip AS n, sum(package_weight_kg) OVER trip AS kg,
               epoch(delivered_datetime - scheduled_datetime) / 60 AS delay
        FROM made FULL JOIN (FROM trips JOIN routes USING (route_id) WHERE status = 'completed'
                             AND total_weight_kg IS NOT NULL AND arrival_datetime > departure_datetime) USING (trip_id)
        WINDOW trip AS (PARTITION BY trip_id))"""
    assert_unique(db, "tracking_number", "(trip_id, stop_number)")
    assert_rows_satisfy_rules(
        db,
        "stop_number BETWEEN 1 AND n AND package_weight_kg >= 0.5",
        "kg BETWEEN 0.95 * total_weight_kg - 0.01 * n AND greatest(0.95 * total_weight_kg, 0) + 0.51 * n",
        """abs(epoch(scheduled_datetime - departure_datetime)
               - epoch(arrival_datetime - departure_datetime) * (stop_number - 0.5) / n) < 1""",
        """delivered_datetime IN (arrival_datetime - INTERVAL 5 MINUTE, departure_datetime + INTERVAL 30 MINUTE)
           OR delay = round(delay) AND (delay BETWEEN 0 AND 30 OR delay BETWEEN 60 AND 180)
              AND delivered_datetime <= arrival_datetime""",
        "delivered_datetime >= departure_datetime AND delivery_status = 'delivered'",
        "customer_name != '' AND ends_with(delivery_address, destination_city)",
        table=stops_sql,
    )
    assert_weighted_distribution(
        db, "n", {2: 1, 3: 2, 4: 4, 5: 2, 6: 1}, f"{stops_sql} WHERE stop_number = 1"
    )
    assert_weighted_distribution(db, "recipient_signature", {True: 19, False: 1})
    uncapped_delays_sql = (
        f"{stops_sql} WHERE scheduled_datetime + INTERVAL 3 HOUR < arrival_datetime"
    )
    assert_weighted_distribution(
        db, "delay <= 30", {True: 9, False: 1}, uncapped_delays_sql
    )
    assert_uniform_distribution(
        db,
        "package_weight_kg / kg",
        0,
        1,
        f"{stops_sql} WHERE n = 2 AND stop_number = 1 AND kg > 50",
    )


def test_maintenance_with_trips_skewed_to_one_vehicle(spark, medium):
    trips_df = read_table(spark, medium, "trips")
    skewed_trips_df = trips_df.selectExpr(
        "*", "explode(sequence(1, IF(vehicle_id = 1, 800, 1)))"
    ).drop("col")
    vehicles_df = read_table(spark, medium, "vehicles")
    maintenance_df = maintenance.generate_maintenance(
        maintenance.plan_services(vehicles_df, skewed_trips_df), 1
    )
    db = connect_duckdb(medium, made=maintenance_df, crowded=skewed_trips_df)
    expected_sql = """
        WITH used AS (
            SELECT vehicle_id, greatest(1, count(*) // 20) AS m, min(departure_datetime) AS first_trip,
                   floor(epoch(max(departure_datetime) - first_trip) / 86400)::INT AS d
            FROM crowded SEMI JOIN vehicles USING (vehicle_id) GROUP BY 1)
        SELECT vehicle_id, i, first_trip::DATE + (d * i // (m + 1))::INT
        FROM (SELECT *, unnest(generate_series(1, m)) AS i FROM used) ORDER BY ALL"""
    actual = db.sql(
        "SELECT vehicle_id, service_number, maintenance_date FROM made ORDER BY ALL"
    ).fetchall()
    assert actual == db.sql(expected_sql).fetchall()
    assert max(service_number for _, service_number, _ in actual) > 2_000
    maintenance_types = {
        "Cambio de aceite": (150_000, 30),
        "Revisión de frenos": (250_000, 60),
        "Cambio de llantas": (450_000, 90),
        "Mantenimiento general": (350_000, 45),
        "Revisión de motor": (500_000, 60),
        "Alineación y balanceo": (180_000, 30),
    }
    assert_weighted_distribution(
        db, "maintenance_type", dict.fromkeys(maintenance_types, 1)
    )
    for maintenance_type, (base_cost, interval_days) in maintenance_types.items():
        assert_rows_satisfy_rules(
            db,
            f"cost BETWEEN 0.8 * {base_cost} AND 1.2 * {base_cost} AND next_maintenance_date = maintenance_date + {interval_days}",
            f"description = '{maintenance_type} programado para ' || maintenance_date AND performed_by != ''",
            table=f"(FROM made WHERE maintenance_type = '{maintenance_type}')",
        )


@pytest.mark.parametrize(
    "job",
    [
        jobs.gen_vehicles,
        jobs.gen_drivers,
        jobs.gen_routes,
        jobs.gen_trips,
        jobs.gen_deliveries,
        jobs.gen_maintenance,
    ],
)
def test_output_depends_on_seed_not_session_config(spark, cluster_like, awkward, job):
    generated_rows = rows(job(spark, awkward))
    assert generated_rows == rows(job(cluster_like, awkward))
    assert generated_rows != rows(job(spark, awkward, seed=7))


def test_full_dataset_passes_quality_checks_and_limits_keep_first_rows(
    spark, small, tmp_path
):
    full_dir = str(tmp_path / "whole")
    limited_dir = str(tmp_path / "limited")
    summary = jobs.generate_dataset(spark, small, full_dir).first()
    source_counts = [
        read_table(spark, small, name).count()
        for name in ("vehicles", "drivers", "trips")
    ]
    assert [
        summary.vehicles_rows,
        summary.drivers_rows,
        summary.trips_rows,
    ] == source_counts
    assert (summary.validations_passed, summary.impossible_deliveries) == (True, 0)
    assert dq_column_constraints(spark, full_dir).filter("violations > 0").isEmpty()
    assert (
        dq_foreign_keys(spark, full_dir).filter("null_rows + orphan_rows > 0").isEmpty()
    )
    saved_summary = json.loads(Path(full_dir, SUMMARY_FILE).read_text())
    assert saved_summary["table_counts"] == {
        name: read_table(spark, full_dir, name).count()
        for name in saved_summary["table_counts"]
    }
    assert (
        saved_summary["total_records"]
        == summary.total_records
        == sum(saved_summary["table_counts"].values())
    )
    for child_table, id_cols in (
        ("deliveries", "delivery_id trip_id"),
        ("maintenance", "maintenance_id vehicle_id"),
    ):
        child_ids, parent_ids = zip(
            *rows(read_table(spark, full_dir, child_table), *id_cols.split())
        )
        assert (list(child_ids), list(parent_ids)) == (
            list(range(1, len(child_ids) + 1)),
            sorted(parent_ids),
        )

    jobs.generate_dataset(
        spark,
        small,
        limited_dir,
        DatasetSizes(*source_counts, delivery_limit=101, maintenance_limit=5),
    )
    for name, limit in (("deliveries", 101), ("maintenance", 5)):
        assert (
            rows(read_table(spark, limited_dir, name))
            == rows(read_table(spark, full_dir, name))[:limit]
        )
