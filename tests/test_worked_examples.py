"""Tests against hand-calculated results, to catch bugs shared by a job and its equivalent SQL."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal

import pytest

from haulhouse.plans import jobs as plans
from haulhouse.quality import jobs as quality
from haulhouse.reports import jobs as reports
from haulhouse.staging import jobs as staging
from haulhouse.warehouse import jobs as warehouse
from tests.support import make_single_trip_tables, rows, write_source
from tests.worked_fleet import make_example_tables

# Maps each job to semicolon-separated SQL expressions over its result and the expected rows for the example dataset.
EXAMPLES = {
    plans.extract_deliveries: (
        "delivery_id; full_name; route_code",
        [
            (1, "Bo Li", "R1"),
            (2, "Bo Li", "R1"),
            (3, "Cy Wu", "R2"),
            (4, "Bo Li", "R3"),
        ],
    ),
    plans.active_resources: (
        "resource; resource_id",
        [("driver", 1), ("driver", 2), ("vehicle", 1), ("vehicle", 3)],
    ),
    plans.completed_trip_destinations: (
        "trip_id; destination_city",
        [(1, "B"), (2, "C"), (3, "C")],
    ),
    plans.vehicle_trip_stats: (
        "vehicle_id; trip_count; hour(first_trip); hour(last_trip)",
        [(1, 2, 8, 12), (2, 1, 20, 20), (3, 0, None, None)],
    ),
    quality.dq_report: ("violations; passed; all_passed", [(1, False, False)] * 5),
    quality.dq_offending_rows: (
        "check_name; row_id",
        [
            ("arrival_before_departure", 4),
            ("deliveries_without_trip", 5),
            ("missing_tracking", 4),
            ("over_capacity", 2),
            ("trips_without_vehicle", 4),
        ],
    ),
    quality.dq_impossible_deliveries: ("delivery_id; seconds_early", [(3, 30)]),
    quality.dq_column_constraints: (
        "count(*); sum(violations); sort_array(collect_list(IF(violations > 0, column_name, NULL)))",
        [(45, 2, ["license_plate", "tracking_number"])],
    ),
    quality.dq_foreign_keys: (
        "child_table; child_column; matched_rows; orphan_rows",
        [
            ("deliveries", "trip_id", 4, 1),
            ("maintenance", "vehicle_id", 2, 1),
            ("trips", "driver_id", 4, 0),
            ("trips", "route_id", 4, 0),
            ("trips", "vehicle_id", 3, 1),
        ],
    ),
    quality.dq_star_keys: (
        "IF(fallback_rows > 0, key_column, NULL); resolved_rows",
        [*[(None, 3)] * 5, ("driver_key", 0), ("vehicle_key", 1)],
    ),
    quality.dq_status_conflicts: (
        "check_name; row_id",
        [("delivered_without_time", 5)],
    ),
    quality.dq_doubtful_services: ("check_name; row_id", [("cost_not_positive", 3)]),
    quality.dq_dimension_history: (
        "member; member_id; current_versions",
        [("vehicle", 1, 0)],
    ),
    quality.table_row_counts: (
        "size_order; left(table_name, 4); row_count",
        [
            (1, "deli", 5),
            (2, "trip", 4),
            (3, "main", 3),
            (4, "rout", 3),
            (5, "vehi", 3),
            (6, "driv", 2),
        ],
    ),
    quality.table_profile: (
        "count(*); max(IF(column_name = 'delivered_datetime', struct(null_count, distinct_count, max_value), NULL))",
        [(50, (1, 4, "2025-04-03 05:00:00.000000"))],
    ),
    quality.load_reconciliation: (
        "*",
        [
            (0, "no_trip", 1, 5),
            (202503, "bad_weight", 1, 0),
            (202503, "loaded", 2, 30),
            (202504, "loaded", 1, 40),
        ],
    ),
    quality.trip_weight_reconciliation: (
        "trip_id; packages; excess_kg",
        [(1, 2, -270), (2, 1, -1200), (3, 1, -1460), (4, 0, None)],
    ),
    quality.deliveries_per_trip_stats: ("*", [(1.25, 1, 2)]),
    quality.duplicate_deliveries: ("*", [(3, "T1", 1, "reused")]),
    reports.trip_occupancy: ("trip_id; occupancy_pct", [(1, 30), (2, 120), (3, 75)]),
    reports.occupancy_distribution: (
        "band_order; percentage",
        [(band, Decimal("33.33")) for band in (2, 3, 4)],
    ),
    reports.double_bookings: ("*", [("vehicle", 1, 1, 1), ("vehicle", 2, 1, 1)]),
    reports.vehicle_utilization: (
        "vehicle_id; month_key; busy_hours",
        [(1, 202503, 6), (2, 202503, 4), (2, 202504, 6)],
    ),
    reports.peak_fleet_demand: (
        "vehicle_type; string(full_date); departures; peak_trips",
        [
            ("Truck", "2025-03-31", 1, 1),
            ("Truck", "2025-04-01", 0, 1),
            ("Van", "2025-03-01", 2, 2),
        ],
    ),
    reports.vehicle_profitability: (
        "vehicle_id; revenue; running_cost; margin",
        [(1, 55_000, 310_000, -255_500), (2, 40_000, 500_000, -460_000), (3, 0, 0, 0)],
    ),
    reports.report_maintenance_cost: (
        "vehicle_id; total_cost; total_km; cost_per_km",
        [(1, 500, 500, 1), (2, 0, 700, 0), (3, 0, 0, None)],
    ),
    reports.service_intervals: (
        "month(maintenance_date); cost; trips; total_km",
        [(2, 100, 0, 0), (4, 400, 2, 500)],
    ),
    reports.trip_compliance: (
        "trip_id; days_since_service; service_overdue; license_expired",
        [
            (1, 28, True, False),
            (2, 28, True, False),
            (3, None, None, True),
            (4, None, None, False),
        ],
    ),
    reports.report_maintenance_due: ("vehicle_id; days_left", [(1, -7)]),
    reports.report_license_expiry: (
        "driver_id; days_left; is_expired",
        [(1, -306, True), (2, 30, False)],
    ),
    reports.report_driver_performance: (
        "*",
        [(1, "Bo Li", 2, 1100, 3, 1 / 3), (2, "Cy Wu", 1, 100, 1, 1)],
    ),
    reports.driver_monthly_ranking: ("*", [(202503, 1, 3, 1, 1, None)]),
    reports.stop_order_adherence: ("driver_id; stop_pairs; swapped_pairs", [(1, 1, 0)]),
    reports.report_fuel_by_route: (
        "route_id; round(liters_per_100km, 2)",
        [(1, 10), (2, 10), (3, 14.29)],
    ),
    reports.city_distance_lookup: (
        "trip_id; base_km; extra_km",
        [(1, 390, 10), (2, 500, None), (3, 500, None), (4, 500, None)],
    ),
    reports.route_profitability: (
        "route_id; empty_trips; revenue; cost",
        [(1, 0, 55_000, 260_000), (2, 1, 0, 50_000), (3, 0, 40_000, 500_000)],
    ),
    reports.route_detours: (
        "route_id; shortest_km; legs; excess_km",
        [(1, 400, 1, 0), (2, 100, 1, 0), (3, 500, 2, 200)],
    ),
    reports.earliest_arrival_from_hub: (
        "day(start_date); city; transit_hours",
        [(1, "B", 13), (1, "C", 750), (31, "C", 30)],
    ),
    reports.report_deliveries_by_city: (
        "*",
        [("B", 2, 1, 30, 15), ("C", 2, 2, 40, 20)],
    ),
    reports.report_schedule_profile: (
        "*",
        [(2, 5, 1, 2880, 0), (6, 10, 2, 30, 0.5), (6, 13, 1, 0, 1)],
    ),
    reports.report_shift_performance: (
        "day_kind; shift; deliveries; revenue",
        [("holiday", "Turno 3", 1, 40_000), ("weekend", "Turno 1", 2, 55_000)],
    ),
    reports.daily_kpi_trend: (
        "count(*); sum(revenue); count(on_time_share_7d); min_by(avg_delay_minutes, full_date)",
        [(32, 95_000, 8, 30)],
    ),
    reports.kpi_cube: (
        "count(*); max(struct(deliveries, trips, customers, late_deliveries, revenue))",
        [(15, (3, 2, 2, 2, 95_000))],
    ),
    reports.daily_overdue_backlog: (
        "string(full_date); overdue_kg",
        [("2025-04-01", 40), ("2025-04-02", 40)],
    ),
    reports.customer_revenue_concentration: (
        "*",
        [("ANA ", 1, 30_000, 2, 1), ("Ana", 2, 65_000, 1, 65 / 95)],
    ),
    reports.customer_retention: ("*", [(202503, 0, 2, 1), (202503, 1, 1, 0.5)]),
    reports.customer_name_variants: (
        "*",
        [("ANA ", "ana", "Ana", 2, 1), ("Ana", "ana", "Ana", 2, 2)],
    ),
    reports.customer_households: (
        "*",
        [("ANA ", "ANA ", 2), ("Ana", "ANA ", 2), ("Eva", "Eva", 1)],
    ),
    warehouse.daily_performance_summary: (
        "total_deliveries; avg_delay_minutes; total_revenue; fuel_efficiency_avg",
        [(3, 980, 95_000, 9)],
    ),
    warehouse.dim_date: (
        "count(*); count_if(is_holiday); count_if(is_weekend)",
        [(365, 1, 104)],
    ),
    warehouse.dim_route: (
        "route_key; difficulty_level; route_type",
        [
            (1, "Medio", "Interurbana"),
            (2, "Fácil", "Rural"),
            (3, "Difícil", "Interurbana"),
        ],
    ),
    warehouse.dim_driver: (
        "driver_id; experience_months; performance_category",
        [(1, 72, "Bajo"), (2, None, None)],
    ),
    warehouse.dim_vehicle_attributes: (
        "vehicle_id; age_months; string(last_maintenance_date)",
        [(1, 23, "2025-04-01"), (2, None, None), (3, None, None)],
    ),
    warehouse.dim_customer_profile: (
        "customer_name; city; total_deliveries",
        [("ANA ", "B", 1), ("Ana", "B", 2)],
    ),
    warehouse.distinct_customers: (
        "customer_name; city",
        [("ANA ", "B"), ("Ana", "B"), ("Ana", "C")],
    ),
    warehouse.distinct_vehicles: ("vehicle_id; status", [(1, "active"), (2, "active")]),
    warehouse.dim_customer_merge: (
        "customer_key; prior_key; customer_name",
        [(7, 7, "Eva"), (8, None, "ANA "), (9, None, "Ana"), (10, None, "Ana")],
    ),
    warehouse.dim_vehicle_merge: (
        "vehicle_key; license_plate",
        [(4, "AAA100"), (5, "OLD200"), (6, "BBB200")],
    ),
    warehouse.scd2_vehicles: (
        "vehicle_key; vehicle_id; row_action",
        [
            (4, 1, "kept"),
            (5, 2, "closed"),
            (6, 1, "added"),
            (7, 2, "added"),
            (8, 3, "added"),
        ],
    ),
    warehouse.scd2_drivers: (
        "driver_key; driver_id; row_action",
        [(3, 2, "kept"), (4, 1, "added")],
    ),
    warehouse.assign_surrogate_keys: ("*", [("ANA ", 8), ("Ana", 9)]),
    warehouse.resolve_surrogate_keys: (
        "delivery_id; vehicle_key; vehicle_found",
        [(1, 1, False), (2, 1, False), (4, 5, True)],
    ),
    warehouse.resolve_keys_at_departure: (
        "trip_id; vehicle_key; driver_key",
        [(1, None, None), (2, None, 3), (3, 5, None), (4, None, 3)],
    ),
    warehouse.build_star: (
        "delivery_id; is_holiday; license_plate; age_months; experience_months; customer_id",
        [
            (1, False, "AAA100", 23, 72, 10),
            (2, False, "AAA100", 23, 72, 8),
            (4, True, "BBB200", None, 72, 10),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Map each selected job to a future of its rows. Jobs run concurrently because one alone leaves most cores idle."""
    source = write_source(tmp_path_factory.mktemp("worked"), **make_example_tables())
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_job(job):
        return rows(job(spark, source), *EXAMPLES[job][0].split("; "))

    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(run_job, job)
            for job in (item.callspec.params["job"] for item in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_matches_hand_calculated_result(results, job):
    assert results[job].result() == EXAMPLES[job][1]


def make_trip_variant_tables(*overrides, packages=()):
    """Return the ``make_single_trip_tables`` tables with one trip variant per dict of overrides."""
    tables = make_single_trip_tables(packages)
    return tables | {
        "trips": [
            tables["trips"][0] | {"trip_id": n} | override
            for n, override in enumerate(overrides, 1)
        ]
    }


def make_march_trip(departure, arrival, **fields):
    return {
        "departure_datetime": f"2025-03-{departure}",
        "arrival_datetime": arrival and f"2025-03-{arrival}",
        **fields,
    }


def test_peak_demand_includes_trips_spanning_midnight(spark, tmp_path):
    times = [
        ("01 22:00", "02 02:00"),
        ("01 23:00", "02 01:00"),
        ("02 10:00", "05 00:00"),
        ("07 00:00", "07 01:00"),
    ]
    result_df = reports.peak_fleet_demand(
        spark,
        write_source(
            tmp_path, **make_trip_variant_tables(*(make_march_trip(*t) for t in times))
        ),
    )
    expected = [(1, 2, 2), (2, 1, 2), (3, 0, 1), (4, 0, 1), (7, 1, 1)]
    assert rows(result_df, "day(full_date)", "departures", "peak_trips") == expected


def test_repositioning_counts_only_feasible_moves_between_different_cities(
    spark, tmp_path
):
    tables = make_trip_variant_tables(
        make_march_trip("01 08:00", "01 13:00"),
        make_march_trip("01 10:00", None, status="cancelled", route_id=2),
        make_march_trip("01 13:00", "01 18:00"),
        make_march_trip("01 17:00", "01 22:00"),
        make_march_trip("02 08:00", "02 13:00", route_id=2),
        make_march_trip("03 08:00", "03 13:00"),
        make_march_trip("04 08:00", "04 13:00", route_id=None),
        make_march_trip("05 08:00", "05 13:00"),
        *(
            make_march_trip(f"{day} 08:00", f"{day} 13:00", vehicle_id=50)
            for day in ("01", "02")
        ),
    )
    tables["routes"].append(
        tables["routes"][0]
        | {"route_id": 2, "origin_city": "b ", "destination_city": "a"}
    )
    source = write_source(
        tmp_path,
        **tables,
        city_distances=[{"city_a": "A", "city_b": "B", "distance_km": 390}],
    )
    assert rows(reports.vehicle_repositioning(spark, source, pooled_vehicles=[50])) == [
        ("b", "a", 1, 390)
    ]
    assert rows(reports.vehicle_repositioning(spark, source)) == [("b", "a", 2, 780)]


def test_vehicle_profitability_includes_trips_without_driver_or_route(spark, tmp_path):
    tables = make_trip_variant_tables(
        {}, {"driver_id": None}, {"route_id": 9}, packages=[{"trip_id": 2}]
    )
    result_df = reports.vehicle_profitability(spark, write_source(tmp_path, **tables))
    assert rows(result_df, "trips", "revenue", "running_cost") == [
        (3, 25_000, 3 * 200_000 + 2 * 60_000)
    ]


def test_fuel_outliers_strictly_exceed_150_percent_of_median(spark, tmp_path):
    tables = make_trip_variant_tables(
        *({"fuel_consumed_liters": liters} for liters in (10, 20, 30, 50, 60, 61))
    )
    result_df = reports.fuel_outliers(spark, write_source(tmp_path, **tables))
    assert rows(result_df, "trip_id", "peer_trips", "median_liters") == [(6, 6, 40)]


def test_three_half_capacity_trips_consolidate_into_two(spark, tmp_path):
    result_df = reports.trip_consolidation(
        spark, write_source(tmp_path, **make_trip_variant_tables({}, {}, {}))
    )
    assert rows(result_df, "trips", "trips_needed", "avoidable_km") == [(3, 2, 400)]


def test_status_duration_is_measured_from_first_record_in_status(spark, tmp_path):
    versions = [
        ("08:00", "pending"),
        ("11:50", "pending"),
        ("12:00", "delivered"),
        ("12:30", "delivered"),
    ]
    records = [
        {
            "delivery_id": 1,
            "updated_at": f"2025-03-01 {time}:00",
            "delivery_status": status,
        }
        for time, status in versions
    ]
    source = write_source(
        tmp_path,
        staging_daily_load=[{"raw_data": json.dumps(record)} for record in records],
    )
    assert rows(staging.delivery_status_transitions(spark, source)) == [
        ("pending", "delivered", 1, 240)
    ]


def test_missing_latest_load_is_flagged_as_volume_anomaly(spark, tmp_path):
    days = [date(2025, 3, 1) + timedelta(days=offset) for offset in range(14)]
    source = write_source(
        tmp_path,
        **make_single_trip_tables([{"scheduled_datetime": day} for day in days] * 20),
    )
    result_df = quality.dq_volume_anomalies(spark, source, as_of=date(2025, 3, 17))
    assert rows(result_df, "day(full_date)", "deliveries", "usual_deliveries") == [
        (15, 0, 20),
        (16, 0, 20),
    ]
