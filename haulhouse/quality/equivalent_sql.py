"""Reference DuckDB SQL over the input tables for this package's jobs. Tests compare job output with these queries."""

from haulhouse.plans.equivalent_sql import FACTS_CTE, time_key_sql, seconds_between_sql
from haulhouse.schemas import LOCAL_TIME, OPERATIONAL_TABLES

_UNION_ALL = "\nUNION ALL\n"

OFFENDING_ROWS_SQL = """
SELECT 'trips_without_vehicle' AS check_name, 'trips' AS table_name, trip_id AS row_id
FROM trips ANTI JOIN vehicles USING (vehicle_id)
UNION ALL
SELECT 'arrival_before_departure', 'trips', trip_id FROM trips WHERE arrival_datetime < departure_datetime
UNION ALL
SELECT 'over_capacity', 'trips', trip_id FROM trips JOIN vehicles USING (vehicle_id) WHERE total_weight_kg > capacity_kg
UNION ALL
SELECT 'deliveries_without_trip', 'deliveries', delivery_id FROM deliveries ANTI JOIN trips USING (trip_id)
UNION ALL
SELECT 'missing_tracking', 'deliveries', delivery_id FROM deliveries WHERE nullif(tracking_number, '') IS NULL
"""

CHECK_REPORT_SQL = f"""
WITH offending AS ({OFFENDING_ROWS_SQL}),
checks AS (
    SELECT unnest(['trips_without_vehicle', 'arrival_before_departure', 'over_capacity', 'deliveries_without_trip',
                   'missing_tracking']) AS check_name
)
SELECT check_name, count(row_id) AS violations, count(row_id) = 0 AS passed, NOT EXISTS (FROM offending) AS all_passed
FROM checks LEFT JOIN offending USING (check_name) GROUP BY check_name
"""

IMPOSSIBLE_DELIVERIES_SQL = f"""
SELECT delivery_id, trip_id, departure_datetime, delivered_datetime,
       {seconds_between_sql("delivered_datetime", "departure_datetime")} AS seconds_early
FROM deliveries JOIN trips USING (trip_id) WHERE seconds_early > 0
"""

# The constraints are intentionally duplicated here so that tests catch mistakes in the schema declarations.
_UNIQUE_COLUMNS = """vehicles.license_plate drivers.employee_code drivers.license_number routes.route_code
    deliveries.tracking_number"""
_PRIMARY_KEYS = """vehicles.vehicle_id drivers.driver_id routes.route_id trips.trip_id deliveries.delivery_id
    maintenance.maintenance_id"""
_REQUIRED_COLUMNS = f"""{_UNIQUE_COLUMNS} vehicles.vehicle_type drivers.first_name drivers.last_name routes.origin_city
    routes.destination_city trips.departure_datetime deliveries.customer_name deliveries.delivery_address
    maintenance.maintenance_date maintenance.maintenance_type"""
_COLUMNS_BY_MAX_LENGTH = {
    20: """vehicles.license_plate vehicles.fuel_type vehicles.status drivers.employee_code drivers.phone
        drivers.status routes.route_code trips.status deliveries.delivery_status""",
    50: "vehicles.vehicle_type drivers.license_number deliveries.tracking_number maintenance.maintenance_type",
    100: "drivers.first_name drivers.last_name routes.origin_city routes.destination_city",
    200: "deliveries.customer_name maintenance.performed_by",
}
_FOREIGN_KEYS = [
    ("trips", "vehicle_id", "vehicles"),
    ("trips", "driver_id", "drivers"),
    ("trips", "route_id", "routes"),
    ("deliveries", "trip_id", "trips"),
    ("maintenance", "vehicle_id", "vehicles"),
]


def _parse_qualified_columns(names: str) -> list[list[str]]:
    return [name.split(".") for name in names.split()]


COLUMN_VIOLATIONS_SQL = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name, {count_expr} AS violations
        FROM (SELECT {column} AS v FROM {table})"""
    for rule, count_expr, names in [
        ("primary_key", "count(v) - count(DISTINCT v)", _PRIMARY_KEYS),
        ("unique", "count(v) - count(DISTINCT v)", _UNIQUE_COLUMNS),
        ("not_null", "count(*) - count(v)", _REQUIRED_COLUMNS),
        *(
            ("max_length", f"count(*) FILTER (length(v) > {max_length})", names)
            for max_length, names in _COLUMNS_BY_MAX_LENGTH.items()
        ),
    ]
    for table, column in _parse_qualified_columns(names)
)

FOREIGN_KEY_AUDIT_SQL = _UNION_ALL.join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
               count(p.{column}) AS matched_rows, count(*) - count(c.{column}) AS null_rows,
               count(c.{column}) - count(p.{column}) AS orphan_rows,
               count(DISTINCT c.{column}) - count(DISTINCT p.{column}) AS orphan_values
        FROM {child} c LEFT JOIN {parent} p ON c.{column} = p.{column}"""
    for child, column, parent in _FOREIGN_KEYS
)


def _build_outcome_cte(table: str, primary_key: str) -> str:
    rejection_conditions = [
        *(
            (f"{column} IS NULL", "missing")
            for column_table, column in _parse_qualified_columns(_REQUIRED_COLUMNS)
            if column_table == table
        ),
        *(
            (f"length({column}) > {max_length}", "too_long")
            for max_length, names in _COLUMNS_BY_MAX_LENGTH.items()
            for column_table, column in _parse_qualified_columns(names)
            if column_table == table
        ),
        *(
            (
                f"{primary_key} > min({primary_key}) OVER (PARTITION BY {column})",
                "duplicate",
            )
            for column_table, column in _parse_qualified_columns(_UNIQUE_COLUMNS)
            if column_table == table
        ),
        *(
            (
                f"{column} IS NOT NULL AND {column} NOT IN (SELECT id FROM judged_{parent} WHERE fate = 'loaded')",
                "orphan",
            )
            for child, column, parent in _FOREIGN_KEYS
            if child == table
        ),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for condition, reason in rejection_conditions
    )
    return f"judged_{table} AS (SELECT {primary_key} AS id, CASE {when_clauses} ELSE 'loaded' END AS fate FROM {table})"


_OUTCOME_COUNTS = ", ".join(
    f"count(*) FILTER (fate = '{outcome}') AS {outcome}_rows"
    for outcome in "missing too_long duplicate orphan loaded".split()
)

CONSTRAINED_LOAD_SQL = (
    f"WITH {', '.join(_build_outcome_cte(*key) for key in _parse_qualified_columns(_PRIMARY_KEYS))}\n"
    + _UNION_ALL.join(
        f"SELECT '{table}' AS table_name, count(*) AS input_rows, {_OUTCOME_COUNTS} FROM judged_{table}"
        for table in OPERATIONAL_TABLES
    )
)

STAR_KEY_AUDIT_SQL = f"WITH {FACTS_CTE}\n" + _UNION_ALL.join(
    f"""SELECT '{key}' AS key_column, count(*) FILTER (NOT falls_back) AS resolved_rows,
               count(*) FILTER (falls_back) AS fallback_rows
        FROM (SELECT {fallback_condition} AS falls_back FROM facts)"""
    for key, fallback_condition in {
        "date_key": "scheduled_datetime IS NULL",
        "scheduled_time_key": "scheduled_datetime IS NULL",
        "delivered_time_key": "delivered_datetime IS NULL",
        "driver_key": "driver_id NOT IN (SELECT driver_id FROM prior_dim_driver WHERE is_current)",
        "vehicle_key": """vehicle_id NOT IN (SELECT vehicle_id FROM prior_dim_vehicle WHERE is_current)
            AND EXISTS (FROM prior_dim_vehicle WHERE license_plate = facts.license_plate)""",
        "customer_key": "false",
        "route_key": "false",
    }.items()
)

_ROW_COUNTS = _UNION_ALL.join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in OPERATIONAL_TABLES
)

TABLES_BY_SIZE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY row_count DESC, table_name)::INT AS size_order FROM ({_ROW_COUNTS})
"""


def _as_text(expr: str, column_type: str) -> str:
    return (
        f"strftime({expr}, '%Y-%m-%d %H:%M:%S.%f')"
        if column_type == LOCAL_TIME
        else f"{expr}::VARCHAR"
    )


COLUMN_PROFILES_SQL = _UNION_ALL.join(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
               {_as_text("min(v)", field.type)} AS min_value, {_as_text("max(v)", field.type)} AS max_value
        FROM (SELECT {column} AS v FROM {name})"""
    for name, table in OPERATIONAL_TABLES.items()
    for column, field in table.fields.items()
)

DELIVERIES_PER_TRIP_SQL = """
SELECT avg(n) AS avg_deliveries_per_trip, min(n) AS min_deliveries_per_trip, max(n) AS max_deliveries_per_trip
FROM (SELECT count(*) AS n FROM deliveries GROUP BY trip_id)
"""

DATASET_SUMMARY_SQL = f"""
SELECT TIMESTAMP '2026-01-01' AS generation_date, (SELECT sum(row_count)::BIGINT FROM ({_ROW_COUNTS})) AS total_records,
       {", ".join(f"(SELECT count(*) FROM {table}) AS {table}_rows" for table in OPERATIONAL_TABLES)},
       *, NOT EXISTS ({OFFENDING_ROWS_SQL}) AS validations_passed
FROM ({DELIVERIES_PER_TRIP_SQL})
"""

LOAD_OUTCOMES_SQL = f"""
SELECT {time_key_sql("scheduled_datetime", "%Y%m")} AS month_key,
       CASE WHEN t.trip_id IS NULL THEN 'no_trip' WHEN v.vehicle_id IS NULL THEN 'no_vehicle'
            WHEN p.driver_id IS NULL THEN 'no_driver' WHEN r.route_id IS NULL THEN 'no_route'
            WHEN package_weight_kg > 0 AND package_weight_kg < 10000 THEN 'loaded' ELSE 'bad_weight' END AS outcome,
       count(*) AS deliveries, coalesce(sum(package_weight_kg), 0)::DECIMAL(20,2) AS weight_kg
FROM deliveries d LEFT JOIN trips t ON t.trip_id = d.trip_id LEFT JOIN vehicles v ON v.vehicle_id = t.vehicle_id
     LEFT JOIN drivers p ON p.driver_id = t.driver_id LEFT JOIN routes r ON r.route_id = t.route_id
GROUP BY 1, 2
"""

TRIP_WEIGHTS_SQL = """
SELECT trip_id, count(delivery_id) AS packages, count(delivery_id) - count(package_weight_kg) AS unweighed_packages,
       coalesce(sum(package_weight_kg), 0)::DECIMAL(20,2) AS package_kg, total_weight_kg,
       (package_kg - total_weight_kg)::DECIMAL(20,2) AS excess_kg
FROM trips LEFT JOIN deliveries USING (trip_id) GROUP BY trip_id, total_weight_kg
"""

REPEATED_TRACKING_NUMBERS_SQL = """
SELECT delivery_id, tracking_number, min(delivery_id) OVER (PARTITION BY tracking_number) AS first_delivery_id,
       if(delivery_id > min(delivery_id) OVER (
              PARTITION BY trip_id, tracking_number, customer_name, delivery_address, package_weight_kg,
                           scheduled_datetime, delivered_datetime, delivery_status, recipient_signature),
          'copy', 'reused') AS kind
FROM deliveries WHERE trim(tracking_number, ' ') != '' QUALIFY delivery_id > first_delivery_id
"""

HISTORY_VIOLATIONS_SQL = """
WITH versions AS (
    SELECT * EXCLUDE (valid_from, valid_to), coalesce(valid_from, '-infinity') AS s, coalesce(valid_to, 'infinity') AS e
    FROM (SELECT 'vehicle' AS member, vehicle_id AS member_id, vehicle_key AS k, is_current, valid_from, valid_to
          FROM prior_dim_vehicle
          UNION ALL SELECT 'driver', driver_id, driver_key, is_current, valid_from, valid_to FROM prior_dim_driver)
),
compared AS (
    SELECT a.*, bool_or(b.k != a.k AND b.s < a.e AND a.s < b.e) AS has_overlap,
           bool_or(b.s < a.s) AND NOT bool_or(b.s < a.s AND b.e >= a.s) AS follows_gap
    FROM versions a LEFT JOIN versions b
         ON b.member = a.member AND b.member_id = a.member_id AND a.s < a.e AND b.s < b.e
    GROUP BY ALL
)
SELECT member, member_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
       count(*) FILTER (e <= s) AS empty_versions, count(*) FILTER (has_overlap) AS overlapping_versions,
       count(DISTINCT s) FILTER (follows_gap) AS gaps
FROM compared GROUP BY 1, 2 HAVING current_versions != 1 OR empty_versions + overlapping_versions + gaps > 0
"""

STATUS_CONFLICTS_SQL = """
SELECT unnest(list_filter([
           CASE WHEN delivery_status = 'delivered' THEN if(delivered_datetime IS NULL, 'delivered_without_time', NULL)
                WHEN delivery_status IN ('pending', 'failed', 'cancelled')
                    THEN if(delivered_datetime IS NULL, NULL, 'time_without_delivery')
                ELSE 'unknown_status' END,
           CASE delivery_status || '/' || status WHEN 'pending/completed' THEN 'pending_on_completed_trip'
                WHEN 'delivered/cancelled' THEN 'delivered_on_cancelled_trip' END
       ], lambda name: name IS NOT NULL)) AS check_name, 'deliveries' AS table_name, delivery_id AS row_id
FROM deliveries LEFT JOIN trips USING (trip_id)
"""

SUSPICIOUS_SERVICES_SQL = """
SELECT 'entered_twice' AS check_name, 'maintenance' AS table_name, maintenance_id AS row_id FROM maintenance
QUALIFY maintenance_id > min(maintenance_id) OVER (PARTITION BY vehicle_id, maintenance_date, maintenance_type,
                                                   description, cost, next_maintenance_date, performed_by)
UNION ALL SELECT 'cost_not_positive', 'maintenance', maintenance_id FROM maintenance WHERE cost <= 0
UNION ALL SELECT 'excessive_cost', 'maintenance', maintenance_id FROM maintenance WHERE cost > 0
QUALIFY (cost * 100)::BIGINT > 5 * median((cost * 100)::BIGINT) OVER (PARTITION BY lower(maintenance_type))
UNION ALL SELECT 'due_before_service', 'maintenance', maintenance_id FROM maintenance
WHERE next_maintenance_date < maintenance_date
"""

VOLUME_ANOMALIES_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(scheduled_datetime)::DATE, DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS full_date
    FROM deliveries
),
counted AS (
    SELECT full_date, count(delivery_id) AS n
    FROM days LEFT JOIN deliveries ON scheduled_datetime::DATE = full_date GROUP BY 1
)
SELECT a.full_date, a.n AS deliveries, median(b.n) AS usual_deliveries,
       a.full_date IN (SELECT holiday_date FROM holidays) AS is_holiday
FROM counted a JOIN counted b ON a.full_date - b.full_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY 1, 2 HAVING abs(a.n - median(b.n)) > greatest(0.4 * median(b.n), 3 * sqrt(median(b.n) + 1))
"""
