"""Reference DuckDB SQL over the input tables for this package's jobs. Tests compare job output with these queries."""


def round_sql(expr: str) -> str:
    """Return SQL that rounds a double to two decimal places using half-even rounding."""
    return f"(round_even(({expr}) * 100, 0) / 100)"


def seconds_between_sql(start: str, end: str) -> str:
    """Return SQL for the signed difference ``end - start`` in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def time_key_sql(timestamp: str, pattern: str) -> str:
    """Return SQL that formats a timestamp as an integer key using a ``strftime`` pattern. Null maps to 0."""
    return f"coalesce(strftime({timestamp}, '{pattern}')::INT, 0)"


DELIVERY_MINUTES_EXPR = round_sql(
    f"{seconds_between_sql('scheduled_datetime', 'delivered_datetime')} / 60"
)
DELAY_MINUTES_EXPR = (
    f"(CASE WHEN {DELIVERY_MINUTES_EXPR} > 0 THEN {DELIVERY_MINUTES_EXPR} ELSE 0 END)"
)
_TRIP_HOURS_EXPR = round_sql(
    f"{seconds_between_sql('departure_datetime', 'arrival_datetime')} / 3600"
)
_TRIP_COST_EXPR = "(coalesce(fuel_consumed_liters, 0)::DOUBLE * 5000 + coalesce(toll_cost, 0)::DOUBLE)"

# Common table expressions reused by queries in other packages.
EXTRACTED_CTE = """
extracted AS (
    SELECT d.*, t.* EXCLUDE (trip_id, status), v.license_plate, v.vehicle_type, v.capacity_kg, v.fuel_type,
           p.employee_code, p.first_name || ' ' || p.last_name AS full_name, r.* EXCLUDE (route_id),
           count(*) OVER (PARTITION BY d.trip_id) AS deliveries_in_trip
    FROM deliveries d JOIN trips t USING (trip_id) JOIN vehicles v USING (vehicle_id)
         JOIN drivers p USING (driver_id) JOIN routes r USING (route_id)
)"""

FACTS_CTE = f"""{EXTRACTED_CTE},
facts AS (
    SELECT *, {DELIVERY_MINUTES_EXPR} AS delivery_time_minutes, {DELAY_MINUTES_EXPR} AS delay_minutes, {DELAY_MINUTES_EXPR} <= 30 AS is_on_time,
           CASE WHEN {_TRIP_HOURS_EXPR} > 0 THEN {_TRIP_HOURS_EXPR} END AS trip_duration_hours,
           coalesce({round_sql("deliveries_in_trip / trip_duration_hours")}, 0) AS deliveries_per_hour,
           coalesce({round_sql("distance_km::DOUBLE / nullif(fuel_consumed_liters, 0)::DOUBLE")}, 0)
               AS fuel_efficiency_km_per_liter,
           {round_sql(f"{_TRIP_COST_EXPR} / deliveries_in_trip")} AS cost_per_delivery,
           (20000 + 500 * package_weight_kg)::DECIMAL(10,2) AS revenue_per_delivery,
           {time_key_sql("scheduled_datetime", "%Y%m%d")} AS date_key,
           {time_key_sql("scheduled_datetime", "%H%M00")} AS scheduled_time_key
    FROM extracted WHERE package_weight_kg > 0 AND package_weight_kg < 10000
)"""

EXTRACT_SQL = f"""
WITH {EXTRACTED_CTE}
SELECT delivery_id, tracking_number, customer_name, delivery_address, package_weight_kg, scheduled_datetime,
       delivered_datetime, delivery_status, trip_id, fuel_consumed_liters, departure_datetime, arrival_datetime,
       vehicle_id, license_plate, vehicle_type, capacity_kg, fuel_type, driver_id, employee_code, full_name,
       route_id, route_code, origin_city, destination_city, distance_km, toll_cost
FROM extracted
"""

TRANSFORM_SQL = f"""
WITH {FACTS_CTE}
SELECT delivery_id, trip_id, delivery_time_minutes, delay_minutes, is_on_time, trip_duration_hours,
       deliveries_in_trip, deliveries_per_hour, fuel_efficiency_km_per_liter, cost_per_delivery,
       {round_sql("20000 + package_weight_kg::DOUBLE * 500")} AS revenue_per_delivery, date_key, scheduled_time_key
FROM facts
"""

ACTIVE_RESOURCES_SQL = """
SELECT 'vehicle' AS resource, vehicle_id AS resource_id, license_plate AS label FROM vehicles WHERE status = 'active'
UNION ALL
SELECT 'driver', driver_id, first_name || ' ' || last_name FROM drivers WHERE status = 'active'
"""

COMPLETED_TRIP_DESTINATIONS_SQL = """
SELECT trip_id, departure_datetime, arrival_datetime, total_weight_kg, destination_city
FROM trips JOIN routes USING (route_id) WHERE status = 'completed'
"""

VEHICLE_TRIP_STATS_SQL = """
SELECT vehicle_id, vehicle_type, count(trip_id) AS trip_count,
       min(departure_datetime) AS first_trip, max(departure_datetime) AS last_trip
FROM vehicles LEFT JOIN trips USING (vehicle_id) GROUP BY ALL
"""
