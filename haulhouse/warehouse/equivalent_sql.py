"""Reference DuckDB queries over the input tables. Tests compare the output of this package's jobs against them."""

from haulhouse.plans.equivalent_sql import FACTS_CTE, time_key_sql
from haulhouse.staging.equivalent_sql import MERGED_DELIVERIES_SQL

_RUN_DATE = "DATE '2026-01-01'"
_ALLOCATION_COLUMNS = "deliveries_in_trip, cost_per_delivery::DECIMAL(20,2) AS cost_per_delivery, revenue_per_delivery"

_MERGED_DIMENSIONS_CTE = f"""{FACTS_CTE},
customer_dimension AS (
    SELECT customer_key, customer_key AS prior_key, * EXCLUDE (customer_key) FROM prior_dim_customer
    UNION ALL
    SELECT (SELECT coalesce(max(customer_key), 0) FROM prior_dim_customer)
               + row_number() OVER (ORDER BY customer_name, destination_city),
           NULL, customer_name, 'Individual', destination_city, {_RUN_DATE}, 1, 'Regular'
    FROM (SELECT DISTINCT customer_name, destination_city FROM facts) ANTI JOIN prior_dim_customer USING (customer_name)
),
vehicle_dimension AS (
    SELECT vehicle_key, vehicle_key AS prior_key, * EXCLUDE (vehicle_key) FROM prior_dim_vehicle
    UNION ALL
    SELECT (SELECT coalesce(max(vehicle_key), 0) FROM prior_dim_vehicle)
               + row_number() OVER (ORDER BY license_plate, vehicle_id),
           NULL, vehicle_id, license_plate, vehicle_type, capacity_kg, fuel_type, NULL, 'active', {_RUN_DATE}, NULL, true
    FROM vehicles SEMI JOIN facts USING (vehicle_id) ANTI JOIN prior_dim_vehicle USING (license_plate)
)"""

MERGED_CUSTOMERS_SQL = f"WITH {_MERGED_DIMENSIONS_CTE} SELECT * FROM customer_dimension"
MERGED_VEHICLES_SQL = f"WITH {_MERGED_DIMENSIONS_CTE} SELECT * FROM vehicle_dimension"

STAGED_CUSTOMERS_SQL = f"""
WITH {FACTS_CTE}
SELECT DISTINCT customer_name, destination_city AS city, 'Individual' AS customer_type,
       {_RUN_DATE} AS first_delivery_date, 1 AS total_deliveries, 'Regular' AS customer_category
FROM facts
"""

STAGED_VEHICLES_SQL = f"""
WITH {FACTS_CTE}
SELECT DISTINCT vehicle_id, license_plate, vehicle_type, capacity_kg, fuel_type,
       'active' AS status, {_RUN_DATE} AS valid_from, true AS is_current
FROM facts
"""

# Expected facts for a load run at midnight. Excludes delivery_key, which depends on partitioning.
STORED_FACTS_SQL = f"""
WITH {_MERGED_DIMENSIONS_CTE}
SELECT date_key, scheduled_time_key, {time_key_sql("delivered_datetime", "%H%M00")} AS delivered_time_key,
       (SELECT coalesce(max(vehicle_key), 1) FROM vehicle_dimension WHERE is_current AND vehicle_id = f.vehicle_id)
           AS vehicle_key,
       (SELECT coalesce(max(driver_key), 1) FROM prior_dim_driver WHERE is_current AND driver_id = f.driver_id)
           AS driver_key,
       (SELECT count(*) FROM routes WHERE route_id <= f.route_id) AS route_key,
       (SELECT max(customer_key) FROM customer_dimension WHERE customer_name = f.customer_name) AS customer_key,
       delivery_id, trip_id, tracking_number, package_weight_kg, distance_km, fuel_consumed_liters,
       try_cast(round(delivery_time_minutes) AS INT) AS delivery_time_minutes,
       try_cast(round(delay_minutes) AS INT) AS delay_minutes,
       try_cast(deliveries_per_hour AS DECIMAL(5,2)) AS deliveries_per_hour,
       try_cast(fuel_efficiency_km_per_liter AS DECIMAL(5,2)) AS fuel_efficiency_km_per_liter,
       try_cast(cost_per_delivery AS DECIMAL(10,2)) AS cost_per_delivery, revenue_per_delivery, is_on_time,
       NULL::BOOLEAN AS is_damaged, recipient_signature AS has_signature, delivery_status,
       1767225600::BIGINT AS etl_batch_id, TIMESTAMP '2026-01-01' AS etl_timestamp
FROM facts f
"""


def _rounded_mean_sql(expr: str) -> str:
    scaled_sum = f"sum(({expr} * 100)::HUGEINT)"
    scaled_mean = f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + count({expr})) // (2 * count({expr})))"
    return f"(({scaled_mean})::BIGINT * 0.01)::DECIMAL(10,2)"


BATCH_SUMMARY_SQL = f"""
WITH {FACTS_CTE}
SELECT 1767225600::BIGINT AS batch_id, {_RUN_DATE} AS report_date, count(*) AS total_deliveries,
       {_rounded_mean_sql("try_cast(round(delay_minutes) AS INT)::BIGINT")} AS avg_delay_minutes,
       sum(revenue_per_delivery)::DECIMAL(20,2) AS total_revenue,
       {_rounded_mean_sql("try_cast(fuel_efficiency_km_per_liter AS DECIMAL(5,2))")} AS fuel_efficiency_avg
FROM facts
"""

LOAD_REPORT_SQL = f"""
SELECT *, (WITH {FACTS_CTE} SELECT count(*) FROM extracted) AS records_extracted,
       total_deliveries AS records_transformed, total_deliveries AS records_loaded, 0::BIGINT AS errors
FROM ({BATCH_SUMMARY_SQL})
"""

TWO_BATCHES_SQL = f"""
WITH {_MERGED_DIMENSIONS_CTE}
SELECT unnest([1767225600, 1767312000])::BIGINT AS batch_id, count(*) AS fact_rows, count(*) AS distinct_deliveries,
       sum(revenue_per_delivery)::DECIMAL(20,2) AS total_revenue,
       (SELECT least(count(*), 1) FROM extracted) AS summary_rows,
       (SELECT count(*) FROM customer_dimension) AS customer_rows,
       (SELECT count(*) FROM vehicle_dimension) AS vehicle_rows
FROM facts
"""

SALES_VIEW_SQL = f"""
WITH {FACTS_CTE},
known AS (
    SELECT * FROM prior_dim_customer QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_name)
),
typed AS (
    SELECT scheduled_datetime::DATE AS full_date, customer_name,
           if(customer_key IS NULL, 'Individual', customer_type) AS customer_type,
           package_weight_kg, delivery_status, revenue_per_delivery
    FROM facts LEFT JOIN known USING (customer_name)
)
SELECT * FROM typed WHERE full_date IS NOT NULL AND customer_type != 'Gobierno'
"""

OPERATIONS_VIEW_SQL = f"""
WITH {FACTS_CTE}
SELECT scheduled_datetime::DATE AS full_date, strftime(scheduled_datetime, '%H:%M') AS hora, license_plate,
       full_name AS conductor, route_code, customer_name,
       try_cast(round(delivery_time_minutes) AS INT) AS delivery_time_minutes,
       try_cast(round(delay_minutes) AS INT) AS delay_minutes, is_on_time, fuel_consumed_liters
FROM facts WHERE scheduled_datetime IS NOT NULL
"""

CALENDAR_SQL = """
WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(scheduled_datetime)), 1, 1),
                                  make_date(year(max(scheduled_datetime)), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM deliveries
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, isodow(d)::INT AS day_of_week,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(d)] AS day_name,
       day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year, week(d)::INT AS week_of_year,
       month(d)::INT AS month_num,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
        'Noviembre', 'Diciembre'][month(d)] AS month_name,
       quarter(d)::INT AS quarter, year(d)::INT AS year, isodow(d) > 5 AS is_weekend,
       d IN (SELECT holiday_date FROM holidays) AS is_holiday,
       (SELECT min(holiday_name) FROM holidays WHERE holiday_date = d) AS holiday_name,
       quarter(d)::INT AS fiscal_quarter, year(d)::INT AS fiscal_year
FROM days
"""

ROUTE_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY route_id) AS route_key, *,
       CASE WHEN distance_km < 300 THEN 'Fácil' WHEN distance_km < 700 THEN 'Medio'
            WHEN distance_km >= 700 THEN 'Difícil' END AS difficulty_level,
       CASE WHEN origin_city = destination_city THEN 'Urbana'
            WHEN distance_km < 60 * estimated_duration_hours THEN 'Rural' ELSE 'Interurbana' END AS route_type
FROM routes
"""


def _months_since_sql(date_column: str) -> str:
    return f"if({date_column} > {_RUN_DATE}, 0, date_sub('month', {date_column}, {_RUN_DATE}))::INT"


DRIVER_ATTRIBUTES_SQL = f"""
WITH {FACTS_CTE},
worked AS (SELECT driver_id, count(*) AS n, avg(is_on_time::INT) AS on_time_share FROM facts GROUP BY ALL)
SELECT driver_id, employee_code, first_name || ' ' || last_name AS full_name, license_number, license_expiry, phone,
       hire_date, status, {_months_since_sql("hire_date")} AS experience_months, coalesce(n, 0) AS deliveries,
       on_time_share, CASE WHEN on_time_share >= 0.9 THEN 'Alto' WHEN on_time_share >= 0.75 THEN 'Medio'
                           WHEN n > 0 THEN 'Bajo' END AS performance_category
FROM drivers LEFT JOIN worked USING (driver_id)
"""

VEHICLE_ATTRIBUTES_SQL = f"""
SELECT vehicle_id, license_plate, acquisition_date, {_months_since_sql("acquisition_date")} AS age_months,
       (SELECT max(maintenance_date) FROM maintenance WHERE vehicle_id = v.vehicle_id AND maintenance_date <= {_RUN_DATE})
           AS last_maintenance_date
FROM vehicles v
"""

CUSTOMER_PROFILES_SQL = f"""
WITH {FACTS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY customer_name, destination_city) AS in_city FROM facts)
SELECT customer_name, first(destination_city ORDER BY in_city DESC, destination_city) AS city,
       min(scheduled_datetime)::DATE AS first_delivery_date, count(*) AS total_deliveries,
       CASE WHEN count(*) >= 10 THEN 'Premium' WHEN count(*) >= 3 THEN 'Regular' ELSE 'Ocasional' END
           AS customer_category
FROM counted GROUP BY customer_name
"""


def _scd2_history_sql(entity: str, snapshot_sql: str, tracked_columns: str) -> str:
    is_unchanged = " AND ".join(
        f"p.{column} IS NOT DISTINCT FROM s.{column}"
        for column in tracked_columns.split(", ")
    )
    surrogate_key = f"{entity}_key"
    natural_key = f"{entity}_id"
    prior_table = f"prior_dim_{entity}"
    return f"""
WITH snapshot AS ({snapshot_sql}),
staying AS (
    SELECT p.* FROM {prior_table} p JOIN snapshot s USING ({natural_key})
    WHERE {is_unchanged} AND {surrogate_key} = (SELECT max({surrogate_key}) FROM {prior_table} WHERE is_current AND {natural_key} = p.{natural_key})
),
judged AS (
    SELECT *, is_current AND {natural_key} IN (SELECT {natural_key} FROM snapshot)
              AND {surrogate_key} NOT IN (SELECT {surrogate_key} FROM staying) AS closes
    FROM {prior_table}
)
SELECT {surrogate_key}, {surrogate_key} AS prior_key, {natural_key}, {tracked_columns}, valid_from, if(closes, {_RUN_DATE}, valid_to) AS valid_to,
       if(closes, false, is_current) AS is_current, if(closes, 'closed', 'kept') AS row_action
FROM judged
UNION ALL
SELECT (SELECT coalesce(max({surrogate_key}), 0) FROM {prior_table}) + row_number() OVER (ORDER BY {natural_key}), NULL, {natural_key},
       {tracked_columns}, {_RUN_DATE}, NULL, true, 'added'
FROM snapshot ANTI JOIN staying USING ({natural_key})
"""


VEHICLE_HISTORY_SQL = _scd2_history_sql(
    "vehicle",
    "SELECT * FROM vehicles",
    "license_plate, vehicle_type, capacity_kg, fuel_type, acquisition_date, status",
)

DRIVER_HISTORY_SQL = _scd2_history_sql(
    "driver",
    "SELECT *, first_name || ' ' || last_name AS full_name FROM drivers",
    "employee_code, full_name, license_number, license_expiry, phone, hire_date, status",
)

NEW_CUSTOMER_KEYS_SQL = """
SELECT customer_name,
       (SELECT coalesce(max(customer_key), 0) FROM prior_dim_customer) + row_number() OVER (ORDER BY customer_name)
           AS customer_key
FROM (SELECT DISTINCT customer_name FROM deliveries) ANTI JOIN prior_dim_customer USING (customer_name)
"""

RESOLVED_KEYS_SQL = f"""
WITH {FACTS_CTE},
found AS (
    SELECT delivery_id,
           (SELECT max(customer_key) FROM prior_dim_customer WHERE customer_name = f.customer_name) AS c,
           (SELECT max(vehicle_key) FROM prior_dim_vehicle WHERE is_current AND vehicle_id = f.vehicle_id) AS v,
           (SELECT max(driver_key) FROM prior_dim_driver WHERE is_current AND driver_id = f.driver_id) AS d
    FROM facts f
)
SELECT delivery_id, coalesce(c, 1) AS customer_key, c IS NOT NULL AS customer_found, coalesce(v, 1) AS vehicle_key,
       v IS NOT NULL AS vehicle_found, coalesce(d, 1) AS driver_key, d IS NOT NULL AS driver_found
FROM found
"""


def _version_at_departure_sql(entity: str) -> str:
    return f"""(
    SELECT trip_id, p.* FROM trips JOIN prior_dim_{entity} p USING ({entity}_id)
    WHERE coalesce(valid_from <= departure_datetime::DATE, true) AND coalesce(valid_to > departure_datetime::DATE, true)
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY valid_from DESC NULLS LAST, {entity}_key DESC) = 1
)"""


VERSIONS_AT_DEPARTURE_SQL = f"""
SELECT trip_id, vehicle_key, license_plate, capacity_kg, driver_key, full_name
FROM trips LEFT JOIN {_version_at_departure_sql("vehicle")} USING (trip_id)
     LEFT JOIN {_version_at_departure_sql("driver")} USING (trip_id)
"""

BACKFILLED_LEDGER_SQL = f"""
WITH {FACTS_CTE}
SELECT delivery_id, trip_id,
       (CASE WHEN date_key <= 20241217 THEN 1 WHEN date_key <= 20250630 THEN 2 WHEN date_key <= 20251230 THEN 3
             ELSE 4 END)::BIGINT AS etl_batch_id,
       date_key, {_ALLOCATION_COLUMNS}
FROM facts WHERE scheduled_datetime IS NOT NULL
"""

DAILY_LEDGER_SNAPSHOTS_SQL = f"""
WITH {FACTS_CTE},
days AS (SELECT DATE '2025-12-02' + range::INT AS as_of_date FROM range(30))
SELECT as_of_date, count(delivery_id) AS fact_rows, count(DISTINCT customer_name) AS customers,
       coalesce(sum(revenue_per_delivery), 0)::DECIMAL(20,2) AS total_revenue
FROM days LEFT JOIN facts ON departure_datetime::DATE <= as_of_date GROUP BY as_of_date
"""

RESTATED_LEDGER_SQL = f"""
WITH merged AS MATERIALIZED ({MERGED_DELIVERIES_SQL}), {FACTS_CTE.replace("FROM deliveries d", "FROM merged d")}
SELECT delivery_id, trip_id, delivery_status, delay_minutes, is_on_time, {_ALLOCATION_COLUMNS} FROM facts
"""

DENORMALIZED_FACTS_SQL = f"""
WITH {_MERGED_DIMENSIONS_CTE},
newest AS (FROM customer_dimension QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_name))
SELECT delivery_id, scheduled_datetime::DATE AS full_date,
       if(full_date IS NULL, NULL, full_date IN (SELECT holiday_date FROM holidays)) AS is_holiday,
       coalesce(strftime(scheduled_datetime, '%H:%M'), '00:00') AS hour_24,
       vehicle_id, facts.license_plate, v.valid_from AS vehicle_valid_from, age_months, last_maintenance_date,
       driver_id, facts.full_name, d.valid_from AS driver_valid_from, experience_months, performance_category,
       route_code, customer_key AS customer_id, customer_name, customer_type, is_on_time, revenue_per_delivery
FROM facts JOIN newest USING (customer_name)
     JOIN ({VEHICLE_HISTORY_SQL}) v USING (vehicle_id) JOIN ({VEHICLE_ATTRIBUTES_SQL}) USING (vehicle_id)
     JOIN ({DRIVER_HISTORY_SQL}) d USING (driver_id) JOIN ({DRIVER_ATTRIBUTES_SQL}) USING (driver_id)
WHERE v.is_current AND d.is_current
"""

BACKFILLED_STAR_SQL = f"""
WITH {FACTS_CTE},
batched AS (
    SELECT *, CASE WHEN date_key = 0 THEN 4 WHEN date_key <= 20241217 THEN 1 WHEN date_key <= 20250630 THEN 2
                   WHEN date_key <= 20251230 THEN 3 ELSE 4 END AS batch,
           min(batch) OVER (PARTITION BY customer_name) AS first_batch
    FROM facts
),
added AS (
    SELECT DISTINCT batch, customer_name, destination_city
    FROM batched ANTI JOIN prior_dim_customer USING (customer_name) WHERE batch = first_batch
),
hidden AS (
    FROM prior_dim_customer QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_name)
                                    AND coalesce(customer_type = 'Gobierno', true)
),
dated AS (FROM batched WHERE date_key != 0),
summaries AS (
    SELECT range AS batch_id, count(delivery_id) AS total_deliveries,
           {_rounded_mean_sql("try_cast(round(delay_minutes) AS INT)::BIGINT")} AS avg_delay_minutes,
           sum(revenue_per_delivery)::DECIMAL(20,2) AS total_revenue,
           {_rounded_mean_sql("try_cast(fuel_efficiency_km_per_liter AS DECIMAL(5,2))")} AS fuel_efficiency_avg
    FROM range(1, 5) LEFT JOIN batched ON batch = range GROUP BY 1
)
SELECT batch_id, (SELECT count(*) FROM added WHERE batch = batch_id) AS new_customers, * EXCLUDE (batch_id),
       (SELECT count(*) FROM dated ANTI JOIN hidden USING (customer_name) WHERE batch <= batch_id) AS sales_rows,
       (SELECT count(*) FROM dated WHERE batch <= batch_id) AS operations_rows
FROM summaries
"""
