"""Reference DuckDB SQL for this package's reports. The tests compare job output with these query results.

The queries use naive approaches, such as all-pairs comparisons, and are only suitable for small input tables.
"""

from haulhouse.plans.equivalent_sql import (
    DELAY_MINUTES_EXPR,
    FACTS_CTE,
    time_key_sql,
    seconds_between_sql,
)

TRIP_OCCUPANCY_SQL = """
SELECT trip_id, vehicle_id, total_weight_kg, capacity_kg,
       (100 * total_weight_kg)::DOUBLE / capacity_kg::DOUBLE AS occupancy_pct
FROM trips JOIN vehicles USING (vehicle_id) WHERE capacity_kg > 0
"""

OCCUPANCY_BANDS_SQL = f"""
WITH banded AS (
    SELECT CASE WHEN total_weight_kg < 0.30 * capacity_kg THEN 1 WHEN total_weight_kg <= 0.70 * capacity_kg THEN 2
                WHEN total_weight_kg <= 0.95 * capacity_kg THEN 3 ELSE 4 END AS band_order, count(*) OVER () AS n
    FROM ({TRIP_OCCUPANCY_SQL})
)
SELECT ['Baja (<30%)', 'Normal (30-70%)', 'Óptima (70-95%)', 'Sobre (>95%)'][band_order] AS occupancy_band, band_order,
       count(*) AS trip_count, ((20000 * count(*) + n) // (2 * n) * 0.01)::DECIMAL(5,2) AS percentage
FROM banded GROUP BY band_order, n
"""

_COMPLETED_TRIPS_CTE = "driven AS (SELECT * FROM trips LEFT JOIN routes USING (route_id) WHERE status = 'completed')"

MAINTENANCE_COST_SQL = f"""
WITH {_COMPLETED_TRIPS_CTE},
totals AS (
    SELECT vehicle_id, vehicle_type, m.*, d.*
    FROM vehicles v,
         LATERAL (SELECT count(*) AS services, coalesce(sum(cost), 0)::DECIMAL(20,2) AS total_cost
                  FROM maintenance WHERE vehicle_id = v.vehicle_id) m,
         LATERAL (SELECT count(*) AS completed_trips, coalesce(sum(distance_km), 0)::DECIMAL(20,2) AS total_km
                  FROM driven WHERE vehicle_id = v.vehicle_id) d
)
SELECT *, CASE WHEN total_km > 0 THEN total_cost::DOUBLE / total_km::DOUBLE END AS cost_per_km FROM totals
"""

SERVICE_INTERVALS_SQL = f"""
WITH {_COMPLETED_TRIPS_CTE},
days AS (
    SELECT vehicle_id, maintenance_date,
           lag(maintenance_date) OVER (PARTITION BY vehicle_id ORDER BY maintenance_date) AS previous_date,
           coalesce(sum(cost), 0)::DECIMAL(20,2) AS cost
    FROM maintenance SEMI JOIN vehicles USING (vehicle_id) GROUP BY vehicle_id, maintenance_date
)
SELECT s.*, count(trip_id) AS trips, coalesce(sum(distance_km), 0)::DECIMAL(20,2) AS total_km
FROM days s LEFT JOIN driven d ON d.vehicle_id = s.vehicle_id AND departure_datetime::DATE < maintenance_date
     AND departure_datetime::DATE >= coalesce(previous_date, '-infinity'::DATE)
GROUP BY ALL
"""

TRIP_COMPLIANCE_SQL = """
SELECT trip_id, maintenance_id, (departure_datetime::DATE - maintenance_date)::INT AS days_since_service,
       departure_datetime::DATE > next_maintenance_date AS service_overdue,
       departure_datetime::DATE > license_expiry AS license_expired
FROM trips t LEFT JOIN drivers USING (driver_id)
     LEFT JOIN maintenance m ON m.vehicle_id = t.vehicle_id AND maintenance_date <= departure_datetime::DATE
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY maintenance_date DESC, maintenance_id DESC) = 1
"""

DOUBLE_BOOKINGS_SQL = """
WITH timed AS (SELECT * FROM trips WHERE arrival_datetime > departure_datetime),
bookings AS (
    SELECT 'vehicle' AS resource, vehicle_id AS resource_id, * FROM timed
    UNION ALL SELECT 'driver', driver_id, * FROM timed
)
SELECT resource, a.trip_id, resource_id, count(*) AS overlapping_trips
FROM bookings a JOIN bookings b USING (resource, resource_id)
WHERE a.trip_id != b.trip_id AND a.departure_datetime < b.arrival_datetime AND b.departure_datetime < a.arrival_datetime
GROUP BY ALL
"""

MONTHLY_UTILIZATION_SQL = """
WITH fresh AS (
    SELECT vehicle_id, arrival_datetime AS e, greatest(departure_datetime, max(arrival_datetime) OVER (
               PARTITION BY vehicle_id ORDER BY departure_datetime, trip_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS s
    FROM trips SEMI JOIN vehicles USING (vehicle_id) WHERE arrival_datetime > departure_datetime
),
by_month AS (SELECT *, unnest(range(date_trunc('month', s), e, INTERVAL 1 MONTH)) AS m FROM fresh WHERE s < e)
SELECT vehicle_id, strftime(m, '%Y%m')::INT AS month_key,
       sum(epoch_us(least(e, m + INTERVAL 1 MONTH)) - epoch_us(greatest(s, m))) / 3.6e9 AS busy_hours,
       busy_hours / (24 * day(last_day(m))) AS utilization
FROM by_month GROUP BY vehicle_id, m
"""

EXPIRING_LICENSES_SQL = """
SELECT driver_id, first_name || ' ' || last_name AS full_name, license_number, license_expiry,
       (license_expiry - DATE '2026-01-01')::INT AS days_left, days_left < 0 AS is_expired
FROM drivers WHERE status = 'active' AND license_expiry <= DATE '2026-01-31'
"""

DRIVER_PERFORMANCE_SQL = f"""
WITH {_COMPLETED_TRIPS_CTE}
SELECT driver_id, first_name || ' ' || last_name AS full_name, t.*, d.*
FROM drivers p,
     LATERAL (SELECT count(*) AS completed_trips, coalesce(sum(distance_km), 0)::DECIMAL(20,2) AS total_km
              FROM driven WHERE driver_id = p.driver_id) t,
     LATERAL (SELECT count(*) AS deliveries, avg(({DELAY_MINUTES_EXPR} <= 30)::INT) AS on_time_share
              FROM driven JOIN deliveries USING (trip_id) WHERE driver_id = p.driver_id) d
WHERE status = 'active'
"""

DRIVER_RANKING_SQL = f"""
WITH {FACTS_CTE},
ranked AS (
    SELECT date_trunc('month', departure_datetime) AS m, driver_id, count(*) AS deliveries,
           count(*) FILTER (is_on_time) AS on_time_deliveries,
           rank() OVER (PARTITION BY m ORDER BY on_time_deliveries DESC) AS month_rank
    FROM facts WHERE delivery_status = 'delivered' GROUP BY m, driver_id
)
SELECT strftime(a.m, '%Y%m')::INT AS month_key, a.* EXCLUDE (m), b.month_rank AS previous_rank
FROM ranked a LEFT JOIN ranked b ON b.driver_id = a.driver_id AND b.m + INTERVAL 1 MONTH = a.m
"""

FUEL_BY_ROUTE_SQL = """
SELECT route_id, route_code, destination_city, count(*) AS trips,
       sum(fuel_consumed_liters)::DECIMAL(20,2) AS total_liters,
       CASE WHEN sum(distance_km) > 0 THEN (100 * total_liters)::DOUBLE / sum(distance_km)::DOUBLE END
           AS liters_per_100km
FROM trips JOIN routes USING (route_id) WHERE status = 'completed' AND fuel_consumed_liters > 0 GROUP BY 1, 2, 3
"""

FUEL_OUTLIERS_SQL = """
WITH compared AS (
    SELECT trip_id, route_id, vehicle_type, fuel_consumed_liters, count(*) OVER peers AS peer_trips,
           median((fuel_consumed_liters * 100)::BIGINT) OVER peers AS hundredths
    FROM trips t JOIN vehicles USING (vehicle_id) JOIN routes USING (route_id)
    WHERE t.status = 'completed' AND fuel_consumed_liters > 0
    WINDOW peers AS (PARTITION BY route_id, vehicle_type)
)
SELECT * EXCLUDE (hundredths), hundredths / 100 AS median_liters
FROM compared WHERE (fuel_consumed_liters * 200)::BIGINT > 3 * hundredths
"""

DISTANCE_COMPARISON_SQL = """
WITH listed AS (
    SELECT *, (SELECT min(c.distance_km) FROM city_distances c
               WHERE [city_a, city_b] IN ([origin_city, destination_city], [destination_city, origin_city])) AS km
    FROM routes
)
SELECT trip_id, origin_city, destination_city, coalesce(km, 500)::DECIMAL(10,2) AS base_km,
       km IS NOT NULL AS is_listed, (distance_km - km)::DECIMAL(20,2) AS extra_km
FROM trips JOIN listed USING (route_id)
"""

ROUTE_PROFITABILITY_SQL = f"""
WITH {FACTS_CTE},
per_trip AS (
    SELECT route_id, {time_key_sql("departure_datetime", "%Y%m")} AS month_key, n, earned,
           5000 * coalesce(fuel_consumed_liters, 0) + coalesce(toll_cost, 0) AS spent
    FROM trips JOIN routes USING (route_id) SEMI JOIN vehicles USING (vehicle_id) SEMI JOIN drivers USING (driver_id)
         LEFT JOIN (SELECT trip_id, count(*) AS n, sum(revenue_per_delivery) AS earned FROM facts GROUP BY 1)
             USING (trip_id)
)
SELECT route_id, month_key, count(*) AS trips, count(*) - count(n) AS empty_trips,
       coalesce(sum(n), 0)::BIGINT AS deliveries, coalesce(sum(earned), 0)::DECIMAL(20,2) AS revenue,
       sum(spent)::DECIMAL(20,2) AS cost, (revenue - cost)::DECIMAL(20,2) AS margin,
       margin::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_share
FROM per_trip GROUP BY 1, 2
"""

ROUTE_DETOURS_SQL = """
WITH RECURSIVE network AS (SELECT * FROM routes WHERE distance_km > 0 AND origin_city != destination_city),
chains(origin_city, destination_city, km, legs) AS (
    SELECT origin_city, destination_city, distance_km::DECIMAL(20,2), 1 FROM network
    UNION ALL
    SELECT c.origin_city, n.destination_city, min(km + distance_km)::DECIMAL(20,2), legs + 1
    FROM chains c JOIN network n ON n.origin_city = c.destination_city
    WHERE legs < (SELECT count(DISTINCT origin_city) FROM network) GROUP BY 1, 2, 4
),
best AS (
    SELECT * FROM chains QUALIFY row_number() OVER (PARTITION BY origin_city, destination_city ORDER BY km, legs) = 1
)
SELECT route_id, distance_km, km AS shortest_km, legs, count(trip_id) AS completed_trips,
       (count(trip_id) * (distance_km - km))::DECIMAL(20,2) AS excess_km
FROM network JOIN best USING (origin_city, destination_city)
     LEFT JOIN (FROM trips WHERE status = 'completed') USING (route_id)
GROUP BY 1, 2, 3, 4
"""

EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE legs AS (
    SELECT * FROM trips JOIN routes USING (route_id)
    WHERE status = 'completed' AND arrival_datetime > departure_datetime
),
reached(start_date, city, earliest_arrival) USING KEY (start_date, city) AS (
    SELECT DISTINCT departure_datetime::DATE, origin_city, departure_datetime::DATE::TIMESTAMP
    FROM legs WHERE origin_city = 'Brevoloquí'
    UNION ALL
    SELECT r.start_date, destination_city, min(arrival_datetime)
    FROM reached r JOIN legs ON origin_city = r.city AND departure_datetime >= r.earliest_arrival
         LEFT JOIN recurring.reached known ON known.start_date = r.start_date AND known.city = destination_city
    WHERE known.city IS NULL OR arrival_datetime < known.earliest_arrival GROUP BY 1, 2
)
SELECT *, {seconds_between_sql("start_date::TIMESTAMP", "earliest_arrival")} / 3600 AS transit_hours
FROM reached WHERE city != 'Brevoloquí'
"""

DELIVERIES_BY_CITY_SQL = """
SELECT destination_city, count(*) AS deliveries, count(DISTINCT trip_id) AS trips,
       coalesce(sum(package_weight_kg), 0)::DECIMAL(20,2) AS weight_kg, avg(package_weight_kg::DOUBLE) AS avg_weight_kg
FROM deliveries JOIN trips USING (trip_id) JOIN routes USING (route_id)
WHERE delivery_status = 'delivered' AND year(scheduled_datetime) = 2025 GROUP BY 1
"""

SCHEDULE_PROFILE_SQL = f"""
SELECT isodow(scheduled_datetime)::INT AS day_of_week, hour(scheduled_datetime)::INT AS hour_of_day,
       count(*) AS deliveries, avg({DELAY_MINUTES_EXPR}) AS avg_delay_minutes, avg(({DELAY_MINUTES_EXPR} <= 30)::INT) AS on_time_share
FROM deliveries WHERE delivery_status = 'delivered' AND scheduled_datetime IS NOT NULL GROUP BY 1, 2
"""

DAILY_TREND_SQL = f"""
WITH {FACTS_CTE},
days AS (
    SELECT unnest(generate_series(min(scheduled_datetime)::DATE, max(scheduled_datetime)::DATE, INTERVAL 1 DAY))::DATE
               AS full_date
    FROM facts
),
daily AS (
    SELECT full_date, count(delivery_id) AS deliveries,
           coalesce(sum(revenue_per_delivery), 0)::DECIMAL(20,2) AS revenue, avg(delay_minutes) AS avg_delay_minutes,
           avg(is_on_time::INT) AS on_time_share, sum(is_on_time::INT) AS on_time
    FROM days LEFT JOIN facts ON scheduled_datetime::DATE = full_date GROUP BY 1
)
SELECT * EXCLUDE (on_time), sum(on_time) OVER week / sum(deliveries) OVER week AS on_time_share_7d,
       lag(revenue, 364) OVER (ORDER BY full_date) AS revenue_year_before
FROM daily WINDOW week AS (ORDER BY full_date ROWS 6 PRECEDING)
"""

KPI_CUBE_SQL = f"""
WITH {FACTS_CTE}
SELECT month_key, destination_city, vehicle_type, count(*) AS deliveries, count(DISTINCT trip_id) AS trips,
       count(DISTINCT customer_name) AS customers, count(*) FILTER (NOT is_on_time) AS late_deliveries,
       sum(revenue_per_delivery)::DECIMAL(20,2) AS revenue
FROM (SELECT *, date_key // 100 AS month_key FROM facts)
GROUP BY CUBE (month_key, destination_city, vehicle_type) HAVING count(*) > 0
"""

OVERDUE_BACKLOG_SQL = """
WITH nights AS (
    SELECT *, unnest(generate_series(scheduled_datetime::DATE::TIMESTAMP,
                                     least(delivered_datetime, TIMESTAMP '2026-01-01'), INTERVAL 1 DAY)) AS midnight
    FROM deliveries JOIN trips USING (trip_id) JOIN routes USING (route_id)
    WHERE delivered_datetime IS NOT NULL OR delivery_status = 'pending'
)
SELECT destination_city, midnight::DATE - 1 AS full_date, count(*) AS overdue_packages,
       coalesce(sum(package_weight_kg), 0)::DECIMAL(20,2) AS overdue_kg
FROM nights
WHERE scheduled_datetime < midnight - INTERVAL 30 MINUTE AND coalesce(delivered_datetime > midnight, true)
GROUP BY 1, 2
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH {FACTS_CTE},
customers AS (
    SELECT customer_name, count(*) AS deliveries, sum(revenue_per_delivery)::DECIMAL(20,2) AS revenue
    FROM facts GROUP BY 1
)
SELECT *, row_number() OVER ranking AS revenue_rank,
       (sum(revenue) OVER ranking)::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS cumulative_share
FROM customers WINDOW ranking AS (ORDER BY revenue DESC, customer_name)
"""

# Recomposing after stripping accents matches Unicode decomposition except for Hangul, so this is valid for other scripts.
NAME_VARIANTS_SQL = r"""
WITH spelled AS (
    SELECT customer_name, count(*) AS deliveries,
           trim(regexp_replace(lower(strip_accents(customer_name)), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded_name
    FROM deliveries GROUP BY customer_name
)
SELECT customer_name, folded_name,
       first(customer_name) OVER (PARTITION BY folded_name ORDER BY deliveries DESC, customer_name) AS main_name,
       count(*) OVER (PARTITION BY folded_name) AS spellings, deliveries
FROM spelled WHERE folded_name != '' QUALIFY spellings > 1
"""

HOUSEHOLDS_SQL = """
WITH RECURSIVE visits AS (
    SELECT DISTINCT customer_name, nullif(lower(trim(split_part(delivery_address, chr(10), 1), ' ')), '') AS place
    FROM deliveries WHERE trim(customer_name, ' ') != ''
),
labelled(customer_name, household_name) USING KEY (customer_name) AS (
    SELECT DISTINCT customer_name, customer_name FROM visits
    UNION ALL
    SELECT b.customer_name, min(l.household_name)
    FROM labelled l JOIN visits a USING (customer_name) JOIN visits b USING (place)
         JOIN recurring.labelled known ON known.customer_name = b.customer_name
    WHERE l.household_name < known.household_name GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY household_name) AS household_size FROM labelled
"""

SERVICES_DUE_SQL = """
WITH last_service AS (
    FROM maintenance WHERE maintenance_date <= DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY maintenance_date DESC, maintenance_id DESC) = 1
)
SELECT vehicle_id, license_plate, maintenance_date, maintenance_id, maintenance_type, next_maintenance_date,
       (next_maintenance_date - DATE '2026-01-01')::INT AS days_left
FROM vehicles JOIN last_service USING (vehicle_id) WHERE status = 'active' AND days_left <= 30
"""

DAILY_PEAKS_SQL = """
WITH typed AS (
    SELECT vehicle_type, departure_datetime AS s, arrival_datetime AS e
    FROM trips JOIN vehicles USING (vehicle_id) WHERE s < e
),
moments AS (
    SELECT vehicle_type, moment, sum(departs) AS departures
    FROM (SELECT vehicle_type, s AS moment, 1 AS departs FROM typed
          UNION ALL
          SELECT vehicle_type, unnest(generate_series(s::DATE, e::DATE, INTERVAL 1 DAY)), 0 FROM typed)
    GROUP BY ALL
),
under_way AS (
    SELECT vehicle_type, moment, departures, count(*) AS n
    FROM moments JOIN typed USING (vehicle_type) WHERE s <= moment AND moment < e GROUP BY ALL
)
SELECT vehicle_type, moment::DATE AS full_date, sum(departures)::BIGINT AS departures, max(n) AS peak_trips
FROM under_way GROUP BY 1, 2
"""

REPOSITIONING_SQL = """
WITH moved AS (
    SELECT lower(trim(lag(destination_city) OVER w, ' ')) AS a, lower(trim(origin_city, ' ')) AS b
    FROM trips LEFT JOIN routes USING (route_id)
    WHERE lower(status) IS DISTINCT FROM 'cancelled' AND vehicle_id IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY departure_datetime, trip_id)
    QUALIFY a != b AND lag(arrival_datetime) OVER w BETWEEN lag(departure_datetime) OVER w AND departure_datetime
),
listed AS (SELECT [lower(trim(city_a, ' ')), lower(trim(city_b, ' '))] AS cities, distance_km FROM city_distances)
SELECT a AS origin_city, b AS destination_city, count(*) AS moves,
       (count(*) * (SELECT min(distance_km) FROM listed WHERE cities IN ([a, b], [b, a])))::DECIMAL(20,2) AS empty_km
FROM moved GROUP BY a, b
"""

SHIFT_PERFORMANCE_SQL = f"""
WITH {FACTS_CTE}
SELECT CASE WHEN scheduled_datetime::DATE IN (SELECT holiday_date FROM holidays) THEN 'holiday'
            WHEN isodow(scheduled_datetime) > 5 THEN 'weekend' ELSE 'weekday' END AS day_kind,
       CASE WHEN h BETWEEN 6 AND 13 THEN 'Turno 1' WHEN h BETWEEN 14 AND 21 THEN 'Turno 2' ELSE 'Turno 3' END AS shift,
       ['Madrugada', 'Mañana', 'Tarde', 'Noche'][h // 6 + 1] AS time_of_day, h BETWEEN 8 AND 18 AS is_business_hour,
       count(*) AS deliveries, avg(is_on_time::INT) AS on_time_share,
       sum(revenue_per_delivery)::DECIMAL(20,2) AS revenue
FROM (SELECT *, hour(scheduled_datetime) AS h FROM facts) WHERE h IS NOT NULL GROUP BY 1, 2, 3, 4
"""

RETENTION_SQL = f"""
WITH {FACTS_CTE},
cohorts AS (SELECT customer_name, date_trunc('month', min(scheduled_datetime)) AS cohort FROM facts GROUP BY 1)
SELECT strftime(cohort, '%Y%m')::INT AS cohort_month_key,
       ((year(scheduled_datetime) - year(cohort)) * 12 + month(scheduled_datetime) - month(cohort))::INT
           AS months_later,
       count(DISTINCT customer_name) AS customers,
       count(DISTINCT customer_name) / (SELECT count(*) FROM cohorts WHERE cohort = c.cohort) AS retained_share
FROM facts JOIN cohorts c USING (customer_name) WHERE scheduled_datetime IS NOT NULL GROUP BY cohort, months_later
"""

VEHICLE_PROFITABILITY_SQL = """
WITH run AS (FROM trips LEFT JOIN routes USING (route_id)),
carried AS (FROM deliveries JOIN trips USING (trip_id) WHERE package_weight_kg > 0 AND package_weight_kg < 10000)
SELECT vehicle_id, vehicle_type, acquisition_date,
       (SELECT count(*) FROM run WHERE vehicle_id = v.vehicle_id) AS trips, revenue, running_cost, maintenance_cost,
       (revenue - running_cost - maintenance_cost)::DECIMAL(20,2) AS margin
FROM vehicles v,
     LATERAL (SELECT coalesce(sum(20000 + 500 * package_weight_kg), 0)::DECIMAL(20,2) AS revenue
              FROM carried WHERE vehicle_id = v.vehicle_id),
     LATERAL (SELECT (5000 * coalesce(sum(fuel_consumed_liters), 0) + coalesce(sum(toll_cost), 0))::DECIMAL(20,2)
                         AS running_cost
              FROM run WHERE vehicle_id = v.vehicle_id),
     LATERAL (SELECT coalesce(sum(cost), 0)::DECIMAL(20,2) AS maintenance_cost
              FROM maintenance WHERE vehicle_id = v.vehicle_id)
"""

CONSOLIDATION_SQL = """
SELECT route_id, departure_datetime::DATE AS full_date, count(*) AS trips,
       sum(total_weight_kg)::DECIMAL(20,2) AS load_kg, max(capacity_kg) AS largest_capacity_kg,
       ((100 * load_kg)::BIGINT - 1) // (100 * largest_capacity_kg)::BIGINT + 1 AS trips_needed,
       ((count(*) - trips_needed) * distance_km)::DECIMAL(20,2) AS avoidable_km
FROM trips t JOIN vehicles USING (vehicle_id) JOIN routes USING (route_id)
WHERE t.status = 'completed' AND total_weight_kg > 0 AND capacity_kg > 0
GROUP BY route_id, full_date, distance_km HAVING count(*) > trips_needed
"""

STOP_ORDER_SQL = """
WITH stops AS (
    SELECT trip_id, delivered_datetime < lag(delivered_datetime) OVER planned AS swapped
    FROM deliveries WHERE scheduled_datetime IS NOT NULL AND delivered_datetime IS NOT NULL
    WINDOW planned AS (PARTITION BY trip_id ORDER BY scheduled_datetime, delivered_datetime)
)
SELECT driver_id, count(DISTINCT trip_id) AS trips, count(*) AS stop_pairs, count_if(swapped)::BIGINT AS swapped_pairs,
       avg(swapped::INT) AS swapped_share
FROM stops JOIN trips USING (trip_id) WHERE swapped IS NOT NULL AND driver_id IS NOT NULL GROUP BY 1
"""
