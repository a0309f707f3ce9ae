"""Reference DuckDB queries over the input tables, used by the tests to verify each streaming job's final table."""

from haulhouse.plans.equivalent_sql import (
    DELAY_MINUTES_EXPR,
    FACTS_CTE,
    seconds_between_sql,
)
from haulhouse.staging.equivalent_sql import RECORDS_CTE

INGESTED_RECORDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT ON (raw_data) delivery_id, updated_at, trip_id, tracking_number, package_weight_kg,
       scheduled_datetime, delivered_datetime, delivery_status, recipient_signature
FROM valid
"""

DELIVERY_STATE_SQL = f"""
WITH {RECORDS_CTE},
seen AS (SELECT delivery_id, min(updated_at) AS first_updated_at, count(*) AS records FROM valid GROUP BY 1)
SELECT delivery_id, updated_at, tracking_number, delivery_status, delivered_datetime, recipient_signature,
       first_updated_at, records
FROM latest JOIN seen USING (delivery_id)
"""

STANDING_ALERTS_SQL = f"""
WITH {RECORDS_CTE},
judged AS (
    SELECT *, CASE delivery_status WHEN 'delivered' THEN delivered_datetime
                                   WHEN 'pending' THEN (SELECT max(updated_at) FROM valid) END AS judged_at
    FROM latest
)
SELECT delivery_id, if(delivery_status = 'pending', 'overdue', 'late') AS alert, scheduled_datetime,
       {seconds_between_sql("scheduled_datetime", "judged_at")} / 60 AS minutes_behind
FROM judged WHERE minutes_behind > 30
"""

STREAMED_LEDGER_SQL = f"""
WITH {FACTS_CTE}
SELECT delivery_id, trip_id, date_key, delay_minutes, is_on_time, deliveries_in_trip,
       cost_per_delivery::DECIMAL(20,2) AS cost_per_delivery, revenue_per_delivery
FROM facts
"""

HOURLY_PUNCTUALITY_SQL = f"""
SELECT destination_city, date_trunc('hour', delivered_datetime) AS window_start, count(*) AS deliveries,
       count(*) FILTER ({DELAY_MINUTES_EXPR} > 30) AS late_deliveries, avg({DELAY_MINUTES_EXPR}) AS avg_delay_minutes
FROM deliveries JOIN trips USING (trip_id) JOIN routes USING (route_id)
WHERE delivered_datetime IS NOT NULL GROUP BY 1, 2
"""

TRIP_ETA_SQL = """
SELECT trip_id, count(*) OVER (PARTITION BY trip_id) AS stops_done, delivery_id AS last_delivery_id,
       delivered_datetime AS last_delivered,
       make_timestamp(epoch_us(departure_datetime) + (estimated_duration_hours * 3600)::BIGINT * 1000000
                      + epoch_us(delivered_datetime) - epoch_us(scheduled_datetime)) AS eta
FROM deliveries JOIN trips USING (trip_id) LEFT JOIN routes USING (route_id)
WHERE scheduled_datetime IS NOT NULL AND delivered_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY delivered_datetime DESC, delivery_id DESC) = 1
"""

VERDICTS_SQL = """
SELECT delivery_id, trip_id,
       CASE WHEN nullif(tracking_number, '') IS NULL THEN 'no_tracking' WHEN delivered_datetime IS NULL THEN 'no_time'
            WHEN delivered_datetime < departure_datetime THEN 'before_departure'
            WHEN delivered_datetime > arrival_datetime THEN 'after_arrival'
            WHEN recipient_signature IS NOT TRUE THEN 'unsigned' ELSE 'verified' END AS verdict
FROM deliveries JOIN trips USING (trip_id) WHERE delivery_status = 'delivered'
"""

DUTY_SPELLS_SQL = """
WITH marked AS (
    SELECT *, coalesce(departure_datetime >= INTERVAL 8 HOUR + max(arrival_datetime) OVER (
                  PARTITION BY driver_id ORDER BY departure_datetime, trip_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_rested
    FROM trips WHERE driver_id IS NOT NULL AND arrival_datetime > departure_datetime
),
numbered AS (
    SELECT *, sum(is_rested::INT) OVER (PARTITION BY driver_id ORDER BY departure_datetime, trip_id) AS spell
    FROM marked
)
SELECT driver_id, min(departure_datetime) AS spell_start, max(arrival_datetime) AS spell_end, count(*) AS trips
FROM numbered GROUP BY driver_id, spell
"""
