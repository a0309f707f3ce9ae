"""Reference DuckDB SQL over the input tables, used by the tests to validate this package's job output."""

CLUSTERED_INVENTORY_SQL = """
SELECT table_name, coalesce(label, '') AS status, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       min(d) AS first_date, max(d) AS last_date
FROM (
    SELECT 'trips' AS table_name, status AS label, trip_id AS id, departure_datetime::DATE AS d FROM trips
    UNION ALL SELECT 'deliveries', delivery_status, delivery_id, scheduled_datetime::DATE FROM deliveries
    UNION ALL SELECT 'maintenance', NULL, maintenance_id, maintenance_date FROM maintenance
)
GROUP BY 1, 2
"""
