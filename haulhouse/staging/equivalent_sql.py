"""Reference DuckDB queries over the input tables, used by the tests to verify the staging jobs' results."""

from haulhouse.plans.equivalent_sql import time_key_sql, seconds_between_sql


def _extract_value(key: str, json_types: str, sql_type: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') IN ({json_types}) THEN try_cast(doc ->> '$.{key}' AS {sql_type}) END"


def _extract_id(key: str) -> str:
    return _extract_value(key, "'BIGINT', 'UBIGINT'", "BIGINT")


def _extract_text(key: str) -> str:
    return _extract_value(key, "'VARCHAR'", "VARCHAR")


def _extract_timestamp(key: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    text_expr = _extract_text(key)
    is_valid_format = (
        f"regexp_full_match({text_expr}, '{pattern}') AND {text_expr} >= '0001'"
    )
    return f"CASE WHEN {is_valid_format} THEN try_cast({text_expr} AS TIMESTAMP) END"


_WEIGHT_EXPR = _extract_value(
    "package_weight_kg", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DECIMAL(10,2)"
)
_SIGNATURE_EXPR = _extract_value("recipient_signature", "'BOOLEAN'", "BOOLEAN")
_DELIVERY_COLUMNS = """delivery_id, trip_id, tracking_number, customer_name, delivery_address, package_weight_kg,
    scheduled_datetime, delivered_datetime, delivery_status, recipient_signature"""

# Common table expressions that are also used by queries in other packages.
RECORDS_CTE = f"""
parsed AS (
    SELECT *, CASE WHEN json_valid(raw_data) THEN CASE WHEN json_type(raw_data) = 'OBJECT' THEN raw_data END END AS doc
    FROM staging_daily_load
),
records AS (
    SELECT *, {_extract_id("delivery_id")} AS delivery_id, {_extract_id("trip_id")} AS trip_id,
           {_extract_text("tracking_number")} AS tracking_number, {_extract_text("customer_name")} AS customer_name,
           {_extract_text("delivery_address")} AS delivery_address, {_WEIGHT_EXPR} AS package_weight_kg,
           {_extract_timestamp("scheduled_datetime")} AS scheduled_datetime, {_extract_timestamp("delivered_datetime")} AS delivered_datetime,
           if(json_exists(doc, '$.delivery_status'), {_extract_text("delivery_status")}, 'pending') AS delivery_status,
           if(json_exists(doc, '$.recipient_signature'), {_SIGNATURE_EXPR}, false) AS recipient_signature,
           {_extract_timestamp("updated_at")} AS updated_at
    FROM parsed
),
valid AS (SELECT * FROM records WHERE delivery_id IS NOT NULL AND updated_at IS NOT NULL),
latest AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY updated_at DESC, raw_data DESC) = 1
)"""

ARRIVALS_BY_DAY_SQL = f"""
WITH {RECORDS_CTE},
judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed' WHEN delivery_id IS NULL THEN 'no_id'
                   WHEN updated_at IS NULL THEN 'no_time' ELSE 'valid' END AS outcome
    FROM records
)
SELECT {time_key_sql("load_timestamp", "%Y%m%d")} AS load_date_key, outcome, count(*) AS records,
       count({_extract_text("device.model")}) AS with_device,
       max(floor({seconds_between_sql("updated_at", "load_timestamp")})::BIGINT) FILTER (outcome = 'valid') AS max_lag_seconds
FROM judged GROUP BY 1, 2
"""

CONFORMED_RECORDS_SQL = f"WITH {RECORDS_CTE} SELECT {_DELIVERY_COLUMNS}, updated_at, load_timestamp FROM valid"

MERGED_DELIVERIES_SQL = f"""
WITH {RECORDS_CTE}
SELECT *, 'kept' AS row_action FROM deliveries WHERE delivery_id NOT IN (SELECT delivery_id FROM latest)
UNION ALL
SELECT {_DELIVERY_COLUMNS}, if(delivery_id IN (SELECT delivery_id FROM deliveries), 'updated', 'inserted') FROM latest
"""

STATUS_TRANSITIONS_SQL = f"""
WITH {RECORDS_CTE},
versions AS (FROM valid QUALIFY row_number() OVER (PARTITION BY delivery_id, updated_at ORDER BY raw_data DESC) = 1),
entries AS (
    SELECT * FROM versions WINDOW w AS (PARTITION BY delivery_id ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1 OR delivery_status IS DISTINCT FROM lag(delivery_status) OVER w
),
steps AS (
    SELECT *, lag(delivery_status) OVER w AS from_status, lag(updated_at) OVER w AS since
    FROM entries WINDOW w AS (PARTITION BY delivery_id ORDER BY updated_at)
)
SELECT from_status, delivery_status AS to_status, count(*) AS transitions,
       avg({seconds_between_sql("since", "updated_at")} / 60) AS avg_minutes
FROM steps WHERE since IS NOT NULL GROUP BY 1, 2
"""
