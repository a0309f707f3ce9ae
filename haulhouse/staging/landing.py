"""The raw landing table, which retains every ingested record, and its daily ingestion summary."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.times import date_key, micros_between
from haulhouse.schemas import LOCAL_TIME, Table
from haulhouse.staging.records import is_valid, cast_json_value, parse_typed_records

RAW_RECORDS = Table(
    "raw_records",
    record="variant",
    raw_text="string",
    outcome="string",
    load_timestamp=LOCAL_TIME,
)


def _is_json_object() -> Column:
    return F.col("outcome") != "malformed"


def parse_raw_records(landed_df: DataFrame) -> DataFrame:
    """Parse each landed row into a variant, preserving all keys.

    Rows that are malformed or have duplicate keys, which variants do not support, keep their raw text instead.
    """
    return (
        parse_typed_records(landed_df, attributes=())
        .withColumn("record", F.when(_is_json_object(), F.try_parse_json("raw_data")))
        .withColumn("raw_text", F.when(F.isnull("record"), F.col("raw_data")))
        .select(RAW_RECORDS.columns)
    )


def _extract_raw_field(key: str) -> Column:
    """Extract a field as a variant, whether the record is stored as a variant or as raw text."""
    value_from_text = F.from_json(
        F.when(_is_json_object(), F.col("raw_text")), f"{key} variant"
    )[key]
    return F.coalesce(F.variant_get("record", f"$.{key}", "variant"), value_from_text)


def arrivals_by_day(raw_df: DataFrame) -> DataFrame:
    """Summarize ingestion by load date and outcome.

    Reports the record count, the number of records with a device model, and the maximum lag of valid records.
    """
    device_model = cast_json_value(
        F.variant_get(_extract_raw_field("device"), "$.model", "variant"), "string"
    )
    lag_micros = micros_between(
        cast_json_value(_extract_raw_field("updated_at"), LOCAL_TIME), "load_timestamp"
    )
    max_lag_micros = F.max(F.when(is_valid(), lag_micros))
    return raw_df.groupBy(
        date_key("load_timestamp").alias("load_date_key"), "outcome"
    ).agg(
        F.count("*").alias("records"),
        F.count(device_model).alias("with_device"),
        F.floor(max_lag_micros * Decimal("0.000001"))
        .cast("bigint")
        .alias("max_lag_seconds"),
    )
