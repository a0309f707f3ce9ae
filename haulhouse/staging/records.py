"""Strict parsing and validation of landed JSON records.

A record is a complete version of a delivery: an object with the delivery's columns as keys, plus ``updated_at``. It
is valid if it has an integer ``delivery_id`` and a parseable ``updated_at``. A value's JSON type must match its
column, so the string "12" is not accepted as an ID, nor the number 1 as a signature flag.

All functions support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.columns import first_matching_label
from haulhouse.schemas import AMOUNT, DELIVERIES, LOCAL_TIME, Field, Table

RECORD = Table("delivery_records", **DELIVERIES.fields, updated_at=LOCAL_TIME)
REJECTED_RECORDS = Table(
    "rejected_records", raw_data="string", load_timestamp=LOCAL_TIME, outcome="string"
)

# Record columns other than the delivery ID and the version timestamp.
ATTRIBUTES = tuple(column for column in DELIVERIES.columns if column != DELIVERIES.key)

# Sort key for the versions of a delivery; the greatest value is the latest.
VERSION_ORDER = ("updated_at", "raw_data")

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"

# Accepted variant types for each column type.
_ACCEPTED_TYPES = {
    "bigint": ["BIGINT"],
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    AMOUNT: ["BIGINT", "DECIMAL", "DOUBLE"],
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def is_valid() -> Column:
    """Return a predicate matching the valid rows from ``parse_typed_records``."""
    return F.col("outcome") == "valid"


def cast_json_value(variant: Column, column_type: str) -> Column:
    """Cast a JSON value to ``column_type``, returning null on a type mismatch, overflow or unparseable timestamp."""
    if column_type == LOCAL_TIME:
        return F.regexp_extract(
            variant.try_cast("string"), _TIMESTAMP_PATTERN, 0
        ).try_cast(LOCAL_TIME)
    json_type = F.substring_index(F.schema_of_variant(variant), "(", 1)
    return F.when(
        json_type.isin(_ACCEPTED_TYPES[column_type]), variant.try_cast(column_type)
    )


def _parse_json_with_checksum(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``text`` as the first element of a JSON array whose second element holds its checksum.

    Spark's parser ignores trailing content after the first JSON value, so it would otherwise accept ``{...} junk``.
    The checksum is parsed as the second element only if ``text`` is exactly one complete value.
    """
    wrapped_json = F.concat(
        F.lit('{"items": ['),
        text,
        F.lit(', {"checksum": '),
        F.xxhash64(text).cast("string"),
        F.lit("}]}"),
    )
    fields_ddl = ", ".join(f"{key}: variant" for key in (*keys, "checksum"))
    return F.from_json(
        wrapped_json, f"items array<struct<{fields_ddl}>>, error string", _STRICT_JSON
    )


def _with_json_object(landed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``json`` struct with one variant per key. It is null unless ``raw_data`` is exactly one JSON object."""
    text, parsed = F.col("raw_data"), F.col("parsed")
    checksum = F.get(parsed["items"], 1)["checksum"].try_cast("bigint")
    is_well_formed = parsed["error"].isNull() & (checksum == F.xxhash64(text))
    return landed_df.withColumn("parsed", _parse_json_with_checksum(text, keys)).select(
        *landed_df.columns,
        F.when(is_well_formed, F.get(parsed["items"], 0)).alias("json"),
    )


def _extract_typed_value(key: str, field: Field) -> Column:
    """Extract ``key`` from the ``json`` struct and cast it to the field's type.

    A missing key is a SQL null and gets the default, whereas an explicit JSON null is a variant and stays null.
    """
    variant = F.col("json")[key]
    value = cast_json_value(variant, field.type)
    return (
        value
        if field.default is None
        else F.when(variant.isNull(), field.default).otherwise(value)
    )


def parse_typed_records(
    landed_df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Parse landed rows, adding ``delivery_id``, ``updated_at``, the given attributes and a validation ``outcome``.

    The outcome is the first match among 'malformed', 'no_id', 'no_time' and 'valid'. For duplicate JSON keys, the
    last value is used.
    """
    fields = RECORD.pick("delivery_id", *attributes, "updated_at")
    record = F.struct(
        F.isnull("json").alias("is_malformed"),
        *(_extract_typed_value(key, field).alias(key) for key, field in fields.items()),
    )
    rejection_rules = {
        "malformed": F.col("is_malformed"),
        "no_id": F.isnull("delivery_id"),
        "no_time": F.isnull("updated_at"),
    }
    return (
        _with_json_object(landed_df, list(fields))
        # The generator blocks predicate pushdown, so the JSON is not reparsed for each downstream filter.
        .select(*landed_df.columns, F.inline(F.array(record))).select(
            *landed_df.columns,
            *fields,
            first_matching_label(rejection_rules, otherwise="valid").alias("outcome"),
        )
    )


def get_valid_records(
    landed_df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the valid rows from ``parse_typed_records``."""
    return parse_typed_records(landed_df, attributes).filter(is_valid()).drop("outcome")


def get_invalid_records(landed_df: DataFrame) -> DataFrame:
    """Return the landed rows that fail validation, with the rejection reason in ``outcome``."""
    return (
        parse_typed_records(landed_df, attributes=())
        .filter(~is_valid())
        .select(REJECTED_RECORDS.columns)
    )


def get_latest_versions(records: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Return the timestamp, raw text and attributes of each delivery's latest version, plus any named aggregates.

    Expects the output of ``get_valid_records``. Timestamp ties are broken by raw text, so the result does not depend
    on arrival order.
    """
    attributes = [column for column in ATTRIBUTES if column in records.columns]
    return (
        records.groupBy("delivery_id")
        .agg(
            F.max(F.struct(*VERSION_ORDER, *attributes)).alias("latest"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select("delivery_id", "latest.*", *aggregates)
    )
