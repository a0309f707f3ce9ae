"""Row counts, column profiles and dataset summaries."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.times import local_timestamp_literal, format_timestamp
from haulhouse.operators.frames import cross_join_all, union_all
from haulhouse.quality.checks import count_violations
from haulhouse.schemas import LOCAL_TIME, OPERATIONAL_TABLES
from haulhouse.sources.filesystem import write_json

Tables = Mapping[str, DataFrame]

SUMMARY_FILE = "summary.json"


def count_table_rows(tables: Tables) -> DataFrame:
    """Return a single row with a ``<table>_rows`` count for each table. All tables are counted in one stage."""
    tagged_rows = union_all(
        df.select(F.lit(index).alias("origin"))
        for index, df in enumerate(tables.values())
    )
    count_exprs = (
        F.count_if(F.col("origin") == index).alias(f"{name}_rows")
        for index, name in enumerate(tables)
    )
    return tagged_rows.agg(*count_exprs)


def rank_tables_by_size(tables: Tables) -> DataFrame:
    """Return one row per table, with ``size_order`` ranking by descending row count and breaking ties by name."""
    sizes = (
        F.struct(
            F.negative(f"{name}_rows").alias("negated_count"), F.lit(name).alias("name")
        )
        for name in tables
    )
    ranked = count_table_rows(tables).select(
        F.posexplode(F.sort_array(F.array(*sizes))).alias("position", "size")
    )
    return ranked.select(
        F.col("size.name").alias("table_name"),
        F.negative("size.negated_count").alias("row_count"),
        (F.col("position") + 1).alias("size_order"),
    )


def summarize_deliveries_per_trip(deliveries: DataFrame) -> DataFrame:
    """Return the mean, min and max deliveries per ``trip_id``. Null IDs form a single group."""
    counts_per_trip = deliveries.groupBy("trip_id").count()
    return counts_per_trip.agg(
        F.avg("count").alias("avg_deliveries_per_trip"),
        F.min("count").alias("min_deliveries_per_trip"),
        F.max("count").alias("max_deliveries_per_trip"),
    )


def build_dataset_summary(
    tables: Tables, run_date: date, *extra_metrics: DataFrame
) -> DataFrame:
    """Combine table row counts, the validation result and any single-row ``extra_metrics`` into one row."""
    counts = count_table_rows(tables)
    violations = count_violations(
        tables["trips"], tables["vehicles"], tables["deliveries"]
    )
    validation_result = violations.select(
        F.col("all_passed").alias("validations_passed")
    )
    return cross_join_all(counts, *extra_metrics, validation_result).select(
        local_timestamp_literal(run_date).alias("generation_date"),
        sum(map(F.col, counts.columns)).alias("total_records"),
        "*",
    )


def write_summary(summary: DataFrame, output_dir: str) -> None:
    """Write the result of ``build_dataset_summary`` as a JSON object, overwriting any existing summary."""
    row = summary.first()
    document = {
        "generation_date": row.generation_date.isoformat(),
        "total_records": row.total_records,
        "table_counts": {name: row[f"{name}_rows"] for name in OPERATIONAL_TABLES},
        "validations_passed": row.validations_passed,
    }
    write_json(summary.sparkSession, f"{output_dir}/{SUMMARY_FILE}", document)


def _as_text(value: Column, column_type: str) -> Column:
    return (
        format_timestamp(value) if column_type == LOCAL_TIME else value.cast("string")
    )


def _compute_column_stats(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column ``position``, using a single aggregation that shuffles no raw data."""
    row_count = F.count("*")
    profiles = (
        F.struct(
            F.lit(column).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - F.count(column)).alias("null_count"),
            _as_text(F.min(column), column_type).alias("min_value"),
            _as_text(F.max(column), column_type).alias("max_value"),
        )
        for column, column_type in df.dtypes
    )
    return (
        df.agg(F.array(*profiles).alias("profiles"))
        .select(F.posexplode("profiles").alias("position", "profile"))
        .select("position", "profile.*")
    )


def _count_distinct_values(df: DataFrame) -> DataFrame:
    """Return the exact ``distinct_count`` per column ``position``, omitting columns with no non-null values.

    The table is unpivoted with one value column per data type to avoid casting. Values are partially deduplicated
    before the shuffle, so frequent values do not cause skew.
    """
    nulls_by_type = {
        column_type: F.lit(None).cast(column_type) for _, column_type in df.dtypes
    }
    value_columns = [f"slot_{index}" for index in range(len(nulls_by_type))]
    stack_args = []
    for position, (column, column_type) in enumerate(df.dtypes):
        stack_args += [
            F.lit(position),
            *(nulls_by_type | {column_type: F.col(column)}).values(),
        ]
    return (
        df.select(
            F.stack(F.lit(len(df.columns)), *stack_args).alias(
                "position", *value_columns
            )
        )
        .dropna(how="all", subset=value_columns)
        .distinct()
        .groupBy("position")
        .agg(F.count("*").alias("distinct_count"))
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return the row count, null count, exact distinct count and min/max (as strings) for each column of each table."""
    return union_all(
        _compute_column_stats(df)
        .join(_count_distinct_values(df), "position", "left")
        .select(
            F.lit(name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
            F.zeroifnull("distinct_count").alias("distinct_count"),
            "min_value",
            "max_value",
        )
        for name, df in tables.items()
    )
