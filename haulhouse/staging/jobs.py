"""Entry points that process all landed JSON records. ``output`` is the directory for their output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.operators.frames import run_concurrently
from haulhouse.schemas import DELIVERIES, LANDED_RECORDS, LOCAL_TIME, Table
from haulhouse.sources.files import read_table
from haulhouse.sources.scratch import resolve_output_dir
from haulhouse.sources.tables import StoredTable
from haulhouse.staging import landing, merge, records, transitions

CONFORMED_RECORDS = Table(
    "conformed_records", **records.RECORD.fields, load_timestamp=LOCAL_TIME
)


def stage_raw_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write every record as a variant with its load timestamp, and return an ingestion summary.

    No data is dropped: unknown keys are preserved, and malformed rows keep their raw text. The summary has one row
    per load date and outcome in the written table, with the maximum ingestion lag of valid records.
    """
    table = StoredTable(spark, resolve_output_dir(spark, output), landing.RAW_RECORDS)
    table.replace(
        landing.parse_raw_records(read_table(spark, source, LANDED_RECORDS.name))
    )
    return landing.arrivals_by_day(table.read())


def write_conformed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write valid records to a typed table, and quarantine the rest with their raw text and rejection reason.

    Missing keys get their column's default, and values of the wrong type become null. Duplicates and older versions
    are retained. Returns the typed table as written.
    """
    output_dir = resolve_output_dir(spark, output)
    typed_df = records.parse_typed_records(
        read_table(spark, source, LANDED_RECORDS.name)
    )
    table = StoredTable(spark, output_dir, CONFORMED_RECORDS)
    table.replace_split(
        typed_df.withColumn("raw_data", F.when(~records.is_valid(), F.col("raw_data"))),
        accept=records.is_valid(),
        rejects=StoredTable(spark, output_dir, records.REJECTED_RECORDS),
    )
    return table.read()


def upsert_staged_deliveries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest staged version of each delivery, write the merged table, and quarantine invalid records.

    Versions merged into the same ``output`` by earlier runs still apply until a newer one arrives. The source files
    are not modified, and the previous merged table stays readable until the new one is committed. Returns the merged
    table with a ``row_action`` column giving each row's change from the source: 'updated', 'inserted' or 'kept'.
    """
    output_dir = resolve_output_dir(spark, output)
    deliveries_df = read_table(spark, source, DELIVERIES.name)
    landed_df = read_table(spark, source, LANDED_RECORDS.name)
    versions_table = merge.get_staged_versions_table(spark, output_dir)
    run_concurrently(
        spark,
        lambda: merge.upsert_latest_versions(versions_table, landed_df),
        lambda: StoredTable(spark, output_dir, records.REJECTED_RECORDS).replace(
            records.get_invalid_records(landed_df)
        ),
    )
    table = StoredTable(spark, output_dir, DELIVERIES)
    table.replace(merge.upsert_deliveries(deliveries_df, versions_table.read()))
    return merge.with_row_actions(table.read(), deliveries_df, versions_table.read())


def delivery_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and average duration of each status transition, to identify delivery bottlenecks."""
    return transitions.summarize_status_transitions(
        read_table(spark, source, LANDED_RECORDS.name)
    )
