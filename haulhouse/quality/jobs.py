"""Entry points for the data quality audits. Failed checks are reported rather than raised."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.defaults import AS_OF
from haulhouse.functions.measures import STANDARD_TERMS, BusinessTerms
from haulhouse.operators.frames import union_all
from haulhouse.plans.deliveries import OperationalTables
from haulhouse.quality import (
    checks,
    constraints,
    plausibility,
    profile,
    reconciliation,
    star_audit,
    volume,
)
from haulhouse.quality.constrained_store import ConstrainedStore
from haulhouse.sources.files import read_operational_tables, read_table, read_tables
from haulhouse.sources.scratch import checkpoint_df, resolve_output_dir
from haulhouse.warehouse.jobs import create_batch_load, open_warehouse


def dq_report(spark: SparkSession, source: str) -> DataFrame:
    """Run the five data quality checks and return one pass/fail row per check.

    The checks find trips without a vehicle, arrivals before departure, loads over capacity, deliveries without a
    trip, and missing tracking numbers.
    """
    return checks.build_check_report(
        *read_tables(spark, source, "trips", "vehicles", "deliveries")
    )


def dq_offending_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows that fail each of the five data quality checks so they can be fixed."""
    return checks.find_offending_rows(
        *read_tables(spark, source, "trips", "vehicles", "deliveries")
    )


def dq_impossible_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Find packages delivered before their trip departed. An empty result means the check passed."""
    return checks.impossible_deliveries(
        *read_tables(spark, source, "deliveries", "trips")
    )


def dq_column_constraints(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of each declared primary key, unique, not-null and length constraint."""
    return constraints.count_column_violations(read_operational_tables(spark, source))


def dq_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count matched, null and orphan rows for each foreign key in the operational tables."""
    return constraints.audit_foreign_keys(read_operational_tables(spark, source))


def dq_star_keys(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Audit the fact table's seven dimension keys to detect silently assigned fallback keys.

    Loads the batch for ``run_date`` first if it is missing from the warehouse in ``output``. Returns one row per key.
    """
    batch_load = create_batch_load(
        open_warehouse(spark, source, output), source, run_date, terms=terms
    )
    batch_load.store_facts()
    return star_audit.audit_dimension_keys(
        batch_load.warehouse, batch_load.operations, batch_load.batch_id
    )


def dq_dimension_history(spark: SparkSession, source: str) -> DataFrame:
    """Find vehicles and drivers whose SCD Type 2 history has gaps, overlaps, or not exactly one current row.

    A point-in-time lookup on such a member may match no version or multiple versions.
    """

    def find_violations(dimension_name: str) -> DataFrame:
        violations = star_audit.find_history_violations(
            read_table(spark, source, f"prior_dim_{dimension_name}"),
            f"{dimension_name}_id",
        )
        return violations.select(F.lit(dimension_name).alias("member"), "*")

    return union_all([find_violations("vehicle"), find_violations("driver")])


def dq_status_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find deliveries whose status is unknown or conflicts with their delivery timestamp or trip status."""
    return plausibility.find_status_conflicts(
        *read_tables(spark, source, "deliveries", "trips")
    )


def dq_doubtful_services(
    spark: SparkSession, source: str, cost_factor: int = 5
) -> DataFrame:
    """Find maintenance records that are duplicates or have an implausible cost or due date."""
    return plausibility.find_suspicious_services(
        read_table(spark, source, "maintenance"), cost_factor
    )


def dq_volume_anomalies(
    spark: SparkSession, source: str, as_of: date = AS_OF, tolerance: float = 0.4
) -> DataFrame:
    """Find days whose delivery volume is far from the weekday baseline, to detect missing or duplicate loads.

    Checks all days before ``as_of``. Holidays are flagged because they explain many low-volume days.
    """
    return volume.find_volume_anomalies(
        *read_tables(spark, source, "deliveries", "holidays"), as_of, tolerance
    )


def load_source_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load operational rows that satisfy the declared constraints and quarantine the rest with a rejection reason.

    Parent tables are loaded first, so the children of a rejected row become orphans. Returns one row per table, where
    the rejected and loaded counts sum to the input count.
    """
    store = ConstrainedStore(spark, resolve_output_dir(spark, output))
    store.load(read_operational_tables(spark, source))
    return store.outcomes()


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count of each operational table, largest first, to verify a load."""
    return profile.rank_tables_by_size(read_operational_tables(spark, source))


def table_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count, null count, exact distinct count, min and max of each column in the operational tables."""
    return profile.profile_columns(read_operational_tables(spark, source))


def deliveries_per_trip_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean, min and max deliveries per trip, excluding trips with no deliveries."""
    return profile.summarize_deliveries_per_trip(
        read_table(spark, source, "deliveries")
    )


def summary_json(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write the dataset's row counts and validation result to ``summary.json``, even if checks fail.

    Returns the same metrics as a single row, along with the deliveries-per-trip statistics.
    """
    tables = read_operational_tables(spark, source)
    summary = checkpoint_df(
        profile.build_dataset_summary(
            tables, as_of, profile.summarize_deliveries_per_trip(tables["deliveries"])
        )
    )
    profile.write_summary(summary, resolve_output_dir(spark, output))
    return summary


def load_reconciliation(
    spark: SparkSession, source: str, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Reconcile deliveries by scheduled month, counting each as loaded into the warehouse or dropped with a reason."""
    return reconciliation.load_outcomes(OperationalTables.read(spark, source), terms)


def trip_weight_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Compare each trip's declared weight with its total package weight to find mismatches."""
    return reconciliation.trip_weights(
        *read_tables(spark, source, "trips", "deliveries")
    )


def duplicate_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate deliveries and reused tracking numbers, which inflate counts and revenue.

    Removing the returned rows leaves one row per tracking number.
    """
    return reconciliation.repeated_tracking_numbers(
        read_table(spark, source, "deliveries")
    )
