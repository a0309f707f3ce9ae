"""Entry points for building and querying the warehouse.

``output`` is the warehouse directory. If omitted, a job creates a new warehouse in the shared directory. A dimension
that does not exist yet is seeded from the matching ``prior_dim_*`` table in the source directory, if present.

A *fact* is a delivery with a valid weight whose trip, vehicle, driver and route all exist.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.defaults import AS_OF
from haulhouse.functions.measures import STANDARD_TERMS, BusinessTerms
from haulhouse.operators.frames import union_all
from haulhouse.plans.deliveries import OperationalTables, facts, compute_trip_totals
from haulhouse.schemas import INPUT_TABLES, LANDED_RECORDS
from haulhouse.sources.database import Database
from haulhouse.sources.files import (
    has_table,
    create_empty_df,
    read_optional_table,
    read_table,
    read_tables,
)
from haulhouse.sources.scratch import checkpoint_df, resolve_output_dir, scratch_space
from haulhouse.sources.tables import BATCH_ID_COL, StoredTable
from haulhouse.staging.merge import upsert_latest_versions, get_staged_versions_table
from haulhouse.warehouse import (
    attributes,
    calendar,
    export,
    fact_rows,
    history,
    keys,
    ledger,
    members,
    views,
)
from haulhouse.warehouse.fact_history import (
    FACT_HISTORY,
    build_fact_versions,
    read_daily_full_loads,
)
from haulhouse.warehouse.load import BatchLoad, DateRangeLoad, StarBuild
from haulhouse.warehouse.ranges import DayRange
from haulhouse.warehouse.star import (
    DERIVED_COLUMNS,
    DIM_DATE,
    DIM_ROUTE,
    StarSchema,
    Warehouse,
    date_to_batch_id,
)

INHERITED_DIMENSIONS = ("dim_customer", "dim_vehicle", "dim_driver")


class RangeLoad(NamedTuple):
    """A batch ID and the date range to load for it."""

    batch_id: int
    days: DayRange


# Overlapping ranges and repeated loads do not create duplicate facts.
BACKFILL = (
    RangeLoad(1, DayRange(None, date(2024, 12, 17))),
    RangeLoad(2, DayRange(date(2024, 12, 1), date(2025, 6, 30))),
    RangeLoad(3, DayRange(date(2025, 7, 1), date(2025, 12, 30))),
    RangeLoad(4, DayRange(date(2025, 12, 31), None)),
    RangeLoad(2, DayRange(date(2024, 12, 1), date(2025, 6, 30))),
)

# The star schema must contain every fact, so the range with no end date also includes null scheduled times.
STAR_BACKFILL = tuple(
    RangeLoad(batch_id, days._replace(undated=days.last_day is None))
    for batch_id, days in BACKFILL
)


def open_warehouse(
    spark: SparkSession,
    source: str,
    output: str | None,
    dimensions: Sequence[str] = INHERITED_DIMENSIONS,
) -> Warehouse:
    """Open the warehouse in ``output``, seeding any missing ``dimensions`` from the source directory."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    prior_dims = {
        name: read_optional_table(spark, source, f"prior_{name}") for name in dimensions
    }
    if "dim_customer" in prior_dims:
        prior_dims["dim_customer"] = members.with_customer_ids(
            prior_dims["dim_customer"]
        )
    warehouse.adopt(**prior_dims)
    return warehouse


def create_batch_load(
    warehouse: Warehouse,
    source: str,
    run_date: date,
    batch_id: int | None = None,
    terms: BusinessTerms = STANDARD_TERMS,
    load_cls: type[BatchLoad] = BatchLoad,
    **load_kwargs: object,
) -> BatchLoad:
    """Create a batch load for a source directory. The batch ID is derived from the run date by default."""
    return load_cls(
        operations=OperationalTables.read(warehouse.spark, source),
        holidays=read_optional_table(warehouse.spark, source, "holidays"),
        warehouse=warehouse,
        batch_id=date_to_batch_id(run_date) if batch_id is None else batch_id,
        run_date=run_date,
        terms=terms,
        **load_kwargs,
    )


# Star schema loads and views


def run_etl(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_id: int | None = None,
    run_date: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Run the full ETL: extract and transform deliveries, merge dimensions, append facts and summarize the batch.

    Only new customers and vehicles are inserted; ``build_star`` also updates vehicles and drivers. To resume a failed
    run, rerun it with the same batch ID. Returns the stored batch summary and the run's counters.
    """
    load = create_batch_load(
        open_warehouse(spark, source, output),
        source,
        run_date,
        batch_id,
        terms,
        loaded_at=loaded_at,
    )
    load.run()
    return load.report()


def run_etl_restart(
    spark: SparkSession, source: str, output: str | None = None, run_date: date = AS_OF
) -> DataFrame:
    """Simulate a failure to show that a restart neither loses nor duplicates dimension rows, facts or summaries.

    Loads the run date's batch, interrupts the next day's load before its summary is written, resumes it from persisted
    state alone, and then reruns it. Returns the warehouse inventory for each of the two batches.
    """
    warehouse = open_warehouse(spark, source, output)
    next_day = run_date + timedelta(days=1)
    create_batch_load(warehouse, source, run_date).run()
    create_batch_load(warehouse, source, next_day).store_facts()

    reopened_warehouse = Warehouse(spark, warehouse.folder)
    create_batch_load(reopened_warehouse, source, next_day).run()
    create_batch_load(reopened_warehouse, source, next_day).run()
    return reopened_warehouse.inventory(
        [date_to_batch_id(run_date), date_to_batch_id(next_day)]
    )


def load_facts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_id: int | None = None,
    run_date: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Merge a batch's new dimension members, then write one row per fact with its surrogate keys and measures.

    Returns the batch's stored facts.
    """
    load = create_batch_load(
        open_warehouse(spark, source, output),
        source,
        run_date,
        batch_id,
        terms,
        loaded_at=loaded_at,
    )
    load.store_facts()
    return load.warehouse.facts.read_batch(load.batch_id)


def daily_performance_summary(
    spark: SparkSession,
    source: str,
    run_date: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute the batch summary of a full load as a dry run, without writing anything."""
    facts_df = fact_rows.facts_as_stored(OperationalTables.read(spark, source), terms)
    return fact_rows.batch_summary(facts_df, date_to_batch_id(run_date), run_date)


def _build_star(
    warehouse: Warehouse,
    source: str,
    run_date: date,
    batch_id: int | None,
    terms: BusinessTerms,
) -> None:
    maintenance = read_optional_table(warehouse.spark, source, "maintenance")
    create_batch_load(
        warehouse, source, run_date, batch_id, terms, StarBuild, maintenance=maintenance
    ).run()


def build_star(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_id: int | None = None,
    run_date: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Build the complete star schema: six up-to-date dimensions, all facts, the batch summary and both views.

    Prior dimensions are not required, and no fact gets a default surrogate key. The tables and views are registered
    for use in ``spark.sql``. Returns every current fact joined to its dimension attributes.
    """
    warehouse = open_warehouse(spark, source, output)
    _build_star(warehouse, source, run_date, batch_id, terms)
    return views.described_facts(views.publish_warehouse(warehouse))


def load_star_range(
    spark: SparkSession,
    source: str,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
    undated: bool = False,
    batch_id: int | None = None,
    run_date: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Incrementally load new facts scheduled in a date range, and their dimension members, into the star schema.

    ``undated`` also includes facts with a null scheduled time. Reusing a batch ID is a no-op, but raises an error if
    facts would be skipped. Returns the batch summary, the number of customers this run added and the view row counts.
    """
    warehouse = open_warehouse(spark, source, output)
    date_range = DayRange(first_day, last_day, undated)
    load = create_batch_load(
        warehouse, source, run_date, batch_id, terms, DateRangeLoad, days=date_range
    )
    load.run()
    star = views.publish_warehouse(warehouse)
    return load.report().select(
        "batch_id",
        F.lit(load.new_customers).cast("bigint").alias("new_customers"),
        "total_deliveries",
        "avg_delay_minutes",
        "total_revenue",
        "fuel_efficiency_avg",
        views.sales(star).agg(F.count("*")).scalar().alias("sales_rows"),
        views.operations(star).agg(F.count("*")).scalar().alias("operations_rows"),
    )


def incremental_star_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loads: Sequence[RangeLoad] = STAR_BACKFILL,
    run_date: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Backfill the star schema with a series of ``load_star_range`` runs, producing the same views as a full load.

    Returns one row per batch, from its first run. Each report is materialized before the next load starts, so the
    joins for only one snapshot of the views are in memory at a time.
    """
    output_dir = resolve_output_dir(spark, output)
    reports = {}
    for batch_id, date_range in loads:
        report = load_star_range(
            spark, source, output_dir, *date_range, batch_id, run_date, terms
        )
        if batch_id not in reports:
            reports[batch_id] = checkpoint_df(report)
    return union_all(reports.values())


def _get_or_build_star(
    spark: SparkSession,
    source: str,
    output: str | None,
    run_date: date,
    terms: BusinessTerms,
) -> StarSchema:
    warehouse = open_warehouse(spark, source, output)
    if not warehouse.facts.batches():
        _build_star(warehouse, source, run_date, None, terms)
    return warehouse.star()


def sales_view(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Publish ``v_sales_deliveries``: revenue per delivery by date and customer, with government customers hidden.

    The view reads only the stored star schema, which is built first if ``output`` has no facts yet.
    """
    return views.publish_sales_view(
        _get_or_build_star(spark, source, output, run_date, terms)
    )


def operations_view(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Publish ``v_operations_deliveries``: each delivery's time, vehicle, driver, route, customer and punctuality.

    The view excludes revenue and reads only the stored star schema, which is built first if ``output`` has no facts.
    """
    return views.publish_operations_view(
        _get_or_build_star(spark, source, output, run_date, terms)
    )


def compact_fact_history(
    spark: SparkSession, output: str, run_date: date = AS_OF, retention_days: int = 30
) -> DataFrame:
    """Compact the warehouse's full loads, each a snapshot of all facts, into one row per fact version.

    Versions that expired at least ``retention_days`` days before the run date are dropped. The original loads are
    retained. Returns the stored history, whose current versions match the facts of the latest load.
    """
    warehouse = Warehouse(spark, output)
    table = StoredTable(spark, output, FACT_HISTORY)
    loads = read_daily_full_loads(warehouse, run_date)
    customers = warehouse.dim_customer.read()
    is_retained = F.isnull("valid_to") | (
        F.col("valid_to") > run_date - timedelta(days=retention_days)
    )
    with scratch_space(spark) as scratch:
        versions = (
            build_fact_versions(loads, customers, scratch)
            if loads
            else create_empty_df(spark, FACT_HISTORY)
        )
        table.replace(versions.filter(is_retained))
    return table.read()


def append_facts_to_database(
    spark: SparkSession,
    source: str,
    database: Database,
    output: str,
    batch_id: int | None = None,
    run_date: date = AS_OF,
    chunk_rows: int = export.FACTS_PER_CHUNK,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Atomically append a batch of facts to a relational database, and write its summary there.

    Surrogate keys are resolved by a full load into the warehouse in ``output``, unless the batch already exists there.
    Rerunning a batch is idempotent. Returns the batch as read back from the database.
    """
    load = create_batch_load(
        open_warehouse(spark, source, output), source, run_date, batch_id, terms
    )
    load.run()
    return export.send_batch(
        load.warehouse, database, load.batch_id, run_date, chunk_rows
    )


def run_sql(
    spark: SparkSession,
    query: str,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run a Spark SQL query against the source tables, the warehouse tables and views, or both."""
    for name in INPUT_TABLES:
        if source and has_table(spark, source, name):
            read_table(spark, source, name).createOrReplaceTempView(name)
    if output:
        views.publish_warehouse(Warehouse(spark, output))
    return spark.sql(query)


# Dimensions


def dim_date(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    fiscal_start_month: int = 1,
) -> DataFrame:
    """Rebuild the date dimension, including holidays, for all years with scheduled deliveries.

    Existing rows for other years are preserved. Returns the dimension as written.
    """
    deliveries, holidays = read_tables(spark, source, "deliveries", "holidays")
    dates_df = calendar.build_date_dimension(
        *calendar.get_scheduled_year_range(deliveries), holidays, fiscal_start_month
    )
    table = StoredTable(spark, resolve_output_dir(spark, output), DIM_DATE)
    table.replace(
        dates_df.unionByName(table.read().join(dates_df, "date_key", "left_anti"))
    )
    return table.read()


def dim_route(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Load the route dimension with stable keys, distance-based difficulty and type (urban, rural or intercity)."""
    table = StoredTable(spark, resolve_output_dir(spark, output), DIM_ROUTE)
    members.refresh_routes(table, read_table(spark, source, "routes"))
    return table.read()


def dim_driver(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Write each driver's current attributes, months of experience and a grade based on on-time delivery rate."""
    operations = OperationalTables.read(spark, source)
    table = StoredTable(
        spark, resolve_output_dir(spark, output), attributes.DRIVER_ATTRIBUTES
    )
    table.replace(
        attributes.driver_attributes(
            operations.drivers, compute_trip_totals(operations, terms), as_of
        )
    )
    return table.read()


def dim_vehicle_attributes(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each vehicle's age in whole months and its last maintenance date."""
    vehicles = attributes.vehicle_attributes(
        *read_tables(spark, source, "vehicles", "maintenance"), as_of
    )
    return vehicles.select(
        "vehicle_id",
        "license_plate",
        "acquisition_date",
        "age_months",
        "last_maintenance_date",
    )


def dim_customer_profile(
    spark: SparkSession, source: str, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute each customer's actual primary city, first date, total and category; the merge only stores defaults."""
    return attributes.customer_profiles(
        facts(OperationalTables.read(spark, source), terms)
    )


def distinct_customers(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Return the customer rows a load would stage: one per distinct name and destination city in the facts."""
    return members.stage_customers(
        facts(OperationalTables.read(spark, source), terms), as_of
    )


def distinct_vehicles(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Return the vehicle rows a load would stage: those referenced by at least one fact."""
    return members.stage_vehicles(
        compute_trip_totals(OperationalTables.read(spark, source), terms), as_of
    )


def dim_customer_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Run an insert-only merge of customers from the facts into the customer dimension, matching on name.

    Returns the full dimension; ``prior_key`` is null for inserted rows.
    """
    table = open_warehouse(spark, source, output, ["dim_customer"]).dim_customer
    before_df = table.read()
    members.merge_customers(
        table, facts(OperationalTables.read(spark, source), terms), as_of
    )
    return keys.with_prior_keys(before_df, table.read(), table.schema.key).drop(
        *DERIVED_COLUMNS
    )


def dim_vehicle_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = AS_OF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Run an insert-only merge of vehicles from the facts into the vehicle dimension, matching on license plate.

    Returns the full dimension; ``prior_key`` is null for inserted rows.
    """
    table = open_warehouse(spark, source, output, ["dim_vehicle"]).dim_vehicle
    before_df = table.read()
    members.merge_vehicles(
        table, compute_trip_totals(OperationalTables.read(spark, source), terms), as_of
    )
    return keys.with_prior_keys(before_df, table.read(), table.schema.key).drop(
        *DERIVED_COLUMNS
    )


def scd2_vehicles(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Apply SCD Type 2 changes to vehicles: close versions that differ from the source and insert new ones.

    Returns the full history with each row's ``row_action``: 'added', 'closed' or 'kept'.
    """
    table = open_warehouse(spark, source, output, ["dim_vehicle"]).dim_vehicle
    return history.store_snapshot(
        table, read_table(spark, source, "vehicles"), as_of
    ).drop(*DERIVED_COLUMNS)


def scd2_drivers(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Apply SCD Type 2 changes to drivers: close versions that differ from the source and insert new ones.

    Returns the full history with each row's ``row_action``: 'added', 'closed' or 'kept'.
    """
    table = open_warehouse(spark, source, output, ["dim_driver"]).dim_driver
    snapshot = history.driver_snapshot(read_table(spark, source, "drivers"))
    return history.store_snapshot(table, snapshot, as_of).drop(*DERIVED_COLUMNS)


# Surrogate keys


def assign_surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Assign deterministic, consecutive keys, in name order, to customers missing from the prior dimension."""
    return keys.generate_new_customer_keys(
        *read_tables(spark, source, "deliveries", "prior_dim_customer")
    )


def resolve_surrogate_keys(
    spark: SparkSession,
    source: str,
    missing_key: int = keys.DEFAULT_SURROGATE_KEY,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Look up each fact's customer, vehicle and driver keys in the prior dimensions, with a match flag for each.

    Unmatched facts are retained and assigned ``missing_key``.
    """
    operations = OperationalTables.read(spark, source)
    customers, vehicles, drivers = read_tables(
        spark, source, *(f"prior_{name}" for name in INHERITED_DIMENSIONS)
    )
    keyed_trips = keys.resolve_vehicle_and_driver_keys(
        operations.trips, vehicles, drivers, missing_key
    )
    keyed_facts = keys.resolve_customer_keys(
        facts(operations._replace(trips=keyed_trips), terms), customers, missing_key
    )
    return keyed_facts.select(
        "delivery_id",
        "customer_key",
        "customer_found",
        "vehicle_key",
        "vehicle_found",
        "driver_key",
        "driver_found",
    )


def resolve_keys_at_departure(spark: SparkSession, source: str) -> DataFrame:
    """Look up the vehicle and driver versions valid on each departure date, for backfills and late-arriving facts."""
    return keys.get_versions_at_departure(
        *read_tables(spark, source, "trips", "prior_dim_vehicle", "prior_dim_driver")
    )


# Ledger: incremental fact loads and restatements


def load_date_range(
    spark: SparkSession,
    source: str,
    output: str,
    batch_id: int,
    first_day: date | None = None,
    last_day: date | None = None,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Append new facts scheduled in a date range to the ledger and return them.

    Reusing a batch ID is a no-op, but raises an error if facts would be skipped.
    """
    table = ledger.open_append_only_ledger(spark, output)
    ledger.load_date_range(
        table,
        OperationalTables.read(spark, source),
        batch_id,
        DayRange(first_day, last_day),
        terms,
    )
    return table.read_batch(batch_id)


def incremental_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loads: Sequence[RangeLoad] = BACKFILL,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Backfill the ledger with a series of date-range loads, each appending only facts that are not yet stored.

    Cost allocations match a full load, even for trips that span two ranges. Returns every stored fact with the ID of
    the batch that inserted it.
    """
    table = ledger.open_append_only_ledger(spark, resolve_output_dir(spark, output))
    operations = OperationalTables.read(spark, source)
    for load in loads:
        ledger.load_date_range(table, operations, *load, terms)
    return table.read().select(
        "delivery_id", "trip_id", BATCH_ID_COL, "date_key", *ledger.ALLOCATION_COLUMNS
    )


def facts_as_of_batch(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = AS_OF,
    days: int = 30,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Load facts in one batch per departure date and return daily snapshots of the ledger totals.

    Only dates before ``as_of`` are loaded, and loaded dates are immutable. Returns one row for each of the last
    ``days`` dates, with the cumulative fact count, customer count and revenue.
    """
    first_day = as_of - timedelta(days=days)
    last_day = as_of - timedelta(days=1)
    table = ledger.open_daily_ledger(spark, resolve_output_dir(spark, output))
    ledger.load_by_departure_day(
        table, OperationalTables.read(spark, source), first_day, last_day, terms
    )
    return ledger.compute_daily_snapshots(table, first_day, last_day)


def read_daily_ledger(spark: SparkSession, output: str, day: date) -> DataFrame:
    """Read the facts written by ``facts_as_of_batch`` as of the end of ``day``. Later batches are not scanned."""
    return ledger.open_daily_ledger(spark, output).read(as_of=date_to_batch_id(day))


def read_ledger(
    spark: SparkSession, output: str, batch_id: int | None = None
) -> DataFrame:
    """Read the ledger as of ``batch_id``, or its latest state by default. Later batches are not scanned."""
    return ledger.open_append_only_ledger(spark, output).read(as_of=batch_id)


def restate_changed_facts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Restate the stored facts from staged records of new, completed or corrected deliveries.

    The first run loads a baseline from the unmodified source. Facts are then inserted, updated or deleted, and costs
    are reallocated across the deliveries of each affected trip. Corrections persist after their records are removed
    from the landing table. Returns all stored facts.
    """
    output_dir = resolve_output_dir(spark, output)
    table = ledger.open_upsert_ledger(spark, output_dir)
    versions = get_staged_versions_table(spark, output_dir)
    upsert_latest_versions(versions, read_table(spark, source, LANDED_RECORDS.name))
    ledger.restate_ledger(table, OperationalTables.read(spark, source), versions, terms)
    return table.read().select(
        "delivery_id",
        "trip_id",
        "delivery_status",
        "delay_minutes",
        "is_on_time",
        *ledger.ALLOCATION_COLUMNS,
    )
