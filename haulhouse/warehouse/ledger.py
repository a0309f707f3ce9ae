"""The delivery ledger: an incrementally updated fact table with one row per fact, identified by natural keys.

Unlike a full star schema load, which rewrites all facts, these loads process only a date range or the changed trips.
A delivery's cost allocation depends on its entire trip, so each load counts deliveries per trip before filtering.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.measures import (
    STANDARD_TERMS,
    BusinessTerms,
    cost_per_delivery,
)
from haulhouse.functions.numbers import integer_divide, sum_or_zero
from haulhouse.functions.times import is_in_date_range
from haulhouse.operators.frames import create_literal_df, union_all
from haulhouse.operators.joins import build_id_range_filter, lookup
from haulhouse.plans.deliveries import (
    OperationalTables,
    compute_package_measures,
    join_trip_details,
    count_deliveries_per_trip,
)
from haulhouse.schemas import AMOUNT, DELIVERIES, TOTAL, TRIPS, Table
from haulhouse.sources.files import create_empty_df
from haulhouse.sources.scratch import scratch_space
from haulhouse.sources.tables import BATCH_ID_COL, KeyedTable, StoredTable
from haulhouse.staging.merge import upsert_deliveries
from haulhouse.warehouse.calendar import SECONDS_PER_DAY
from haulhouse.warehouse.ranges import DayRange, get_pending_deliveries
from haulhouse.warehouse.star import date_to_batch_id, batch_id_to_date

LEDGER = Table(
    "delivery_ledger",
    **DELIVERIES.pick(
        "delivery_id",
        "trip_id",
        "customer_name",
        "package_weight_kg",
        "delivery_status",
    ),
    **TRIPS.pick("vehicle_id", "driver_id", "route_id"),
    date_key="int",
    delay_minutes="double",
    is_on_time="boolean",
    deliveries_in_trip="bigint",
    cost_per_delivery=TOTAL,
    revenue_per_delivery=AMOUNT,
)

# ``trip_id`` is the leading key column so that facts for a range of trips are clustered together.
LEDGER_KEY = ("trip_id", "delivery_id")

ALLOCATION_COLUMNS = ("deliveries_in_trip", "cost_per_delivery", "revenue_per_delivery")


def open_append_only_ledger(spark: SparkSession, warehouse_dir: str) -> StoredTable:
    """Open the append-only ledger, where each row records the batch that inserted it."""
    return StoredTable(
        spark,
        warehouse_dir,
        Table("delivery_batches", **LEDGER.fields, etl_batch_id="bigint"),
    )


def open_daily_ledger(spark: SparkSession, warehouse_dir: str) -> StoredTable:
    """Open the ledger with one batch per day. Its batch IDs encode dates, so it is separate from numbered loads."""
    return StoredTable(
        spark,
        warehouse_dir,
        Table("delivery_days", **LEDGER.fields, etl_batch_id="bigint"),
    )


def open_upsert_ledger(spark: SparkSession, warehouse_dir: str) -> KeyedTable:
    """Open the ledger whose rows are updated when their trip changes."""
    return KeyedTable(spark, warehouse_dir, LEDGER, LEDGER_KEY)


def allocate_trip_costs(
    operations: OperationalTables,
    delivery_counts: DataFrame,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Add trip details and cost per delivery to ``delivery_counts`` (see ``count_deliveries_per_trip``)."""
    return join_trip_details(operations, delivery_counts).withColumn(
        "cost_per_delivery", cost_per_delivery(terms).cast(TOTAL)
    )


def build_ledger_rows(
    operations: OperationalTables,
    terms: BusinessTerms = STANDARD_TERMS,
    delivery_counts: DataFrame | None = None,
) -> DataFrame:
    """Build fact rows with a superset of the ledger's columns.

    If ``operations`` contains only some of a trip's deliveries, ``delivery_counts`` must be the result of
    ``count_deliveries_per_trip`` over the complete trips. Trips missing from ``delivery_counts`` are excluded.
    """
    trips = allocate_trip_costs(
        operations,
        (
            count_deliveries_per_trip(operations.deliveries)
            if delivery_counts is None
            else delivery_counts
        ),
        terms,
    )
    return lookup(
        compute_package_measures(operations.deliveries, terms), trips, "trip_id"
    )


def load_date_range(
    ledger: StoredTable,
    operations: OperationalTables,
    batch_id: int,
    date_range: DayRange,
    terms: BusinessTerms = STANDARD_TERMS,
) -> int:
    """Append new facts scheduled in the date range and return the number of rows added.

    Raises ``ValueError`` if ``batch_id`` already exists and the range still has facts to load.
    """
    pending = get_pending_deliveries(operations, ledger.read(), date_range)
    if batch_id in ledger.batches():
        pending.require_no_facts(batch_id, terms)
    return ledger.append(
        build_ledger_rows(pending.operations, terms, pending.sizes), batch_id
    )


def restate_ledger(
    ledger: KeyedTable,
    operations: OperationalTables,
    versions: KeyedTable,
    terms: BusinessTerms = STANDARD_TERMS,
) -> int:
    """Update the ledger to match a full load of ``operations`` with the staged delivery ``versions`` upserted.

    Ledger batch 0 is the source baseline, and batch n + 1 includes staged versions through batch n, so each run
    resumes where the previous one stopped. Only the previous and current trips of changed deliveries are recomputed,
    and only changed rows are written. Returns the number of facts inserted, updated or deleted.
    """
    ledger.replace(build_ledger_rows(operations, terms), 0)
    last_applied_batch = ledger.batches()[-1] - 1
    pending_batches = [
        batch_id for batch_id in versions.batches() if batch_id > last_applied_batch
    ]
    if not pending_batches:
        return 0
    changes_df = union_all(map(versions.read_batch, pending_batches))
    delivery_filter = build_id_range_filter(changes_df, "delivery_id")
    before_df = upsert_deliveries(
        operations.deliveries.filter(delivery_filter),
        versions.read(last_applied_batch, delivery_filter),
    )
    superseded_df = before_df.join(changes_df, "delivery_id", "left_semi")

    with scratch_space(ledger.spark) as scratch:
        affected_trips = scratch.write(
            superseded_df.select("trip_id")
            .union(changes_df.select("trip_id"))
            .dropna()
            .distinct()
        ).rows
        trip_filter = build_id_range_filter(affected_trips, "trip_id")
        source_df = operations.deliveries.filter(trip_filter)
        merged_df = upsert_deliveries(
            source_df,
            versions.read().filter(
                trip_filter | build_id_range_filter(source_df, "delivery_id")
            ),
        )
        affected_operations = operations._replace(
            deliveries=lookup(merged_df, affected_trips, "trip_id", "left_semi"),
            trips=operations.trips.filter(trip_filter),
        )
        existing_df = ledger.read(where=trip_filter, among=affected_trips)
        return ledger.exchange(
            existing_df,
            build_ledger_rows(affected_operations, terms),
            pending_batches[-1] + 1,
        )


def load_by_departure_day(
    ledger: StoredTable,
    operations: OperationalTables,
    first_day: date,
    last_day: date,
    terms: BusinessTerms = STANDARD_TERMS,
) -> None:
    """Append new facts that departed on or before ``last_day``, one batch per departure date, and close those dates.

    On the initial load, departures before ``first_day`` go into that day's batch. Closed dates are immutable, so
    late-arriving facts are assigned to the first open date.
    """
    batch_ids = ledger.batches()
    first_open_day = (
        batch_id_to_date(batch_ids[-1]) + timedelta(days=1) if batch_ids else first_day
    )
    if first_open_day > last_day:
        return
    pending_operations = operations._replace(
        deliveries=operations.deliveries.join(
            ledger.read(), "delivery_id", "left_anti"
        ),
        trips=operations.trips.filter(
            is_in_date_range("departure_datetime", None, last_day)
        ),
    )
    batch_date = F.greatest(F.to_date("departure_datetime"), F.lit(first_open_day))
    facts = build_ledger_rows(
        pending_operations, terms, count_deliveries_per_trip(operations.deliveries)
    )
    ledger.append_batches(
        facts.withColumn(
            BATCH_ID_COL, F.unix_date(batch_date).cast("bigint") * SECONDS_PER_DAY
        )
    )
    ledger.append(
        create_empty_df(ledger.spark, ledger.schema), date_to_batch_id(last_day)
    )


def compute_daily_snapshots(
    ledger: StoredTable, first_day: date, last_day: date
) -> DataFrame:
    """Compute the ledger's cumulative fact count, customer count and revenue as of the end of each day.

    Reading the table once per day would repeatedly scan older batches. Instead, daily increments are carried forward
    to later dates, with each customer counted on the date of their first batch.
    """
    batch_date = F.date_from_unix_date(
        integer_divide(BATCH_ID_COL, SECONDS_PER_DAY).cast("int")
    )
    max_batch_id = date_to_batch_id(last_day + timedelta(days=1)) - 1
    ledger_df = ledger.read(as_of=max_batch_id).withColumn(
        "added_on", F.greatest(batch_date, F.lit(first_day))
    )

    baseline_df = create_literal_df(
        ledger.spark, added_on=[first_day], facts=[0], customers=[0]
    )
    new_facts = ledger_df.groupBy("added_on").agg(
        F.count("*").alias("facts"), F.sum("revenue_per_delivery").alias("revenue")
    )
    new_customers = (
        ledger_df.groupBy("customer_name")
        .agg(F.min("added_on").alias("added_on"))
        .groupBy("added_on")
        .agg(F.count("*").alias("customers"))
    )
    return (
        union_all([baseline_df, new_facts, new_customers])
        .withColumn("as_of_date", F.explode(F.sequence("added_on", F.lit(last_day))))
        .groupBy("as_of_date")
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.sum("customers").alias("customers"),
            sum_or_zero("revenue").alias("total_revenue"),
        )
    )
