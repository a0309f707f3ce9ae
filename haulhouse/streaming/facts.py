"""Incrementally load the delivery ledger from a stream of deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.measures import STANDARD_TERMS, BusinessTerms
from haulhouse.operators.frames import cached
from haulhouse.operators.joins import build_id_range_filter, lookup
from haulhouse.plans.deliveries import (
    OperationalTables,
    compute_package_measures,
    count_deliveries_per_trip,
)
from haulhouse.schemas import Table
from haulhouse.sources.tables import KeyedTable
from haulhouse.streaming.runner import (
    StreamingTable,
    increment_totals,
    start_foreach_batch,
)
from haulhouse.warehouse.ledger import LEDGER, LEDGER_KEY, allocate_trip_costs

# A stream assigns its own batch IDs, so it cannot share tables with a batch job.
STREAMED_LEDGER = Table("streamed_ledger", **LEDGER.fields)

# Counts are stored separately because packages with an invalid weight share the trip cost but are not in the ledger.
TRIP_SIZES = Table("trip_sizes", trip_id="bigint", deliveries_in_trip="bigint")

_TRIP_COLUMNS = (
    "vehicle_id",
    "driver_id",
    "route_id",
    "deliveries_in_trip",
    "cost_per_delivery",
)
_PACKAGE_COLUMNS = [column for column in LEDGER.columns if column not in _TRIP_COLUMNS]


def load_facts(
    source_tables: OperationalTables,
    output_dir: str,
    trigger_interval: str | None = None,
    terms: BusinessTerms = STANDARD_TERMS,
) -> StreamingTable:
    """Start a stream that keeps the ledger consistent with a full load of all deliveries received so far.

    When packages are added to a trip, its cost is reallocated and its existing facts are updated in the same batch.
    Each batch scans the trips table and the ledger only within the ID ranges of its own trips.
    """
    spark = source_tables.trips.sparkSession
    ledger_table = KeyedTable(spark, output_dir, STREAMED_LEDGER, LEDGER_KEY)
    counts_table = KeyedTable(spark, output_dir, TRIP_SIZES, ["trip_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(count_deliveries_per_trip(batch_df)) as batch_counts_df:
            trip_range_filter = build_id_range_filter(batch_counts_df, "trip_id")
            increment_totals(counts_table, batch_counts_df, batch_id, trip_range_filter)
        updated_counts_df = counts_table.read_batch(batch_id)
        trip_costs_df = allocate_trip_costs(
            source_tables._replace(trips=source_tables.trips.filter(trip_range_filter)),
            updated_counts_df,
            terms,
        )

        incoming_df = compute_package_measures(batch_df, terms).select(_PACKAGE_COLUMNS)
        existing_df = ledger_table.read(
            where=trip_range_filter, among=updated_counts_df.select("trip_id")
        ).select(_PACKAGE_COLUMNS)
        ledger_table.upsert(
            lookup(existing_df.unionByName(incoming_df), trip_costs_df, "trip_id"),
            batch_id,
        )

    deliveries_df = source_tables.deliveries.filter(F.isnotnull("trip_id")).drop(
        "tracking_number", "delivery_address"
    )
    return start_foreach_batch(
        deliveries_df, ledger_table, process_batch, trigger_interval
    )
