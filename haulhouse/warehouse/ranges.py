"""Select the deliveries in a date range that have not been loaded into a fact table.

Existing facts, trips and the other deliveries on those trips are filtered to the relevant ID ranges, so the cost of a
load scales with its date range rather than with the full history.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.measures import BusinessTerms
from haulhouse.functions.times import is_in_date_range
from haulhouse.operators.joins import build_id_range_filters, disable_broadcast
from haulhouse.plans.deliveries import (
    OperationalTables,
    facts,
    count_deliveries_per_trip,
)


class DayRange(NamedTuple):
    """An inclusive range of scheduled dates, where None means unbounded. ``undated`` also includes null dates."""

    first_day: date | None = None
    last_day: date | None = None
    undated: bool = False

    def covers(self, timestamp_col: str) -> Column:
        """Return a predicate that checks whether ``timestamp_col`` is in the range."""
        in_range = is_in_date_range(timestamp_col, self.first_day, self.last_day)
        return in_range | F.isnull(timestamp_col) if self.undated else in_range


class PendingDeliveries(NamedTuple):
    """Operational tables filtered to pending deliveries, with full per-trip delivery counts for cost allocation."""

    operations: OperationalTables
    sizes: DataFrame

    def require_no_facts(self, batch_id: int, terms: BusinessTerms) -> None:
        """Raise if any facts are pending. Stored batches are immutable, so reusing the batch ID would skip them."""
        operations = self.operations._replace(
            deliveries=disable_broadcast(self.operations.deliveries)
        )
        if pending_count := facts(operations, terms).count():
            raise ValueError(
                f"batch {batch_id} is stored but {pending_count} facts of the range are not; use a new batch id"
            )


def get_pending_deliveries(
    operations: OperationalTables, existing_df: DataFrame, date_range: DayRange
) -> PendingDeliveries:
    """Return the deliveries scheduled in the date range whose ``delivery_id`` is not in the existing facts."""
    scheduled_df = operations.deliveries.filter(date_range.covers("scheduled_datetime"))
    delivery_filter, trip_filter = build_id_range_filters(
        scheduled_df, "delivery_id", "trip_id"
    )
    pending_df = scheduled_df.join(
        disable_broadcast(existing_df.filter(delivery_filter)),
        "delivery_id",
        "left_anti",
    )
    return PendingDeliveries(
        operations._replace(
            deliveries=pending_df, trips=operations.trips.filter(trip_filter)
        ),
        count_deliveries_per_trip(operations.deliveries.filter(trip_filter)),
    )
