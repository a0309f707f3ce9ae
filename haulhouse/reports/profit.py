"""Route and vehicle profitability reports.

Costs come from the trips rather than the costs allocated to delivery facts, so each trip's fuel and toll costs are
counted exactly once, even if it has no deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.measures import (
    STANDARD_TERMS,
    BusinessTerms,
    has_valid_weight,
    revenue_per_delivery,
    trip_cost,
)
from haulhouse.functions.numbers import cast_to_total_type, ratio, sum_or_zero
from haulhouse.functions.times import month_key
from haulhouse.operators.joins import lookup
from haulhouse.plans.deliveries import OperationalTables, join_trip_details
from haulhouse.schemas import TOTAL


def _with_cost_and_revenue(
    trips: DataFrame, deliveries: DataFrame, terms: BusinessTerms
) -> DataFrame:
    """Add each trip's ``running_cost``, plus ``packages`` and ``earnings`` (null if it has no valid deliveries)."""
    revenue_by_trip = (
        deliveries.filter(has_valid_weight(terms))
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("packages"),
            F.sum(revenue_per_delivery(terms)).alias("earnings"),
        )
    )
    return trips.withColumn("running_cost", trip_cost(terms)).join(
        revenue_by_trip, "trip_id", "left"
    )


def summarize_by_route(
    tables: OperationalTables, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute revenue, cost and margin per route and departure month."""
    return (
        _with_cost_and_revenue(join_trip_details(tables), tables.deliveries, terms)
        .groupBy("route_id", month_key("departure_datetime").alias("month_key"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.isnull("packages")).alias("empty_trips"),
            F.zeroifnull(F.sum("packages")).alias("deliveries"),
            sum_or_zero("earnings").alias("revenue"),
            sum_or_zero("running_cost").alias("cost"),
        )
        .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(TOTAL))
        .withColumn("margin_share", ratio("margin", "revenue"))
    )


def summarize_by_vehicle(
    tables: OperationalTables,
    maintenance: DataFrame,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute each vehicle's revenue minus its running and maintenance costs.

    All of a vehicle's trips are included, even those with an unknown driver or route. Unknown routes incur no toll.
    Vehicles with no trips have only maintenance costs.
    """
    trips = lookup(
        tables.trips, tables.routes.select("route_id", "toll_cost"), "route_id", "left"
    )
    trip_totals = (
        _with_cost_and_revenue(trips, tables.deliveries, terms)
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("trips"),
            F.sum("earnings").alias("earned"),
            F.sum("running_cost").alias("spent"),
        )
    )
    maintenance_totals = maintenance.groupBy("vehicle_id").agg(
        F.sum("cost").alias("serviced")
    )
    return (
        tables.vehicles.join(trip_totals, "vehicle_id", "left")
        .join(maintenance_totals, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "vehicle_type",
            "acquisition_date",
            F.zeroifnull("trips").alias("trips"),
            cast_to_total_type("earned").alias("revenue"),
            cast_to_total_type("spent").alias("running_cost"),
            cast_to_total_type("serviced").alias("maintenance_cost"),
        )
        .withColumn(
            "margin",
            (F.col("revenue") - F.col("running_cost") - F.col("maintenance_cost")).cast(
                TOTAL
            ),
        )
    )
