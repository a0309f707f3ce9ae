"""Extract deliveries from the operational tables and compute their measures.

A delivery is *extracted* if its trip and that trip's vehicle, driver and route all exist. It is a *fact* if its
weight is also valid. Trips are enriched with details and measures first, so that deliveries, by far the largest
table, is joined only once.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions import measures
from haulhouse.functions.measures import STANDARD_TERMS, BusinessTerms
from haulhouse.functions.text import full_name
from haulhouse.functions.times import date_key, time_key
from haulhouse.operators.joins import lookup
from haulhouse.schemas import DELIVERIES, DRIVERS, ROUTES, TRIPS, VEHICLES, Table
from haulhouse.sources.files import read_tables

EXTRACTED_DELIVERIES = Table(
    "extracted_deliveries",
    **DELIVERIES.pick(
        "delivery_id",
        "tracking_number",
        "customer_name",
        "delivery_address",
        "package_weight_kg",
    ),
    **DELIVERIES.pick("scheduled_datetime", "delivered_datetime", "delivery_status"),
    **TRIPS.pick(
        "trip_id", "fuel_consumed_liters", "departure_datetime", "arrival_datetime"
    ),
    **VEHICLES.pick(
        "vehicle_id", "license_plate", "vehicle_type", "capacity_kg", "fuel_type"
    ),
    **DRIVERS.pick("driver_id", "employee_code"),
    full_name="string",
    **ROUTES.pick(
        "route_id",
        "route_code",
        "origin_city",
        "destination_city",
        "distance_km",
        "toll_cost",
    ),
)


class OperationalTables(NamedTuple):
    """The five source tables needed to build delivery facts."""

    deliveries: DataFrame
    trips: DataFrame
    vehicles: DataFrame
    drivers: DataFrame
    routes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> Self:
        """Read the tables from a source directory using their declared schemas."""
        return cls(*read_tables(spark, source_dir, *cls._fields))


def join_trip_details(
    operations: OperationalTables, trip_aggregates: DataFrame | None = None
) -> DataFrame:
    """Inner join trips to their vehicle, driver and route.

    If given, ``trip_aggregates`` must have one row per ``trip_id``. It is also inner joined, which filters the trips
    and adds its columns.
    """
    trips = (
        operations.trips
        if trip_aggregates is None
        else operations.trips.join(trip_aggregates, "trip_id")
    )
    vehicles = operations.vehicles.drop("acquisition_date", "status")
    drivers = operations.drivers.select(
        "driver_id", "employee_code", full_name().alias("full_name")
    )
    with_vehicle = lookup(trips, vehicles, "vehicle_id")
    with_driver = lookup(with_vehicle, drivers, "driver_id")
    return lookup(with_driver, operations.routes, "route_id")


def count_deliveries_per_trip(deliveries: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``deliveries_in_trip`` per ``trip_id``. Includes invalid weights, as all packages share the trip cost."""
    return deliveries.groupBy("trip_id").agg(
        F.count("*").alias("deliveries_in_trip"), *aggregates
    )


def with_destinations(df: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``route_id`` and ``destination_city`` by ``trip_id``, dropping rows with no matching trip or route."""
    with_route_id = lookup(df, trips.select("trip_id", "route_id"), "trip_id")
    return lookup(
        with_route_id, routes.select("route_id", "destination_city"), "route_id"
    )


def extract(operations: OperationalTables) -> DataFrame:
    """Return one denormalized row per extracted delivery."""
    return lookup(
        operations.deliveries, join_trip_details(operations), "trip_id", final=True
    ).select(EXTRACTED_DELIVERIES.columns)


def compute_package_measures(
    deliveries: DataFrame, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Filter to valid weights and add the package-level columns: punctuality, revenue, and date and time keys."""
    return deliveries.filter(measures.has_valid_weight(terms)).withColumns(
        {
            "delivery_time_minutes": measures.delivery_time_minutes(),
            "delay_minutes": measures.delay_minutes(),
            "is_on_time": measures.is_on_time(terms),
            "revenue_per_delivery": measures.revenue_per_delivery(terms),
            "date_key": date_key("scheduled_datetime"),
            "scheduled_time_key": time_key("scheduled_datetime"),
        }
    )


def compute_trip_measures(
    operations: OperationalTables,
    delivery_counts: DataFrame,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Add trip details and trip-level measures to ``delivery_counts`` (see ``count_deliveries_per_trip``)."""
    return join_trip_details(operations, delivery_counts).withColumns(
        {
            "trip_duration_hours": measures.trip_duration_hours(),
            "deliveries_per_hour": measures.deliveries_per_hour(),
            "fuel_efficiency_km_per_liter": measures.fuel_efficiency(),
            "cost_per_delivery": measures.cost_per_delivery(terms),
        }
    )


def facts(
    operations: OperationalTables, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Return facts with package-level measures and trip details, for jobs that do not need per-trip counts."""
    return lookup(
        compute_package_measures(operations.deliveries, terms),
        join_trip_details(operations),
        "trip_id",
    )


def transform(
    operations: OperationalTables, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Return facts with all package-level and trip-level measures.

    Per-trip counts are aggregated and joined back to avoid skew: a window would put a very large trip in one task.
    """
    trips = compute_trip_measures(
        operations, count_deliveries_per_trip(operations.deliveries), terms
    )
    return lookup(
        compute_package_measures(operations.deliveries, terms),
        trips,
        "trip_id",
        final=True,
    )


def compute_trip_totals(
    operations: OperationalTables, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Return the details of each trip that has facts, with the fact counts ``deliveries`` and ``on_time_deliveries``.

    For totals by vehicle, driver or route this shuffles one row per trip instead of one per package.
    """
    totals = (
        operations.deliveries.filter(measures.has_valid_weight(terms))
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(measures.is_on_time(terms)).alias("on_time_deliveries"),
        )
    )
    return join_trip_details(operations, totals)
