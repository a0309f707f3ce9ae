"""Route-level reports on fuel consumption, distance and trip consolidation."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.numbers import ratio, sum_or_zero
from haulhouse.operators.joins import lookup
from haulhouse.operators.ordering import compute_exact_medians
from haulhouse.plans.trips import (
    filter_completed,
    filter_completed_with_fuel,
    with_listed_distances,
)
from haulhouse.schemas import TOTAL


def fuel_by_route(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute total liters and liters per 100 km for each route, using completed trips with fuel data."""
    fuel_totals = (
        filter_completed_with_fuel(trips)
        .groupBy("route_id")
        .agg(
            F.count("*").alias("trips"),
            sum_or_zero("fuel_consumed_liters").alias("total_liters"),
        )
    )
    per_100km = ratio(
        F.col("total_liters") * 100, F.col("trips") * F.col("distance_km")
    )
    return fuel_totals.join(routes, "route_id").select(
        "route_id",
        "route_code",
        "destination_city",
        "trips",
        "total_liters",
        per_100km.alias("liters_per_100km"),
    )


def find_fuel_outliers(
    trips: DataFrame, vehicles: DataFrame, routes: DataFrame, factor: Decimal
) -> DataFrame:
    """Find completed trips whose fuel use exceeds ``factor`` times the exact median for the route and vehicle type."""
    group_keys = ["route_id", "vehicle_type"]
    trips_with_type = lookup(
        filter_completed_with_fuel(trips),
        vehicles.select("vehicle_id", "vehicle_type"),
        "vehicle_id",
    )
    medians = compute_exact_medians(
        trips_with_type, group_keys, "fuel_consumed_liters"
    ).join(routes.select("route_id"), "route_id")
    return (
        lookup(trips_with_type, medians, group_keys)
        .filter(F.col("fuel_consumed_liters") > F.col("median") * factor)
        .select(
            "trip_id",
            *group_keys,
            "fuel_consumed_liters",
            F.col("size").alias("peer_trips"),
            F.col("median").cast("double").alias("median_liters"),
        )
    )


def compare_distances(
    trips: DataFrame, routes: DataFrame, city_distances: DataFrame
) -> DataFrame:
    """Compare each trip's route distance with the listed city-to-city distance, which is looked up once per route."""
    extra_km = F.when(F.col("is_listed"), F.col("distance_km") - F.col("base_km")).cast(
        TOTAL
    )
    route_distances = with_listed_distances(routes, city_distances).withColumn(
        "extra_km", extra_km
    )
    return lookup(trips, route_distances, "route_id").select(
        "trip_id", "origin_city", "destination_city", "base_km", "is_listed", "extra_km"
    )


def find_consolidation_candidates(
    trips: DataFrame, vehicles: DataFrame, routes: DataFrame
) -> DataFrame:
    """Find (route, day) groups whose total load would fit in fewer trips of the group's largest vehicle.

    Only completed trips with a positive load and capacity are considered.
    """
    capacities = vehicles.filter(F.col("capacity_kg") > 0).select(
        "vehicle_id", "capacity_kg"
    )
    route_days = (
        lookup(
            filter_completed(trips).filter(F.col("total_weight_kg") > 0),
            capacities,
            "vehicle_id",
        )
        .groupBy("route_id", F.to_date("departure_datetime").alias("full_date"))
        .agg(
            F.count("*").alias("trips"),
            sum_or_zero("total_weight_kg").alias("load_kg"),
            F.max("capacity_kg").alias("largest_capacity_kg"),
        )
        .withColumn(
            "trips_needed",
            F.ceil(F.col("load_kg") / F.col("largest_capacity_kg")).cast("bigint"),
        )
    )
    excess_trips = F.col("trips") - F.col("trips_needed")
    return lookup(route_days.filter(excess_trips > 0), routes, "route_id").select(
        *route_days.columns,
        (excess_trips * F.col("distance_km")).cast(TOTAL).alias("avoidable_km"),
    )
