"""Fleet, trip and delivery filters and lookups shared by the reports, audits, models and data generator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.joins import lookup
from haulhouse.schemas import AMOUNT

DEFAULT_DISTANCE_KM = 500


def filter_active(resources: DataFrame) -> DataFrame:
    """Return active vehicles or drivers. All status filters in this module are exact and case-sensitive."""
    return resources.filter(F.col("status") == "active")


def filter_completed(trips: DataFrame) -> DataFrame:
    """Return trips with status ``completed``."""
    return trips.filter(F.col("status") == "completed")


def filter_delivered(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with status ``delivered``."""
    return deliveries.filter(F.col("delivery_status") == "delivered")


def filter_completed_with_fuel(trips: DataFrame) -> DataFrame:
    """Return completed trips with positive fuel consumption."""
    return filter_completed(trips).filter(F.col("fuel_consumed_liters") > 0)


def filter_positive_duration(trips: DataFrame) -> DataFrame:
    """Return trips whose arrival is strictly after their departure."""
    return trips.filter(F.col("arrival_datetime") > F.col("departure_datetime"))


def get_trip_intervals(trips: DataFrame) -> DataFrame:
    """Return trips with a positive duration, renaming the timestamp columns for the interval operators."""
    return filter_positive_duration(trips).withColumnsRenamed(
        {"departure_datetime": "starts_at", "arrival_datetime": "ends_at"}
    )


def get_departures(trips: DataFrame) -> DataFrame:
    """Return each trip's vehicle, driver and ``departure_date`` for point-in-time lookups."""
    return trips.select(
        "trip_id",
        "vehicle_id",
        "driver_id",
        F.to_date("departure_datetime").alias("departure_date"),
    )


def with_distances(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``distance_km``, which is null for trips with no matching route."""
    return lookup(trips, routes.select("route_id", "distance_km"), "route_id", "left")


def completed_trip_destinations(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the timestamps, total weight and destination city of completed trips with a matching route."""
    return lookup(filter_completed(trips), routes, "route_id").select(
        "trip_id",
        "departure_datetime",
        "arrival_datetime",
        "total_weight_kg",
        "destination_city",
    )


def vehicle_trip_stats(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the trip count and first and last departure for every vehicle."""
    trip_stats = trips.groupBy("vehicle_id").agg(
        F.count("*").alias("trips"),
        F.min("departure_datetime").alias("first_trip"),
        F.max("departure_datetime").alias("last_trip"),
    )
    return vehicles.join(trip_stats, "vehicle_id", "left").select(
        "vehicle_id",
        "vehicle_type",
        F.zeroifnull("trips").alias("trip_count"),
        "first_trip",
        "last_trip",
    )


def with_listed_distances(
    city_pairs: DataFrame,
    city_distances: DataFrame,
    default_km: int = DEFAULT_DISTANCE_KM,
) -> DataFrame:
    """Add ``base_km`` and ``is_listed`` for each row's ``origin_city`` and ``destination_city``.

    The ``city_distances`` lookup is symmetric. If both directions are listed, the minimum distance is used.
    """
    join_keys = ["origin_city", "destination_city"]
    both_directions = F.stack(F.lit(2), "city_a", "city_b", "city_b", "city_a")
    min_distances = (
        city_distances.select(both_directions.alias(*join_keys), "distance_km")
        .groupBy(*join_keys)
        .agg(F.min("distance_km").alias("base_km"))
    )
    return lookup(city_pairs, min_distances, join_keys, "left").withColumns(
        {
            "base_km": F.coalesce("base_km", F.lit(default_km)).cast(AMOUNT),
            "is_listed": F.isnotnull("base_km"),
        }
    )
