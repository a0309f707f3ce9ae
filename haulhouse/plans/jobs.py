"""Entry points for the extract and transform jobs and the basic trip and fleet queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.measures import STANDARD_TERMS, BusinessTerms
from haulhouse.functions.text import full_name
from haulhouse.plans import deliveries, trips
from haulhouse.plans.deliveries import OperationalTables
from haulhouse.sources.files import read_table, read_tables


def extract_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Return one denormalized row per delivery with its trip, vehicle, driver and route.

    A null or unmatched foreign key in any join drops the delivery. There is no filter on date, status or weight.
    """
    return deliveries.extract(OperationalTables.read(spark, source))


def transform_deliveries(
    spark: SparkSession, source: str, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute punctuality, productivity, fuel, cost and revenue measures for extracted deliveries with a valid weight.

    Trip cost is allocated across all of a trip's packages, including those later dropped for an invalid weight.
    """
    return deliveries.transform(OperationalTables.read(spark, source), terms).select(
        "delivery_id",
        "trip_id",
        "delivery_time_minutes",
        "delay_minutes",
        "is_on_time",
        "trip_duration_hours",
        "deliveries_in_trip",
        "deliveries_per_hour",
        "fuel_efficiency_km_per_liter",
        "cost_per_delivery",
        F.col("revenue_per_delivery").cast("double"),
        "date_key",
        "scheduled_time_key",
    )


def active_resources(spark: SparkSession, source: str) -> DataFrame:
    """Return the union of active vehicles and drivers, labeled by license plate or full name."""
    vehicles = trips.filter_active(read_table(spark, source, "vehicles"))
    drivers = trips.filter_active(read_table(spark, source, "drivers"))
    return (
        vehicles.select(F.lit("vehicle"), "vehicle_id", "license_plate")
        .union(drivers.select(F.lit("driver"), "driver_id", full_name()))
        .toDF("resource", "resource_id", "label")
    )


def completed_trip_destinations(spark: SparkSession, source: str) -> DataFrame:
    """Return the timestamps, total weight and destination city of completed trips with a matching route."""
    return trips.completed_trip_destinations(
        *read_tables(spark, source, "trips", "routes")
    )


def vehicle_trip_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return the trip count and first and last departure per vehicle. Vehicles with no trips get 0 and nulls."""
    return trips.vehicle_trip_stats(*read_tables(spark, source, "vehicles", "trips"))
