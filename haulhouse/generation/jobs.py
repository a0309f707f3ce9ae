"""Data generation entry points. Default sizes, cities and parent rows are read from a source directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.defaults import AS_OF, HUB, SEED
from haulhouse.generation import dataset, deliveries, fleet, maintenance, routes, trips
from haulhouse.generation.dataset import DatasetSizes
from haulhouse.quality.profile import count_table_rows
from haulhouse.schemas import OPERATIONAL_TABLES
from haulhouse.sources.files import read_table, read_tables
from haulhouse.sources.scratch import resolve_output_dir


def _size_or_count(
    size: int | None, spark: SparkSession, source: str, table_name: str
) -> int:
    return read_table(spark, source, table_name).count() if size is None else size


def generate_dataset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sizes: DatasetSizes | None = None,
    hub: str = HUB,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate and write six related tables of any size, run the quality checks, and write a JSON summary.

    If ``sizes`` is omitted, the vehicle, driver and trip counts match the source, and the plate length is chosen to
    fit the vehicle count. Otherwise, only the source's city distances table is read. Returns one row with the written
    row counts and the validation result.
    """
    if sizes is None:
        source_tables = {
            name: read_table(spark, source, name)
            for name in ("vehicles", "drivers", "trips")
        }
        row_counts = count_table_rows(source_tables).first()
        sizes = DatasetSizes(
            *row_counts, plate_letters=fleet.required_plate_letters(row_counts[0])
        )
    output_dir = resolve_output_dir(spark, output)
    dataset.write_tables(
        read_table(spark, source, "city_distances"), hub, sizes, seed, as_of, output_dir
    )
    return dataset.check_and_summarize(spark, output_dir, as_of).select(
        *(f"{name}_rows" for name in OPERATIONAL_TABLES),
        "total_records",
        "validations_passed",
        "impossible_deliveries",
    )


def gen_vehicles(
    spark: SparkSession,
    source: str,
    size: int | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
    plate_letters: int | None = None,
) -> DataFrame:
    """Generate vehicles with unique plates and a fixed distribution of vehicle types.

    Plates have ``plate_letters`` letters (three by default), and an error is raised if that is too few for ``size``.
    If both are omitted, the row count matches the source and the plate length is chosen to fit it.
    """
    vehicle_count = _size_or_count(size, spark, source, "vehicles")
    default_letters = (
        fleet.required_plate_letters(vehicle_count)
        if size is None
        else fleet.PLATE_LETTERS
    )
    return fleet.generate_vehicles(
        spark, vehicle_count, seed, as_of, plate_letters or default_letters
    )


def gen_drivers(
    spark: SparkSession,
    source: str,
    size: int | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
    license_digits: int = fleet.LICENSE_DIGITS,
) -> DataFrame:
    """Generate drivers with unique codes and licenses. ``size`` defaults to the source row count."""
    return fleet.generate_drivers(
        spark,
        _size_or_count(size, spark, source, "drivers"),
        seed,
        as_of,
        license_digits,
    )


def gen_routes(
    spark: SparkSession, source: str, hub: str = HUB, seed: int = SEED
) -> DataFrame:
    """Generate routes between all cities in the city distances table, with extra routes to and from the hub."""
    return routes.generate_routes(
        read_table(spark, source, "city_distances"), hub, seed
    )


def gen_trips(
    spark: SparkSession,
    source: str,
    size: int | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate two years of trips for the source's active vehicles and drivers.

    ``size`` defaults to the source row count. Departures are more frequent during working hours than at night.
    """
    parent_tables = read_tables(spark, source, "vehicles", "drivers", "routes")
    return trips.generate_trips(
        *parent_tables, _size_or_count(size, spark, source, "trips"), seed, as_of
    )


def gen_deliveries(
    spark: SparkSession, source: str, seed: int = SEED, as_of: date = AS_OF
) -> DataFrame:
    """Generate two to six deliveries per completed source trip, splitting its load across randomly delayed stops."""
    planned_stops = deliveries.plan_stops(
        *read_tables(spark, source, "trips", "routes"), seed
    )
    return deliveries.generate_deliveries(planned_stops, seed, as_of).select(
        "trip_id",
        "stop_number",
        "tracking_number",
        "customer_name",
        "delivery_address",
        "package_weight_kg",
        "scheduled_datetime",
        "delivered_datetime",
        "delivery_status",
        "recipient_signature",
    )


def gen_maintenance(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    """Generate one maintenance record per twenty source trips, evenly spaced over each vehicle's usage period."""
    service_plan = maintenance.plan_services(
        *read_tables(spark, source, "vehicles", "trips")
    )
    return maintenance.generate_maintenance(service_plan, seed).select(
        "vehicle_id",
        F.col("service_number").cast("int"),
        "maintenance_date",
        "maintenance_type",
        "description",
        "cost",
        "next_maintenance_date",
        "performed_by",
    )
