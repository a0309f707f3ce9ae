"""Generate, validate and summarize a dataset of six related tables that all other jobs can use as input."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.generation.deliveries import generate_deliveries_with_ids, plan_stops
from haulhouse.generation.fleet import (
    LICENSE_DIGITS,
    PLATE_LETTERS,
    generate_drivers,
    generate_vehicles,
)
from haulhouse.generation.maintenance import (
    generate_maintenance_with_ids,
    plan_services,
)
from haulhouse.generation.routes import generate_routes
from haulhouse.generation.trips import generate_trips
from haulhouse.operators.frames import run_concurrently
from haulhouse.quality.checks import impossible_deliveries
from haulhouse.quality.profile import build_dataset_summary, write_summary
from haulhouse.schemas import (
    DELIVERIES,
    DRIVERS,
    MAINTENANCE,
    ROUTES,
    TRIPS,
    VEHICLES,
    Table,
)
from haulhouse.sources.files import (
    conform_to_schema,
    read_operational_tables,
    read_table,
    table_path,
)
from haulhouse.sources.scratch import checkpoint_df


@dataclass(frozen=True)
class DatasetSizes:
    """Row counts to generate. Other table sizes are derived from these; optional limits keep only their first rows.

    Plates and license numbers have a fixed length per table. Row counts too large to keep them unique are rejected.
    """

    vehicles: int
    drivers: int
    trips: int
    route_limit: int | None = None
    delivery_limit: int | None = None
    maintenance_limit: int | None = None
    plate_letters: int = PLATE_LETTERS
    license_digits: int = LICENSE_DIGITS


def write_tables(
    city_distances: DataFrame,
    hub: str,
    sizes: DatasetSizes,
    seed: int,
    as_of: date,
    folder: str,
) -> None:
    """Generate and write the six tables in dependency order. Fails if a table already exists."""
    spark = city_distances.sparkSession

    def materialize(table: Table, df: DataFrame, limit: int | None = None) -> DataFrame:
        # IDs are sequential from 1 in (parent, child) order, so a filter applies the limit without sorting.
        limited_df = df if limit is None else df.filter(F.col(table.key) <= limit)
        conform_to_schema(limited_df, table).write.parquet(
            table_path(folder, table.name)
        )
        return read_table(spark, folder, table.name)

    generated_vehicles = generate_vehicles(
        spark, sizes.vehicles, seed, as_of, sizes.plate_letters
    )
    generated_drivers = generate_drivers(
        spark, sizes.drivers, seed, as_of, sizes.license_digits
    )
    vehicles, drivers, routes = run_concurrently(
        spark,
        lambda: materialize(VEHICLES, generated_vehicles),
        lambda: materialize(DRIVERS, generated_drivers),
        lambda: materialize(
            ROUTES, generate_routes(city_distances, hub, seed), sizes.route_limit
        ),
    )
    trips = materialize(
        TRIPS, generate_trips(vehicles, drivers, routes, sizes.trips, seed, as_of)
    )
    stops = plan_stops(trips, routes, seed)
    services = plan_services(vehicles, trips)
    run_concurrently(
        spark,
        lambda: materialize(
            DELIVERIES,
            generate_deliveries_with_ids(stops, seed, as_of),
            sizes.delivery_limit,
        ),
        lambda: materialize(
            MAINTENANCE,
            generate_maintenance_with_ids(services, seed),
            sizes.maintenance_limit,
        ),
    )


def check_and_summarize(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Count and validate the written tables, save a JSON summary, and return it as a single-row DataFrame."""
    tables = read_operational_tables(spark, folder)
    invalid_df = impossible_deliveries(tables["deliveries"], tables["trips"])
    summary = checkpoint_df(
        build_dataset_summary(
            tables, as_of, invalid_df.agg(F.count("*").alias("impossible_deliveries"))
        )
    )
    write_summary(summary, folder)
    return summary
