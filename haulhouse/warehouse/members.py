"""Merge the members referenced by new facts into the dimension tables. All merges are idempotent."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.joins import lookup, disable_broadcast
from haulhouse.operators.ordering import NumberedRows
from haulhouse.sources.tables import StoredTable
from haulhouse.warehouse.attributes import route_attributes
from haulhouse.warehouse.keys import assign_surrogate_keys

NEW_CUSTOMER_TYPE = "Individual"


def stage_customers(facts: DataFrame, as_of: date) -> DataFrame:
    """Stage one row per customer name and destination city, with the default attributes for new customers."""
    defaults = {
        "customer_type": F.lit(NEW_CUSTOMER_TYPE),
        "first_delivery_date": F.lit(as_of),
        "total_deliveries": F.lit(1),
        "customer_category": F.lit("Regular"),
    }
    return (
        facts.select("customer_name", F.col("destination_city").alias("city"))
        .distinct()
        .withColumns(defaults)
    )


def stage_vehicles(trips: DataFrame, as_of: date) -> DataFrame:
    """Stage one row per vehicle in ``trips``. Each carried a delivery, so it is active regardless of source status."""
    defaults = {
        "status": F.lit("active"),
        "valid_from": F.lit(as_of),
        "is_current": F.lit(True),
    }
    vehicles = trips.select(
        "vehicle_id", "license_plate", "vehicle_type", "capacity_kg", "fuel_type"
    )
    return vehicles.distinct().withColumns(defaults)


def _get_new_members(
    dimension: StoredTable, staged_df: DataFrame, join_key: str, tiebreaker_col: str
) -> NumberedRows:
    """Return staged rows whose ``join_key`` is non-null and not in the dimension, with new surrogate keys."""
    existing_df = dimension.read()
    new_df = lookup(
        staged_df.dropna(subset=join_key),
        disable_broadcast(existing_df.select(join_key)),
        join_key,
        "left_anti",
    )
    return assign_surrogate_keys(
        new_df, existing_df, dimension.schema.key, [join_key, tiebreaker_col]
    )


def with_customer_ids(customers: DataFrame) -> DataFrame:
    """Set ``customer_id`` to the surrogate key, since the source identifies customers only by name."""
    return customers.withColumn("customer_id", F.col("customer_key"))


def merge_customers(dim_customer: StoredTable, facts: DataFrame, as_of: date) -> int:
    """Insert new customers, matched on exact name, with one row per destination city. Returns the insert count."""
    new_customers = _get_new_members(
        dim_customer, stage_customers(facts, as_of), "customer_name", "city"
    )
    return (
        dim_customer.append(with_customer_ids(new_customers.rows))
        if new_customers.size
        else 0
    )


def merge_vehicles(dim_vehicle: StoredTable, trips: DataFrame, as_of: date) -> int:
    """Insert new vehicles, matched on exact license plate. Closing existing versions is left to ``history``."""
    new_vehicles = _get_new_members(
        dim_vehicle, stage_vehicles(trips, as_of), "license_plate", "vehicle_id"
    )
    return dim_vehicle.append(new_vehicles.rows) if new_vehicles.size else 0


def refresh_routes(dim_route: StoredTable, routes: DataFrame) -> None:
    """Upsert routes with their current attributes, preserving existing keys and routes no longer in the source."""
    existing_df = dim_route.read()
    source_df = route_attributes(routes)
    matched_df = source_df.join(existing_df.select("route_id", "route_key"), "route_id")
    new_df = assign_surrogate_keys(
        source_df.join(existing_df, "route_id", "left_anti"),
        existing_df,
        "route_key",
        ["route_id"],
    ).rows
    retired_df = existing_df.join(routes, "route_id", "left_anti")
    dim_route.replace(matched_df.unionByName(new_df).unionByName(retired_df))
