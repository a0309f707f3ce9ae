"""Trip features available at departure time. Predictions may use only these, to avoid data leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.joins import lookup


def enrich_trips(trips: DataFrame, routes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Left join trips to their route and vehicle, leaving nulls where there is no match.

    ``vehicle_kind`` is the vehicle type, trimmed and lowercased.
    """
    normalized_vehicles = vehicles.drop("status").withColumn(
        "vehicle_kind", F.lower(F.trim("vehicle_type"))
    )
    return lookup(
        lookup(trips, normalized_vehicles, "vehicle_id", "left"),
        routes,
        "route_id",
        "left",
    )


def traffic_features() -> dict[str, Column]:
    """Return the categorical features that affect the travel time of an enriched trip."""
    return {
        "departure_hour": F.hour("departure_datetime").cast("string"),
        "departure_weekday": F.weekday("departure_datetime").cast("string"),
        "vehicle_kind": F.col("vehicle_kind"),
    }
