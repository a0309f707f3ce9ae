"""Vehicle maintenance reports: costs, service intervals, compliance and due dates."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.numbers import cast_to_total_type, ratio
from haulhouse.operators.frames import select_with_flag, union_all
from haulhouse.operators.joins import lookup
from haulhouse.operators.temporal import VersionHistory, point_in_time_join
from haulhouse.plans.trips import (
    filter_active,
    filter_completed,
    get_departures,
    with_distances,
)


def cost_per_vehicle(
    vehicles: DataFrame, maintenance: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Summarize services and completed trips per vehicle, aggregating each separately to avoid join fan-out."""
    maintenance_totals = maintenance.groupBy("vehicle_id").agg(
        F.count("*").alias("services"), F.sum("cost").alias("cost")
    )
    trip_totals = (
        with_distances(filter_completed(trips), routes)
        .groupBy("vehicle_id")
        .agg(F.count("*").alias("trips"), F.sum("distance_km").alias("km"))
    )
    return (
        vehicles.join(maintenance_totals, "vehicle_id", "left")
        .join(trip_totals, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "vehicle_type",
            F.zeroifnull("services").alias("services"),
            cast_to_total_type("cost").alias("total_cost"),
            F.zeroifnull("trips").alias("completed_trips"),
            cast_to_total_type("km").alias("total_km"),
        )
        .withColumn("cost_per_km", ratio("total_cost", "total_km"))
    )


def _aggregate_vehicle_days(
    maintenance: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Aggregate completed trips and services to one row per vehicle and day, regardless of event volume."""
    trip_events = with_distances(filter_completed(trips), routes).withColumn(
        "day", F.to_date("departure_datetime")
    )
    service_events = maintenance.withColumnRenamed("maintenance_date", "day")
    events = [
        select_with_flag(trip_events, "is_trip", "vehicle_id", "day", "distance_km"),
        select_with_flag(service_events, "is_service", "vehicle_id", "day", "cost"),
    ]
    return (
        union_all(events)
        .groupBy("vehicle_id", "day")
        .agg(
            F.count("is_trip").alias("trips"),
            F.sum("distance_km").alias("km"),
            F.bool_or("is_service").alias("was_serviced"),
            F.sum("cost").alias("cost"),
        )
    )


def service_intervals(
    vehicles: DataFrame, maintenance: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """For each vehicle and service date, summarize the completed trips since the previous service date.

    Each interval is the difference between running totals at the start of consecutive service dates, which avoids
    a range join between trips and services.
    """
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("day")

    def sum_prior_days(col_name: str) -> Column:
        return F.zeroifnull(
            F.sum(col_name).over(
                vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )

    def diff_from_previous_service(cumulative_col: str) -> Column:
        return F.col(cumulative_col) - F.lag(cumulative_col, default=0).over(
            vehicle_window
        )

    return (
        _aggregate_vehicle_days(maintenance, trips, routes)
        .withColumns(
            {"trips_so_far": sum_prior_days("trips"), "km_so_far": sum_prior_days("km")}
        )
        .filter("was_serviced")
        .select(
            "vehicle_id",
            F.col("day").alias("maintenance_date"),
            F.lag("day").over(vehicle_window).alias("previous_date"),
            cast_to_total_type("cost").alias("cost"),
            diff_from_previous_service("trips_so_far").alias("trips"),
            cast_to_total_type(diff_from_previous_service("km_so_far")).alias(
                "total_km"
            ),
        )
        .join(vehicles, "vehicle_id", "left_semi")
    )


def trip_compliance(
    trips: DataFrame, maintenance: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Flag trips that departed with an overdue service or an expired license. Flags are null when unknown."""
    service_history = VersionHistory.of_events(
        maintenance,
        "vehicle_id",
        "maintenance_date",
        ["maintenance_id", "maintenance_date", "next_maintenance_date"],
    )
    trips_with_service = point_in_time_join(
        get_departures(trips), "departure_date", service_history
    )
    departure_date = F.col("departure_date")
    return lookup(trips_with_service, drivers, "driver_id", "left").select(
        "trip_id",
        "maintenance_id",
        F.datediff(departure_date, "maintenance_date").alias("days_since_service"),
        (departure_date > F.col("next_maintenance_date")).alias("service_overdue"),
        (departure_date > F.col("license_expiry")).alias("license_expired"),
    )


def services_due(
    vehicles: DataFrame, maintenance: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Return active vehicles whose next service is overdue or due within ``days`` days of ``as_of``.

    The due date comes from the vehicle's latest service on or before ``as_of``.
    """
    service_struct = F.struct(
        "maintenance_date",
        "maintenance_id",
        "maintenance_type",
        "next_maintenance_date",
    )
    latest_services = (
        maintenance.filter(F.col("maintenance_date") <= as_of)
        .groupBy("vehicle_id")
        .agg(F.max(service_struct).alias("last"))
    )
    return (
        filter_active(vehicles)
        .join(latest_services, "vehicle_id")
        .select("vehicle_id", "license_plate", "last.*")
        .filter(F.col("next_maintenance_date") <= as_of + timedelta(days=days))
        .withColumn("days_left", F.datediff("next_maintenance_date", F.lit(as_of)))
    )
