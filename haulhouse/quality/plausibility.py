"""Plausibility checks for rows that satisfy all constraints but contain inconsistent or suspicious values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.joins import lookup
from haulhouse.operators.ordering import compute_exact_medians
from haulhouse.quality.checks import find_check_failures
from haulhouse.quality.reconciliation import with_copy_flag
from haulhouse.schemas import DELIVERIES, MAINTENANCE

UNDELIVERED_STATUSES = ("pending", "failed", "cancelled")


def find_status_conflicts(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Find deliveries whose status is unknown or conflicts with their timestamp or trip, with one row per conflict."""
    delivery_status = F.col("delivery_status")
    trip_status = F.col("status")
    has_delivered_time = F.isnotnull("delivered_datetime")
    failure_conditions = {
        "unknown_status": delivery_status.isNull()
        | ~delivery_status.isin("delivered", *UNDELIVERED_STATUSES),
        "delivered_without_time": (delivery_status == "delivered")
        & ~has_delivered_time,
        "time_without_delivery": delivery_status.isin(*UNDELIVERED_STATUSES)
        & has_delivered_time,
        "pending_on_completed_trip": (delivery_status == "pending")
        & (trip_status == "completed"),
        "delivered_on_cancelled_trip": (delivery_status == "delivered")
        & (trip_status == "cancelled"),
    }
    return find_check_failures(
        lookup(deliveries, trips, "trip_id", "left"), DELIVERIES, failure_conditions
    )


def find_suspicious_services(maintenance: DataFrame, cost_factor: int) -> DataFrame:
    """Find maintenance records that distort the cost and due-date reports, with one row per failed check.

    A cost is excessive if it exceeds ``cost_factor`` times the median positive cost for its maintenance type
    (case-insensitive). A record is a duplicate if it matches an earlier one on every column except the ID.
    """
    cost = F.col("cost")
    normalized_type = F.lower("maintenance_type")
    median_costs = compute_exact_medians(
        maintenance.filter(cost > 0).withColumn("kind", normalized_type),
        ["kind"],
        "cost",
    )
    services = with_copy_flag(maintenance, MAINTENANCE).withColumn(
        "kind", normalized_type
    )
    failure_conditions = {
        "entered_twice": F.col("is_copy"),
        "cost_not_positive": cost <= 0,
        "excessive_cost": cost > F.col("median") * cost_factor,
        "due_before_service": F.col("next_maintenance_date")
        < F.col("maintenance_date"),
    }
    return find_check_failures(
        lookup(services, median_costs, "kind", "left"), MAINTENANCE, failure_conditions
    )
