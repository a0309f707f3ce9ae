"""Business rule checks that every dataset must pass. A comparison with null does not count as a violation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.columns import any_of
from haulhouse.functions.text import is_null_or_empty
from haulhouse.functions.times import seconds_between
from haulhouse.operators.frames import select_with_flag, cross_join_all
from haulhouse.operators.joins import lookup
from haulhouse.schemas import DELIVERIES, TRIPS, Table

# Maps each check name to its failure condition.
Checks = Mapping[str, Column]


def _build_trip_checks() -> Checks:
    return {
        "trips_without_vehicle": F.isnull("has_vehicle"),
        "arrival_before_departure": F.col("arrival_datetime")
        < F.col("departure_datetime"),
        "over_capacity": F.col("total_weight_kg") > F.col("capacity_kg"),
    }


def _build_delivery_checks() -> Checks:
    return {
        "deliveries_without_trip": F.isnull("has_trip"),
        "missing_tracking": F.col("is_untracked"),
    }


def _is_tracking_missing() -> Column:
    return is_null_or_empty("tracking_number").alias("is_untracked")


def _with_vehicles(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    return lookup(
        trips,
        select_with_flag(vehicles, "has_vehicle", "vehicle_id", "capacity_kg"),
        "vehicle_id",
        "left",
    )


def _with_trips(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    return lookup(
        deliveries, select_with_flag(trips, "has_trip", "trip_id"), "trip_id", "left"
    )


def find_check_failures(df: DataFrame, table: Table, checks: Checks) -> DataFrame:
    """Return one row per failed check per input row, with ``check_name``, ``table_name`` and ``row_id``."""
    return (
        df.filter(any_of(checks.values()))
        .select(
            F.col(table.key).alias("row_id"),
            *(condition.alias(name) for name, condition in checks.items())
        )
        .unpivot("row_id", list(checks), "check_name", "failed")
        .filter("failed")
        .select("check_name", F.lit(table.name).alias("table_name"), "row_id")
    )


def find_offending_rows(
    trips: DataFrame, vehicles: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return one row per failed check per trip or delivery. Each table's checks run in a single pass."""
    flagged_deliveries = deliveries.select(
        "delivery_id", "trip_id", _is_tracking_missing()
    )
    trip_failures = find_check_failures(
        _with_vehicles(trips, vehicles), TRIPS, _build_trip_checks()
    )
    delivery_failures = find_check_failures(
        _with_trips(flagged_deliveries, trips), DELIVERIES, _build_delivery_checks()
    )
    return trip_failures.unionByName(delivery_failures)


def count_violations(
    trips: DataFrame, vehicles: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return a single row with each check's violation count and ``all_passed``.

    Deliveries are pre-aggregated by trip before the join.
    """
    trip_counts = _with_vehicles(trips, vehicles).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in _build_trip_checks().items()
        )
    )
    deliveries_by_trip = deliveries.groupBy("trip_id", _is_tracking_missing()).count()
    delivery_counts = _with_trips(deliveries_by_trip, trips).agg(
        *(
            F.zeroifnull(F.sum(F.when(condition, F.col("count")))).alias(name)
            for name, condition in _build_delivery_checks().items()
        )
    )
    counts = cross_join_all(trip_counts, delivery_counts)
    return counts.withColumn("all_passed", F.greatest(*counts.columns) == 0)


def build_check_report(
    trips: DataFrame, vehicles: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return one row per check with its violation count, pass/fail status and the overall ``all_passed`` flag."""
    return (
        count_violations(trips, vehicles, deliveries)
        .unpivot("all_passed", None, "check_name", "violations")
        .select(
            "check_name",
            "violations",
            (F.col("violations") == 0).alias("passed"),
            "all_passed",
        )
    )


def impossible_deliveries(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Return deliveries recorded as delivered before their trip's departure."""
    return (
        lookup(deliveries, trips, "trip_id")
        .filter(F.col("delivered_datetime") < F.col("departure_datetime"))
        .select(
            "delivery_id",
            "trip_id",
            "departure_datetime",
            "delivered_datetime",
            seconds_between("delivered_datetime", "departure_datetime").alias(
                "seconds_early"
            ),
        )
    )
