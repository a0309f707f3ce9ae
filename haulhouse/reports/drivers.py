"""Driver license, workload and on-time performance reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.measures import STANDARD_TERMS, BusinessTerms, is_on_time
from haulhouse.functions.numbers import cast_to_total_type, ratio
from haulhouse.functions.text import full_name
from haulhouse.functions.times import month_key, month_start
from haulhouse.operators.joins import lookup
from haulhouse.operators.ordering import get_consecutive_pairs
from haulhouse.plans.trips import filter_active, filter_completed, with_distances
from haulhouse.sources.scratch import checkpoint_df


def expiring_licenses(drivers: DataFrame, as_of: date, within_days: int) -> DataFrame:
    """Find active drivers whose license has expired or has its last valid day at most ``within_days`` after ``as_of``."""
    days_left = F.datediff("license_expiry", F.lit(as_of))
    return (
        filter_active(drivers)
        .filter(F.col("license_expiry") <= as_of + timedelta(days=within_days))
        .select(
            "driver_id",
            full_name().alias("full_name"),
            "license_number",
            "license_expiry",
            days_left.alias("days_left"),
            (days_left < 0).alias("is_expired"),
        )
    )


def summarize_performance(
    drivers: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    deliveries: DataFrame,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Summarize each active driver's completed trips, including their distance and all of their packages.

    Packages are pre-aggregated by trip so the join does not double count trip distance.
    """
    package_counts = deliveries.groupBy("trip_id").agg(
        F.count("*").alias("packages"), F.count_if(is_on_time(terms)).alias("on_time")
    )
    driver_totals = (
        with_distances(
            filter_completed(trips).join(package_counts, "trip_id", "left"), routes
        )
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("trips"),
            F.sum("distance_km").alias("km"),
            F.sum("packages").alias("packages"),
            F.sum("on_time").alias("on_time"),
        )
    )
    return (
        filter_active(drivers)
        .join(driver_totals, "driver_id", "left")
        .select(
            "driver_id",
            full_name().alias("full_name"),
            F.zeroifnull("trips").alias("completed_trips"),
            cast_to_total_type("km").alias("total_km"),
            F.zeroifnull("packages").alias("deliveries"),
            ratio("on_time", "packages").alias("on_time_share"),
        )
    )


def count_out_of_order_stops(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Count each driver's stops that were completed before the previous scheduled stop on the same trip.

    A stop is a delivery with scheduled and delivered timestamps. Stops scheduled at the same time may be in any order.
    """
    timestamp_columns = ["scheduled_datetime", "delivered_datetime"]
    stops = deliveries.select("trip_id", *timestamp_columns, "delivery_id").dropna()
    is_out_of_order = F.col("delivered_datetime") < F.col("previous.delivered_datetime")
    counts_per_trip = (
        get_consecutive_pairs(stops, "trip_id", [*timestamp_columns, "delivery_id"])
        .groupBy("trip_id")
        .agg(F.count("*").alias("pairs"), F.count_if(is_out_of_order).alias("swaps"))
    )
    return (
        counts_per_trip.join(trips.filter(F.isnotnull("driver_id")), "trip_id")
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("trips"),
            F.sum("pairs").alias("stop_pairs"),
            F.sum("swaps").alias("swapped_pairs"),
        )
        .withColumn("swapped_share", ratio("swapped_pairs", "stop_pairs"))
    )


def monthly_ranking(trip_totals: DataFrame) -> DataFrame:
    """Rank drivers by on-time deliveries in each departure month and include their previous month's rank.

    Ties share a rank. Ranks are computed over each month's distinct scores, whose cardinality stays low regardless
    of the number of drivers, so no single task has to sort all rows for a month.
    """
    scores = checkpoint_df(
        trip_totals.groupBy(
            month_start("departure_datetime").alias("month"), "driver_id"
        ).agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("on_time_deliveries").alias("on_time_deliveries"),
        )
    )
    cumulative_drivers = F.sum("drivers").over(
        Window.partitionBy("month").orderBy(F.desc("on_time_deliveries"))
    )
    ranks = (
        scores.groupBy("month", "on_time_deliveries")
        .agg(F.count("*").alias("drivers"))
        .withColumn("month_rank", cumulative_drivers - F.col("drivers") + 1)
    )
    driver_window = Window.partitionBy("driver_id").orderBy("month")
    has_previous_month = F.lag("month").over(driver_window) == F.add_months("month", -1)
    return lookup(scores, ranks, ["month", "on_time_deliveries"]).select(
        month_key("month").alias("month_key"),
        "driver_id",
        "deliveries",
        "on_time_deliveries",
        "month_rank",
        F.when(has_previous_month, F.lag("month_rank").over(driver_window)).alias(
            "previous_rank"
        ),
    )
