"""Vehicle occupancy and utilization reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.columns import first_matching_label, label_sort_key
from haulhouse.functions.numbers import percent_of_total, ratio
from haulhouse.functions.times import day_start, micros_between, month_key, month_start
from haulhouse.operators.intervals import (
    count_overlaps,
    merge_intervals,
    explode_boundaries,
)
from haulhouse.operators.joins import lookup
from haulhouse.operators.ordering import get_consecutive_pairs, compute_running_totals
from haulhouse.plans.trips import get_trip_intervals, with_listed_distances
from haulhouse.schemas import TOTAL

# Occupancy band labels, in ascending order.
OCCUPANCY_BANDS = ("Baja (<30%)", "Normal (30-70%)", "Óptima (70-95%)", "Sobre (>95%)")

MICROS_PER_HOUR = 3.6e9


def trip_occupancy(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute each trip's load as a percentage of vehicle capacity, for vehicles with a known, positive capacity."""
    return (
        lookup(
            trips,
            vehicles.filter(F.col("capacity_kg") > 0).select(
                "vehicle_id", "capacity_kg"
            ),
            "vehicle_id",
        )
        .select("trip_id", "vehicle_id", "total_weight_kg", "capacity_kg")
        .withColumn(
            "occupancy_pct", ratio(F.col("total_weight_kg") * 100, "capacity_kg")
        )
    )


def _occupancy_band() -> Column:
    """Assign an occupancy band, avoiding division to keep comparisons exact. Null loads fall into the top band."""
    low, normal, optimal, overloaded = OCCUPANCY_BANDS
    load = F.col("total_weight_kg") * 100
    capacity = F.col("capacity_kg")
    conditions = {
        low: load < capacity * 30,
        normal: load <= capacity * 70,
        optimal: load <= capacity * 95,
    }
    return first_matching_label(conditions, otherwise=overloaded)


def occupancy_bands(occupancy: DataFrame) -> DataFrame:
    """Aggregate ``trip_occupancy`` output into a trip count and percentage for each non-empty band."""
    counts = occupancy.withColumn("band", _occupancy_band()).agg(
        F.count("*").alias("trips"),
        *(F.count_if(F.col("band") == band).alias(band) for band in OCCUPANCY_BANDS)
    )
    return (
        counts.unpivot("trips", None, "occupancy_band", "trip_count")
        .filter(F.col("trip_count") > 0)
        .select(
            "occupancy_band",
            label_sort_key("occupancy_band", OCCUPANCY_BANDS).alias("band_order"),
            "trip_count",
            percent_of_total("trip_count", "trips").alias("percentage"),
        )
    )


def find_double_bookings(trips: DataFrame) -> DataFrame:
    """Find trips that overlap other trips with the same vehicle or driver, and count the overlaps."""
    resources = F.stack(
        F.lit(2), F.lit("vehicle"), "vehicle_id", F.lit("driver"), "driver_id"
    )
    bookings = (
        get_trip_intervals(trips)
        .select(
            resources.alias("resource", "resource_id"),
            "trip_id",
            "starts_at",
            "ends_at",
        )
        .filter(F.isnotnull("resource_id"))
    )
    return (
        count_overlaps(bookings, ["resource_id", "resource"], "trip_id")
        .filter(F.col("others") > 0)
        .select(
            "resource",
            "trip_id",
            "resource_id",
            F.col("others").alias("overlapping_trips"),
        )
    )


def monthly_utilization(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute busy hours and utilization per vehicle and month, without double-counting overlapping trips."""
    bookings = (
        get_trip_intervals(trips)
        .filter(F.isnotnull("vehicle_id"))
        .withColumn("parts", F.lit(1))
    )
    busy_intervals = merge_intervals(bookings, "vehicle_id")

    first_month = month_start("starts_at")
    months_spanned = F.months_between(month_start("ends_at"), first_month).cast("int")
    micros_in_month = micros_between(
        F.greatest("starts_at", day_start("month")),
        F.least("ends_at", day_start(F.add_months("month", 1))),
    )
    calendar_hours = F.dayofmonth(F.last_day("month")) * 24
    return (
        busy_intervals.withColumn(
            "months_later", F.explode(F.sequence(F.lit(0), months_spanned))
        )
        .withColumn("month", F.add_months(first_month, "months_later"))
        .groupBy("vehicle_id", "month")
        .agg((F.sum(micros_in_month) / MICROS_PER_HOUR).alias("busy_hours"))
        .filter(F.col("busy_hours") > 0)
        .join(vehicles, "vehicle_id", "left_semi")
        .select(
            "vehicle_id",
            month_key("month").alias("month_key"),
            "busy_hours",
            (F.col("busy_hours") / calendar_hours).alias("utilization"),
        )
    )


def daily_peaks(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute departures and peak concurrent trips for each vehicle type and day with an active trip.

    Departures count as +1 and arrivals as -1, so the running total returns to zero between vehicle types. Each day
    starts with the previous day's closing count, which is forward-filled across days with no events.
    """
    deltas = (
        explode_boundaries(
            lookup(
                get_trip_intervals(trips),
                vehicles.select("vehicle_id", "vehicle_type"),
                "vehicle_id",
            )
        )
        .groupBy("vehicle_type", "instant")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("departures"),
        )
    )
    active_counts = compute_running_totals(
        deltas, ["vehicle_type", "instant"], {"under_way": "change"}
    ).rows
    event_days = active_counts.groupBy(
        "vehicle_type", F.to_date("instant").alias("day")
    ).agg(
        F.sum("departures").alias("departures"),
        F.max("under_way").alias("highest"),
        F.max_by("under_way", "instant").alias("closing"),
        F.min("instant").alias("first_change"),
    )

    # Each window partition has at most one row per calendar day.
    day_window = Window.partitionBy("vehicle_type").orderBy("day")
    opening_count = F.when(
        F.col("first_change") > day_start("day"), F.lag("closing").over(day_window)
    )
    fill_until = F.when(
        F.col("closing") > 0, F.date_sub(F.lead("day").over(day_window), 1)
    ).otherwise(F.col("day"))
    is_event_day = F.col("full_date") == F.col("day")
    return (
        event_days.withColumns(
            {
                "highest": F.greatest("highest", opening_count),
                "unchanged_until": fill_until,
            }
        )
        .withColumn("full_date", F.explode(F.sequence("day", "unchanged_until")))
        .select(
            "vehicle_type",
            "full_date",
            F.when(is_event_day, F.col("departures")).otherwise(0).alias("departures"),
            F.when(is_event_day, F.col("highest"))
            .otherwise(F.col("closing"))
            .alias("peak_trips"),
        )
        .filter(F.col("peak_trips") > 0)
    )


def _normalize_city_names(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: F.lower(F.trim(column)) for column in columns})


def infer_repositioning_moves(
    trips: DataFrame,
    routes: DataFrame,
    city_distances: DataFrame,
    pooled_vehicles: Sequence[int] = (),
) -> DataFrame:
    """Count, per city pair, how often a vehicle arrived in one city and started its next trip in the other.

    These moves are not recorded as trips. Canceled trips are skipped, and no move is inferred before or after a trip
    with an unknown route, or after one without a valid arrival time. City names are trimmed and lowercased for both
    comparison and output. Distances come from ``city_distances`` and are null for unlisted pairs.
    """
    eligible_trips = trips.filter(
        ~F.lower("status").eqNullSafe("cancelled")
        & ~F.col("vehicle_id").isin(*pooled_vehicles)
    )
    legs = lookup(
        eligible_trips,
        _normalize_city_names(routes, "origin_city", "destination_city"),
        "route_id",
        "left",
    ).select(
        "vehicle_id",
        "departure_datetime",
        "arrival_datetime",
        "trip_id",
        "origin_city",
        "destination_city",
    )
    previous = F.col("previous")
    moves = (
        get_consecutive_pairs(legs, "vehicle_id", ["departure_datetime", "trip_id"])
        .filter(
            previous["arrival_datetime"].between(
                previous["departure_datetime"], F.col("departure_datetime")
            )
        )
        .select("previous.destination_city", "origin_city")
        .toDF("origin_city", "destination_city")
        .filter(F.col("origin_city") != F.col("destination_city"))
        .groupBy("origin_city", "destination_city")
        .agg(F.count("*").alias("moves"))
    )
    moves_with_distances = with_listed_distances(
        moves, _normalize_city_names(city_distances, "city_a", "city_b")
    )
    empty_km = F.when(F.col("is_listed"), F.col("moves") * F.col("base_km")).cast(TOTAL)
    return moves_with_distances.select(*moves.columns, empty_km.alias("empty_km"))
