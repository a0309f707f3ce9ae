"""Graph searches on the route network: shortest paths over routes and earliest arrivals over completed trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.times import day_start, hour_start, hours_between
from haulhouse.operators.frames import select_with_flag, union_all
from haulhouse.operators.graphs import propagate_min_labels
from haulhouse.operators.joins import lookup
from haulhouse.plans.trips import filter_completed, filter_positive_duration
from haulhouse.schemas import TOTAL
from haulhouse.sources.scratch import scratch_space


def _routes_to_edges(routes: DataFrame) -> DataFrame:
    """Convert routes to directed edges from ``city`` to ``next_city``."""
    return routes.withColumnsRenamed(
        {"origin_city": "city", "destination_city": "next_city"}
    )


def _find_shortest_paths(routes: DataFrame) -> DataFrame:
    """Find ``shortest_km`` for each ``origin_city`` and ``city``, breaking ties by fewest ``legs``.

    The search is bounded by the length of the origin's longest direct route.
    """
    edges = _routes_to_edges(routes).select("city", "next_city", "distance_km")

    def extend_paths(paths: DataFrame) -> DataFrame:
        extended_paths = lookup(paths, edges, "city").withColumns(
            {
                "city": F.col("next_city"),
                "shortest_km": (F.col("shortest_km") + F.col("distance_km")).cast(
                    TOTAL
                ),
                "legs": F.col("legs") + 1,
            }
        )
        # Prune paths longer than every direct route from their origin, since they cannot improve on any of them.
        return extended_paths.filter(
            (F.col("shortest_km") <= F.col("reach_km"))
            & (F.col("city") != F.col("origin_city"))
        )

    max_distances = routes.groupBy("origin_city").agg(
        F.max("distance_km").alias("reach_km")
    )
    direct_paths = lookup(routes, max_distances, "origin_city").withColumns(
        {
            "city": F.col("destination_city"),
            "shortest_km": F.col("distance_km").cast(TOTAL),
            "legs": F.lit(1),
        }
    )
    return propagate_min_labels(
        direct_paths,
        ["origin_city", "reach_km", "city"],
        ["shortest_km", "legs"],
        extend_paths,
    )


def find_detours(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Compare each route with the shortest path between its two cities and compute the excess distance driven."""
    valid_routes = routes.filter(
        (F.col("distance_km") > 0) & (F.col("origin_city") != F.col("destination_city"))
    )
    shortest_paths = _find_shortest_paths(valid_routes).withColumnRenamed(
        "city", "destination_city"
    )
    trip_counts = (
        filter_completed(trips)
        .groupBy("route_id")
        .agg(F.count("*").alias("completed_trips"))
    )
    excess_km = F.col("completed_trips") * (F.col("distance_km") - F.col("shortest_km"))
    return (
        lookup(valid_routes, shortest_paths, ["origin_city", "destination_city"])
        .join(trip_counts, "route_id", "left")
        .select("route_id", "distance_km", "shortest_km", "legs", "completed_trips")
        .fillna({"completed_trips": 0})
        .withColumn("excess_km", excess_km.cast(TOTAL))
    )


def _get_pruned_legs(trips: DataFrame, routes: DataFrame, hub: str) -> DataFrame:
    """Return completed trips as legs from ``city`` to ``next_city``, with their departure ``day``.

    A leg is pruned if another on the same edge departs later in the same hour and arrives no later. This removes
    the most rows from high-traffic edges.
    """
    city = F.col("city")
    next_city = F.col("next_city")
    edges = _routes_to_edges(routes).filter(
        (city == hub) | ((next_city != city) & (next_city != hub))
    )
    fastest_legs = (
        lookup(filter_positive_duration(filter_completed(trips)), edges, "route_id")
        .groupBy("city", "next_city", F.col("departure_datetime").alias("leaves_at"))
        .agg(F.min("arrival_datetime").alias("arrives_at"))
    )
    later_departures_window = (
        Window.partitionBy("city", "next_city", hour_start("leaves_at"))
        .orderBy(F.desc("leaves_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fastest_legs.withColumn(
            "by_waiting", F.min("arrives_at").over(later_departures_window)
        )
        .filter(F.isnull("by_waiting") | (F.col("arrives_at") < F.col("by_waiting")))
        .select(
            "city",
            "next_city",
            F.to_date("leaves_at").alias("day"),
            "leaves_at",
            "arrives_at",
        )
    )


def _build_timetable(legs: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Build the outbound connections for each city and day where a parcel can start or arrive.

    Connections include that day's legs and, for each neighboring city, one end-of-day departure with the earliest
    arrival among legs on later days. Each parcel therefore joins to a single day's rows, regardless of wait time.
    """
    legs = legs.filter(F.col("city") != F.col("next_city"))
    city_days = start_nodes.union(
        legs.select("next_city", F.to_date("arrives_at"))
    ).distinct()
    wait_edges = select_with_flag(
        lookup(city_days, legs.select("city", "next_city").distinct(), "city"),
        "is_wait",
        "*",
    )
    later_days_window = (
        Window.partitionBy("city", "next_city")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overnight_legs = (
        union_all([legs, wait_edges])
        .groupBy("city", "next_city", "day")
        .agg(
            F.min("arrives_at").alias("best_of_day"),
            F.bool_or("is_wait").alias("is_wait"),
        )
        .withColumn("leaves_at", day_start(F.date_add("day", 1)))
        .withColumn("arrives_at", F.min("best_of_day").over(later_days_window))
        .filter(F.col("is_wait") & F.isnotnull("arrives_at"))
    )
    return legs.unionByName(overnight_legs.select(legs.columns))


def earliest_arrivals(trips: DataFrame, routes: DataFrame, hub: str) -> DataFrame:
    """Compute a parcel's earliest arrival at each city from the hub, for each date with a hub departure."""
    with scratch_space(trips.sparkSession) as scratch:
        legs = scratch.write(_get_pruned_legs(trips, routes, hub)).rows
        start_nodes = legs.filter(F.col("city") == hub).select("city", "day").distinct()
        timetable = scratch.write(_build_timetable(legs, start_nodes)).rows

        def extend_paths(arrivals: DataFrame) -> DataFrame:
            return (
                lookup(
                    timetable,
                    arrivals.withColumn("day", F.to_date("earliest_arrival")),
                    ["city", "day"],
                )
                .filter(F.col("leaves_at") >= F.col("earliest_arrival"))
                .withColumns(
                    {
                        "city": F.col("next_city"),
                        "earliest_arrival": F.col("arrives_at"),
                    }
                )
            )

        initial_arrivals = start_nodes.withColumns(
            {"start_date": F.col("day"), "earliest_arrival": day_start("day")}
        )
        best_arrivals = propagate_min_labels(
            initial_arrivals, ["start_date", "city"], ["earliest_arrival"], extend_paths
        )
    transit_hours = hours_between(day_start("start_date"), "earliest_arrival")
    return best_arrivals.filter(F.col("city") != hub).withColumn(
        "transit_hours", transit_hours
    )
