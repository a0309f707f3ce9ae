"""Generate two years of trips for a given fleet and route network."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.draws import RandomSampler
from haulhouse.functions.numbers import integer_divide
from haulhouse.functions.times import day_start, local_timestamp_literal
from haulhouse.generation.ids import generate_row_ids
from haulhouse.operators.frames import run_concurrently
from haulhouse.operators.joins import lookup
from haulhouse.operators.ordering import number_rows
from haulhouse.plans.trips import filter_active
from haulhouse.schemas import AMOUNT

TRIP_DAYS = 730

# Sampling weight for each departure hour: low at night, with morning and afternoon peaks.
DEPARTURE_HOUR_WEIGHTS = (
    dict.fromkeys(range(24), 2)
    | dict.fromkeys(range(6, 20), 6)
    | dict.fromkeys(range(8, 12), 8)
    | dict.fromkeys(range(14, 18), 7)
)

# Sampling ranges for the actual-to-estimated duration ratio, fuel use per km, and load-to-capacity ratio.
DURATION_FACTOR = (0.8, 1.3)
LITERS_PER_KM = (0.08, 0.15)
LOAD_FACTOR = (0.4, 0.9)


def _join_random_candidates(
    df: DataFrame, candidates: Mapping[str, DataFrame], sampler: RandomSampler
) -> DataFrame:
    """Join each row to one uniformly sampled row from each table in ``candidates``, which maps key column to table.

    Candidates are numbered and joined on a random row number, so they need not be small enough to broadcast.
    """
    numbering_tasks = (
        partial(number_rows, table, [key], "pick") for key, table in candidates.items()
    )
    for key, (numbered_df, size) in zip(
        candidates, run_concurrently(df.sparkSession, *numbering_tasks), strict=True
    ):
        keyed_df = df.withColumn("pick", sampler.integer(key, 1, max(size, 1)))
        df = lookup(keyed_df, numbered_df, "pick").drop("pick")
    return df


def generate_trips(
    vehicles: DataFrame,
    drivers: DataFrame,
    routes: DataFrame,
    size: int,
    seed: int,
    as_of: date,
) -> DataFrame:
    """Generate trips evenly over the two years before ``as_of``, each with a random eligible vehicle, driver and route.

    Double bookings are allowed. Trips that have not arrived by ``as_of`` are marked in progress. The result is empty
    if there is no eligible vehicle, driver or route.
    """
    sampler = RandomSampler(seed, "trip_id")
    valid_routes = routes.filter(
        (F.col("distance_km") > 0) & (F.col("estimated_duration_hours") > 0)
    )
    candidates = {
        "vehicle_id": filter_active(vehicles)
        .filter(F.col("capacity_kg") > 0)
        .select("vehicle_id", "capacity_kg"),
        "driver_id": filter_active(drivers).select("driver_id"),
        "route_id": valid_routes.select(
            "route_id", "distance_km", "estimated_duration_hours"
        ),
    }
    assignments = _join_random_candidates(
        generate_row_ids(vehicles.sparkSession, size, "trip_id"), candidates, sampler
    )

    day_offset = integer_divide((F.col("trip_id") - 1) * TRIP_DAYS, max(size, 1)).cast(
        "int"
    )
    time_of_day = F.make_dt_interval(
        hours=sampler.weighted_choice("hour", DEPARTURE_HOUR_WEIGHTS),
        mins=sampler.integer("minute", 0, 59).cast("int"),
    )
    duration_seconds = F.rint(
        F.col("estimated_duration_hours")
        * sampler.uniform("duration", *DURATION_FACTOR)
        * 3600
    )
    scheduled_trips = (
        assignments.withColumn(
            "departure_date",
            F.date_add(F.lit(as_of - timedelta(days=TRIP_DAYS)), day_offset),
        )
        .withColumn("departure_datetime", day_start("departure_date") + time_of_day)
        .withColumn(
            "due",
            F.col("departure_datetime")
            + F.lit(timedelta(seconds=1)) * duration_seconds.cast("bigint"),
        )
    )

    has_arrived = F.col("due") < local_timestamp_literal(as_of)
    return scheduled_trips.select(
        "trip_id",
        *candidates,
        "departure_date",
        "departure_datetime",
        F.when(has_arrived, F.col("due")).alias("arrival_datetime"),
        (F.col("distance_km") * sampler.uniform("fuel", *LITERS_PER_KM))
        .cast(AMOUNT)
        .alias("fuel_consumed_liters"),
        (F.col("capacity_kg") * sampler.uniform("load", *LOAD_FACTOR))
        .cast(AMOUNT)
        .alias("total_weight_kg"),
        F.when(has_arrived, "completed").otherwise("in_progress").alias("status"),
    )
