"""Generate synthetic deliveries for completed trips."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.draws import RandomSampler
from haulhouse.generation import names
from haulhouse.operators.ordering import compute_running_totals
from haulhouse.plans.trips import completed_trip_destinations, filter_positive_duration
from haulhouse.schemas import AMOUNT

# Sampling weights for the number of stops per trip.
STOP_COUNT_WEIGHTS = {2: 1, 3: 2, 4: 4, 5: 2, 6: 1}

PACKAGED_SHARE_OF_LOAD = 0.95
LIGHTEST_PACKAGE_KG = 0.5

USUAL_DELAY_SHARE = 0.9
USUAL_DELAY_MINUTES = (0, 30)
LONG_DELAY_MINUTES = (60, 180)

SIGNED_SHARE = 0.95


def plan_stops(trips: DataFrame, routes: DataFrame, seed: int) -> DataFrame:
    """Select completed trips with a positive duration and non-null weight, and assign a random ``stops`` count."""
    valid_trips = filter_positive_duration(
        completed_trip_destinations(trips, routes)
    ).filter(F.isnotnull("total_weight_kg"))
    return valid_trips.withColumn(
        "stops",
        RandomSampler(seed, "trip_id").weighted_choice("stops", STOP_COUNT_WEIGHTS),
    )


def allocate_weight(planned_trips: DataFrame, seed: int) -> DataFrame:
    """Explode trips into one row per ``stop_number``, allocating the load in proportion to exponential samples.

    All of a trip's samples are generated before the explode, so summing them needs no window function.
    """
    sampler = RandomSampler(seed, "trip_id")
    shares = F.slice(
        F.array(
            *(
                sampler.exponential(f"weight {stop}")
                for stop in range(max(STOP_COUNT_WEIGHTS))
            )
        ),
        1,
        "stops",
    )
    kg_per_share = (
        F.col("total_weight_kg")
        * PACKAGED_SHARE_OF_LOAD
        / F.aggregate("shares", F.lit(0.0), F.try_add)
    )
    weight = F.greatest(
        F.col("share") * F.col("kg_per_share"), F.lit(LIGHTEST_PACKAGE_KG)
    )
    return (
        planned_trips.withColumn("shares", shares)
        .withColumn("kg_per_share", kg_per_share)
        .select("*", F.posexplode("shares").alias("position", "share"))
        .select(
            *planned_trips.columns,
            (F.col("position") + 1).alias("stop_number"),
            weight.cast(AMOUNT).alias("package_weight_kg"),
        )
    )


def schedule_deliveries(stops: DataFrame, sampler: RandomSampler) -> DataFrame:
    """Schedule each stop at the midpoint of its trip segment and add a random delay to get the delivery time.

    Delivery times after the trip's arrival are reset to five minutes before arrival. Any that then fall before
    departure are reset to 30 minutes after departure.
    """
    departure = F.col("departure_datetime")
    arrival = F.col("arrival_datetime")
    progress = (F.col("stop_number") - 0.5) / F.col("stops")
    delay_minutes = F.when(
        sampler.chance("punctual", USUAL_DELAY_SHARE),
        sampler.integer("usual delay", *USUAL_DELAY_MINUTES),
    ).otherwise(sampler.integer("long delay", *LONG_DELAY_MINUTES))
    delivered_at = F.col("delivered_datetime")
    return (
        stops.withColumn(
            "scheduled_datetime", departure + (arrival - departure) * progress
        )
        .withColumn(
            "delivered_datetime",
            F.col("scheduled_datetime") + F.lit(timedelta(minutes=1)) * delay_minutes,
        )
        .withColumn(
            "delivered_datetime",
            F.when(delivered_at > arrival, arrival - timedelta(minutes=5)).otherwise(
                delivered_at
            ),
        )
        .withColumn(
            "delivered_datetime",
            F.when(
                delivered_at < departure, departure + timedelta(minutes=30)
            ).otherwise(delivered_at),
        )
    )


def generate_deliveries(planned_trips: DataFrame, seed: int, as_of: date) -> DataFrame:
    """Generate one delivery per stop from the output of ``plan_stops``, retaining the trip columns."""
    sampler = RandomSampler(seed, "trip_id", "stop_number")
    return schedule_deliveries(
        allocate_weight(planned_trips, seed), sampler
    ).withColumns(
        {
            "tracking_number": F.concat_ws(
                "-", F.lit(f"PK{as_of.year}"), "trip_id", "stop_number"
            ),
            "customer_name": names.random_person_name(sampler),
            "delivery_address": names.random_address(sampler, "destination_city"),
            "delivery_status": F.lit("delivered"),
            "recipient_signature": sampler.chance("signed", SIGNED_SHARE),
        }
    )


def generate_deliveries_with_ids(
    planned_trips: DataFrame, seed: int, as_of: date
) -> DataFrame:
    """Generate deliveries with a gapless ``delivery_id`` in (trip, stop) order. Only the trips need to be sorted."""
    trips = compute_running_totals(
        planned_trips, ["trip_id"], {"last_id": "stops"}
    ).rows
    delivery_id = F.col("last_id") - F.col("stops") + F.col("stop_number")
    return generate_deliveries(trips, seed, as_of).withColumn(
        "delivery_id", delivery_id
    )
