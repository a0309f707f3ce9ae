"""Generate the route network between all cities in the city distances table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.draws import RandomSampler
from haulhouse.functions.numbers import HUNDREDTH, clip, integer_divide
from haulhouse.functions.text import format_padded_code
from haulhouse.generation.ids import generate_row_ids
from haulhouse.operators.joins import lookup
from haulhouse.operators.ordering import number_rows
from haulhouse.plans.trips import with_listed_distances
from haulhouse.schemas import AMOUNT, RATE

ROUTES_PER_LINK = 2
ROUTES_PER_HUB_LINK = 3
DISTANCE_SPREAD_KM = 50
SPEED_KMH = (60, 80)
TOLL_PER_100_KM = 15_000

# Maximum value that fits in the distance column, in hundredths of a kilometer.
_MAX_HUNDREDTHS = 10**10 - 1


def _generate_city_pairs(city_distances: DataFrame) -> DataFrame:
    """Return every (``origin_city``, ``destination_city``) pair of distinct cities.

    The network is a complete graph. Each pair's city indices are derived from a sequential ID and joined to the city
    names, so pairs are distributed evenly across tasks and no join increases the row count.
    """
    distinct_cities = city_distances.select(
        F.explode(F.array("city_a", "city_b")).alias("city")
    ).distinct()
    cities, num_cities = number_rows(distinct_cities, ["city"], "number", start=0)
    num_destinations = max(num_cities - 1, 1)
    origin_index = integer_divide(F.col("link") - 1, num_destinations)
    destination_index = (origin_index + 1 + F.col("link") % num_destinations) % (
        num_destinations + 1
    )
    city_pairs = generate_row_ids(
        cities.sparkSession, num_cities * (num_cities - 1), "link"
    ).select(origin_index.alias("origin"), destination_index.alias("destination"))
    for endpoint in ("origin", "destination"):
        city_pairs = lookup(
            city_pairs, cities.toDF(f"{endpoint}_city", endpoint), endpoint
        ).drop(endpoint)
    return city_pairs


def _random_distance_km(sampler: RandomSampler) -> Column:
    """Sample a positive distance uniformly within ``DISTANCE_SPREAD_KM`` of ``base_km``, or return 1 if none exists."""
    base_km = F.col("base_km")
    min_hundredths, max_hundredths = (
        clip((base_km + offset) * 100, 1, _MAX_HUNDREDTHS).cast("bigint")
        for offset in (-DISTANCE_SPREAD_KM, DISTANCE_SPREAD_KM)
    )
    sampled_km = sampler.integer("distance", min_hundredths, max_hundredths) * HUNDREDTH
    return F.when(base_km > -DISTANCE_SPREAD_KM, sampled_km).otherwise(1).cast(AMOUNT)


def generate_routes(city_distances: DataFrame, hub: str, seed: int) -> DataFrame:
    """Generate two routes per ordered city pair, or three if either city is the hub."""
    is_hub_link = (F.col("origin_city") == hub) | (F.col("destination_city") == hub)
    num_alternatives = F.when(is_hub_link, ROUTES_PER_HUB_LINK).otherwise(
        ROUTES_PER_LINK
    )
    routes = with_listed_distances(
        _generate_city_pairs(city_distances), city_distances
    ).withColumn("alternative", F.explode(F.sequence(F.lit(1), num_alternatives)))
    routes_with_ids = number_rows(
        routes, ["origin_city", "destination_city", "alternative"], "route_id"
    ).rows

    sampler = RandomSampler(seed, "route_id")
    duration_hours = F.col("distance_km") / sampler.uniform("speed", *SPEED_KMH)
    toll_cost = integer_divide("distance_km", 100) * TOLL_PER_100_KM
    return routes_with_ids.withColumn(
        "distance_km", _random_distance_km(sampler)
    ).select(
        "route_id",
        format_padded_code("R", "route_id", digits=3).alias("route_code"),
        "origin_city",
        "destination_city",
        "base_km",
        "distance_km",
        duration_hours.try_cast(RATE).alias("estimated_duration_hours"),
        toll_cost.try_cast(AMOUNT).alias("toll_cost"),
    )
