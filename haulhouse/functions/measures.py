"""Business measures for deliveries and trips, expressed over the operational tables' columns.

Loads, reports, streams and models all share these definitions to keep their results consistent.
"""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulhouse.functions.numbers import round_half_even
from haulhouse.functions.times import hours_between, minutes_between
from haulhouse.schemas import AMOUNT


@dataclass(frozen=True)
class BusinessTerms:
    """The company's prices and service limits."""

    base_fee: int | Decimal = 20_000
    fee_per_kg: int | Decimal = 500
    fuel_price: int | Decimal = 5_000
    tolerance_minutes: int = 30
    weight_limit_kg: int = 10_000


STANDARD_TERMS = BusinessTerms()


def has_valid_weight(terms: BusinessTerms = STANDARD_TERMS) -> Column:
    """Check whether the package weight is positive and below the limit; null if the weight is missing."""
    weight = F.col("package_weight_kg")
    return (weight > 0) & (weight < terms.weight_limit_kg)


def lateness_minutes() -> Column:
    """Return signed, unrounded minutes from the scheduled to the actual delivery time; null if either is missing."""
    return minutes_between("scheduled_datetime", "delivered_datetime")


def delivery_time_minutes() -> Column:
    """Return lateness rounded to two decimals. Despite its name, this is not a travel time."""
    return round_half_even(lateness_minutes())


def delay_minutes() -> Column:
    """Return lateness rounded to two decimals, or 0 for early or undelivered packages."""
    return F.greatest(delivery_time_minutes(), F.lit(0.0))


def is_on_time(terms: BusinessTerms = STANDARD_TERMS) -> Column:
    """Check whether the delay is within tolerance. Undelivered packages have zero delay and count as on time."""
    return delay_minutes() <= terms.tolerance_minutes


def deadline(terms: BusinessTerms = STANDARD_TERMS) -> Column:
    """Return the scheduled delivery time plus the tolerance."""
    return F.col("scheduled_datetime") + timedelta(minutes=terms.tolerance_minutes)


def revenue_per_delivery(terms: BusinessTerms = STANDARD_TERMS) -> Column:
    """Return revenue per package as an exact decimal, regardless of delivery status."""
    return (F.col("package_weight_kg") * terms.fee_per_kg + terms.base_fee).try_cast(
        AMOUNT
    )


def trip_hours() -> Column:
    """Return signed, unrounded hours from departure to arrival."""
    return hours_between("departure_datetime", "arrival_datetime")


def trip_duration_hours() -> Column:
    """Return trip duration in hours, rounded to two decimals; null unless the rounded value is positive."""
    hours = round_half_even(trip_hours())
    return F.when(hours > 0, hours)


def deliveries_per_hour() -> Column:
    """Divide ``deliveries_in_trip`` by the rounded trip duration; 0 if undefined."""
    return F.zeroifnull(
        round_half_even(F.col("deliveries_in_trip") / trip_duration_hours())
    )


def fuel_efficiency() -> Column:
    """Return route kilometers per liter of fuel consumed on the trip; 0 if undefined."""
    return F.zeroifnull(
        round_half_even(
            F.try_divide(F.col("distance_km").cast("double"), "fuel_consumed_liters")
        )
    )


def trip_cost(terms: BusinessTerms = STANDARD_TERMS) -> Column:
    """Return a trip's fuel and toll cost as an exact decimal. Null amounts are treated as 0."""
    return F.zeroifnull("fuel_consumed_liters") * terms.fuel_price + F.zeroifnull(
        "toll_cost"
    )


def cost_per_delivery(terms: BusinessTerms = STANDARD_TERMS) -> Column:
    """Divide the trip cost by ``deliveries_in_trip``, using double precision."""
    cost = F.zeroifnull("fuel_consumed_liters").cast(
        "double"
    ) * terms.fuel_price + F.zeroifnull("toll_cost")
    return round_half_even(cost / F.col("deliveries_in_trip"))
