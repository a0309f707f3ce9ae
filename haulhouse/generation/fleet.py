"""Generate synthetic vehicles and drivers."""

from datetime import date
from itertools import count
from string import ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.columns import item_at
from haulhouse.functions.draws import RandomSampler
from haulhouse.functions.numbers import integer_divide
from haulhouse.functions.text import format_padded_code
from haulhouse.generation import names
from haulhouse.generation.ids import generate_row_ids, permute_id
from haulhouse.schemas import AMOUNT


class VehicleModel(NamedTuple):
    """A vehicle type and its sampling weight in the fleet mix."""

    name: str
    capacity_kg: int
    fuel_type: str
    weight: int


VEHICLE_MIX = (
    VehicleModel("Camión Grande", 5000, "diesel", 3),
    VehicleModel("Camión Mediano", 3000, "diesel", 3),
    VehicleModel("Van", 1500, "gasolina", 3),
    VehicleModel("Motocicleta", 50, "gasolina", 1),
)

ACTIVE_VEHICLE_SHARE = 0.9
ACTIVE_DRIVER_SHARE = 0.95

# Plates are letters followed by a number from 100 to 999. License numbers are digits with no leading zero.
PLATE_LETTERS = 3
LICENSE_DIGITS = 10
_PLATE_NUMBERS = range(100, 1000)

_DAYS_PER_YEAR = 365


def _random_date(
    as_of: date, sampler: RandomSampler, tag: str, min_days: int, max_days: int
) -> Column:
    """Sample a date ``min_days`` to ``max_days`` days after ``as_of``. Negative offsets give earlier dates."""
    return F.date_add(
        F.lit(as_of), sampler.integer(tag, min_days, max_days).cast("int")
    )


def _count_possible_plates(num_letters: int) -> int:
    return len(ascii_uppercase) ** num_letters * len(_PLATE_NUMBERS)


def required_plate_letters(num_vehicles: int) -> int:
    """Return the minimum letter count, at least ``PLATE_LETTERS``, that gives every vehicle a unique plate."""
    return next(
        length
        for length in count(PLATE_LETTERS)
        if _count_possible_plates(length) >= num_vehicles
    )


def _license_plate(seed: int, length: int) -> Column:
    """Generate a license plate with ``length`` letters that is unique per ``vehicle_id``."""
    plate_index = permute_id("vehicle_id", seed, _count_possible_plates(length))
    letter_indices = (
        integer_divide(plate_index, _count_possible_plates(i)) % len(ascii_uppercase)
        for i in range(length)
    )
    number = plate_index % len(_PLATE_NUMBERS) + _PLATE_NUMBERS.start
    return F.concat(
        *(item_at(ascii_uppercase, i) for i in letter_indices), number.cast("string")
    )


def generate_vehicles(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    as_of: date,
    plate_letters: int = PLATE_LETTERS,
) -> DataFrame:
    """Generate vehicles with unique, fixed-format plates, acquired in the five years before ``as_of``."""
    if num_rows > _count_possible_plates(plate_letters):
        raise ValueError(
            f"{num_rows} vehicles need plate_letters of {required_plate_letters(num_rows)}, not {plate_letters}"
        )
    sampler = RandomSampler(seed, "vehicle_id")
    model_index = sampler.weighted_choice(
        "type", {index: model.weight for index, model in enumerate(VEHICLE_MIX)}
    )
    is_active = sampler.chance("vehicle in service", ACTIVE_VEHICLE_SHARE)
    return generate_row_ids(spark, num_rows, "vehicle_id").withColumns(
        {
            "license_plate": _license_plate(seed, plate_letters),
            "vehicle_type": item_at([model.name for model in VEHICLE_MIX], model_index),
            "capacity_kg": item_at(
                [model.capacity_kg for model in VEHICLE_MIX], model_index
            ).cast(AMOUNT),
            "fuel_type": item_at(
                [model.fuel_type for model in VEHICLE_MIX], model_index
            ),
            "acquisition_date": _random_date(
                as_of, sampler, "acquired", -5 * _DAYS_PER_YEAR, -1
            ),
            "status": F.when(is_active, "active").otherwise("maintenance"),
        }
    )


def generate_drivers(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    as_of: date,
    license_digits: int = LICENSE_DIGITS,
) -> DataFrame:
    """Generate drivers hired a week to five years before ``as_of``, with unique licenses expiring within three years."""
    license_range = range(10 ** (license_digits - 1), 10**license_digits)
    if num_rows > len(license_range):
        raise ValueError(
            f"{num_rows} drivers need more license_digits than {license_digits}"
        )
    sampler = RandomSampler(seed, "driver_id")
    license_number = (
        permute_id("driver_id", seed, len(license_range)) + license_range.start
    )
    is_active = sampler.chance("driver in service", ACTIVE_DRIVER_SHARE)
    return generate_row_ids(spark, num_rows, "driver_id").withColumns(
        {
            "employee_code": format_padded_code("EMP", "driver_id", digits=4),
            "first_name": names.random_given_name(sampler),
            "last_name": names.random_family_name(sampler),
            "license_number": license_number.cast("string"),
            "license_expiry": _random_date(
                as_of, sampler, "expiry", 1, 3 * _DAYS_PER_YEAR
            ),
            "phone": format_padded_code(
                "3", sampler.integer("phone", 0, 10**9 - 1), digits=9
            ),
            "hire_date": _random_date(as_of, sampler, "hired", -5 * _DAYS_PER_YEAR, -7),
            "status": F.when(is_active, "active").otherwise("inactive"),
        }
    )
