"""Generate maintenance records from each vehicle's trip history."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.columns import item_at
from haulhouse.functions.draws import RandomSampler
from haulhouse.functions.numbers import integer_divide
from haulhouse.functions.times import whole_days_between
from haulhouse.generation import names
from haulhouse.operators.ordering import compute_running_totals
from haulhouse.plans.trips import vehicle_trip_stats
from haulhouse.schemas import AMOUNT


class ServiceType(NamedTuple):
    """A service type with its base cost and the number of days until the next service is due."""

    name: str
    base_cost: int
    days_to_next: int


SERVICE_TYPES = (
    ServiceType("Cambio de aceite", 150_000, 30),
    ServiceType("Revisión de frenos", 250_000, 60),
    ServiceType("Cambio de llantas", 450_000, 90),
    ServiceType("Mantenimiento general", 350_000, 45),
    ServiceType("Revisión de motor", 500_000, 60),
    ServiceType("Alineación y balanceo", 180_000, 30),
)

TRIPS_PER_SERVICE = 20
COST_FACTOR = (0.8, 1.2)

_SERVICES_PER_BLOCK = 1_000


def plan_services(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the service count (``services``), first trip date and whole days in use for each vehicle with trips."""
    return (
        vehicle_trip_stats(vehicles, trips)
        .filter(F.col("trip_count") > 0)
        .select(
            "vehicle_id",
            F.greatest(integer_divide("trip_count", TRIPS_PER_SERVICE), F.lit(1)).alias(
                "services"
            ),
            F.to_date("first_trip").alias("first_day"),
            whole_days_between("first_trip", "last_trip").alias("days_in_use"),
        )
    )


def _explode_services(service_plan: DataFrame) -> DataFrame:
    """Explode to one row per service, repartitioning by block to avoid skew from vehicles with many trips."""
    block_starts = F.sequence(F.lit(1), "services", F.lit(_SERVICES_PER_BLOCK))
    service_numbers = F.sequence(
        "block_start",
        F.least(F.col("block_start") + _SERVICES_PER_BLOCK - 1, "services"),
    )
    return (
        service_plan.withColumn("block_start", F.explode(block_starts))
        .repartition("vehicle_id", "block_start")
        .select(
            *service_plan.columns, F.explode(service_numbers).alias("service_number")
        )
    )


def generate_maintenance(service_plan: DataFrame, seed: int) -> DataFrame:
    """Expand ``plan_services`` output to records evenly spaced over each vehicle's usage period; keep its columns."""
    sampler = RandomSampler(seed, "vehicle_id", "service_number")
    type_index = sampler.integer("service type", 0, len(SERVICE_TYPES) - 1)
    type_name = item_at(
        [service_type.name for service_type in SERVICE_TYPES], type_index
    )
    base_cost = item_at(
        [service_type.base_cost for service_type in SERVICE_TYPES], type_index
    )
    days_to_next = item_at(
        [service_type.days_to_next for service_type in SERVICE_TYPES], type_index
    )

    day_offset = integer_divide(
        F.col("days_in_use") * F.col("service_number"), F.col("services") + 1
    )
    maintenance_date = F.date_add("first_day", day_offset.cast("int"))
    return _explode_services(service_plan).withColumns(
        {
            "maintenance_date": maintenance_date,
            "maintenance_type": type_name,
            "description": F.concat(
                type_name, F.lit(" programado para "), maintenance_date.cast("string")
            ),
            "cost": (base_cost * sampler.uniform("cost", *COST_FACTOR)).cast(AMOUNT),
            "next_maintenance_date": F.date_add(maintenance_date, days_to_next),
            "performed_by": names.random_person_name(sampler),
        }
    )


def generate_maintenance_with_ids(service_plan: DataFrame, seed: int) -> DataFrame:
    """Generate maintenance records with a gapless ``maintenance_id``, ordered by vehicle and service number."""
    plan_with_last_id = compute_running_totals(
        service_plan, ["vehicle_id"], {"last_id": "services"}
    ).rows
    maintenance_id = F.col("last_id") - F.col("services") + F.col("service_number")
    return generate_maintenance(plan_with_last_id, seed).withColumn(
        "maintenance_id", maintenance_id
    )
