"""Fuel consumption model for trips."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.numbers import clip, integer_divide, ratio, round_half_even
from haulhouse.functions.times import local_timestamp_literal
from haulhouse.models.effects import EffectsModel
from haulhouse.plans.trips import filter_completed_with_fuel

# Clip values to these bounds so that outliers from mistyped amounts and dates do not distort the fit.
LITERS_PER_KM_BOUNDS = (0.03, 1.0)
LOAD_FACTOR_BOUNDS = (0, 2)
AGE_YEARS_BOUNDS = (0, 30)


def fuel_model(folder: str) -> EffectsModel:
    """Build the model that predicts the log of a trip's liters per kilometer."""
    liters_per_km = clip(
        ratio("fuel_consumed_liters", "distance_km"), *LITERS_PER_KM_BOUNDS
    )
    load_factor = clip(
        round_half_even(ratio("total_weight_kg", "capacity_kg")), *LOAD_FACTOR_BOUNDS
    )
    age_years = clip(
        integer_divide(F.datediff("departure_datetime", "acquisition_date"), 365),
        *AGE_YEARS_BOUNDS
    )
    features = {
        "vehicle_kind": F.col("vehicle_kind"),
        "in_town": (F.col("origin_city") == F.col("destination_city")).cast("int"),
        "load_share": load_factor,
        "load_unknown": load_factor.isNull().cast("int"),
        "age_years": age_years,
        "age_unknown": age_years.isNull().cast("int"),
    }
    return EffectsModel(
        folder,
        F.ln(liters_per_km),
        features,
        ids=["route_id", "vehicle_id"],
        prior_rows=20,
    )


def with_predicted_liters(described: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_liters`` to enriched trips using the saved model. Planned trips can be scored too."""
    predicted_liters = F.col("distance_km") * F.exp("estimate")
    return (
        fuel_model(folder)
        .score(described)
        .withColumn("predicted_liters", predicted_liters)
        .drop("estimate")
    )


def backtest(described: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train on completed trips that departed before the cutoff, and predict fuel use for the later ones.

    The baseline is a single fleet-wide rate per kilometer. The result is empty if there is no training data.
    """
    valid_trips = filter_completed_with_fuel(described).filter(
        (F.col("distance_km") > 0) & F.isnotnull("vehicle_type")
    )
    is_before_cutoff = F.col("departure_datetime") < local_timestamp_literal(cutoff)
    train_trips = valid_trips.filter(is_before_cutoff)
    is_trained = fuel_model(folder).train(train_trips)
    fleet_rate = train_trips.agg(
        ratio(F.sum("fuel_consumed_liters"), F.sum("distance_km"))
    ).scalar()
    return with_predicted_liters(
        valid_trips.filter(~is_before_cutoff & F.lit(is_trained)), folder
    ).select(
        "trip_id",
        "fuel_consumed_liters",
        (F.col("distance_km") * fleet_rate).alias("baseline_liters"),
        "predicted_liters",
    )
