"""Trip duration prediction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.measures import trip_hours
from haulhouse.functions.numbers import clip
from haulhouse.functions.times import local_timestamp_literal
from haulhouse.models.effects import EffectsModel
from haulhouse.models.features import traffic_features
from haulhouse.plans.trips import filter_completed, filter_positive_duration

# Clip the actual-to-planned duration ratio for training, so that a few mistyped timestamps do not skew the fit.
DURATION_RATIO_BOUNDS = (0.6, 1.7)


def duration_model(folder: str) -> EffectsModel:
    """Build a model of the log ratio of actual trip duration to the route's estimated duration."""
    duration_ratio = clip(
        trip_hours() / F.col("estimated_duration_hours"), *DURATION_RATIO_BOUNDS
    )
    return EffectsModel(
        folder,
        F.ln(duration_ratio),
        traffic_features(),
        ids=["route_id", "driver_id"],
        prior_rows=2,
    )


def with_predicted_hours(described: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_hours`` from the saved model to enriched trips, including those still in progress."""
    hours = F.col("estimated_duration_hours") * F.exp("estimate")
    return (
        duration_model(folder)
        .score(described)
        .withColumn("predicted_hours", hours)
        .drop("estimate")
    )


def backtest(described: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train on completed trips that arrived before the cutoff and predict durations for those departing from then on.

    The baseline is the route's fixed estimate, which is also the prediction when there is no training data.
    """
    valid_trips = filter_positive_duration(filter_completed(described)).filter(
        F.col("estimated_duration_hours") > 0
    )
    duration_model(folder).train(
        valid_trips.filter(F.col("arrival_datetime") < local_timestamp_literal(cutoff))
    )
    test_trips = valid_trips.filter(
        F.col("departure_datetime") >= local_timestamp_literal(cutoff)
    )
    return with_predicted_hours(test_trips, folder).select(
        "trip_id",
        trip_hours().alias("actual_hours"),
        F.col("estimated_duration_hours").cast("double").alias("baseline_hours"),
        "predicted_hours",
    )
