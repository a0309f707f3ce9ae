"""Two-stage model that predicts late deliveries at departure time.

The first stage predicts a trip's *slip*: hours of delay per hour of travel. A logistic regression then converts the
slip and the time from departure to a package's scheduled delivery into a probability.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.measures import STANDARD_TERMS, BusinessTerms, is_on_time
from haulhouse.functions.numbers import clip
from haulhouse.functions.times import hours_between, local_timestamp_literal
from haulhouse.models.effects import EffectsModel
from haulhouse.models.features import traffic_features
from haulhouse.operators.joins import lookup
from haulhouse.sources.scratch import checkpoint_df, scratch_space

# Clip values to these bounds so that outliers from mistyped timestamps do not distort the fit.
HOURS_INTO_TRIP_BOUNDS = (0, 72)
DELAY_HOURS_BOUNDS = (-12, 12)
SLIP_BOUNDS = (-0.4, 0.6)

DEFAULT_PROBABILITY = 0.5


def _slip_model(folder: str) -> EffectsModel:
    slip = clip(
        F.col("hours_behind") / F.greatest("hours_into_trip", F.lit(1.0)), *SLIP_BOUNDS
    )
    return EffectsModel(
        f"{folder}/slip",
        slip,
        traffic_features(),
        ids=["route_id", "driver_id"],
        prior_rows=4,
    )


def _predict_trip_slip(described: DataFrame, folder: str) -> DataFrame:
    scored = _slip_model(folder).score(described)
    return scored.select(
        "trip_id", "departure_datetime", clip("estimate", *SLIP_BOUNDS).alias("slip")
    )


def _hours_into_trip() -> Column:
    return clip(
        hours_between("departure_datetime", "scheduled_datetime"),
        *HOURS_INTO_TRIP_BOUNDS,
    )


def _with_risk_features(df: DataFrame) -> DataFrame:
    log_hours = F.log1p("hours_into_trip")
    slip = F.col("slip")
    return df.withColumn(
        "features",
        array_to_vector(
            F.array(log_hours, log_hours * log_hours, slip, slip * log_hours)
        ),
    )


def _round_to_step(column: str, step: float) -> Column:
    return (F.rint(F.col(column) / step) * step).alias(column)


def train(
    deliveries: DataFrame,
    described: DataFrame,
    folder: str,
    terms: BusinessTerms = STANDARD_TERMS,
) -> bool:
    """Train and save both models on the deliveries of the enriched trips. Return False if there are none.

    Deliveries must have both a scheduled and a delivered timestamp.
    """
    outcomes = lookup(
        deliveries, described.select("trip_id", "departure_datetime"), "trip_id"
    ).select(
        "trip_id",
        _hours_into_trip().alias("hours_into_trip"),
        clip(
            hours_between("scheduled_datetime", "delivered_datetime"),
            *DELAY_HOURS_BOUNDS,
        ).alias("behind"),
        (~is_on_time(terms)).cast("double").alias("label"),
    )
    with scratch_space(deliveries.sparkSession) as scratch:
        packages = scratch.write(outcomes).rows
        trip_totals = packages.groupBy("trip_id").agg(
            F.sum("behind").alias("hours_behind"),
            F.sum("hours_into_trip").alias("hours_into_trip"),
        )
        if not _slip_model(folder).train(described.join(trip_totals, "trip_id")):
            return False
        # Bin both inputs so that each regression iteration reads a few weighted rows instead of every package.
        binned = checkpoint_df(
            lookup(packages, _predict_trip_slip(described, folder), "trip_id")
            .groupBy(
                _round_to_step("hours_into_trip", 0.25), _round_to_step("slip", 0.005)
            )
            .agg(F.avg("label").alias("label"), F.count("*").alias("packages"))
        )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        regParam=1e-3,
        tol=1e-2,
        weightCol="packages",
        predictionCol="late_probability",
    )
    estimator.fit(_with_risk_features(binned)).save(f"{folder}/risk")
    return True


def with_late_probability(
    deliveries: DataFrame, described: DataFrame, folder: str
) -> DataFrame:
    """Add ``late_probability`` to the scheduled deliveries of the enriched trips using the saved models."""
    scheduled = deliveries.filter(F.isnotnull("scheduled_datetime"))
    packages = lookup(scheduled, _predict_trip_slip(described, folder), "trip_id")
    features_df = _with_risk_features(
        packages.withColumn("hours_into_trip", _hours_into_trip())
    )
    risk_model = GeneralizedLinearRegressionModel.load(f"{folder}/risk")
    return risk_model.transform(features_df).select(
        *deliveries.columns, "late_probability"
    )


def backtest(
    deliveries: DataFrame,
    described: DataFrame,
    cutoff: date,
    folder: str,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Train on packages delivered before the cutoff, and return scores and outcomes for those that departed later."""
    cutoff_ts = local_timestamp_literal(cutoff)
    valid_deliveries = deliveries.dropna(
        subset=["scheduled_datetime", "delivered_datetime"]
    )
    train_trips = described.filter(F.col("departure_datetime") < cutoff_ts)
    test_trips = described.filter(F.col("departure_datetime") >= cutoff_ts)
    if train(
        valid_deliveries.filter(F.col("delivered_datetime") < cutoff_ts),
        train_trips,
        folder,
        terms,
    ):
        scored = with_late_probability(valid_deliveries, test_trips, folder)
    else:
        test_deliveries = lookup(valid_deliveries, test_trips, "trip_id", "left_semi")
        scored = test_deliveries.withColumn(
            "late_probability", F.lit(DEFAULT_PROBABILITY)
        )
    return scored.select(
        "delivery_id", (~is_on_time(terms)).alias("is_late"), "late_probability"
    )
