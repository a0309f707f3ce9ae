"""Entry points for the models.

Each prediction job trains on the rows before ``cutoff`` and returns predictions alongside actuals for the later rows.
``output`` is a new directory for the saved ``model``, the ``predictions`` and ``evaluation.json``.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulhouse.defaults import AS_OF, SEED
from haulhouse.functions.measures import STANDARD_TERMS, BusinessTerms
from haulhouse.models import demand, duration, fuel, lateness, segments
from haulhouse.models.evaluation import errors, evaluate_and_save, ranking_quality
from haulhouse.models.features import enrich_trips
from haulhouse.plans.deliveries import OperationalTables, facts
from haulhouse.sources.files import read_table, read_tables
from haulhouse.sources.scratch import resolve_output_dir

TRAINING_CUTOFF = date(2025, 7, 1)
FORECAST_START = date(2025, 12, 1)


def _read_enriched_trips(spark: SparkSession, source: str) -> DataFrame:
    return enrich_trips(*read_tables(spark, source, "trips", "routes", "vehicles"))


def predict_trip_duration(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict trip duration at departure time, to improve on the route's fixed estimate."""
    output_dir = resolve_output_dir(spark, output)
    predictions = duration.backtest(
        _read_enriched_trips(spark, source), cutoff, f"{output_dir}/model"
    )
    evaluate = partial(
        errors,
        actual="actual_hours",
        baseline="baseline_hours",
        predicted="predicted_hours",
    )
    return evaluate_and_save(predictions, output_dir, evaluate)


def predict_fuel_use(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict a trip's fuel consumption from its route, vehicle and load, for cost planning."""
    output_dir = resolve_output_dir(spark, output)
    predictions = fuel.backtest(
        _read_enriched_trips(spark, source), cutoff, f"{output_dir}/model"
    )
    evaluate = partial(
        errors,
        actual="fuel_consumed_liters",
        baseline="baseline_liters",
        predicted="predicted_liters",
    )
    return evaluate_and_save(predictions, output_dir, evaluate)


def predict_late_delivery(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Score each package's risk of late delivery at departure time, so that customers can be warned."""
    output_dir = resolve_output_dir(spark, output)
    deliveries = read_table(spark, source, "deliveries")
    predictions = lateness.backtest(
        deliveries,
        _read_enriched_trips(spark, source),
        cutoff,
        f"{output_dir}/model",
        terms,
    )
    evaluate = partial(
        ranking_quality, outcome="is_late", probability="late_probability"
    )
    return evaluate_and_save(predictions, output_dir, evaluate)


def forecast_city_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = FORECAST_START,
    days: int = 28,
) -> DataFrame:
    """Forecast daily packages per destination city starting at the cutoff, to plan vehicles and drivers."""
    daily_demand = demand.daily_demand(
        *read_tables(spark, source, "deliveries", "trips", "routes")
    )
    predictions = demand.forecast_demand(
        daily_demand, read_table(spark, source, "holidays"), cutoff, days
    )
    evaluate = partial(
        errors,
        actual="actual_deliveries",
        baseline="baseline_deliveries",
        predicted="forecast_deliveries",
    )
    return evaluate_and_save(predictions, resolve_output_dir(spark, output), evaluate)


def segment_customers(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    seed: int = SEED,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Cluster customers into three segments by recency, frequency and revenue, replacing a constant category."""
    activity = segments.customer_activity(
        facts(OperationalTables.read(spark, source), terms), as_of
    )
    return segments.with_segments(activity, seed)
