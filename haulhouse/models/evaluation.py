"""Compute evaluation metrics and save them alongside a model's predictions."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.sources.filesystem import write_json

logger = logging.getLogger(__name__)

EVALUATION_FILE = "evaluation.json"

# Number of equal-width bins. Probabilities in the same bin count as ties.
PROBABILITY_BINS = 1_000

Metrics = dict[str, float | None]


def errors(
    predictions: DataFrame, actual: str, baseline: str, predicted: str
) -> Metrics:
    """Compute MAE and RMSE for the model and its baseline."""
    agg_exprs = [F.count("*").alias("rows")]
    for name, column in (("baseline", baseline), ("model", predicted)):
        error = (F.col(column) - F.col(actual)).cast("double")
        agg_exprs += [
            F.avg(F.abs(error)).alias(f"{name}_mae"),
            F.sqrt(F.avg(error * error)).alias(f"{name}_rmse"),
        ]
    return predictions.agg(*agg_exprs).first().asDict()


def ranking_quality(predictions: DataFrame, outcome: str, probability: str) -> Metrics:
    """Compute ROC AUC (``None`` unless both classes occur), mean predicted probability and actual positive rate.

    Predictions are aggregated into a histogram in a single pass, which avoids a global sort.
    """
    histogram = predictions.groupBy(
        F.floor(F.col(probability) * PROBABILITY_BINS).alias("bin")
    ).agg(
        F.count_if(outcome).alias("positives"),
        F.count_if(~F.col(outcome)).alias("negatives"),
        F.sum(probability).alias("expected"),
    )
    positives = negatives = concordant_pairs = probability_sum = 0
    for bucket in sorted(histogram.collect()):
        concordant_pairs += bucket.positives * (negatives + bucket.negatives / 2)
        positives += bucket.positives
        negatives += bucket.negatives
        probability_sum += bucket.expected
    row_count = positives + negatives
    return {
        "rows": row_count,
        "share": positives / row_count if row_count else None,
        "mean_probability": probability_sum / row_count if row_count else None,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }


def evaluate_and_save(
    predictions: DataFrame, output_dir: str, evaluate: Callable[[DataFrame], Metrics]
) -> DataFrame:
    """Write the predictions and their metrics to ``output_dir``, and return the saved predictions."""
    spark = predictions.sparkSession
    path = f"{output_dir}/predictions"
    predictions.write.parquet(path)
    saved_predictions = spark.read.schema(predictions.schema).parquet(path)
    metrics = evaluate(saved_predictions)
    logger.info("evaluated %s: %s", path, metrics)
    write_json(spark, f"{output_dir}/{EVALUATION_FILE}", metrics)
    return saved_predictions
