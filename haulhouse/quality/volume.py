"""Detection of daily delivery volume anomalies, which can indicate missing or duplicate loads."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.times import is_in_date_range
from haulhouse.sources.scratch import checkpoint_df
from haulhouse.warehouse.calendar import with_holiday_flag

BASELINE_WEEKS = 8

# Standard deviations from the baseline needed to flag a day. Poisson noise has a standard deviation of sqrt(count).
STDDEV_THRESHOLD = 3


def find_volume_anomalies(
    deliveries: DataFrame, holidays: DataFrame, as_of: date, tolerance: float
) -> DataFrame:
    """Find days, including empty ones, whose volume deviates from baseline by more than the relative ``tolerance``.

    Checks every day from the first scheduled date to the day before ``as_of``, so a missing latest load is detected.
    The baseline is the median for the same weekday over up to eight preceding weeks, making it robust to outliers.
    """
    last_day = as_of - timedelta(days=1)
    daily_counts = checkpoint_df(
        deliveries.filter(is_in_date_range("scheduled_datetime", None, last_day))
        .groupBy(F.to_date("scheduled_datetime").alias("full_date"))
        .agg(F.count("*").alias("deliveries"))
    )
    date_spine = daily_counts.agg(
        F.sequence(F.min("full_date"), F.lit(last_day)).alias("days")
    ).select(F.explode("days").alias("full_date"))
    # Each weekday's window partition has one row per calendar week.
    baseline_window = (
        Window.partitionBy(F.weekday("full_date"))
        .orderBy("full_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    baseline = F.col("usual_deliveries")
    max_deviation = F.greatest(
        baseline * tolerance, F.sqrt(baseline + 1) * STDDEV_THRESHOLD
    )
    return (
        date_spine.join(daily_counts, "full_date", "left")
        .fillna({"deliveries": 0})
        .withColumn(
            "usual_deliveries", F.percentile("deliveries", 0.5).over(baseline_window)
        )
        .filter(F.abs(F.col("deliveries") - baseline) > max_deviation)
        .transform(with_holiday_flag, holidays)
    )
