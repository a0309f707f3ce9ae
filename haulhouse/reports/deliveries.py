"""Delivery volume, on-time performance and revenue reports by period and destination."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.columns import first_matching_label
from haulhouse.functions.measures import (
    STANDARD_TERMS,
    BusinessTerms,
    deadline,
    delay_minutes,
    is_on_time,
)
from haulhouse.functions.numbers import cast_to_total_type, ratio, sum_or_zero
from haulhouse.functions.times import (
    MICROSECOND,
    is_weekend,
    iso_weekday,
    is_in_date_range,
)
from haulhouse.operators.intervals import daily_open_totals
from haulhouse.plans.deliveries import with_destinations
from haulhouse.plans.trips import filter_delivered
from haulhouse.sources.scratch import checkpoint_df
from haulhouse.warehouse import calendar

DAYS_IN_WEEK = 7

# Use 52 weeks so year-over-year comparisons fall on the same weekday.
YOY_OFFSET_DAYS = 364


def summarize_by_city(
    deliveries: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Summarize count, trips and weight by destination city for delivered packages scheduled in the date range."""
    trip_totals = (
        filter_delivered(deliveries)
        .filter(is_in_date_range("scheduled_datetime", first_day, last_day))
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("packages"),
            F.count("package_weight_kg").alias("weighed"),
            F.sum("package_weight_kg").alias("kg"),
        )
    )
    return (
        with_destinations(trip_totals, trips, routes)
        .groupBy("destination_city")
        .agg(
            F.sum("packages").alias("deliveries"),
            F.count("*").alias("trips"),
            sum_or_zero("kg").alias("weight_kg"),
            ratio(F.sum("kg"), F.sum("weighed")).alias("avg_weight_kg"),
        )
    )


def schedule_profile(
    deliveries: DataFrame, terms: BusinessTerms = STANDARD_TERMS
) -> DataFrame:
    """Summarize delivered package counts, average delay and on-time rate by scheduled weekday and hour."""
    scheduled_at = F.col("scheduled_datetime")
    return (
        filter_delivered(deliveries)
        .filter(scheduled_at.isNotNull())
        .groupBy(
            iso_weekday(scheduled_at).alias("day_of_week"),
            F.hour(scheduled_at).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.avg(delay_minutes()).alias("avg_delay_minutes"),
            F.avg(is_on_time(terms).cast("int")).alias("on_time_share"),
        )
    )


def _aggregate_by_period(facts: DataFrame, *periods: Column) -> DataFrame:
    """Aggregate additive measures by period, excluding facts with no scheduled time."""
    return (
        facts.filter(F.isnotnull("scheduled_datetime"))
        .groupBy(*periods)
        .agg(
            F.count("*").alias("facts"),
            F.count_if("is_on_time").alias("on_time"),
            F.sum("delay_minutes").alias("delay"),
            F.sum("revenue_per_delivery").alias("earned"),
        )
    )


def shift_performance(facts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Summarize volume, on-time rate and revenue by day type and the scheduled hour's time dimension attributes."""
    scheduled_at = F.col("scheduled_datetime")
    hourly_totals = _aggregate_by_period(
        facts,
        F.to_date(scheduled_at).alias("full_date"),
        F.hour(scheduled_at).alias("hour"),
    )
    day_type = first_matching_label(
        {"holiday": F.col("is_holiday"), "weekend": is_weekend("full_date")},
        otherwise="weekday",
    )
    hour = F.col("hour")
    return (
        calendar.with_holiday_flag(hourly_totals, holidays)
        .groupBy(
            day_type.alias("day_kind"),
            calendar.get_shift_name(hour).alias("shift"),
            calendar.time_of_day(hour).alias("time_of_day"),
            calendar.is_business_hour(hour).alias("is_business_hour"),
        )
        .agg(
            F.sum("facts").alias("deliveries"),
            (F.sum("on_time") / F.sum("facts")).alias("on_time_share"),
            sum_or_zero("earned").alias("revenue"),
        )
    )


def daily_trend(facts: DataFrame) -> DataFrame:
    """Return metrics for every day in the scheduled range, with the rolling 7-day on-time rate and prior-year revenue.

    Each day's totals are exploded onto the later dates that need them, which avoids an unpartitioned window.
    """
    daily_totals = checkpoint_df(
        _aggregate_by_period(facts, F.to_date("scheduled_datetime").alias("day"))
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)))

    lag_days = F.col("age")
    is_same_day = lag_days == 0
    is_in_trailing_week = lag_days < DAYS_IN_WEEK
    is_prior_year = lag_days == YOY_OFFSET_DAYS
    lookback_metrics = (
        daily_totals.withColumn(
            "age", F.explode(F.lit([*range(DAYS_IN_WEEK), YOY_OFFSET_DAYS]))
        )
        .groupBy(F.date_add("day", lag_days).alias("full_date"))
        .agg(
            *(
                sum_if(column, is_same_day).alias(column)
                for column in ("facts", "on_time", "delay", "earned")
            ),
            (
                sum_if("on_time", is_in_trailing_week)
                / sum_if("facts", is_in_trailing_week)
            ).alias("on_time_share_7d"),
            sum_if("earned", is_prior_year).alias("earned_before"),
        )
    )

    date_spine = daily_totals.agg(
        F.sequence(F.min("day"), F.max("day")).alias("days")
    ).select(F.posexplode("days").alias("earlier_days", "full_date"))
    return date_spine.join(lookback_metrics, "full_date", "left").select(
        "full_date",
        F.zeroifnull("facts").alias("deliveries"),
        cast_to_total_type("earned").alias("revenue"),
        ratio("delay", "facts").alias("avg_delay_minutes"),
        ratio("on_time", "facts").alias("on_time_share"),
        "on_time_share_7d",
        F.when(
            F.col("earlier_days") >= YOY_OFFSET_DAYS,
            cast_to_total_type("earned_before"),
        ).alias("revenue_year_before"),
    )


def overdue_backlog(
    deliveries: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    as_of: date,
    terms: BusinessTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute the end-of-day backlog of overdue packages per destination city for each day before ``as_of``.

    A package is overdue from the end of its on-time tolerance until it is delivered. Packages with no delivery
    timestamp are included only if they are still pending.
    """
    # A delivery at exactly midnight counts toward the previous day.
    delivery_day = F.to_date(F.col("delivered_datetime") - MICROSECOND)
    overdue_intervals = (
        deliveries.filter(
            F.isnotnull("delivered_datetime") | (F.col("delivery_status") == "pending")
        )
        .select(
            "trip_id",
            "package_weight_kg",
            F.to_date(deadline(terms)).alias("starts_at"),
            F.least(delivery_day, F.lit(as_of)).alias("ends_at"),
        )
        .filter(F.col("starts_at") < F.col("ends_at"))
    )
    backlog = daily_open_totals(
        with_destinations(overdue_intervals, trips, routes),
        "destination_city",
        {"kg": F.zeroifnull("package_weight_kg")},
    )
    return backlog.select(
        "destination_city",
        F.col("day").alias("full_date"),
        F.col("open_spans").alias("overdue_packages"),
        cast_to_total_type("kg").alias("overdue_kg"),
    )
