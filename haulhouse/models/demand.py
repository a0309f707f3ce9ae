"""Top-down forecast of daily package volume per city.

Most cities have too little daily volume to model individually. Demand is therefore forecast for the whole network,
as the weekday average multiplied by level, seasonality and holiday factors, and then allocated to cities by their
share of volume over the past year.
"""

from datetime import date, timedelta
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.numbers import ratio
from haulhouse.operators.joins import lookup
from haulhouse.plans.deliveries import with_destinations
from haulhouse.sources.scratch import checkpoint_df
from haulhouse.warehouse.calendar import with_holiday_flag

DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
YEAR = timedelta(weeks=52)

# Lookback window before the cutoff, used to estimate the current demand level.
LEVEL_PERIOD = timedelta(weeks=8)


def daily_demand(
    deliveries: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count ``packages`` by destination city and scheduled date. Dates with no packages are omitted."""
    trip_counts = (
        deliveries.filter(F.isnotnull("scheduled_datetime"))
        .groupBy("trip_id", F.to_date("scheduled_datetime").alias("full_date"))
        .count()
    )
    return (
        with_destinations(trip_counts, trips, routes)
        .groupBy("destination_city", "full_date")
        .agg(F.sum("count").alias("packages"))
    )


def _daily_network_demand(
    history: DataFrame, holidays: DataFrame, cutoff: date, end_date: date
) -> DataFrame:
    """Return total ``packages`` (null from the cutoff on) and the weekday average for each day through ``end_date``."""
    calendar = history.agg(
        F.sequence(F.min("full_date"), F.lit(end_date)).alias("days")
    )
    daily_totals = history.groupBy("full_date").agg(F.sum("packages").alias("packages"))
    # Each window partition holds only one row per calendar week.
    weekday_avg = F.avg(F.when(~F.col("is_holiday"), F.col("packages"))).over(
        Window.partitionBy(F.weekday("full_date"))
    )
    return (
        calendar.select(F.explode("days").alias("full_date"))
        .join(daily_totals, "full_date", "left")
        .transform(with_holiday_flag, holidays)
        .withColumn(
            "packages", F.when(F.col("full_date") < cutoff, F.zeroifnull("packages"))
        )
        .withColumn("usual", weekday_avg)
    )


def _relative_demand_level(condition: Column) -> Column:
    """Build an aggregate for the ratio of actual to weekday-average volume on days matching ``condition``."""
    return ratio(
        F.sum(F.when(condition, F.col("packages"))),
        F.sum(F.when(condition, F.col("usual"))),
    )


def _is_non_holiday_between(start_date: date, end_date: date) -> Column:
    return ~F.col("is_holiday") & F.col("full_date").between(start_date, end_date)


def _network_forecast(
    history: DataFrame, holidays: DataFrame, cutoff: date, end_date: date
) -> DataFrame:
    """Forecast ``network_packages`` for each day from the cutoff through ``end_date``."""
    network_demand = checkpoint_df(
        _daily_network_demand(history, holidays, cutoff, end_date)
    )
    is_past = F.col("full_date") < cutoff
    levels = network_demand.filter(is_past).agg(
        F.zeroifnull(
            _relative_demand_level(
                _is_non_holiday_between(cutoff - LEVEL_PERIOD, cutoff - DAY)
            )
        ),
        _relative_demand_level(
            _is_non_holiday_between(cutoff - LEVEL_PERIOD - YEAR, cutoff - DAY - YEAR)
        ),
        _relative_demand_level(_is_non_holiday_between(cutoff - YEAR, end_date - YEAR)),
        F.coalesce(_relative_demand_level(F.col("is_holiday")), F.lit(1.0)),
    )
    level, prior_level, prior_horizon_level, holiday_factor = levels.first()
    # A single prior year is weak evidence of seasonality, so damp the factor to half its effect on the log scale.
    seasonality = (
        sqrt(prior_horizon_level / prior_level)
        if prior_level and prior_horizon_level
        else 1.0
    )
    forecast = (
        F.col("usual")
        * level
        * seasonality
        * F.when(F.col("is_holiday"), holiday_factor).otherwise(1.0)
    )
    return network_demand.filter(~is_past).select(
        "full_date", F.zeroifnull(forecast).alias("network_packages")
    )


def forecast_demand(
    demand: DataFrame, holidays: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return daily actual, baseline and forecast demand over the horizon for each city with demand before the cutoff.

    The baseline is a seasonal naive forecast that repeats the last week before the cutoff.
    """
    demand = checkpoint_df(demand)
    end_date = cutoff + (horizon_days - 1) * DAY
    history = demand.filter(F.col("full_date") < cutoff)

    past_year_total = F.sum(
        F.when(F.col("full_date") >= cutoff - YEAR, F.col("packages"))
    )
    baseline_date = F.date_add(
        F.lit(cutoff - WEEK), F.datediff("full_date", F.lit(cutoff)) % WEEK.days
    )
    city_days = (
        history.groupBy("destination_city")
        .agg(past_year_total.alias("in_city"))
        .withColumn("in_network", history.agg(past_year_total).scalar())
        .withColumn("full_date", F.explode(F.sequence(F.lit(cutoff), F.lit(end_date))))
        .withColumn("baseline_date", baseline_date)
    )
    baselines = history.withColumnsRenamed(
        {"full_date": "baseline_date", "packages": "baseline"}
    )
    return (
        lookup(
            city_days,
            _network_forecast(history, holidays, cutoff, end_date),
            "full_date",
        )
        .join(demand, ["destination_city", "full_date"], "left")
        .join(baselines, ["destination_city", "baseline_date"], "left")
        .select(
            "destination_city",
            "full_date",
            F.zeroifnull("packages").alias("actual_deliveries"),
            F.zeroifnull("baseline").alias("baseline_deliveries"),
            F.zeroifnull(
                F.col("network_packages") * ratio("in_city", "in_network")
            ).alias("forecast_deliveries"),
        )
    )
