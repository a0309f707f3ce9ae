"""The date and time-of-day dimensions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.columns import item_at
from haulhouse.functions.numbers import integer_divide
from haulhouse.functions.times import date_key, is_weekend, iso_weekday

# Display labels used in the company's reports.
DAY_NAMES = "Lunes Martes Miércoles Jueves Viernes Sábado Domingo".split()
MONTH_NAMES = "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre".split()
DAY_PARTS = ["Madrugada", "Mañana", "Tarde", "Noche"]
SHIFTS = ["Turno 1", "Turno 2", "Turno 3"]

# Both bounds are inclusive, so business hours end at 18:59:59.
BUSINESS_HOURS = (8, 18)
FIRST_SHIFT_HOUR = 6

EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400


def get_scheduled_year_range(deliveries_df: DataFrame) -> tuple[int | None, int | None]:
    """Return the first and last years in which a delivery is scheduled."""
    return tuple(
        deliveries_df.agg(
            F.year(F.min("scheduled_datetime")), F.year(F.max("scheduled_datetime"))
        ).first()
    )


def with_holiday_flag(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` by joining on ``full_date``. Holiday dates are deduplicated to avoid join fan-out."""
    holiday_dates_df = holidays.select(
        F.col("holiday_date").alias("full_date"), F.lit(True).alias("is_holiday")
    ).distinct()
    return days.join(holiday_dates_df, "full_date", "left").fillna(
        {"is_holiday": False}
    )


def build_date_dimension(
    first_year: int | None,
    last_year: int | None,
    holidays: DataFrame,
    fiscal_start_month: int = 1,
) -> DataFrame:
    """Build the date dimension: one row per day in the inclusive year range, with ISO weekdays and weeks.

    The result is empty if either year is missing. A date with several holidays gets the first name in code point
    order. A fiscal year is named for the calendar year in which it ends.
    """
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError(f"there is no month {fiscal_start_month}")
    start = end = 0
    if first_year and last_year:
        start = (date(first_year, 1, 1) - EPOCH).days
        end = (date(last_year, 12, 31) - EPOCH).days + 1
    dates_df = holidays.sparkSession.range(start, end, numPartitions=1).select(
        F.date_from_unix_date("id").alias("full_date")
    )
    holiday_names_df = holidays.groupBy(F.col("holiday_date").alias("full_date")).agg(
        F.min("holiday_name").alias("holiday_name"), F.count("*").alias("listings")
    )
    full_date = F.col("full_date")
    fiscal_date = F.add_months(full_date, (13 - fiscal_start_month) % 12)
    return dates_df.join(holiday_names_df, "full_date", "left").select(
        date_key(full_date).alias("date_key"),
        full_date,
        iso_weekday(full_date).alias("day_of_week"),
        item_at(DAY_NAMES, F.weekday(full_date)).alias("day_name"),
        F.dayofmonth(full_date).alias("day_of_month"),
        F.dayofyear(full_date).alias("day_of_year"),
        F.weekofyear(full_date).alias("week_of_year"),
        F.month(full_date).alias("month_num"),
        item_at(MONTH_NAMES, F.month(full_date) - 1).alias("month_name"),
        F.quarter(full_date).alias("quarter"),
        F.year(full_date).alias("year"),
        is_weekend(full_date).alias("is_weekend"),
        F.isnotnull("listings").alias("is_holiday"),
        "holiday_name",
        F.quarter(fiscal_date).alias("fiscal_quarter"),
        F.year(fiscal_date).alias("fiscal_year"),
    )


def time_of_day(hour: Column) -> Column:
    """Return the label of the six-hour period of the day that contains ``hour``."""
    return item_at(DAY_PARTS, integer_divide(hour, 6))


def is_business_hour(hour: Column) -> Column:
    """Return whether ``hour`` falls within business hours."""
    return hour.between(*BUSINESS_HOURS)


def get_shift_name(hour: Column) -> Column:
    """Return the name of the eight-hour shift that contains ``hour``."""
    return item_at(SHIFTS, integer_divide(F.pmod(hour - FIRST_SHIFT_HOUR, 24), 8))


def _format_hour_minute(hour: Column, minute: Column) -> Column:
    return F.concat_ws(":", F.lpad(hour, 2, "0"), F.lpad(minute, 2, "0"))


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build the time dimension: one row per second of the day, keyed by hhmmss."""
    time_parts_df = spark.range(SECONDS_PER_DAY, numPartitions=1).select(
        integer_divide("id", 3600).cast("int").alias("hour"),
        (integer_divide("id", 60) % 60).cast("int").alias("minute"),
        (F.col("id") % 60).cast("int").alias("second"),
    )
    hour = F.col("hour")
    minute = F.col("minute")
    second = F.col("second")
    am_pm = F.when(hour < 12, "AM").otherwise("PM")
    return time_parts_df.select(
        (hour * 10_000 + minute * 100 + second).alias("time_key"),
        hour,
        minute,
        second,
        time_of_day(hour).alias("time_of_day"),
        _format_hour_minute(hour, minute).alias("hour_24"),
        F.concat_ws(
            " ", _format_hour_minute((hour + 11) % 12 + 1, minute), am_pm
        ).alias("hour_12"),
        am_pm.alias("am_pm"),
        is_business_hour(hour).alias("is_business_hour"),
        get_shift_name(hour).alias("shift"),
    )
