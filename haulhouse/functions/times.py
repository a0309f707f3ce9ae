"""Arithmetic on local timestamps (``timestamp_ntz``) and the integer keys derived from them.

Several built-ins, such as ``timestamp_diff``, ``date_trunc`` and ``date_format``, first convert to the session time
zone, which shifts values around daylight saving transitions. These helpers are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulhouse.functions.columns import ColumnOrName, as_column
from haulhouse.functions.numbers import integer_divide
from haulhouse.schemas import LOCAL_TIME

MICROSECOND = timedelta(microseconds=1)


def local_timestamp_literal(value: date | datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value and value.isoformat()).cast(LOCAL_TIME)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in whole microseconds."""
    return integer_divide(as_column(end) - as_column(start), MICROSECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in fractional seconds."""
    return micros_between(start, end) / 1e6


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in fractional minutes."""
    return seconds_between(start, end) / 60


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in fractional hours."""
    return seconds_between(start, end) / 3600


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count complete 24-hour periods, unlike ``datediff``, which counts calendar days."""
    return integer_divide(as_column(end) - as_column(start), timedelta(days=1))


def completed_months(start: ColumnOrName, end: date) -> Column:
    """Count whole months from ``start`` to a fixed date; 0 if ``start`` is later, null if it is null."""
    calendar_months = (end.year - F.year(start)) * 12 + end.month - F.month(start)
    months = calendar_months - (F.dayofmonth(start) > end.day).cast("int")
    return F.when(months < 0, 0).otherwise(months)


def day_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to midnight."""
    return F.to_date(timestamp).cast(LOCAL_TIME)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(F.to_date(timestamp), "month")


def is_in_date_range(
    timestamp: ColumnOrName, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a timestamp falls in an inclusive date range. None leaves that end unbounded.

    The column is compared without conversion to allow predicate pushdown to the Parquet scan.
    """
    timestamp = as_column(timestamp)
    in_range = timestamp.isNotNull()
    if start_date:
        in_range &= timestamp >= local_timestamp_literal(start_date)
    if end_date:
        in_range &= timestamp < local_timestamp_literal(end_date + timedelta(days=1))
    return in_range


def iso_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(timestamp) + 1


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether the day is a Saturday or Sunday."""
    return F.weekday(timestamp) >= 5


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date as a yyyymmdd integer key; 0 if null."""
    day = F.to_date(timestamp)
    return F.zeroifnull(F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day))


def month_key(timestamp: ColumnOrName) -> Column:
    """Return the month as a yyyymm integer key; 0 if null."""
    day = F.to_date(timestamp)
    return F.zeroifnull(F.year(day) * 100 + F.month(day))


def time_key(timestamp: ColumnOrName) -> Column:
    """Return the time of day as an hhmm00 integer key. Both null and midnight map to 0."""
    return F.zeroifnull(F.hour(timestamp) * 10_000 + F.minute(timestamp) * 100)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    parts = F.split(as_column(timestamp).cast("string"), r"\.")
    fraction = F.rpad(F.coalesce(F.get(parts, 1), F.lit("")), 6, "0")
    return F.concat(parts[0], F.lit("."), fraction)
