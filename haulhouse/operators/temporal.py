"""Point-in-time joins that match each row to the record version valid on its date."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.times import month_start
from haulhouse.operators.joins import lookup


class VersionHistory(NamedTuple):
    """Versions per ``key``, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means unbounded.

    ``columns`` are the columns that the join adds. If versions overlap, the latest ``valid_from`` takes precedence,
    with ties broken by the greatest value in the first column.
    """

    versions: DataFrame
    key: str
    columns: Sequence[str]

    @classmethod
    def of_events(
        cls, events: DataFrame, key: str, date_col: str, columns: Sequence[str]
    ) -> Self:
        """Build a history for an as-of join, in which each event is valid until the next event for its key."""
        daily = events.groupBy(key, F.col(date_col).alias("valid_from")).agg(
            F.max(F.struct(*columns)).alias("event")
        )
        # Each key's window has at most one row per calendar day.
        valid_to = F.lead("valid_from").over(
            Window.partitionBy(key).orderBy("valid_from")
        )
        return cls(
            daily.select(key, "valid_from", valid_to.alias("valid_to"), "event.*"),
            key,
            columns,
        )


def _group_spans_by_month(history: VersionHistory, months: DataFrame) -> DataFrame:
    """Build a ``_spans`` array per key and month in ``months``, with the highest-precedence version per date range.

    The array size is bounded regardless of the number of versions, because 31 days have only 496 distinct ranges.
    """
    return (
        lookup(history.versions, months, history.key)
        .withColumns(
            {
                "first_day": F.greatest("valid_from", "_month"),
                "end_day": F.least("valid_to", F.add_months("_month", 1)),
            }
        )
        .filter(F.col("first_day") < F.col("end_day"))
        .groupBy(history.key, "_month", "first_day", "end_day")
        .agg(F.max(F.struct("valid_from", *history.columns)).alias("version"))
        .groupBy(history.key, "_month")
        .agg(
            F.collect_list(F.struct("version", "first_day", "end_day")).alias("_spans")
        )
    )


def point_in_time_join(
    df: DataFrame, date_col: str, *histories: VersionHistory
) -> DataFrame:
    """Add the columns of the versions valid on each row's ``date_col``, or nulls where there is no match.

    A plain range join would compare every row of a key with every version of it. Versions are instead bucketed by the
    months present in ``df``, so that each row joins to one short array.
    """
    with_month = df.withColumn("_month", month_start(date_col))
    matching_spans = F.filter(
        "_spans",
        lambda span: (span["first_day"] <= F.col(date_col))
        & (F.col(date_col) < span["end_day"]),
    )
    result = with_month
    for history in histories:
        spans = _group_spans_by_month(
            history, with_month.select(history.key, "_month").distinct()
        )
        result = (
            lookup(result, spans, [history.key, "_month"], "left")
            .withColumn("_version", F.array_max(matching_spans)["version"])
            .select(
                *result.columns, *(f"_version.{column}" for column in history.columns)
            )
        )
    return result.drop("_month")
