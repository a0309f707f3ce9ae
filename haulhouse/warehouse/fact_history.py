"""Build SCD Type 2 fact history (one row per version) from full loads (one row per fact per load)."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.numbers import integer_divide
from haulhouse.operators.buckets import Buckets
from haulhouse.operators.frames import union_all
from haulhouse.schemas import Table
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.warehouse.fact_rows import TRIP_MEASURES
from haulhouse.warehouse.star import FACT_DELIVERIES, Warehouse

# A change in any of these creates a version. Surrogate keys and load times are excluded as they change independently.
_TRACKED_FIELDS = {
    **FACT_DELIVERIES.pick("trip_id", "tracking_number"),
    "customer_name": "string",
    **FACT_DELIVERIES.pick(
        "date_key",
        "scheduled_time_key",
        "delivered_time_key",
        "package_weight_kg",
        "distance_km",
    ),
    **FACT_DELIVERIES.pick(
        "fuel_consumed_liters", "delivery_time_minutes", "delay_minutes", *TRIP_MEASURES
    ),
    **FACT_DELIVERIES.pick(
        "revenue_per_delivery", "is_on_time", "has_signature", "delivery_status"
    ),
}
_STORED_COLUMNS = [
    "customer_key" if column == "customer_name" else column
    for column in _TRACKED_FIELDS
]

_IDS_PER_BLOCK = 1024

FACT_HISTORY = Table(
    "fact_history",
    delivery_id="bigint",
    valid_from="date",
    valid_to="date",
    **_TRACKED_FIELDS
)


def read_daily_full_loads(
    warehouse: Warehouse, end_date: date
) -> dict[date, DataFrame]:
    """Return the facts from each day's last completed full load, up to and including ``end_date``."""
    full_load_filter = F.col("batch_id").isin(warehouse.facts.replacements()) & (
        F.col("report_date") <= end_date
    )
    latest_batches = (
        warehouse.summaries.read()
        .filter(full_load_filter)
        .groupBy("report_date")
        .agg(F.max("batch_id"))
        .collect()
    )
    return {
        load_date: warehouse.facts.read_batch(batch_id)
        for load_date, batch_id in latest_batches
    }


def _find_run_boundaries(array_column: str, direction: int) -> Column:
    """Return the starts (``direction`` -1) or ends (1) of the runs of consecutive integers in a sorted array."""
    return F.filter(
        array_column,
        lambda x, i: ~F.get(array_column, i + direction).eqNullSafe(x + direction),
    )


def _get_distinct_states(
    loads: Sequence[DataFrame], row_count: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each delivery's distinct states, with their load indices (``loads``) and an ``is_only_state`` flag."""
    indexed_df = union_all(
        load_df.select("delivery_id", *_STORED_COLUMNS, F.lit(index).alias("load"))
        for index, load_df in enumerate(loads)
    )
    # Bucket by id range, because rows with adjacent ids compress well together.
    id_buckets = Buckets(
        scratch,
        indexed_df.withColumn("block", integer_divide("delivery_id", _IDS_PER_BLOCK)),
        "block",
        row_count,
    )
    return (
        id_buckets.by_key.groupBy("delivery_id", "block", *_STORED_COLUMNS)
        .agg(F.collect_set("load").alias("loads"))
        .withColumn(
            "is_only_state",
            F.count("*").over(Window.partitionBy("delivery_id", "block")) == 1,
        )
        .drop("block")
    )


def _with_customer_names(
    state_buckets: Buckets, dim_customer_df: DataFrame
) -> DataFrame:
    """Replace customer keys with names and merge states that become identical, since two keys can share a name."""
    names_df = dim_customer_df.select("customer_key", "customer_name")
    joined_df = state_buckets.joined(
        names_df,
        lambda df, lookup_df: df.join(lookup_df.distinct(), "customer_key", "left"),
    )
    merged_df = (
        joined_df.filter(~F.col("is_only_state"))
        .groupBy("delivery_id", *_TRACKED_FIELDS)
        .agg(F.array_distinct(F.flatten(F.collect_list("loads"))).alias("loads"))
    )
    return (
        joined_df.filter("is_only_state")
        .select(merged_df.columns)
        .unionByName(merged_df)
    )


def build_fact_versions(
    loads: Mapping[date, DataFrame], dim_customer_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build one version row per maximal run of consecutive loads in which a delivery is unchanged.

    ``valid_from`` is the date of the run's first load, and ``valid_to`` is the date of the next load after the run, or
    null if there is none. Reverting to earlier values creates a new version. Each delivery's group holds one index
    per load, so groups stay small. Rows are deduplicated before the customer name join, so that join does not grow
    with the number of loads.
    """
    load_dates = sorted(loads)
    row_counts = [loads[load_date].count() for load_date in load_dates]
    states_df = _get_distinct_states(
        [loads[load_date] for load_date in load_dates], sum(row_counts), scratch
    )
    state_buckets = Buckets(
        scratch, states_df, "customer_key", max(row_counts) + dim_customer_df.count()
    )
    run_bounds = F.arrays_zip(
        _find_run_boundaries("loads", -1), _find_run_boundaries("loads", 1)
    )
    validity_columns = {
        "valid_from": F.get(F.lit(load_dates), "first"),
        "valid_to": F.get(F.lit(load_dates), F.col("last") + 1),
    }
    return (
        _with_customer_names(state_buckets, dim_customer_df)
        .withColumn("loads", F.sort_array("loads"))
        .select("*", F.inline(run_bounds).alias("first", "last"))
        .withColumns(validity_columns)
        .select(FACT_HISTORY.columns)
    )
