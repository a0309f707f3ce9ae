"""Surrogate key generation and lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.joins import lookup
from haulhouse.operators.ordering import NumberedRows, SortColumns, number_rows
from haulhouse.operators.temporal import VersionHistory, point_in_time_join
from haulhouse.plans.trips import get_departures

# Fallback key for facts with no matching dimension member. A real member can also have this key, which is why
# ``quality.star_audit`` checks the dimension rows that the keys reference.
DEFAULT_SURROGATE_KEY = 1


def assign_surrogate_keys(
    members: DataFrame, dimension: DataFrame, key_col: str, order_by: SortColumns
) -> NumberedRows:
    """Assign consecutive surrogate keys in ``order_by`` order, starting after the dimension's maximum key."""
    numbered_df, row_count = number_rows(members, order_by, key_col)
    max_key = dimension.agg(F.zeroifnull(F.max(key_col))).scalar()
    return NumberedRows(
        numbered_df.withColumn(key_col, F.col(key_col) + max_key), row_count
    )


def with_prior_keys(
    before_df: DataFrame, after_df: DataFrame, key_col: str
) -> DataFrame:
    """Add ``prior_key`` to a merged dimension, leaving it null for newly inserted rows.

    New keys are greater than all existing keys, so no join is needed to identify them.
    """
    is_existing = F.col(key_col) <= before_df.agg(F.max(key_col)).scalar()
    other_cols = [column for column in after_df.columns if column != key_col]
    return after_df.select(
        key_col, F.when(is_existing, F.col(key_col)).alias("prior_key"), *other_cols
    )


def generate_new_customer_keys(
    deliveries: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Generate a key for each customer name missing from the dimension, sorting names by code point."""
    names = deliveries.select("customer_name").distinct()
    new_names = names.join(
        dim_customer.select("customer_name").distinct(), "customer_name", "left_anti"
    )
    return assign_surrogate_keys(
        new_names, dim_customer, "customer_key", ["customer_name"]
    ).rows


def _resolve_surrogate_keys(
    df: DataFrame, dimension: DataFrame, entity: str, natural_key: str, missing_key: int
) -> DataFrame:
    """Look up the maximum surrogate key per natural key, so duplicate dimension rows cannot cause join fan-out."""
    key_col = f"{entity}_key"
    latest_keys = dimension.groupBy(natural_key).agg(F.max(key_col).alias(key_col))
    return lookup(df, latest_keys, natural_key, "left").withColumns(
        {
            key_col: F.coalesce(key_col, F.lit(missing_key)),
            f"{entity}_found": F.isnotnull(key_col),
        }
    )


def resolve_customer_keys(
    df: DataFrame, dim_customer: DataFrame, missing_key: int = DEFAULT_SURROGATE_KEY
) -> DataFrame:
    """Add ``customer_key`` (the maximum key among exact name matches) and ``customer_found``."""
    return _resolve_surrogate_keys(
        df, dim_customer, "customer", "customer_name", missing_key
    )


def resolve_vehicle_and_driver_keys(
    df: DataFrame,
    dim_vehicle: DataFrame,
    dim_driver: DataFrame,
    missing_key: int = DEFAULT_SURROGATE_KEY,
) -> DataFrame:
    """Add the maximum current ``vehicle_key`` and ``driver_key``, plus ``vehicle_found`` and ``driver_found``."""
    with_vehicle_keys = _resolve_surrogate_keys(
        df, dim_vehicle.filter("is_current"), "vehicle", "vehicle_id", missing_key
    )
    return _resolve_surrogate_keys(
        with_vehicle_keys,
        dim_driver.filter("is_current"),
        "driver",
        "driver_id",
        missing_key,
    )


def get_versions_at_departure(
    trips: DataFrame, dim_vehicle: DataFrame, dim_driver: DataFrame
) -> DataFrame:
    """Join each trip to the vehicle and driver versions that were valid on its departure date."""
    return point_in_time_join(
        get_departures(trips),
        "departure_date",
        VersionHistory(
            dim_vehicle, "vehicle_id", ["vehicle_key", "license_plate", "capacity_kg"]
        ),
        VersionHistory(dim_driver, "driver_id", ["driver_key", "full_name"]),
    ).drop("vehicle_id", "driver_id", "departure_date")
