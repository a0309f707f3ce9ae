"""Table definitions and storage for the warehouse star schema."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.operators.frames import run_concurrently, create_literal_df
from haulhouse.schemas import (
    AMOUNT,
    LOCAL_TIME,
    PRIOR_DIM_CUSTOMER,
    PRIOR_DIM_DRIVER,
    PRIOR_DIM_VEHICLE,
    RATE,
    ROUTES,
    TOTAL,
    Table,
)
from haulhouse.sources.tables import BATCH_ID_COL, StoredTable
from haulhouse.warehouse.calendar import EPOCH, SECONDS_PER_DAY

DIM_CUSTOMER = Table("dim_customer", **PRIOR_DIM_CUSTOMER.fields, customer_id="bigint")
DIM_VEHICLE = Table(
    "dim_vehicle",
    **PRIOR_DIM_VEHICLE.fields,
    age_months="int",
    last_maintenance_date="date"
)
DIM_DRIVER = Table(
    "dim_driver",
    **PRIOR_DIM_DRIVER.fields,
    experience_months="int",
    performance_category="string"
)

# Dimension attributes computed by the warehouse rather than read from the source.
DERIVED_COLUMNS = (
    "customer_id",
    "age_months",
    "last_maintenance_date",
    "experience_months",
    "performance_category",
)

DIM_ROUTE = Table(
    "dim_route",
    route_key="bigint",
    **ROUTES.fields,
    difficulty_level="string",
    route_type="string"
)

DIM_DATE = Table(
    "dim_date",
    date_key="int",
    full_date="date",
    day_of_week="int",
    day_name="string",
    day_of_month="int",
    day_of_year="int",
    week_of_year="int",
    month_num="int",
    month_name="string",
    quarter="int",
    year="int",
    is_weekend="boolean",
    is_holiday="boolean",
    holiday_name="string",
    fiscal_quarter="int",
    fiscal_year="int",
)

DIM_TIME = Table(
    "dim_time",
    time_key="int",
    hour="int",
    minute="int",
    second="int",
    time_of_day="string",
    hour_24="string",
    hour_12="string",
    am_pm="string",
    is_business_hour="boolean",
    shift="string",
)

FACT_DELIVERIES = Table(
    "fact_deliveries",
    delivery_key="bigint",
    date_key="int",
    scheduled_time_key="int",
    delivered_time_key="int",
    vehicle_key="bigint",
    driver_key="bigint",
    route_key="bigint",
    customer_key="bigint",
    delivery_id="bigint",
    trip_id="bigint",
    tracking_number="string",
    package_weight_kg=AMOUNT,
    # Distance and fuel are trip-level measures repeated on each delivery, so they must not be summed.
    distance_km=AMOUNT,
    fuel_consumed_liters=AMOUNT,
    delivery_time_minutes="int",
    delay_minutes="int",
    deliveries_per_hour=RATE,
    fuel_efficiency_km_per_liter=RATE,
    cost_per_delivery=AMOUNT,
    revenue_per_delivery=AMOUNT,
    is_on_time="boolean",
    is_damaged="boolean",
    has_signature="boolean",
    delivery_status="string",
    etl_batch_id="bigint",
    etl_timestamp=LOCAL_TIME,
)

BATCH_SUMMARY = Table(
    "daily_performance_summary",
    batch_id="bigint",
    report_date="date",
    total_deliveries="bigint",
    avg_delay_minutes=AMOUNT,
    total_revenue=TOTAL,
    fuel_efficiency_avg=AMOUNT,
)


def date_to_batch_id(day: date) -> int:
    """Return the batch ID for a date: the start of that day in epoch seconds."""
    return (day - EPOCH).days * SECONDS_PER_DAY


def batch_id_to_date(batch_id: int) -> date:
    """Convert a batch ID, interpreted as epoch seconds, to a date."""
    return EPOCH + timedelta(seconds=batch_id)


class StarSchema(NamedTuple):
    """A snapshot of the fact table and the six dimensions it references."""

    facts: DataFrame
    dim_date: DataFrame
    dim_time: DataFrame
    dim_customer: DataFrame
    dim_vehicle: DataFrame
    dim_driver: DataFrame
    dim_route: DataFrame


class Warehouse:
    """The persisted star schema. All state is stored under ``folder``, so any later run can resume from it.

    Every load appends a batch to a single fact table, and all batches are retained. The *active* facts contain one
    row per delivery and consist of the latest full load plus the date ranges loaded after it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.dim_customer = StoredTable(spark, folder, DIM_CUSTOMER)
        self.dim_vehicle = StoredTable(spark, folder, DIM_VEHICLE)
        self.dim_driver = StoredTable(spark, folder, DIM_DRIVER)
        self.dim_route = StoredTable(spark, folder, DIM_ROUTE)
        self.dim_date = StoredTable(spark, folder, DIM_DATE)
        self.dim_time = StoredTable(spark, folder, DIM_TIME)
        self.facts = StoredTable(spark, folder, FACT_DELIVERIES)
        self.summaries = StoredTable(spark, folder, BATCH_SUMMARY)

    @property
    def tables(self) -> dict[str, StoredTable]:
        """All warehouse tables, keyed by table name."""
        return {
            table.schema.name: table
            for table in vars(self).values()
            if isinstance(table, StoredTable)
        }

    def create_missing_tables(self) -> None:
        """Create any missing tables as empty tables."""
        for table in self.tables.values():
            table.create()

    def adopt(self, **dimensions: DataFrame) -> None:
        """Seed dimensions from external rows, preserving their keys. Dimensions already loaded are skipped."""
        seed_dfs = {
            name: df
            for name, df in dimensions.items()
            if not self.tables[name].batches()
        }
        run_concurrently(
            self.spark,
            *(partial(self.tables[name].replace, df) for name, df in seed_dfs.items())
        )

    def star(self, as_of: int | None = None) -> StarSchema:
        """Return the active facts as of batch ``as_of`` (default: latest), with the current dimension tables."""
        dimensions = {
            name: table.read()
            for name, table in self.tables.items()
            if name in StarSchema._fields
        }
        return StarSchema(facts=self.facts.read(as_of), **dimensions)

    def inventory(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return row counts and revenue per batch, with the current customer and vehicle dimension row counts.

        Distinct deliveries are counted exactly using 64-bit bitmaps, so neighboring IDs are shuffled as one row.
        """
        batches_df = create_literal_df(self.spark, batch_id=batch_ids).select(
            F.col("batch_id").cast("bigint")
        )
        fact_stats_df = (
            self.facts.read_all_batches()
            .groupBy(
                F.col(BATCH_ID_COL).alias("batch_id"),
                F.shiftright("delivery_id", 6).alias("word"),
            )
            .agg(
                F.count("*").alias("facts"),
                F.bit_or(F.expr("shiftleft(1L, int(delivery_id & 63))")).alias("bits"),
                F.sum("revenue_per_delivery").alias("revenue"),
            )
            .groupBy("batch_id")
            .agg(
                F.sum("facts").alias("fact_rows"),
                F.sum(F.bit_count("bits")).alias("distinct_deliveries"),
                F.sum("revenue").cast(TOTAL).alias("total_revenue"),
            )
        )
        summary_counts_df = (
            self.summaries.read()
            .groupBy("batch_id")
            .agg(F.count("*").alias("summary_rows"))
        )
        return (
            batches_df.join(fact_stats_df, "batch_id", "left")
            .join(summary_counts_df, "batch_id", "left")
            .fillna(0, ["fact_rows", "distinct_deliveries", "summary_rows"])
            .withColumn(
                "customer_rows", self.dim_customer.read().agg(F.count("*")).scalar()
            )
            .withColumn(
                "vehicle_rows", self.dim_vehicle.read().agg(F.count("*")).scalar()
            )
        )
