"""Customer revenue, retention and entity resolution reports. Customers are identified only by name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.numbers import ratio, sum_or_zero
from haulhouse.functions.text import first_line, normalize_name, is_blank
from haulhouse.functions.times import month_key, month_start
from haulhouse.operators.graphs import connected_components
from haulhouse.operators.joins import lookup
from haulhouse.operators.ordering import compute_running_totals
from haulhouse.sources.scratch import checkpoint_df


def revenue_concentration(facts: DataFrame) -> DataFrame:
    """Rank all customers by revenue, breaking ties by name, and compute the cumulative revenue share."""
    customers = facts.groupBy("customer_name").agg(
        F.count("*").alias("deliveries"),
        sum_or_zero("revenue_per_delivery").alias("revenue"),
    )
    ranked, grand_totals = compute_running_totals(
        customers,
        [F.desc("revenue"), "customer_name"],
        {"revenue_rank": F.lit(1), "revenue_so_far": "revenue"},
    )
    cumulative_share = ratio("revenue_so_far", F.lit(grand_totals["revenue_so_far"]))
    return ranked.withColumn("cumulative_share", cumulative_share).drop(
        "revenue_so_far"
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by their first active month."""
    # Both the customer and cohort window partitions have one row per active calendar month.
    active_months = (
        facts.select("customer_name", month_start("scheduled_datetime").alias("month"))
        .dropna()
        .distinct()
    )
    cohort_size = F.max("customers").over(Window.partitionBy("first_month"))
    return (
        active_months.withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_name"))
        )
        .groupBy("first_month", "month")
        .agg(F.count("*").alias("customers"))
        .select(
            month_key("first_month").alias("cohort_month_key"),
            F.months_between("month", "first_month").cast("int").alias("months_later"),
            "customers",
            (F.col("customers") / cohort_size).alias("retained_share"),
        )
    )


def find_name_variants(deliveries: DataFrame) -> DataFrame:
    """Map names that differ only in case, accents, whitespace or Unicode form to their most frequent spelling.

    Names are aggregated before normalization, so each spelling is normalized once regardless of its package count.
    """
    name_counts = checkpoint_df(
        deliveries.groupBy("customer_name")
        .agg(F.count("*").alias("deliveries"))
        .withColumn("folded_name", normalize_name("customer_name"))
    )
    canonical_name_order = F.struct(-F.col("deliveries"), "customer_name")
    variant_groups = (
        name_counts.filter(F.col("folded_name") != "")
        .groupBy("folded_name")
        .agg(
            F.min_by("customer_name", canonical_name_order).alias("main_name"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("spellings") > 1)
    )
    return lookup(name_counts, variant_groups, "folded_name").select(
        "customer_name", "folded_name", "main_name", "spellings", "deliveries"
    )


def assign_households(deliveries: DataFrame) -> DataFrame:
    """Assign each customer to a household, defined as a connected component of names linked by shared addresses.

    Addresses are matched on their lowercased first line. Each name is linked only to the lexicographically smallest
    name at the address, so the edge count grows linearly rather than quadratically with the names per address.
    """
    customer_addresses = checkpoint_df(
        deliveries.filter(~is_blank("customer_name"))
        .select("customer_name", first_line("delivery_address").alias("place"))
        .distinct()
        .withColumn("place", F.lower("place"))
    )
    shared_addresses = (
        customer_addresses.filter(F.col("place") != "")
        .groupBy("place")
        .agg(F.min("customer_name").alias("least_name"), F.count("*").alias("visits"))
        .filter(F.col("visits") > 1)
    )
    edges = (
        lookup(customer_addresses, shared_addresses, "place")
        .select("customer_name", "least_name")
        .toDF("a", "b")
    )

    components = connected_components(edges).withColumnRenamed("node", "customer_name")
    households = components.groupBy("component").agg(
        F.min("customer_name").alias("least_name"), F.count("*").alias("size")
    )
    return (
        customer_addresses.select("customer_name")
        .distinct()
        .join(lookup(components, households, "component"), "customer_name", "left")
        .select(
            "customer_name",
            F.coalesce("least_name", "customer_name").alias("household_name"),
            F.coalesce("size", F.lit(1)).alias("household_size"),
        )
    )
