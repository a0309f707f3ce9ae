"""Customer segmentation by recency, frequency and revenue (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.columns import first_matching_label
from haulhouse.functions.numbers import sum_or_zero
from haulhouse.sources.scratch import checkpoint_df

# Ordered by mean revenue, descending.
SEGMENTS = ("Premium", "Regular", "Ocasional")

RFM_FEATURES = ("deliveries", "revenue", "recency_days")


def customer_activity(facts: DataFrame, as_of: date) -> DataFrame:
    """Aggregate scheduled deliveries per customer: count, total revenue and days since the latest one."""
    days_since_last = F.datediff(F.lit(as_of), F.max("scheduled_datetime"))
    return (
        facts.filter(F.isnotnull("scheduled_datetime"))
        .groupBy("customer_name")
        .agg(
            F.count("*").alias("deliveries"),
            sum_or_zero("revenue_per_delivery").alias("revenue"),
            F.greatest(days_since_last, F.lit(0)).alias("recency_days"),
        )
    )


def _standardized_log_features(customers: DataFrame) -> list[Column]:
    """Log-transform each RFM feature and scale it to mean 0 and variance 1. Constant features are dropped."""
    log_features = [F.log1p(feature) for feature in RFM_FEATURES]
    stats = customers.agg(
        *(
            F.struct(F.min(value) < F.max(value), F.avg(value), F.stddev_pop(value))
            for value in log_features
        )
    ).first()
    return [
        (value - mean) / stddev
        for value, (has_variance, mean, stddev) in zip(log_features, stats, strict=True)
        if has_variance
    ]


def with_segments(customers: DataFrame, seed: int) -> DataFrame:
    """Add a ``segment`` using k-means on standardized log features, so that very large accounts do not dominate."""
    customers = checkpoint_df(customers)
    features = _standardized_log_features(customers)
    if not features:
        return customers.withColumn("segment", F.lit(SEGMENTS[0]))

    features_df = customers.withColumn("features", array_to_vector(F.array(*features)))
    clustered = (
        KMeans(k=len(SEGMENTS), seed=seed, tol=0.01, predictionCol="cluster")
        .fit(features_df)
        .transform(features_df)
    )
    clusters = (
        clustered.groupBy("cluster")
        .agg(F.avg("revenue").alias("mean_revenue"))
        .collect()
    )
    ranked_clusters = sorted(clusters, key=lambda row: (-row.mean_revenue, row.cluster))
    segment_conditions = {
        SEGMENTS[rank]: F.col("cluster") == row.cluster
        for rank, row in enumerate(ranked_clusters)
    }
    return clustered.select(
        *customers.columns, first_matching_label(segment_conditions).alias("segment")
    )
