"""Segment investors by transaction behaviour using k-means clustering."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import is_purchase, is_redemption
from unitbook.functions.numbers import money_total
from unitbook.plans.flows import filter_purchases_and_redemptions, total_purchased
from unitbook.sources.registry import Registry
from unitbook.storage.scratch import materialise

BEHAVIOUR_FEATURES = (
    "purchase_count",
    "purchase_amount",
    "redemption_count",
    "idle_days",
)


def investor_segments(registry: Registry, cutoff: date, segments: int = 5) -> DataFrame:
    """Return behaviour features and a zero-based ``segment`` for each investor with a purchase.

    The features are long-tailed, so they are log-transformed and standardised before clustering.
    """
    features = materialise(compute_behaviour_features(registry, cutoff))
    log_cols = [F.log1p(name) for name in BEHAVIOUR_FEATURES]
    stats = features.agg(
        F.array(*map(F.avg, log_cols)), F.array(*map(F.stddev_pop, log_cols))
    )
    means, stddevs = stats.first()
    if not any(stddevs):
        return features.withColumn("segment", F.lit(0))
    scaled_cols = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(log_cols, means, stddevs)
    ]
    vectors = features.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    model = KMeans(
        k=segments, seed=0, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def compute_behaviour_features(registry: Registry, cutoff: date) -> DataFrame:
    """Compute recency, frequency and monetary features per investor from positive-amount orders."""
    is_eligible = (F.col("amount") > 0) & (F.col("business_date") <= cutoff)
    per_account = (
        filter_purchases_and_redemptions(registry.unit_orders)
        .filter(is_eligible)
        .groupBy("account_id")
        .agg(
            F.count_if(is_purchase()).alias("purchase_count"),
            total_purchased().alias("purchase_amount"),
            F.count_if(is_redemption()).alias("redemption_count"),
            F.max(F.when(is_purchase(), F.col("business_date"))).alias("last_purchase"),
        )
    )
    return (
        per_account.join(registry.accounts, "account_id")
        .groupBy("investor_id")
        .agg(
            F.sum("purchase_count").alias("purchase_count"),
            money_total("purchase_amount").alias("purchase_amount"),
            F.sum("redemption_count").alias("redemption_count"),
            F.datediff(F.lit(cutoff), F.max("last_purchase")).alias("idle_days"),
        )
        .filter(F.col("purchase_count") > 0)
    )
