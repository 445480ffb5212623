"""K-means clustering of transaction amounts and cardholders."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.functions.rates import fraud_counts, label_totals, pooled_label_totals
from tillwatch.operators.cleaning import (
    deduplicate_transactions,
    filter_valid_event_time,
)
from tillwatch.operators.profiles import with_fraud_rate
from tillwatch.operators.sampling import SEED
from tillwatch.workspace import materialize

# One representative amount from each of the report's amount ranges.
INITIAL_CENTROID_AMOUNTS = (5, 30, 75, 300, 1000)

_IS_NIGHT = "hour >= 22 OR hour < 4"
_BEHAVIOUR_FEATURES = ("ln(transactions)", "ln(avg_amount)", "night_share")


def cluster_amounts(
    transactions: DataFrame,
    initial_centroids: Sequence[float] = INITIAL_CENTROID_AMOUNTS,
    max_iterations: int = 20,
) -> DataFrame:
    """Run k-means on the log amount and return each cluster's amount range and fraud rate.

    Clusters are numbered in ``initial_centroids`` order. Ties go to the lower number, and an empty cluster keeps its
    centroid. The transactions are scanned once; iterations run on counts pre-aggregated by amount.
    """
    amounts = materialize(
        transactions.groupBy("amount")
        .agg(*label_totals())
        .withColumn("x", F.ln("amount"))
    )
    cluster_ids = range(1, len(initial_centroids) + 1)
    centroids = [math.log(amount) for amount in initial_centroids]
    for _ in range(max_iterations - 1):
        means = (
            _assign_clusters(amounts, centroids)
            .selectExpr(*(_weighted_mean_sql(f"cluster_no = {i}") for i in cluster_ids))
            .first()
        )
        new_centroids = [
            centroid if mean is None else mean
            for centroid, mean in zip(centroids, means, strict=True)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    clusters = (
        _assign_clusters(amounts, centroids)
        .groupBy("cluster_no")
        .agg(
            F.expr(f"exp({_weighted_mean_sql('true')}) AS centre_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *pooled_label_totals(),
        )
    )
    return with_fraud_rate(clusters)


def _assign_clusters(amounts: DataFrame, centroids: list[float]) -> DataFrame:
    """Add the nearest centroid's ``cluster_no``. Passing centroids as an array lets iterations reuse generated code."""
    distances = ", ".join(
        f"abs(x - centres[{index}])" for index in range(len(centroids))
    )
    return amounts.withColumn(
        "centres", collection_literal(centroids, "array<double>")
    ).selectExpr(
        "*",
        f"array({distances}) AS distances",
        "int(array_position(distances, array_min(distances))) AS cluster_no",
    )


def _weighted_mean_sql(condition: str) -> str:
    filter_clause = f"FILTER (WHERE {condition})"
    return f"sum(x * total_transactions) {filter_clause} / sum(total_transactions) {filter_clause}"


def segment_cardholders(
    transactions: DataFrame, num_segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Profile each card and assign a ``segment`` by transaction count, average amount and night-time share.

    The three features are standardised first. Labels are not used for clustering.
    """
    card_txns = filter_valid_event_time(transactions.filter("card_id IS NOT NULL"))
    card_txns = deduplicate_transactions(
        card_txns, "card_id", "amount", "is_fraud", F.expr(f"int({_IS_NIGHT}) AS night")
    )
    profile_aggs = [
        F.avg("amount").alias("avg_amount"),
        F.avg("night").alias("night_share"),
    ]
    cards = materialize(
        card_txns.groupBy("card_id").agg(*fraud_counts(), *profile_aggs)
    )

    stats = cards.selectExpr(
        *(
            f"array(avg({feature}), stddev_pop({feature}))"
            for feature in _BEHAVIOUR_FEATURES
        )
    ).first()
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_BEHAVIOUR_FEATURES, stats, strict=True)
        if stddev is not None and stddev > 1e-12
    ]
    if not scaled_features:
        return cards.withColumn("segment", F.lit(0))
    features_df = cards.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=60, tol=0.015, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
