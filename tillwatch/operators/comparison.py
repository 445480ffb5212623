"""Significance tests for differences in fraud rate between two transaction datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rates import pooled_label_totals, rate_percent
from tillwatch.operators.profiles import (
    MIN_CATEGORY_ROWS,
    MIN_STATE_ROWS,
    dimension_totals,
)
from tillwatch.workspace import materialize


def compare_rates(**datasets: DataFrame) -> DataFrame:
    """Compare the fraud rates of two named datasets, overall and by category, state and hour.

    A rate is null if its sample is too small, and groups with neither rate are dropped. ``z_score`` is the
    two-proportion z-test statistic for the first rate minus the second. Its magnitude rarely exceeds 2 by chance.
    """
    left, right = datasets
    joined = (
        _totals(datasets[left], left)
        .join(_totals(datasets[right], right), ["dimension", "subject"], "full")
        .fillna(0)
    )
    sample_sizes, fraud_counts = (
        [F.col(f"{name}_{metric}") for name in datasets]
        for metric in ("transactions", "frauds")
    )
    min_count = F.when(F.col("dimension") == "state", MIN_STATE_ROWS).otherwise(
        MIN_CATEGORY_ROWS
    )
    rates = [
        F.when(size >= min_count, rate_percent(count, size))
        for size, count in zip(sample_sizes, fraud_counts, strict=True)
    ]

    pooled_rate = sum(fraud_counts) / sum(sample_sizes)
    std_error = 100 * F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * sum(F.try_divide(F.lit(1), size) for size in sample_sizes)
    )
    return joined.filter(F.greatest(*sample_sizes) >= min_count).select(
        "dimension",
        "subject",
        *sample_sizes,
        *(
            rate.alias(f"{name}_rate_percent")
            for name, rate in zip(datasets, rates, strict=True)
        ),
        F.when(
            (pooled_rate > 0) & (pooled_rate < 1), (rates[0] - rates[1]) / std_error
        ).alias("z_score"),
    )


def _totals(transactions: DataFrame, prefix: str) -> DataFrame:
    totals = materialize(dimension_totals(transactions))
    grand_total = (
        totals.filter("dimension = 'state'")
        .groupBy(F.lit("overall"), F.lit("all"))
        .agg(*pooled_label_totals())
    )
    return totals.union(grand_total).toDF(
        "dimension", "subject", f"{prefix}_transactions", f"{prefix}_frauds"
    )
