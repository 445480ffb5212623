"""Approximate aggregations using mergeable sketches, for when an exact result would need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.functions.rates import sum_columns
from tillwatch.functions.times import month_start
from tillwatch.operators.amounts import QUANTILE_ACCURACY, limit_quantile_partitions
from tillwatch.operators.cleaning import filter_valid_event_time

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2**12 HyperLogLog registers give a standard error of 1.6%.
_HLL_LOG_REGISTERS = 12

# A frequent-items sketch of this size has an error below 0.05% of its input row count.
_TRACKED_MERCHANTS = 6000

# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_amount_quantiles(
    transactions: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate amount percentiles per category and label. Each estimate is an observed amount near the exact rank."""
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    groups = limit_quantile_partitions(transactions).groupBy(
        "merchant_category", "is_fraud"
    )
    groups = groups.agg(
        F.count("*").alias("transaction_count"), quantiles.alias("amounts")
    )
    percentile_entries = F.explode(
        F.map_from_arrays(
            collection_literal(list(percentiles), "array<int>"), "amounts"
        )
    )
    exploded = groups.select("*", percentile_entries.alias("percent_point", "amount"))
    return exploded.select(
        "merchant_category", "is_fraud", "percent_point", "transaction_count", "amount"
    )


def approx_distinct_cards(transactions: DataFrame) -> DataFrame:
    """Estimate distinct active and defrauded cards by state and month. Null marks a rolled-up dimension.

    Subtotals union the finest-grain sketches, so each card is counted once per subtotal without a second scan.
    """
    sketches = (
        filter_valid_event_time(transactions.filter("card_id IS NOT NULL"))
        .groupBy("state", month_start("event_time").alias("txn_month"))
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg("card_id", _HLL_LOG_REGISTERS).alias("cards"),
            F.hll_sketch_agg(
                F.expr("if(is_fraud = 1, card_id, NULL)"), _HLL_LOG_REGISTERS
            ).alias("fraud_cards"),
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("cards", "fraud_cards")
    ]
    return sketches.cube("state", "txn_month").agg(
        *sum_columns("transactions"), *estimates
    )


def approx_heavy_merchants(
    transactions: DataFrame, min_percent: float = 0.5
) -> DataFrame:
    """Find heavy-hitter merchants that account for at least ``min_percent`` of all transactions or of all frauds.

    There are no false negatives, but merchants up to 0.1 percentage points below the threshold may be included.
    """
    scope_sql = (
        "explode(if(is_fraud = 1, array('all', 'fraud'), array('all'))) AS scope"
    )
    merge_group_sql = f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
    sketches = (
        transactions.filter("merchant_id IS NOT NULL")
        .selectExpr("merchant_id", scope_sql, merge_group_sql)
        .groupBy("scope", "merge_group")
        .agg(
            F.expr("count(*) AS scope_rows"),
            F.expr(
                f"approx_top_k_accumulate(merchant_id, {_TRACKED_MERCHANTS}) AS sketch"
            ),
        )
        .groupBy("scope")
        .agg(
            *sum_columns("scope_rows"),
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_MERCHANTS}) AS sketch"),
        )
    )
    top_merchants_sql = f"inline(approx_top_k_estimate(sketch, {_TRACKED_MERCHANTS})) AS (merchant_id, estimated_rows)"
    estimates = sketches.selectExpr("scope", top_merchants_sql, "scope_rows")
    return estimates.filter(
        f"estimated_rows / scope_rows * 100 >= {min_percent} - 0.05"
    )
