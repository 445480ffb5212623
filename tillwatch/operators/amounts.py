"""Compare the amount distributions of fraudulent and legitimate transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import BAND_EDGES, band_index, band_label, to_cents
from tillwatch.functions.rates import rate_percent
from tillwatch.operators.cleaning import deduplicate_transactions
from tillwatch.operators.profiles import MIN_CATEGORY_ROWS, with_fraud_rate
from tillwatch.scaling.joins import skew_join
from tillwatch.scaling.order_statistics import (
    with_cumulative_counts,
    cumulative_counts,
    quantile,
    value_counts,
)
from tillwatch.scaling.sequences import Sequences, sum_overall, cumulative_sum
from tillwatch.workspace import materialize

# An approximate quantile of n amounts has a rank error of at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000
_MAX_SUMMARIES = 8192


def limit_quantile_partitions(transactions: DataFrame) -> DataFrame:
    """Cap the partition count, because one task must merge a group's quantile summaries from every partition."""
    return transactions.coalesce(_MAX_SUMMARIES)


def amount_stats(
    transactions: DataFrame, exact: bool = False, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute the count, mean, median, min, max and sample standard deviation of amounts per fraud label.

    The median is not interpolated: the median of 1, 2, 3, 4 is 2. It is approximate unless ``exact`` is set.
    """
    if exact:
        return amount_stats_from_counts(
            value_counts(transactions, ["is_fraud"], "amount")
        )
    return (
        limit_quantile_partitions(transactions)
        .groupBy("is_fraud")
        .agg(
            F.count("*").alias("transaction_count"),
            F.avg("amount").alias("avg_amount"),
            F.percentile_approx("amount", 0.5, accuracy).alias("median_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.stddev_samp("amount").alias("stddev_amount"),
        )
    )


def amount_stats_from_counts(counts: DataFrame) -> DataFrame:
    """Compute exact :func:`amount_stats` from row counts (``rows_at``) per fraud label and amount."""
    total_amount = sum_overall(F.expr("amount * rows_at"))
    sum_of_squares_sql = "sum(rows_at * pow(amount - spent / rows_overall, 2))"
    return (
        with_cumulative_counts(counts, ["is_fraud"], "amount", spent=total_amount)
        .groupBy("is_fraud")
        .agg(
            F.sum("rows_at").alias("transaction_count"),
            F.expr("max(spent / rows_overall) AS avg_amount"),
            quantile("amount", 50).alias("median_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.expr(
                f"sqrt(try_divide({sum_of_squares_sql}, sum(rows_at) - 1)) AS stddev_amount"
            ),
        )
    )


def _count_by_band(
    df: DataFrame, edges: Sequence[float], weight: str = "1"
) -> DataFrame:
    return (
        df.groupBy("is_fraud", band_index("amount", edges).alias("band_index"))
        .agg(F.expr(f"sum({weight}) AS transaction_count"))
        .select(
            "is_fraud",
            "band_index",
            band_label("band_index", edges).alias("amount_range"),
            "transaction_count",
        )
    )


def amount_bands(
    transactions: DataFrame, edges: Sequence[float] = BAND_EDGES, weight: str = "1"
) -> DataFrame:
    """Count transactions per amount band and fraud label, ordered by band name.

    For pre-aggregated input, ``weight`` names the column holding each row's transaction count.
    """
    counts = _count_by_band(transactions, edges, weight).select(
        "amount_range", "is_fraud", "transaction_count"
    )
    return counts.orderBy("amount_range", "is_fraud")


def amount_distribution(
    transactions: DataFrame, edges: Sequence[float] = BAND_EDGES
) -> DataFrame:
    """Compute each amount band's share and cumulative share of transactions per fraud label."""
    label_window = Window.partitionBy("is_fraud")
    label_total = F.sum("transaction_count").over(label_window)
    running_total = F.sum("transaction_count").over(label_window.orderBy("band_index"))
    share_columns = {
        "share_percent": rate_percent("transaction_count", label_total),
        "cumulative_percent": rate_percent(running_total, label_total),
    }
    return _count_by_band(transactions, edges).withColumns(share_columns)


def amount_comparison(
    transactions: DataFrame, min_count: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Compute mean fraudulent and legitimate amounts and their ratio, per category and overall (null category)."""
    totals = transactions.groupBy("merchant_category", "is_fraud").agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("spent")
    )

    def avg_amount_sql(label: int) -> str:
        return f"sum(if(is_fraud = {label}, spent, NULL)) / sum(if(is_fraud = {label}, transactions, NULL))"

    means = totals.rollup("merchant_category").agg(
        F.expr("sum(transactions) AS support"),
        F.expr(f"{avg_amount_sql(1)} AS fraud_avg_amount"),
        F.expr(f"{avg_amount_sql(0)} AS legit_avg_amount"),
    )
    # A rollup of empty input has no grand total row, so union in a placeholder.
    placeholder_total = transactions.sparkSession.sql(
        "SELECT string(NULL) AS merchant_category"
    )
    return (
        means.filter(f"merchant_category IS NULL OR support >= {min_count}")
        .unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("merchant_category")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("fraud_avg_amount", "legit_avg_amount")
            )
        )
        .withColumn(
            "amount_ratio", F.try_divide("fraud_avg_amount", "legit_avg_amount")
        )
    )


def fraud_by_amount_decile(transactions: DataFrame) -> DataFrame:
    """Compute the fraud rate per amount decile. Boundaries are exact, and equal amounts share a decile."""
    amount_counts = cumulative_counts(
        transactions, [], "amount", F.sum("is_fraud").alias("labels")
    )
    decile = F.expr("int(10 * (rows_through - rows_at) div rows_overall) + 1 AS decile")
    decile_totals = amount_counts.groupBy(decile).agg(
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.sum("rows_at").alias("total_transactions"),
        F.sum("labels").alias("fraud_transactions"),
    )
    return with_fraud_rate(decile_totals)


def amount_outliers(
    transactions: DataFrame, iqr_multiplier: int = 3, min_count: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Return transactions above Q3 + ``iqr_multiplier`` * IQR for their category, using exact quartiles."""
    df = transactions.select(
        "txn_id",
        "merchant_category",
        to_cents("amount").alias("amount_cents"),
        "is_fraud",
    )
    deduplicated = deduplicate_transactions(df, "merchant_category", "amount_cents")
    q1 = quantile("amount_cents", 25)
    q3 = quantile("amount_cents", 75)
    upper_fences = (
        cumulative_counts(deduplicated, ["merchant_category"], "amount_cents")
        .filter(f"rows_overall >= {min_count}")
        .groupBy("merchant_category")
        .agg((q3 + (q3 - q1) * iqr_multiplier).alias("fence_cents"))
    )
    # Deduplicate after filtering, when few rows are left to shuffle.
    outliers = skew_join(
        df, materialize(upper_fences), ["merchant_category"], "inner"
    ).filter("amount_cents > fence_cents")
    return deduplicate_transactions(
        outliers, "merchant_category", "amount_cents", "fence_cents", "is_fraud"
    )


def amount_threshold_curve(transactions: DataFrame) -> DataFrame:
    """Compute precision, recall and fraud loss caught when flagging transactions at or above each distinct amount."""
    amount_counts = transactions.groupBy(
        (-to_cents("amount")).alias("negated_cents")
    ).agg(
        F.count("*").alias("transactions"), F.expr("count_if(is_fraud = 1) AS frauds")
    )
    amount_counts = materialize(amount_counts)
    curve = Sequences(amount_counts, [], ["negated_cents"]).with_running(
        amount_counts,
        flagged=cumulative_sum("transactions"),
        frauds_caught=cumulative_sum("frauds"),
        loss_caught_cents=cumulative_sum(F.expr("-negated_cents * frauds")),
        all_frauds=sum_overall("frauds"),
    )
    return curve.select(
        F.expr("-negated_cents AS threshold_cents"),
        "flagged",
        "frauds_caught",
        "loss_caught_cents",
        rate_percent("frauds_caught", "flagged").alias("precision_percent"),
        rate_percent("frauds_caught", "all_frauds").alias("recall_percent"),
    )
