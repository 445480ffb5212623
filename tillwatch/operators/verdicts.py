"""Late-arriving verdicts from chargebacks, cardholders and analysts, and their effect on fraud metrics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.functions.rates import rate_percent, risk_level
from tillwatch.functions.times import month_start
from tillwatch.operators.cleaning import (
    deduplicate_transactions,
    filter_fraud,
    filter_valid_event_time,
)
from tillwatch.operators.profiles import MIN_CATEGORY_ROWS, filter_min_count
from tillwatch.scaling.joins import skew_join
from tillwatch.scaling.order_statistics import cumulative_counts, quantile
from tillwatch.workspace import materialize


def filter_with_verdict(updates: DataFrame) -> DataFrame:
    """Return the updates with a non-null ``is_fraud`` verdict."""
    return updates.filter("is_fraud IS NOT NULL")


def latest_verdicts(updates: DataFrame) -> DataFrame:
    """Return each transaction's latest verdict by ``reported_at``, breaking ties by the greatest ``update_id``."""
    latest = F.expr(
        "max(struct(reported_at AS verdict_at, update_id AS verdict_id, is_fraud AS verdict)) AS latest"
    )
    return (
        filter_with_verdict(updates)
        .groupBy("txn_id")
        .agg(latest)
        .select("txn_id", "latest.*")
    )


def restated_category_risk(
    transactions: DataFrame, updates: DataFrame, min_count: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Return each category's fraud rate and risk level before and after applying the latest verdicts."""
    verdicts = materialize(latest_verdicts(updates).select("txn_id", "verdict"))
    joined = skew_join(
        transactions.select("txn_id", "merchant_category", "is_fraud"),
        verdicts,
        ["txn_id"],
    )
    category_rates = joined.groupBy("merchant_category").agg(
        F.count("*").alias("total_transactions"),
        F.expr("count_if(verdict != is_fraud) AS changed_transactions"),
        rate_percent(F.sum("is_fraud"), F.count("*")).alias("original_rate_percent"),
        rate_percent(F.sum(F.coalesce("verdict", "is_fraud")), F.count("*")).alias(
            "restated_rate_percent"
        ),
    )
    risk_levels = {
        f"{prefix}_risk_level": risk_level(f"{prefix}_rate_percent")
        for prefix in ("original", "restated")
    }
    return filter_min_count(category_rates, min_count).withColumns(risk_levels)


def label_delay_by_month(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize the delay in days from a transaction to its first fraud report, by transaction month."""
    first_reports = materialize(
        filter_fraud(updates)
        .groupBy("txn_id")
        .agg(F.min("reported_at").alias("first_report"))
    )
    # Join first so that only the few reported rows need timestamp parsing and deduplication.
    time_column = (
        "event_time" if "event_time" in transactions.columns else "transaction_time"
    )
    reported = filter_valid_event_time(
        skew_join(
            transactions.select("txn_id", time_column),
            first_reports,
            ["txn_id"],
            "inner",
        )
    )
    delays = deduplicate_transactions(
        reported,
        month_start("event_time").alias("txn_month"),
        F.datediff("first_report", "event_time").alias("days"),
    )
    return (
        cumulative_counts(delays, ["txn_month"], "days")
        .groupBy("txn_month")
        .agg(
            F.sum("rows_at").alias("reported_transactions"),
            quantile("days", 50).alias("median_delay_days"),
            quantile("days", 90).alias("p90_delay_days"),
            rate_percent(
                F.expr("sum(if(days <= 30, rows_at, 0))"), F.sum("rows_at")
            ).alias("within_30_days_percent"),
        )
    )


def verdict_reliability(updates: DataFrame) -> DataFrame:
    """Compute the verdict overturn rate per reporter type, to show which sources are reliable enough to act on.

    A verdict is overturned if it differs from its transaction's latest verdict. Reporter names are trimmed and
    lowercased, and updates are deduplicated.
    """
    reporter = F.expr("coalesce(lower(trim(reported_by)), 'unknown') AS reporter")
    distinct_verdicts = (
        filter_with_verdict(updates)
        .select("update_id", "txn_id", "is_fraud", reporter)
        .distinct()
    )
    latest = materialize(latest_verdicts(updates).select("txn_id", "verdict"))
    return (
        skew_join(distinct_verdicts, latest, ["txn_id"], "inner")
        .groupBy("reporter")
        .agg(
            F.expr("count(*) AS verdicts"),
            F.expr("count_if(is_fraud = 1) AS fraud_verdicts"),
            F.expr("count_if(is_fraud != verdict) AS overturned"),
        )
        .withColumn("overturned_percent", rate_percent("overturned", "verdicts"))
    )


def fraud_loss_projection(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the reported and projected ultimate fraud loss per category and month.

    Uses the chain-ladder method. Development factors between consecutive monthly lags are estimated from sufficiently
    mature months, pooled across categories. Each month's reported loss is then multiplied by its remaining factors.
    """
    first_reports = materialize(
        filter_fraud(updates)
        .groupBy("txn_id")
        .agg(F.min("reported_at").alias("first_report"))
    )
    reported = filter_valid_event_time(
        skew_join(transactions, first_reports, ["txn_id"], "inner")
    )

    def months_since_event(timestamp: Column) -> Column:
        return F.greatest(
            F.months_between(month_start(timestamp), month_start("event_time")).cast(
                "int"
            ),
            F.lit(0),
        )

    age = months_since_event(updates.agg(F.max("reported_at")).scalar())
    lag = months_since_event(F.col("first_report"))
    keys = ("merchant_category", "txn_month", "age")
    reported = reported.withColumns(
        {"txn_month": month_start("event_time"), "age": age, "lag": lag}
    )
    losses = deduplicate_transactions(reported, *keys, "lag", "amount").groupBy(
        *keys, "lag"
    )
    losses = materialize(losses.agg(F.sum("amount").alias("loss")))

    # Safe to collect: the loss triangle has at most one row per (age, lag) pair, regardless of input size.
    triangle = losses.groupBy("age", "lag").agg(F.sum("loss").alias("loss")).collect()
    development_factors = {}
    for step in {row.lag - 1 for row in triangle}:
        base_loss, next_loss = (
            sum(row.loss for row in triangle if row.age > step and row.lag <= max_lag)
            for max_lag in (step, step + 1)
        )
        development_factors[step] = next_loss / base_loss if base_loss else 1.0
    cumulative_factors = {
        row.age: math.prod(
            factor for step, factor in development_factors.items() if step >= row.age
        )
        for row in triangle
    }
    projected = (
        F.sum("loss")
        * collection_literal(cumulative_factors, "map<string, double>")[
            F.col("age").cast("string")
        ]
    )
    return (
        losses.groupBy(*keys)
        .agg(F.sum("loss").alias("reported_loss"), projected.alias("projected_loss"))
        .drop("age")
    )
