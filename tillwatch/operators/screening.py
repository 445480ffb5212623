"""Out-of-time backtesting of screening rules derived from the report's findings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.labels import is_highlighted
from tillwatch.functions.money import BAND_EDGES
from tillwatch.functions.rates import HIGH_RISK_PERCENT, fraud_counts, rate_percent
from tillwatch.operators.cleaning import filter_valid_event_time
from tillwatch.operators.profiles import (
    MIN_CATEGORY_ROWS,
    MIN_STATE_ROWS,
    with_fraud_rate,
    filter_min_count,
)
from tillwatch.operators.ranking import top_k
from tillwatch.workspace import materialize

_SINGLE_RULES = ("high_category", "top_state", "late_hour", "large_amount")
RULES = (*_SINGLE_RULES, "two_or_more")


def risk_rule_backtest(transactions: DataFrame, test_start_date: date) -> DataFrame:
    """Compute precision and recall for five rules on transactions on or after ``test_start_date``.

    The rules flag a high-risk category, a top-ten state, a late-evening hour, an amount in the top band,
    and any two or more of those. Category and state fraud rates use only transactions before the test period.
    """
    segment_counts = filter_valid_event_time(transactions).groupBy(
        (F.col("event_time").cast("date") >= F.lit(test_start_date)).alias("is_tested"),
        "merchant_category",
        "state",
        is_highlighted("hour").alias("late_hour"),
        (F.col("amount") >= BAND_EDGES[-1]).alias("large_amount"),
    )
    segment_counts = materialize(segment_counts.agg(*fraud_counts()))

    def compute_training_rates(key: str, min_count: int) -> DataFrame:
        aggregates = [
            F.sum("transactions").alias("total_transactions"),
            F.sum("frauds").alias("fraud_transactions"),
        ]
        return with_fraud_rate(
            filter_min_count(
                segment_counts.filter("NOT is_tested").groupBy(key).agg(*aggregates),
                min_count,
            )
        )

    high_risk_categories = compute_training_rates(
        "merchant_category", MIN_CATEGORY_ROWS
    ).filter(f"fraud_rate_percent > {HIGH_RISK_PERCENT}")
    top_states = top_k(compute_training_rates("state", MIN_STATE_ROWS), "state")
    test_segments = (
        segment_counts.filter("is_tested")
        .join(
            high_risk_categories.selectExpr(
                "merchant_category", "true AS high_category"
            ),
            "merchant_category",
            "left",
        )
        .join(
            F.broadcast(top_states.selectExpr("state", "true AS top_state")),
            "state",
            "left",
        )
        .fillna(False)
        .withColumn(
            "two_or_more",
            F.expr(" + ".join(f"int({rule})" for rule in _SINGLE_RULES)) >= 2,
        )
    )
    rule_metrics_sql = ", ".join(f"""struct(
            '{rule}' AS rule,
            coalesce(sum(transactions) FILTER (WHERE {rule}), 0) AS flagged,
            coalesce(sum(frauds) FILTER (WHERE {rule}), 0) AS frauds_caught,
            sum(frauds) AS all_frauds)""" for rule in RULES)
    return test_segments.selectExpr(f"inline(array({rule_metrics_sql}))").select(
        "rule",
        "flagged",
        "frauds_caught",
        rate_percent("frauds_caught", "flagged").alias("precision_percent"),
        rate_percent("frauds_caught", "all_frauds").alias("recall_percent"),
    )
