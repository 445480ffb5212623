"""Fraud counts, rates and risk levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, as_column

# Thresholds, in percent, that a fraud rate must exceed to be classified as high or medium risk.
HIGH_RISK_PERCENT = 1.0
MEDIUM_RISK_PERCENT = 0.4


def rate_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator * 100`` unrounded, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator) * 100, F.lit(0.0))


def risk_level(
    rate: ColumnOrName,
    high: float = HIGH_RISK_PERCENT,
    medium: float = MEDIUM_RISK_PERCENT,
) -> Column:
    """Classify a percentage as ``HIGH``, ``MEDIUM`` or ``LOW``. A rate equal to a threshold gets the lower level."""
    rate = as_column(rate)
    return F.when(rate > high, "HIGH").when(rate > medium, "MEDIUM").otherwise("LOW")


def label_totals() -> list[Column]:
    """Return the report's aggregates: row count and label sum. A label of 2 therefore counts as two frauds."""
    return [
        F.expr("count(*) AS total_transactions"),
        F.expr("sum(is_fraud) AS fraud_transactions"),
    ]


def pooled_label_totals() -> list[Column]:
    """Return aggregates that roll up the group totals from :func:`label_totals`."""
    return sum_columns("total_transactions", "fraud_transactions")


def fraud_counts() -> list[Column]:
    """Return aggregates that count all rows as ``transactions`` and rows labelled exactly 1 as ``frauds``."""
    return [
        F.expr("count(*) AS transactions"),
        F.expr("count_if(is_fraud = 1) AS frauds"),
    ]


def sum_columns(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in column_names]
