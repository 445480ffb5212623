"""Exact quantiles and ROC AUC, computed from counts per distinct value.

Spark's exact percentile holds a group's values in one task's memory. This module counts values with a
partial aggregation instead, then computes cumulative counts, split across tasks when cardinality is high.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.scaling.sequences import (
    RunningAggregate,
    Sequences,
    sum_preceding,
    sum_overall,
    cumulative_sum,
)
from tillwatch.workspace import materialize


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Count the rows per key and distinct value as ``rows_at``. The input is scanned once, eagerly."""
    return materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("rows_at"), *aggregates)
    )


def with_cumulative_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **extra_aggs: RunningAggregate,
) -> DataFrame:
    """Add the cumulative count ``rows_through`` and per-key total ``rows_overall`` to :func:`value_counts` output."""
    aggs = {
        "rows_through": cumulative_sum("rows_at"),
        "rows_overall": sum_overall("rows_at"),
        **extra_aggs,
    }
    return Sequences(counts, keys, [value_col]).with_running(counts, **aggs)


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Apply :func:`value_counts` followed by :func:`with_cumulative_counts`."""
    return with_cumulative_counts(
        value_counts(df, keys, value_col, *aggregates), keys, value_col
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`cumulative_counts` to the smallest value with at least ``percent``% of rows at or below it."""
    return F.expr(
        f"min(`{value_col}`) FILTER (WHERE rows_through * 100 >= rows_overall * {percent})"
    )


def area_under_roc(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Compute ``auc`` per key: the fraction of (fraud, non-fraud) pairs in which the fraud scores higher.

    Ties count as 0.5. The result is null if either class is absent.
    """
    class_counts = [
        F.expr("count_if(is_fraud = 1) AS frauds"),
        F.expr("count_if(is_fraud != 1) AS others"),
    ]
    counts = materialize(df.groupBy(*keys, score_col).agg(*class_counts))
    cumulative = Sequences(counts, keys, [score_col]).with_running(
        counts, others_below=sum_preceding("others")
    )
    u_statistic = "sum(frauds * (others_below + others / 2))"
    return cumulative.groupBy(*keys).agg(
        F.expr(f"try_divide({u_statistic}, double(sum(frauds)) * sum(others)) AS auc")
    )
