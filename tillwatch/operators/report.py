"""Tables, chart series and key findings for the fraud report, built from aggregated profiles, not transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import labels
from tillwatch.operators.profiles import (
    MIN_HOUR_ROWS,
    RATE_COLUMNS,
    Profiles,
    filter_min_count,
)
from tillwatch.operators.ranking import TOP_K, peak_hour, top_k, with_risk_level
from tillwatch.scaling.small import union_all

HOURS_PER_DAY = 24


def category_risk_table(categories: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` merchant categories by fraud rate, with rank and risk level."""
    top_categories = top_k(categories, "merchant_category", k)
    return with_risk_level(
        top_categories.select(
            "rank", "merchant_category", "fraud_rate_percent", "total_transactions"
        )
    )


def state_ranking(states: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` states, ranked by fraud rate."""
    return top_k(states, "state", k).select(
        "rank", "state", "fraud_rate_percent", "total_transactions"
    )


def amount_summary(stats: DataFrame) -> DataFrame:
    """Return amount statistics with display labels for each class."""
    return stats.select(
        "is_fraud",
        labels.class_label("is_fraud").alias("fraud_type"),
        labels.class_label("is_fraud", upper=True).alias("fraud_status"),
        "avg_amount",
        "median_amount",
        "transaction_count",
    )


def hourly_report(hours: DataFrame, min_count: int = MIN_HOUR_ROWS) -> DataFrame:
    """Keep hours with at least ``min_count`` transactions and add display labels."""
    return filter_min_count(hours, min_count).withColumns(
        {
            "hour_label": labels.hour_label("hour"),
            "rate_label": labels.format_percent("fraud_rate_percent"),
            "count_label": labels.format_count("total_transactions"),
        }
    )


def key_findings(profiles: Profiles) -> DataFrame:
    """Return the top category, state and hour by fraud rate, where one qualifies, with the total record count."""
    top_by_dimension = {
        "category": (
            top_k(profiles.categories, "merchant_category", 1),
            F.col("merchant_category"),
        ),
        "state": (top_k(profiles.states, "state", 1), F.col("state")),
        "hour": (peak_hour(profiles.hours), labels.hour_label("hour")),
    }
    findings = union_all(
        df.select(
            F.lit(dimension).alias("finding"),
            subject.alias("subject"),
            "fraud_rate_percent",
        )
        for dimension, (df, subject) in top_by_dimension.items()
    )
    return findings.withColumn(
        "total_records", profiles.overview.select("total_records").scalar()
    )


def _build_series(
    chart: str,
    points: DataFrame,
    position_col: str,
    subject_col: str,
    value_col: str,
    label: Column,
) -> DataFrame:
    """Project ``points`` onto the schema shared by all chart series."""
    risk_level_sql = "risk_level" if "risk_level" in points.columns else "string(NULL)"
    return points.withColumn("label", label).selectExpr(
        f"'{chart}' AS chart",
        f"{position_col} AS position",
        f"string({subject_col}) AS subject",
        f"{value_col} AS value",
        f"{risk_level_sql} AS risk_level",
        "label",
    )


def category_series(categories: DataFrame, k: int = TOP_K) -> DataFrame:
    """Build the bar series for the top ``k`` categories by fraud rate. The risk level sets each bar's colour."""
    label = labels.format_percent("fraud_rate_percent")
    top_categories = category_risk_table(categories, k)
    return _build_series(
        "category",
        top_categories,
        "rank",
        "merchant_category",
        "fraud_rate_percent",
        label,
    )


def state_series(states: DataFrame, k: int = TOP_K) -> DataFrame:
    """Build the bar series for the top ``k`` states by fraud rate."""
    label = labels.format_percent("fraud_rate_percent")
    return _build_series(
        "state", state_ranking(states, k), "rank", "state", "fraud_rate_percent", label
    )


def amount_series(stats: DataFrame) -> DataFrame:
    """Build the bar series of mean amounts, fraudulent then legitimate. A missing class has a null value."""
    means = stats.selectExpr(
        "max(avg_amount) FILTER (WHERE is_fraud = 1) AS fraud",
        "max(avg_amount) FILTER (WHERE is_fraud = 0) AS legit",
    )
    bars = means.selectExpr(
        "stack(2, 1, 1, fraud, 2, 0, legit) AS (bar, is_fraud, mean)"
    )
    bars = bars.withColumn("fraud_type", labels.class_label("is_fraud"))
    return _build_series(
        "amount", bars, "bar", "fraud_type", "mean", labels.format_money("mean")
    )


def hour_series(
    hours: DataFrame, highlighted_hours: Sequence[int] = labels.HIGHLIGHTED_HOURS
) -> DataFrame:
    """Build the line series for all observed hours, with no minimum count. Only highlighted hours are labelled."""
    points = (
        hours.orderBy("hour")
        .limit(HOURS_PER_DAY)
        .withColumn("point", F.row_number().over(Window.orderBy("hour")))
    )
    label = F.when(
        labels.is_highlighted("hour", highlighted_hours),
        labels.format_percent("fraud_rate_percent"),
    )
    return _build_series("hour", points, "point", "hour", "fraud_rate_percent", label)


def chart_series(profiles: Profiles) -> dict[str, DataFrame]:
    """Return the series for the report's four charts, keyed by table name."""
    return {
        "category_series": category_series(profiles.categories),
        "amount_series": amount_series(profiles.classes),
        "hour_series": hour_series(profiles.hours),
        "state_series": state_series(profiles.states),
    }


def summarize_report(report: dict[str, DataFrame]) -> DataFrame:
    """Union the key metrics from the report's tables into one table keyed by ``section`` and ``subject``."""
    null_rank = "int(NULL)"
    sections = {
        "category": (
            "category_risk_table",
            "merchant_category",
            "rank",
            "total_transactions",
            "fraud_rate_percent",
        ),
        "state": (
            "state_ranking",
            "state",
            "rank",
            "total_transactions",
            "fraud_rate_percent",
        ),
        "hour": (
            "hourly_report",
            "string(hour)",
            null_rank,
            "total_transactions",
            "fraud_rate_percent",
        ),
        "amount": (
            "amount_stats",
            "string(is_fraud)",
            null_rank,
            "transaction_count",
            "avg_amount",
        ),
        "overview": (
            "overview",
            "'all'",
            null_rank,
            "total_records",
            "fraud_rate_percent",
        ),
    }
    return union_all(
        report[table]
        .selectExpr(f"'{section}'", *exprs)
        .toDF("section", "subject", "rank", "transactions", "value")
        for section, (table, *exprs) in sections.items()
    )


def rates_by_dimension(profiles: Profiles) -> DataFrame:
    """Union the category, state, hour and overall rates into one table keyed by ``dimension`` and ``subject``."""
    dimensions = {
        "category": (profiles.categories, "merchant_category"),
        "state": (profiles.states, "state"),
        "hour": (profiles.hours, "string(hour)"),
        "overall": (profiles.overall, "'all'"),
    }
    return union_all(
        rates.selectExpr(
            f"'{dimension}' AS dimension", f"{subject} AS subject", *RATE_COLUMNS
        )
        for dimension, (rates, subject) in dimensions.items()
    )
