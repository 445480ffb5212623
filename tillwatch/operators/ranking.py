"""Ranking and top-k selection by fraud rate. Ties are broken by ascending key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.rates import risk_level
from tillwatch.operators.profiles import (
    MIN_CATEGORY_ROWS,
    MIN_HOUR_ROWS,
    RATE_COLUMNS,
    fraud_rate_by,
    fraud_rate_sort_order,
    filter_min_count,
)

# Number of categories and states listed in the report.
TOP_K = 10


def with_rank(profile: DataFrame, key: str, *partition_cols: str) -> DataFrame:
    """Add ``rank``, the 1-based row number by descending fraud rate, partitioned by ``partition_cols``."""
    return profile.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*fraud_rate_sort_order(key))
        ),
    )


def with_risk_level(profile: DataFrame) -> DataFrame:
    """Add ``risk_level`` based on each row's fraud rate."""
    return profile.withColumn("risk_level", risk_level("fraud_rate_percent"))


def top_k(profile: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` rows by fraud rate with their ``rank``. The limit is applied before the ranking window."""
    return with_rank(profile.orderBy(*fraud_rate_sort_order(key)).limit(k), key)


def peak_hour(hours: DataFrame, min_count: int = MIN_HOUR_ROWS) -> DataFrame:
    """Return the hour with the highest non-zero fraud rate and at least ``min_count`` transactions; empty if none."""
    return top_k(
        filter_min_count(hours, min_count).filter("fraud_rate_percent > 0"), "hour", 1
    ).drop("rank")


def top_categories_per_state(
    transactions: DataFrame, k: int = 3, min_count: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Return the top ``k`` merchant categories by fraud rate in each state, with risk levels."""
    rates = fraud_rate_by(transactions, ["state", "merchant_category"], min_count)
    top_categories = with_rank(rates, "merchant_category", "state").filter(
        f"rank <= {k}"
    )
    return with_risk_level(
        top_categories.select("state", "rank", "merchant_category", *RATE_COLUMNS)
    )
