"""Fraud rates by merchant category, state and hour of day.

These count every input row, including duplicates, and compare strings exactly. Each uses partial aggregation over
a single scan, so only a few rows per task are shuffled regardless of key skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName
from tillwatch.functions.rates import label_totals, pooled_label_totals, rate_percent
from tillwatch.operators.cleaning import filter_valid_event_time, with_event_time
from tillwatch.workspace import materialize

# Minimum number of transactions a group needs for its fraud rate to be reported.
MIN_CATEGORY_ROWS = 10
MIN_STATE_ROWS = 20
MIN_HOUR_ROWS = 10

RATE_COLUMNS = ("total_transactions", "fraud_transactions", "fraud_rate_percent")

_AVG_AMOUNT = "avg(amount) AS avg_amount"
_AVG_POPULATION = "avg(city_population) AS avg_city_population"


def with_fraud_rate(totals: DataFrame) -> DataFrame:
    """Add ``fraud_rate_percent`` to rows that have ``fraud_transactions`` and ``total_transactions``."""
    return totals.withColumn(
        "fraud_rate_percent", rate_percent("fraud_transactions", "total_transactions")
    )


def filter_min_count(totals: DataFrame, min_count: int) -> DataFrame:
    """Keep the groups that have at least ``min_count`` transactions."""
    return totals.filter(f"total_transactions >= {min_count}")


def fraud_rate_by(
    transactions: DataFrame,
    keys: Sequence[ColumnOrName],
    min_count: int = 0,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute counts, fraud rate and any ``extra`` aggregates for groups with at least ``min_count`` transactions."""
    return with_fraud_rate(
        filter_min_count(
            transactions.groupBy(*keys).agg(*label_totals(), *extra), min_count
        )
    )


def fraud_rate_sort_order(*tie_breakers: str) -> list[Column]:
    """Return sort expressions for descending fraud rate, then ascending ``tie_breakers``."""
    return [F.desc("fraud_rate_percent"), *map(F.asc, tie_breakers)]


def _format_category_profile(rates: DataFrame) -> DataFrame:
    columns = (
        "merchant_category",
        "total_transactions",
        "fraud_transactions",
        "avg_amount",
        "fraud_rate_percent",
    )
    return rates.select(*columns).orderBy(*fraud_rate_sort_order("merchant_category"))


def _format_state_profile(rates: DataFrame) -> DataFrame:
    return rates.select("state", *RATE_COLUMNS, "avg_city_population").orderBy(
        *fraud_rate_sort_order("state")
    )


def _format_hour_profile(rates: DataFrame) -> DataFrame:
    return rates.select("hour", *RATE_COLUMNS).orderBy("hour")


def _build_overview(df: DataFrame, weight_sql: str) -> DataFrame:
    counts = df.selectExpr(
        f"coalesce(sum({weight_sql}), 0) AS total_records",
        f"coalesce(sum({weight_sql}) FILTER (WHERE is_fraud = 1), 0) AS fraud_records",
    )
    return counts.withColumn(
        "fraud_rate_percent", rate_percent("fraud_records", "total_records")
    )


def overview(transactions: DataFrame) -> DataFrame:
    """Return one row with the total count, the count with ``is_fraud = 1`` and the fraud rate. All zero if empty."""
    return _build_overview(transactions, "1")


def fraud_by_category(
    transactions: DataFrame, min_count: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Compute the fraud rate and mean amount per merchant category, highest rate first."""
    return _format_category_profile(
        fraud_rate_by(
            transactions, ["merchant_category"], min_count, [F.expr(_AVG_AMOUNT)]
        )
    )


def fraud_by_state(
    transactions: DataFrame, min_count: int = MIN_STATE_ROWS
) -> DataFrame:
    """Compute the fraud rate and transaction-weighted mean city population per state, highest rate first."""
    return _format_state_profile(
        fraud_rate_by(transactions, ["state"], min_count, [F.expr(_AVG_POPULATION)])
    )


def fraud_by_hour(transactions: DataFrame, time_format: str | None = None) -> DataFrame:
    """Compute the fraud rate for each observed hour of day, across all dates."""
    return _format_hour_profile(
        fraud_rate_by(filter_valid_event_time(transactions, time_format), ["hour"])
    )


def fraud_cube(transactions: DataFrame) -> DataFrame:
    """Build a cube of fraud metrics over category, state and hour. Null marks a rolled-up dimension.

    Rows without an event time count only where the hour is rolled up. The input is pre-aggregated to the finest
    grain, so the cube's eightfold expansion applies to the aggregates instead of the transactions.
    """
    keys = ("merchant_category", "state", "hour")
    base_totals = (
        with_event_time(transactions)
        .groupBy(*keys)
        .agg(*label_totals(), F.sum("amount").alias("spent"))
    )
    mean_amount = F.expr("sum(spent) / sum(total_transactions) AS avg_amount")
    cube = base_totals.cube(*keys).agg(
        *pooled_label_totals(), mean_amount, F.grouping("hour").alias("all_hours")
    )
    return with_fraud_rate(cube.filter("all_hours = 1 OR hour IS NOT NULL")).select(
        *keys, *RATE_COLUMNS, "avg_amount"
    )


def dimension_totals(transactions: DataFrame, *keys: str) -> DataFrame:
    """Compute category, state and hour totals in long format, grouped by ``keys``, ``dimension`` and ``subject``."""
    unpivot_sql = "stack(3, 'category', merchant_category, 'state', state, 'hour', string(hour)) AS (dimension, subject)"
    unpivoted = (
        with_event_time(transactions)
        .selectExpr(*keys, "is_fraud", unpivot_sql)
        .filter("subject IS NOT NULL")
    )
    return unpivoted.groupBy(*keys, "dimension", "subject").agg(*label_totals())


@dataclass(frozen=True)
class Profiles:
    """Category, state, hour and class profiles of a set of transactions, computed in a single scan."""

    groups: DataFrame
    amount_counts: DataFrame | None = None

    @classmethod
    def of(cls, transactions: DataFrame, count_amounts: bool = False) -> Self:
        """Aggregate the transactions eagerly. Derived profiles read only the materialized totals.

        With ``count_amounts``, the same scan fills ``amount_counts`` with row counts (``rows_at``) per label and amount.
        """
        keys = ["merchant_category", "state", "hour", "label"]
        grouping_sets = [[key] for key in keys] + (
            [["label", "price"]] if count_amounts else []
        )
        df = with_event_time(transactions).selectExpr(
            "*", "is_fraud AS label", "amount AS price"
        )
        aggregates = [*label_totals(), F.expr(_AVG_AMOUNT), F.expr(_AVG_POPULATION)]
        totals = materialize(
            with_fraud_rate(
                df.groupingSets(grouping_sets, *keys, "price").agg(*aggregates)
            )
        )
        if not count_amounts:
            return cls(totals)
        counts = totals.filter("price IS NOT NULL").select(
            "label", "price", "total_transactions"
        )
        return cls(
            materialize(totals.filter("price IS NULL")),
            counts.toDF("is_fraud", "amount", "rows_at"),
        )

    def _by(self, key: str, min_count: int = 0) -> DataFrame:
        return filter_min_count(self.groups.filter(f"{key} IS NOT NULL"), min_count)

    @property
    def categories(self) -> DataFrame:
        """The category profile, equivalent to :func:`fraud_by_category`."""
        return _format_category_profile(
            self._by("merchant_category", MIN_CATEGORY_ROWS)
        )

    @property
    def states(self) -> DataFrame:
        """The state profile, equivalent to :func:`fraud_by_state`."""
        return _format_state_profile(self._by("state", MIN_STATE_ROWS))

    @property
    def hours(self) -> DataFrame:
        """The hourly profile, equivalent to :func:`fraud_by_hour`."""
        return _format_hour_profile(self._by("hour"))

    @property
    def classes(self) -> DataFrame:
        """The transaction count and mean amount for each label."""
        totals = self._by("label")
        return totals.selectExpr(
            "label AS is_fraud", "total_transactions AS transaction_count", "avg_amount"
        )

    @property
    def overview(self) -> DataFrame:
        """The single-row summary, equivalent to :func:`overview`."""
        return _build_overview(self.classes, "transaction_count")

    @property
    def overall(self) -> DataFrame:
        """The grand totals in one row. Unlike :attr:`overview`, this sums the label values, as the other profiles do."""
        return with_fraud_rate(self._by("label").agg(*pooled_label_totals()).fillna(0))
