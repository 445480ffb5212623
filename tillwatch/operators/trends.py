"""Daily, weekly and monthly fraud trends.

Transactions are first aggregated to one row per group and period, so window partitions scale with the number of
periods rather than the number of transactions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import BAND_EDGES, band_index
from tillwatch.functions.rates import (
    fraud_counts,
    label_totals,
    pooled_label_totals,
    rate_percent,
)
from tillwatch.functions.times import month_start
from tillwatch.operators.cleaning import (
    deduplicate_transactions,
    filter_valid_event_time,
)
from tillwatch.operators.profiles import (
    MIN_CATEGORY_ROWS,
    MIN_HOUR_ROWS,
    fraud_rate_by,
    with_fraud_rate,
    filter_min_count,
)
from tillwatch.operators.ranking import with_rank, with_risk_level
from tillwatch.workspace import materialize

_TXN_DATE = "date(event_time) AS txn_date"


def daily_counts(transactions: DataFrame, key: str) -> DataFrame:
    """Count distinct ``transactions`` and ``frauds`` per ``key`` and ``txn_date``."""
    deduplicated = deduplicate_transactions(
        filter_valid_event_time(transactions), key, F.expr(_TXN_DATE), "is_fraud"
    )
    return deduplicated.groupBy(key, "txn_date").agg(*fraud_counts())


def daily_fraud_trend(
    transactions: DataFrame, min_count: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Return daily fraud per category, gap-filled over the full date range, with a pooled rolling seven-day rate."""
    daily = materialize(
        filter_valid_event_time(transactions)
        .groupBy("merchant_category", F.expr(_TXN_DATE))
        .agg(*label_totals())
    )
    date_range = daily.selectExpr(
        "struct(min(txn_date) AS first, max(txn_date) AS last)"
    ).scalar()
    date_spine = (
        filter_min_count(
            daily.groupBy("merchant_category").agg(*pooled_label_totals()), min_count
        )
        .withColumn("period", date_range)
        .selectExpr(
            "merchant_category",
            "explode(sequence(period.first, period.last)) AS txn_date",
        )
    )
    series = date_spine.join(daily, ["merchant_category", "txn_date"], "left").fillna(0)
    rolling_window = (
        Window.partitionBy("merchant_category").orderBy("txn_date").rowsBetween(-6, 0)
    )
    rolling_rate = rate_percent(
        F.sum("fraud_transactions").over(rolling_window),
        F.sum("total_transactions").over(rolling_window),
    )
    return with_fraud_rate(series).withColumn("rate_7d_percent", rolling_rate)


def weekday_hour_heatmap(
    transactions: DataFrame, min_count: int = MIN_HOUR_ROWS
) -> DataFrame:
    """Return fraud rates for all 168 hours of the week (Monday is 1), flagging each weekday's riskiest hour."""
    weekday = F.expr("weekday(event_time) + 1 AS weekday")
    observed = (
        filter_valid_event_time(transactions)
        .groupBy(weekday, "hour")
        .agg(*label_totals())
    )
    week_hours = transactions.sparkSession.range(7 * 24, numPartitions=1)
    zero_counts = week_hours.selectExpr(
        "int(id div 24) + 1", "int(id % 24)", "0L", "0L"
    )
    cells = with_fraud_rate(
        observed.union(zero_counts)
        .groupBy("weekday", "hour")
        .agg(*pooled_label_totals())
    )
    is_candidate = f"total_transactions >= {min_count} AND fraud_rate_percent > 0"
    peak_hour = F.expr(
        f"min_by(hour, if({is_candidate}, struct(-fraud_rate_percent, hour), NULL))"
    )
    return cells.withColumn(
        "is_peak",
        peak_hour.over(Window.partitionBy("weekday")).eqNullSafe(F.col("hour")),
    )


def _previous_month_value(column: str) -> Column:
    """Return the category's value in the previous calendar month, or null if it has no row for that month."""
    month_window = Window.partitionBy("merchant_category").orderBy("txn_month")
    return F.when(
        F.lag("txn_month").over(month_window) == F.add_months("txn_month", -1),
        F.lag(column).over(month_window),
    )


def monthly_tier_changes(
    transactions: DataFrame, min_count: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Return each category's monthly rank and risk level, along with the previous month's values."""
    keys = ["merchant_category", month_start("event_time").alias("txn_month")]
    monthly = fraud_rate_by(filter_valid_event_time(transactions), keys, min_count)
    tiers = with_risk_level(with_rank(monthly, "merchant_category", "txn_month"))
    return tiers.withColumns(
        {
            f"previous_{name}": _previous_month_value(name)
            for name in ("rank", "risk_level")
        }
    )


def amount_drift_by_month(
    transactions: DataFrame, min_count: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of each category's amount bands.

    Add-one smoothing prevents an empty band from making the index infinite.
    """
    num_bands = len(BAND_EDGES) + 1
    shares_sql = ", ".join(
        f"(count_if(band = {band + 1}) + 1) / (count(*) + {num_bands})"
        for band in range(num_bands)
    )
    monthly = (
        filter_valid_event_time(transactions)
        .withColumn("band", band_index("amount"))
        .groupBy("merchant_category", month_start("event_time").alias("txn_month"))
        .agg(
            F.count("*").alias("transactions"), F.expr(f"array({shares_sql}) AS shares")
        )
        .filter(f"transactions >= {min_count}")
    )
    with_previous = monthly.withColumns(
        {
            f"previous_{name}": _previous_month_value(name)
            for name in ("transactions", "shares")
        }
    )
    psi_terms = "zip_with(shares, previous_shares, (p, q) -> (p - q) * ln(p / q))"
    return with_previous.filter("previous_transactions IS NOT NULL").selectExpr(
        "merchant_category",
        "txn_month",
        "transactions",
        "previous_transactions",
        f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS stability_index",
    )


def fraud_spike_days(
    transactions: DataFrame, days: int = 28, factor: int = 3, min_frauds: int = 3
) -> DataFrame:
    """Find days when a state's fraud count exceeds ``factor`` times its daily mean over the preceding ``days``.

    The first ``days`` of the data are excluded because their baseline is incomplete.
    """
    daily = materialize(daily_counts(transactions, "state"))
    baseline_window = (
        Window.partitionBy("state")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(-days, -1)
    )
    first_date = daily.agg(F.min("txn_date")).scalar()
    return (
        daily.withColumn(
            "prior_frauds", F.coalesce(F.sum("frauds").over(baseline_window), F.lit(0))
        )
        .filter(f"frauds >= {min_frauds} AND {days} * frauds > {factor} * prior_frauds")
        .filter(F.datediff("txn_date", first_date) >= days)
    )


def fraud_rate_change_breakdown(transactions: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in the overall fraud rate by category, in percentage points.

    ``rate_effect`` comes from the change in the category's own rate and ``mix_effect`` from the change in its share of
    transactions. Summed over a month's categories, they equal the change in the overall rate. A category present in
    only one of the two months has only a mix effect.
    """
    monthly = fraud_rate_by(
        filter_valid_event_time(transactions),
        ["merchant_category", month_start("event_time").alias("txn_month")],
    )
    share = F.col("total_transactions") / F.sum("total_transactions").over(
        Window.partitionBy("txn_month")
    )
    # Emit each row twice: as "now" for its own month and as "before" for the next month.
    metrics_sql = "struct(share, fraud_rate_percent AS rate)"
    stack_sql = f"stack(2, txn_month, {metrics_sql}, NULL, add_months(txn_month, 1), NULL, {metrics_sql})"
    exists_in_month = "OVER (PARTITION BY txn_month) > 0"
    mean_share = "(now.share + before.share) / 2"
    mean_rate = "coalesce((now.rate + before.rate) / 2, now.rate, before.rate)"
    return (
        monthly.withColumn("share", share)
        .selectExpr("merchant_category", f"{stack_sql} AS (txn_month, now, before)")
        .groupBy("txn_month", "merchant_category")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .withColumn(
            "comparable",
            F.expr(f"count(now) {exists_in_month} AND count(before) {exists_in_month}"),
        )
        .filter("comparable")
        .selectExpr(
            "txn_month",
            "merchant_category",
            "before.rate AS previous_rate_percent",
            "now.rate AS fraud_rate_percent",
            f"coalesce((now.rate - before.rate) * {mean_share}, 0) AS rate_effect",
            f"(coalesce(now.share, 0) - coalesce(before.share, 0)) * {mean_rate} AS mix_effect",
        )
    )
