"""Daily transaction and fraud forecasts per merchant category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.functions.rates import sum_columns
from tillwatch.operators.profiles import MIN_CATEGORY_ROWS
from tillwatch.operators.trends import daily_counts
from tillwatch.workspace import materialize

# Half-life of the exponential decay used to estimate each category's volume level.
_HALF_LIFE_DAYS = 21

# Prior weight, in rows, for smoothing each category's fraud rate towards the overall rate.
_PRIOR_ROWS = 500


def daily_volume_forecast(
    transactions: DataFrame, days: int = 28, min_count: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Hold out the last ``days``, forecast them from earlier data, and return forecasts alongside actuals."""
    daily = materialize(daily_counts(transactions, "merchant_category"))
    latest_date = daily.agg(F.max("txn_date")).first()[0] or date.max
    cutoff_date = latest_date - timedelta(days)
    forecast_df = forecast_volume(
        daily.filter(F.col("txn_date") <= F.lit(cutoff_date)),
        cutoff_date,
        days,
        min_count,
    )
    return (
        forecast_df.join(daily, ["merchant_category", "txn_date"], "left")
        .fillna(0)
        .select(
            "merchant_category",
            "txn_date",
            "transactions",
            "frauds",
            "forecast_transactions",
            "forecast_frauds",
        )
    )


def forecast_volume(
    history: DataFrame, cutoff_date: date, days: int, min_count: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Forecast the ``days`` after ``cutoff_date`` for categories with at least ``min_count`` transactions.

    ``history`` holds daily counts up to ``cutoff_date``. Forecast volume is the category's exponentially weighted
    level times a weekday factor shared by all categories. Forecast frauds are that volume times the category's
    smoothed fraud rate. Weekday factors and fraud rates are estimated from the full history.
    """
    history = history.withColumn("age", F.datediff(F.lit(cutoff_date), "txn_date"))
    volume_by_age = dict(history.groupBy("age").agg(F.sum("transactions")).collect())
    volumes = [
        volume_by_age.get(age, 0) for age in range(max(volume_by_age, default=0) + 1)
    ]
    weekday_factors = _compute_weekday_factors(volumes)
    exposure = sum(
        0.5 ** (age / _HALF_LIFE_DAYS) * weekday_factors[age % 7]
        for age in range(len(volumes))
    )

    weighted_volume = F.expr(f"sum(transactions * pow(0.5, age / {_HALF_LIFE_DAYS}))")
    overall_rate = history.selectExpr("sum(frauds) / sum(transactions)").scalar()
    smoothed_rate = (F.col("frauds") + overall_rate * _PRIOR_ROWS) / (
        F.col("transactions") + _PRIOR_ROWS
    )
    volume = (
        F.col("level")
        * collection_literal(weekday_factors, "array<double>")[F.expr("pmod(-lead, 7)")]
    )
    return (
        history.groupBy("merchant_category")
        .agg(
            *sum_columns("transactions", "frauds"),
            (weighted_volume / exposure).alias("level"),
        )
        .filter(f"transactions >= {min_count}")
        .withColumn("lead", F.expr(f"explode(sequence(1, {days}))"))
        .select(
            "merchant_category",
            F.date_add(F.lit(cutoff_date), "lead").alias("txn_date"),
            volume.alias("forecast_transactions"),
            (volume * smoothed_rate).alias("forecast_frauds"),
        )
    )


def _compute_weekday_factors(volumes: list[int]) -> list[float]:
    """Return each weekday's mean volume relative to the daily mean, indexed like ``volumes`` by age modulo 7."""
    if len(volumes) < 7 or not any(volumes):
        return [1.0] * 7
    means = [sum(volumes[offset::7]) / len(volumes[offset::7]) for offset in range(7)]
    return [7 * mean / sum(means) for mean in means]
