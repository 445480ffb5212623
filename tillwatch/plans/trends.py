"""Fraud trends over time."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import forecast
from tillwatch.operators import trends
from tillwatch.sources import catalog


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily fraud series per category, with a rolling seven-day rate."""
    return trends.daily_fraud_trend(catalog.transactions(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud rates for every hour of the week, flagging each weekday's peak."""
    return trends.weekday_hour_heatmap(catalog.transactions(spark, data_dir))


def monthly_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly rank and risk level, along with the previous month's values."""
    return trends.monthly_tier_changes(catalog.transactions(spark, data_dir))


def amount_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each category's amount distribution."""
    return trends.amount_drift_by_month(catalog.transactions(spark, data_dir))


def fraud_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a state's fraud count spikes above its trailing four-week baseline."""
    return trends.fraud_spike_days(catalog.transactions(spark, data_dir))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual transaction and fraud counts for the last four weeks, by category."""
    return forecast.daily_volume_forecast(catalog.transactions(spark, data_dir))


def fraud_rate_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month fraud rate change into rate and mix effects per category."""
    return trends.fraud_rate_change_breakdown(catalog.transactions(spark, data_dir))
