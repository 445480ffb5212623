"""Queries that analyze transaction amounts."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import clusters
from tillwatch.operators import amounts, sketches
from tillwatch.sources import catalog


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, approximate median, range and spread of amounts per label."""
    return amounts.amount_stats(catalog.transactions(spark, data_dir))


def amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions in five amount bands per label."""
    return amounts.amount_bands(catalog.transactions(spark, data_dir))


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount band's share and cumulative share of transactions per label."""
    return amounts.amount_distribution(catalog.transactions(spark, data_dir))


def amount_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean fraudulent and legitimate amounts, overall and by category."""
    return amounts.amount_comparison(catalog.transactions(spark, data_dir))


def fraud_by_amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per amount decile."""
    return amounts.fraud_by_amount_decile(catalog.transactions(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose amount is an outlier for their category."""
    return amounts.amount_outliers(catalog.transactions(spark, data_dir))


def amount_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count, precision and recall at every amount threshold."""
    return amounts.amount_threshold_curve(catalog.transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate amount percentiles by category and label."""
    return sketches.approx_amount_quantiles(catalog.transactions(spark, data_dir))


def amount_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster amounts into five ranges and return their fraud rates."""
    return clusters.cluster_amounts(catalog.transactions(spark, data_dir))
