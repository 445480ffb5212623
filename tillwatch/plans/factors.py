"""Fraud risk factors and their statistical uncertainty."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import bootstrap
from tillwatch.operators import factors, patterns
from tillwatch.sources import catalog


def fraud_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fraud and affected cards by gender and age group."""
    return factors.fraud_by_demographics(catalog.transactions(spark, data_dir))


def risk_factor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of association between fraud and each of six attributes."""
    return factors.risk_factor_strength(catalog.transactions(spark, data_dir))


def frequent_fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent attribute combinations in fraudulent transactions, with their fraud rates."""
    return patterns.frequent_fraud_patterns(catalog.transactions(spark, data_dir))


def fraud_rate_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty of each category's fraud rate with a card-level bootstrap."""
    return bootstrap.fraud_rate_uncertainty(catalog.transactions(spark, data_dir))
