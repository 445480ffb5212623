"""Fraud by merchant."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import merchants, sketches
from tillwatch.sources import catalog


def merchant_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by fraud rate, adjusted for small sample sizes."""
    return merchants.merchant_risk_ranking(
        catalog.transactions(spark, data_dir), catalog.merchants(spark, data_dir)
    )


def merchant_trailing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its merchant's fraud rate over the preceding 30 days."""
    return merchants.merchant_trailing_risk(catalog.transactions(spark, data_dir))


def fraud_loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by fraud loss, with the cumulative share of the total."""
    return merchants.fraud_loss_concentration(catalog.transactions(spark, data_dir))


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where defrauded cards were used shortly before their first fraud."""
    merchant_dim = catalog.merchants(spark, data_dir)
    return merchants.common_point_of_purchase(
        catalog.transactions(spark, data_dir), merchant_dim
    )


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: merchants with about 0.5% or more of all transactions or of all frauds."""
    return sketches.approx_heavy_merchants(catalog.transactions(spark, data_dir))
