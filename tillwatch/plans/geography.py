"""Fraud by location."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import geography, sketches
from tillwatch.sources import catalog


def fraud_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frauds per 100,000 residents of each state's observed cities."""
    return geography.fraud_per_capita(catalog.transactions(spark, data_dir))


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fraud by state, region and country, with each row's share of its parent level."""
    return geography.regional_rollup(
        catalog.transactions(spark, data_dir), catalog.state_regions(spark, data_dir)
    )


def city_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities with at least twice the overall fraud rate."""
    return geography.city_hotspots(catalog.transactions(spark, data_dir))


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud on a half-degree grid, smoothed over neighbouring cells."""
    return geography.grid_hotspots(catalog.transactions(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-risk grid cells into regions."""
    return geography.hotspot_regions(catalog.transactions(spark, data_dir))


def state_mix_adjusted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's observed fraud count with the count expected from its category and amount mix."""
    return geography.state_mix_adjusted_risk(catalog.transactions(spark, data_dir))


def fraud_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate by distance from the cardholder's home to the store."""
    return geography.fraud_by_distance(
        catalog.transactions(spark, data_dir), catalog.merchants(spark, data_dir)
    )


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active and defrauded cards by state and month."""
    return sketches.approx_distinct_cards(catalog.transactions(spark, data_dir))
