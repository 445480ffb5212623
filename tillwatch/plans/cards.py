"""Queries on per-card behaviour and the card-merchant graph."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import clusters
from tillwatch.operators import cards, networks
from tillwatch.sources import catalog


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card's activity in the hour and day preceding each transaction."""
    return cards.card_velocity(catalog.transactions(spark, data_dir))


def card_spend_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction with its card's typical amount, categories and merchants."""
    return cards.card_spend_deviation(catalog.transactions(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive transactions on a card whose store locations imply an impossible travel speed."""
    return cards.impossible_travel(
        catalog.transactions(spark, data_dir), catalog.merchants(spark, data_dir)
    )


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each card's frauds into episodes, with the loss and first charge of each."""
    return cards.fraud_episodes(catalog.transactions(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges with the same card, merchant and amount within five minutes."""
    return cards.double_charges(catalog.transactions(spark, data_dir))


def cardholder_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into five segments by spending behaviour."""
    return clusters.segment_cardholders(catalog.transactions(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group defrauded cards by shared cash-out merchants."""
    return networks.fraud_rings(catalog.transactions(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from defrauded cards to every card and merchant."""
    return networks.fraud_risk_propagation(catalog.transactions(spark, data_dir))
