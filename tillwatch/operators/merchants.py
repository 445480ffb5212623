"""Merchant fraud risk, loss concentration and common point of purchase analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import to_cents
from tillwatch.functions.rates import fraud_counts, rate_percent, risk_level
from tillwatch.functions.times import DAY, epoch_seconds
from tillwatch.operators.cleaning import (
    deduplicate_transactions,
    prepare_events,
    filter_fraud,
    filter_valid_event_time,
)
from tillwatch.scaling.joins import skew_join
from tillwatch.scaling.sequences import Sequences, position, sum_overall, cumulative_sum
from tillwatch.scaling.trailing import TrailingSum, with_trailing_totals
from tillwatch.workspace import materialize

# Minimum transaction count for a merchant to be assigned a risk level.
MIN_MERCHANT_ROWS = 10

_HAS_MERCHANT = "merchant_id IS NOT NULL"


def _with_merchant_name(merchant_stats: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``merchant_name``, null if unmatched. Both sides have one row per merchant, so the join is not skewed."""
    return merchant_stats.join(
        merchants.select("merchant_id", "merchant_name"), "merchant_id", "left"
    )


def merchant_risk_ranking(
    transactions: DataFrame,
    merchants: DataFrame,
    prior_weight: int = 100,
    min_count: int = MIN_MERCHANT_ROWS,
) -> DataFrame:
    """Rank merchants by fraud rate, smoothed with ``prior_weight`` pseudo-transactions at the overall rate.

    Smoothing prevents a small merchant with one fraud from outranking a large one with many.
    """
    counts = materialize(
        transactions.filter(_HAS_MERCHANT).groupBy("merchant_id").agg(*fraud_counts())
    )
    overall_rate = counts.selectExpr("sum(frauds) / sum(transactions)").scalar()
    smoothed_rate = (
        (F.col("frauds") + overall_rate * prior_weight)
        / (F.col("transactions") + prior_weight)
        * 100
    )
    scored = counts.filter(f"transactions >= {min_count}").withColumn(
        "safety", -smoothed_rate
    )
    ranked = Sequences(scored, [], ["safety", "merchant_id"]).with_running(
        scored, rank=position()
    )
    return _with_merchant_name(
        ranked.withColumn("smoothed_rate_percent", -F.col("safety")), merchants
    ).select(
        "merchant_id",
        "merchant_name",
        "transactions",
        "frauds",
        "smoothed_rate_percent",
        "rank",
        risk_level("smoothed_rate_percent").alias("risk_level"),
    )


def fraud_loss_concentration(transactions: DataFrame) -> DataFrame:
    """Rank merchants by fraud loss, with the cumulative share of total losses."""
    frauds = deduplicate_transactions(
        filter_fraud(transactions).filter(_HAS_MERCHANT), "merchant_id", "amount"
    )
    losses = frauds.groupBy("merchant_id").agg(
        F.count("*").alias("frauds"), F.sum(to_cents("amount")).alias("loss_cents")
    )
    losses = materialize(losses.withColumn("negated_loss", -F.col("loss_cents")))
    ranked = Sequences(losses, [], ["negated_loss", "merchant_id"]).with_running(
        losses,
        rank=position(),
        lost_so_far=cumulative_sum("loss_cents"),
        lost_overall=sum_overall("loss_cents"),
    )
    cumulative_percent = rate_percent("lost_so_far", "lost_overall").alias(
        "cumulative_percent"
    )
    return ranked.select(
        "merchant_id", "frauds", "loss_cents", "rank", cumulative_percent
    )


def merchant_trailing_risk(
    transactions: DataFrame, seconds: int = 30 * DAY, min_count: int = MIN_MERCHANT_ROWS
) -> DataFrame:
    """Compute the merchant's fraud rate and risk level over a trailing window of ``seconds`` for each transaction."""
    totals = with_trailing_totals(
        prepare_events(transactions, "merchant_id", "is_fraud"),
        "merchant_id",
        prior_transactions=TrailingSum(F.lit(1), seconds),
        prior_frauds=TrailingSum(F.expr("int(is_fraud = 1)"), seconds),
    )
    rate = rate_percent("prior_frauds", "prior_transactions")
    return totals.select(
        "txn_id",
        "merchant_id",
        "prior_transactions",
        "prior_frauds",
        rate.alias("prior_rate_percent"),
        F.when(F.col("prior_transactions") >= min_count, risk_level(rate)).alias(
            "risk_level"
        ),
    )


def common_point_of_purchase(
    transactions: DataFrame,
    merchants: DataFrame,
    seconds: int = 30 * DAY,
    min_cards: int = 2,
) -> DataFrame:
    """Find merchants where at least ``min_cards`` cards were used in the ``seconds`` before their first fraud.

    Deduplication is unnecessary because duplicates do not affect minimums or distinct card counts.
    """
    events = filter_valid_event_time(
        transactions.filter("card_id IS NOT NULL")
    ).withColumn("second", epoch_seconds("event_time"))
    first_frauds = materialize(
        filter_fraud(events)
        .groupBy("card_id")
        .agg(F.min("second").alias("first_fraud"))
    )
    visits = events.filter(_HAS_MERCHANT).select("card_id", "merchant_id", "second")
    suspect_merchants = (
        skew_join(visits, first_frauds, ["card_id"])
        .groupBy("merchant_id", "card_id")
        .agg(
            F.expr(f"bool_or(first_fraud - second BETWEEN 1 AND {seconds}) AS exposed")
        )
        .groupBy("merchant_id")
        .agg(F.count_if("exposed").alias("exposed_cards"), F.count("*").alias("cards"))
        .filter(f"exposed_cards >= {min_cards}")
    )
    exposed_percent = rate_percent("exposed_cards", "cards").alias("exposed_percent")
    return _with_merchant_name(suspect_merchants, merchants).select(
        "merchant_id", "merchant_name", "exposed_cards", "cards", exposed_percent
    )
