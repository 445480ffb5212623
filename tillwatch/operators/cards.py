"""Features and fraud patterns derived from each card's transaction history.

Transactions are deduplicated, and rows without a timestamp or card ID are dropped. Timestamp ties are
broken by ``txn_id``. A card's history does not need to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import evaluate_once
from tillwatch.functions.geo import distance_km
from tillwatch.functions.money import BAND_EDGES
from tillwatch.functions.times import DAY, HOUR, MINUTE, from_epoch_seconds
from tillwatch.operators.cleaning import prepare_events, filter_fraud
from tillwatch.operators.geography import get_merchant_locations
from tillwatch.scaling.joins import skew_join
from tillwatch.scaling.sequences import (
    Sequences,
    max_preceding,
    sum_preceding,
    cumulative_sum,
)
from tillwatch.scaling.trailing import TrailingSum, with_trailing_totals
from tillwatch.workspace import stage_as_parquet

PROBE_OR_LARGE = f"amount < {BAND_EDGES[0]} OR amount >= {BAND_EDGES[-1]}"

_TIME_ORDER = ("second", "txn_id")


def card_velocity(transactions: DataFrame) -> DataFrame:
    """Compute the card's 1-hour and 24-hour transaction counts and 24-hour spend before each transaction."""
    totals = with_trailing_totals(
        prepare_events(transactions, "card_id", "is_fraud", "amount"),
        "card_id",
        count_1h=TrailingSum(F.lit(1), HOUR),
        count_24h=TrailingSum(F.lit(1), DAY),
        amount_24h=TrailingSum(F.col("amount").cast("decimal(18, 12)"), DAY),
    )
    return totals.selectExpr(
        "txn_id",
        "card_id",
        "is_fraud",
        "count_1h",
        "count_24h",
        "double(amount_24h) AS amount_24h",
        "second - previous_second AS seconds_since_previous",
    )


def card_spend_deviation(transactions: DataFrame) -> DataFrame:
    """Compare each amount with the card's prior mean, and flag categories and merchants new to the card."""
    events = prepare_events(
        transactions, "card_id", "amount", "merchant_category", "merchant_id"
    )
    # Partition keys must be non-null, so rows without a merchant form a separate group.
    events = events.withColumn("has_merchant", F.isnotnull("merchant_id")).fillna(
        {"merchant_id": 0}
    )
    by_card = Sequences(events, ["card_id"], _TIME_ORDER)
    events = by_card.with_running(
        events,
        prior_transactions=sum_preceding(F.lit(1)),
        prior_spent=sum_preceding("amount"),
    )
    events = by_card.within("merchant_category").with_previous(
        events, last_in_category="txn_id"
    )
    events = by_card.within("has_merchant", "merchant_id").with_previous(
        events, last_at_merchant="txn_id"
    )
    return events.withColumn(
        "prior_avg_amount", F.try_divide("prior_spent", "prior_transactions")
    ).selectExpr(
        "txn_id",
        "card_id",
        "prior_transactions",
        "prior_avg_amount",
        "try_divide(amount, prior_avg_amount) AS amount_ratio",
        "last_in_category IS NULL AS new_category",
        "if(has_merchant, last_at_merchant IS NULL, NULL) AS new_merchant",
    )


def impossible_travel(
    transactions: DataFrame,
    merchants: DataFrame,
    min_km: float = 500,
    max_kmh: float = 900,
) -> DataFrame:
    """Find a card's consecutive store purchases that are over ``min_km`` apart and imply a speed above ``max_kmh``."""
    visits = prepare_events(
        transactions.filter("merchant_id IS NOT NULL"), "card_id", "merchant_id"
    )
    visits = stage_as_parquet(
        skew_join(visits, get_merchant_locations(merchants), ["merchant_id"], "inner"),
        "store-visits",
    )
    visit_pairs = Sequences(visits, ["card_id"], _TIME_ORDER).with_previous(
        visits,
        previous_txn_id="txn_id",
        left_at="second",
        from_lat="merch_lat",
        from_long="merch_long",
    )
    visit_pairs = visit_pairs.select(
        "txn_id",
        "card_id",
        "previous_txn_id",
        evaluate_once(
            distance_km("from_lat", "from_long", "merch_lat", "merch_long")
        ).alias("distance_km"),
        F.expr("second - left_at AS gap_seconds"),
    )
    return visit_pairs.filter(
        f"distance_km > {min_km} AND distance_km * {HOUR} > gap_seconds * {max_kmh}"
    )


def fraud_episodes(transactions: DataFrame, max_gap: int = 48 * HOUR) -> DataFrame:
    """Sessionize each card's frauds into episodes, splitting on gaps longer than ``max_gap`` seconds."""
    frauds = prepare_events(
        filter_fraud(transactions), "card_id", "amount", "merchant_id"
    )
    by_card = Sequences(frauds, ["card_id"], _TIME_ORDER)
    frauds = by_card.with_previous(frauds, previous_second="second")
    frauds = frauds.withColumn(
        "opens",
        F.expr(f"previous_second IS NULL OR second - previous_second > {max_gap}"),
    )
    return (
        by_card.with_running(frauds, episode_no=cumulative_sum(F.expr("int(opens)")))
        .groupBy("card_id", F.expr("int(episode_no) AS episode_no"))
        .agg(
            from_epoch_seconds(F.min("second")).alias("start_time"),
            from_epoch_seconds(F.max("second")).alias("end_time"),
            F.count("*").alias("frauds"),
            F.sum("amount").alias("loss_amount"),
            F.expr("max(if(opens, amount, NULL)) AS first_amount"),
            F.count_distinct("merchant_id").alias("merchant_count"),
        )
    )


def double_charges(transactions: DataFrame, max_gap: int = 5 * MINUTE) -> DataFrame:
    """Find charges with the same card, merchant and amount as another at most ``max_gap`` seconds earlier."""
    charges = prepare_events(
        transactions.filter("merchant_id IS NOT NULL"),
        "card_id",
        "merchant_id",
        "amount",
    )
    charge_pairs = Sequences(
        charges, ["card_id", "merchant_id", "amount"], _TIME_ORDER
    ).with_previous(charges, previous_txn_id="txn_id", previous_second="second")
    gap_sql = "second - previous_second AS gap_seconds"
    candidates = charge_pairs.selectExpr(
        "txn_id", "previous_txn_id", "card_id", "merchant_id", "amount", gap_sql
    )
    return candidates.filter(f"gap_seconds <= {max_gap}")


def detect_card_testing(charges: DataFrame, *probe_columns: str) -> DataFrame:
    """Find charges of $500 or more made within an hour after a probe (a charge under $10) on the same card.

    ``charges`` is the output of :func:`~tillwatch.operators.cleaning.prepare_events` and must include ``amount``.
    The ``probe`` column holds the latest probe as a struct of ``second``, ``txn_id`` and ``probe_columns``.
    """
    charges = charges.filter(PROBE_OR_LARGE).withColumn(
        "is_large", F.col("amount") >= BAND_EDGES[-1]
    )
    latest_probe = max_preceding(
        F.when(~F.col("is_large"), F.struct("second", "txn_id", *probe_columns))
    )
    # Sort probes first on timestamp ties, so a large charge can match a probe from the same second.
    return (
        Sequences(charges, ["card_id"], ["second", "is_large", "txn_id"])
        .with_running(charges, probe=latest_probe)
        .filter(f"is_large AND second - probe.second <= {HOUR}")
    )
