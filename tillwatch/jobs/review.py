"""Fraud review outputs: a daily queue of suspicious cards and a case file for each defrauded card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import to_cents
from tillwatch.functions.times import DAY, from_epoch_seconds
from tillwatch.operators import cards
from tillwatch.operators.amounts import amount_outliers
from tillwatch.operators.cleaning import (
    deduplicate_transactions,
    prepare_events,
    with_event_time,
)
from tillwatch.operators.verdicts import latest_verdicts
from tillwatch.scaling.joins import skew_join
from tillwatch.scaling.sequences import Sequences, position
from tillwatch.scaling.small import union_all
from tillwatch.sources.storage import write_tables
from tillwatch.workspace import materialize, releasing, stage_as_parquet


def write_review_queue(
    transactions: DataFrame, merchants: DataFrame, output_folder: str
) -> DataFrame:
    """Aggregate alerts from four detectors into one case per card and day, and rank the cases within each day.

    Cases are ranked by distinct signal count, then by flagged amount, both descending. Labels do not affect the rank.
    Writes the ``queue`` and ``flagged_transactions`` tables, both partitioned by date, and returns ``queue``.
    """
    with releasing(transactions.sparkSession):
        columns = (
            "card_id",
            "merchant_id",
            "merchant_category",
            "amount",
            "is_fraud",
            "event_time",
        )
        staged_df = stage_as_parquet(
            deduplicate_transactions(with_event_time(transactions), *columns),
            "transactions",
        )
        alerts = {
            "amount_outlier": amount_outliers(staged_df),
            "card_testing": cards.detect_card_testing(
                prepare_events(
                    staged_df.filter(cards.PROBE_OR_LARGE), "card_id", "amount"
                )
            ),
            "double_charge": cards.double_charges(staged_df),
            "impossible_travel": cards.impossible_travel(staged_df, merchants),
        }
        signals = union_all(
            alert_df.select("txn_id", F.lit(name).alias("signal"))
            for name, alert_df in alerts.items()
        )
        signals = materialize(
            signals.groupBy("txn_id").agg(
                F.sort_array(F.collect_set("signal")).alias("signals")
            )
        )
        flagged_df = skew_join(
            staged_df.dropna(subset=["card_id", "event_time"]),
            signals,
            ["txn_id"],
            "inner",
        )
        flagged_df = materialize(
            flagged_df.withColumn("txn_date", F.col("event_time").cast("date"))
        )
        tables = {"queue": _rank_cases(flagged_df), "flagged_transactions": flagged_df}
        tables = {
            name: table.hint("rebalance", "txn_date") for name, table in tables.items()
        }
        return write_tables(tables, output_folder, partition_by="txn_date")["queue"]


def _rank_cases(flagged_df: DataFrame) -> DataFrame:
    cases = flagged_df.groupBy("txn_date", "card_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("signals")))).alias("signals"),
        F.count("*").alias("flagged"),
        F.sum(to_cents("amount")).alias("flagged_cents"),
        F.expr("count_if(is_fraud = 1) AS frauds"),
    )
    cases = cases.withColumns(
        {"fewer_signals": -F.col("signals"), "less_money": -F.col("flagged_cents")}
    )
    by_day = Sequences(cases, ["txn_date"], ["fewer_signals", "less_money", "card_id"])
    ranked_cases = by_day.with_running(cases, rank=position())
    return ranked_cases.select(
        "txn_date", "card_id", "rank", "signals", "flagged", "flagged_cents", "frauds"
    )


def write_case_files(
    transactions: DataFrame,
    updates: DataFrame,
    merchants: DataFrame,
    output_folder: str,
    max_rows_per_record: int = 100_000,
) -> DataFrame:
    """Write the ``cases`` table as JSON, then read it back and return one row per transaction.

    A case lists, in time order, a card's frauds (by latest label) and its other purchases within 24 hours of one, each
    with its verdicts. Each case is one record, split by ``part`` if it exceeds ``max_rows_per_record`` transactions.
    """
    with releasing(transactions.sparkSession):
        current_verdicts = materialize(
            latest_verdicts(updates).select("txn_id", "verdict")
        )
        labelled_df = skew_join(transactions, current_verdicts, ["txn_id"])
        label = F.coalesce("verdict", "is_fraud").alias("standing_label")
        events = materialize(
            _filter_near_frauds(
                prepare_events(labelled_df, "card_id", "merchant_id", "amount", label)
            )
        )
        events = Sequences(events, ["card_id"], ["second", "txn_id"]).with_running(
            events, position=position()
        )
        events = skew_join(
            events, merchants.select("merchant_id", "merchant_name"), ["merchant_id"]
        )

        verdict_struct = F.struct(
            "reported_at",
            "update_id",
            *updates.drop("reported_at", "update_id").columns,
        )
        verdict_history = (
            updates.distinct()
            .groupBy("txn_id")
            .agg(F.sort_array(F.collect_list(verdict_struct)).alias("verdicts"))
        )
        transaction_struct = F.struct(
            "position",
            "txn_id",
            from_epoch_seconds("second").alias("event_time"),
            "amount",
            "merchant_name",
            "standing_label",
            F.coalesce("verdicts", F.array()).alias("verdicts"),
        )
        cases = (
            events.join(verdict_history, "txn_id", "left")
            .groupBy(
                "card_id", F.expr(f"(position - 1) div {max_rows_per_record} AS part")
            )
            .agg(F.sort_array(F.collect_list(transaction_struct)).alias("transactions"))
        )
        written_cases = write_tables({"cases": cases}, output_folder, "json")["cases"]
    return written_cases.select("card_id", F.inline("transactions")).withColumn(
        "verdicts", F.size("verdicts").cast("long")
    )


def _filter_near_frauds(events: DataFrame) -> DataFrame:
    """Return the events within 24 hours of a fraud on the same card.

    The frauds on a calendar day cover that whole day, the next day up to ``until`` and the previous day from ``since``.
    Bucketing by day leaves one row per card and day to join, regardless of the number of frauds and purchases.
    """
    fraud_windows = (
        events.filter("standing_label = 1")
        .withColumn("shift", F.expr("explode(array(-1, 0, 1))"))
        .groupBy("card_id", F.expr(f"floor(second / {DAY}) + shift AS day"))
        .agg(
            F.expr(f"max(second + {DAY}) FILTER (WHERE shift >= 0) AS until"),
            F.expr(f"min(second - {DAY}) FILTER (WHERE shift <= 0) AS since"),
        )
    )
    bucketed_events = events.withColumn("day", F.floor(F.col("second") / DAY))
    candidates = skew_join(
        bucketed_events, materialize(fraud_windows), ["card_id", "day"], "inner"
    )
    return candidates.filter("second <= until OR second >= since").select(
        events.columns
    )
