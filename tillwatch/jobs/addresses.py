"""Home address history per card (SCD Type 2), updated incrementally with each delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.rates import sum_columns
from tillwatch.functions.times import epoch_seconds, from_epoch_seconds, month_start
from tillwatch.jobs.deliveries import split_by_delivery, next_batch_id
from tillwatch.operators.cleaning import (
    deduplicate_transactions,
    filter_valid_event_time,
)
from tillwatch.scaling.joins import skew_join
from tillwatch.scaling.sequences import Sequences, cumulative_sum
from tillwatch.scaling.small import union_all
from tillwatch.sources.storage import BatchTable, get_latest_versions
from tillwatch.workspace import materialize

_SEGMENT_SCHEMA = "card_id bigint, second bigint, txn_id bigint, state string, city string, transactions bigint, frauds bigint"
_SEGMENT_COLUMNS = [column.split()[0] for column in _SEGMENT_SCHEMA.split(",")]
_SORT_KEY = "struct(second, txn_id)"


class AddressHistory:
    """SCD Type 2 table with one version per run of a card's consecutive purchases with the same state and city.

    A late-arriving purchase can split an earlier version and renumber later ones, so the purchases are stored too.
    For each card in a delivery, only the versions from its earliest new purchase onward are rewritten. Adding
    purchases never reduces the version count, so the new rows supersede all stale ones.
    """

    def __init__(self, spark: SparkSession, folder: str, state_regions: DataFrame):
        self._states = state_regions.select("state")
        self._purchases = BatchTable(spark, f"{folder}/purchases", _SEGMENT_SCHEMA)
        self._versions = BatchTable(
            spark, f"{folder}/versions", f"{_SEGMENT_SCHEMA}, version_no int"
        )

    def apply(self, month: date, delivery: DataFrame) -> None:
        """Apply the transactions posted in one month. No-op if that month was already applied."""
        self._apply(month, self._located(delivery))

    def apply_all(self, transactions: DataFrame) -> None:
        """Apply a backlog of deliveries, oldest first."""
        valid_purchases = self._located(
            transactions.withColumn("delivery", month_start("posted_at")), "delivery"
        )
        for month, purchases in split_by_delivery(valid_purchases):
            self._apply(month, purchases)

    def read(self) -> DataFrame:
        """Return the address history. ``valid_to`` is the next version's ``valid_from``, or null for the latest."""
        versions = get_latest_versions(self._versions.read(), "card_id", "version_no")
        versions = versions.withColumn("valid_from", from_epoch_seconds("second"))
        end_times = versions.selectExpr(
            "card_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
        )
        return versions.join(end_times, ["card_id", "version_no"], "left").select(
            "card_id",
            "version_no",
            "state",
            "city",
            "valid_from",
            "valid_to",
            "transactions",
            "frauds",
        )

    def _located(self, transactions: DataFrame, *columns: str) -> DataFrame:
        non_null_df = transactions.filter("card_id IS NOT NULL AND city IS NOT NULL")
        valid_df = filter_valid_event_time(
            skew_join(non_null_df, self._states.distinct(), ["state"], "inner")
        )
        count_columns = F.expr("1L AS transactions"), F.expr(
            "bigint(is_fraud = 1) AS frauds"
        )
        second = epoch_seconds("event_time").alias("second")
        return deduplicate_transactions(
            valid_df, "card_id", second, "state", "city", *count_columns, *columns
        )

    def _apply(self, month: date, purchases: DataFrame) -> None:
        if (batch_id := next_batch_id(self._versions, month)) is not None:
            self._purchases.write(purchases, batch_id)
            new_purchases = self._purchases.read().filter(f"batch = {batch_id}")
            self._versions.write(
                _build_versions(materialize(self._reopened(new_purchases, batch_id))),
                batch_id,
            )

    def _reopened(self, new_purchases: DataFrame, batch_id: int) -> DataFrame:
        """Return the segments to rebuild from: new purchases, later stored purchases, and the preceding version.

        That version is truncated at the earliest new purchase. Its ``versions_before`` is the number of earlier
        versions, which stay unchanged.
        """
        earliest_keys = materialize(
            new_purchases.groupBy("card_id").agg(F.expr(f"min({_SORT_KEY}) AS since"))
        )
        (cutoff,) = earliest_keys.agg(F.min("since.second")).first()
        stored_purchases = self._purchases.read().filter(
            (F.col("batch") < batch_id) & (F.col("second") >= F.lit(cutoff))
        )
        later_purchases = skew_join(
            stored_purchases, earliest_keys, ["card_id"], "inner"
        ).filter(f"{_SORT_KEY} > since")

        versions = get_latest_versions(
            self._versions.read(), "card_id", "version_no"
        ).join(earliest_keys, "card_id")
        latest_version_sql = "max_by(struct(second, txn_id, state, city, transactions, frauds, version_no), version_no)"
        preceding_versions = (
            versions.filter(f"{_SORT_KEY} < since")
            .groupBy("card_id")
            .agg(F.expr(f"{latest_version_sql} AS broken"))
        )
        # Later purchases that belong to no later version were counted in the preceding version, so subtract them.
        negated_counts = versions.filter(f"{_SORT_KEY} > since").selectExpr(
            "card_id", "-transactions", "-frauds"
        )
        adjustments = later_purchases.select("card_id", "transactions", "frauds").union(
            negated_counts
        )
        preceding_versions = preceding_versions.join(
            adjustments.groupBy("card_id").agg(*sum_columns("transactions", "frauds")),
            "card_id",
            "left",
        ).selectExpr(
            "card_id",
            *(f"broken.{name}" for name in ("second", "txn_id", "state", "city")),
            *(
                f"broken.{name} - coalesce({name}, 0) AS {name}"
                for name in ("transactions", "frauds")
            ),
            "broken.version_no - 1 AS versions_before",
        )
        return union_all(
            [
                preceding_versions,
                *(
                    df.selectExpr(*_SEGMENT_COLUMNS, "0 AS versions_before")
                    for df in (new_purchases, later_purchases)
                ),
            ]
        )


def _build_versions(segments: DataFrame) -> DataFrame:
    by_card = Sequences(segments, ["card_id"], ["second", "txn_id"])
    segments = by_card.with_previous(segments, last_state="state", last_city="city")
    version_increment = F.expr(
        "versions_before + int(NOT (state <=> last_state AND city <=> last_city))"
    )
    return (
        by_card.with_running(segments, version_no=cumulative_sum(version_increment))
        .groupBy("card_id", F.expr("int(version_no) AS version_no"), "state", "city")
        .agg(
            F.expr(f"min({_SORT_KEY}) AS first"), *sum_columns("transactions", "frauds")
        )
        .select("*", "first.*")
    )
