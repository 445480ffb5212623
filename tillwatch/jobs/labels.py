"""A merge-on-read transaction table whose fraud labels are updated as verdicts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.verdicts import latest_verdicts
from tillwatch.scaling.joins import fits_broadcast, skew_join
from tillwatch.schema import FEED_SCHEMA, VERDICT_SCHEMA
from tillwatch.sources.storage import BatchTable, MonthlyTable, get_latest_versions
from tillwatch.workspace import materialize

# Matches change rows, which override an earlier row for the same transaction.
_IS_CHANGE = "(update_id IS NOT NULL AND folded IS NULL)"
_LABEL_UPDATE_COLUMNS = ("is_fraud", "update_id", "reported_at")


class LabelStore:
    """Deduplicated raw transactions in which ``is_fraud`` reflects the latest verdict.

    Verdicts affect a few rows in every file, so a merge appends the changed rows as one new batch instead of rewriting
    the table. Changes are applied on read. A merge compacts them only once they are too large to broadcast, when every
    read would have to shuffle the table. Verdicts are committed atomically: an interrupted merge applies all or none.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{FEED_SCHEMA}, original_label int, update_id bigint, reported_at timestamp_ntz, folded boolean"
        self._transactions = BatchTable(spark, f"{folder}/transactions", schema)
        self._set_aside = MonthlyTable(
            spark,
            f"{folder}/unmatched_updates",
            f"{VERDICT_SCHEMA}, reported_date date",
            key="update_id",
            day="reported_date",
            month="reported_month",
        )

    def add_transactions(self, raw_df: DataFrame) -> None:
        """Insert transactions that are not stored yet, keeping their original labels."""
        new_df = raw_df.distinct().join(
            self._transactions.read().select("txn_id"), "txn_id", "left_anti"
        )
        null_verdict_columns = (
            "bigint(NULL) AS update_id",
            "cast(NULL AS timestamp_ntz) AS reported_at",
        )
        self._commit(
            new_df.selectExpr("*", "is_fraud AS original_label", *null_verdict_columns)
        )

    def merge(self, updates: DataFrame) -> None:
        """Apply verdicts that are newer than the stored ones, and quarantine those with no matching transaction.

        Files replaced by a merge's compaction are cleaned up by the next merge, which gives readers time to finish.
        """
        txn_ids = materialize(updates.select("txn_id").distinct())
        matched_df = skew_join(self._transactions.read(), txn_ids, ["txn_id"], "inner")
        matched_df = materialize(get_latest_versions(matched_df, "txn_id"))

        unmatched_df = skew_join(
            updates,
            txn_ids.join(matched_df, "txn_id", "left_anti"),
            ["txn_id"],
            "inner",
        )
        self._set_aside.append_new(
            unmatched_df.withColumn("reported_date", F.expr("date(reported_at)"))
        )

        is_newer = "update_id IS NULL OR struct(verdict_at, verdict_id) > struct(reported_at, update_id)"
        changes = matched_df.join(latest_verdicts(updates), "txn_id").filter(is_newer)
        verdict_columns = {
            "is_fraud": F.col("verdict"),
            "update_id": F.col("verdict_id"),
            "reported_at": F.col("verdict_at"),
        }
        changes = materialize(changes.withColumns(verdict_columns))
        if not changes.isEmpty():
            self._commit(changes)

        self._transactions.segments.release_replaced()
        if not fits_broadcast(_get_latest_changes(self._transactions.read())):
            self._rewrite()

    def read(self) -> DataFrame:
        """Return the transactions with their current labels. ``changed`` flags labels that differ from the original.

        Only change rows are deduplicated to their latest versions. As long as they can be broadcast, the base rows
        are not shuffled.
        """
        stored_df = self._transactions.read()
        base_df = stored_df.filter(f"NOT {_IS_CHANGE}").drop("batch", "folded")
        joined_df = skew_join(
            base_df, materialize(_get_latest_changes(stored_df)), ["txn_id"]
        )
        current_df = joined_df.withColumns(
            {name: F.coalesce(f"newest_{name}", name) for name in _LABEL_UPDATE_COLUMNS}
        )
        return current_df.select(
            *base_df.columns, F.expr("NOT is_fraud <=> original_label AS changed")
        )

    def fold(self) -> None:
        """Compact the table by rewriting it with all changes applied, so that none remain to merge on read.

        No-op if there are no changes. An interrupted compaction leaves the table unchanged.
        """
        if not self._transactions.read().filter(_IS_CHANGE).isEmpty():
            self._rewrite()
            self._transactions.segments.release_replaced()

    def unmatched_updates(self) -> DataFrame:
        """Return updates that had no matching transaction on arrival. Merge them again once it has been added."""
        return self._set_aside.read().drop("reported_date", "reported_month")

    def _rewrite(self) -> None:
        self._transactions.rewrite(self.read().withColumn("folded", F.lit(True)))

    def _commit(self, df: DataFrame) -> None:
        uncompacted_df = df.withColumn("folded", F.lit(None).cast("boolean"))
        self._transactions.write(
            uncompacted_df, max(self._transactions.batches(), default=-1) + 1
        )


def _get_latest_changes(stored_df: DataFrame) -> DataFrame:
    """Return the latest verdict for each transaction updated since the last compaction."""
    verdict_columns = (
        F.col(name).alias(f"newest_{name}") for name in _LABEL_UPDATE_COLUMNS
    )
    return get_latest_versions(
        stored_df.filter(_IS_CHANGE).select("txn_id", "batch", *verdict_columns),
        "txn_id",
    )
