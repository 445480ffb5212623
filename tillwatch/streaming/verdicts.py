"""Stream-stream join of fraud verdicts to their transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import DAY, epoch_seconds, from_epoch_seconds
from tillwatch.operators.cleaning import clean, filter_valid_event_time
from tillwatch.operators.verdicts import filter_with_verdict
from tillwatch.scaling.joins import skew_join
from tillwatch.sources.storage import BatchTable
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.journal import DeduplicatedEventLog


class TransactionLabelJoiner(StreamJob):
    """Joins each purchase to the verdicts reported within ``dispute_period`` seconds, regardless of arrival order.

    Takes two feeds: the transactions, then the verdicts. Each match is appended exactly once, in the batch that
    delivers the later side of the join.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dispute_period: int = 60 * DAY
    ):
        super().__init__(spark, folder)
        self._period = dispute_period
        txn_ddl = (
            "txn_id bigint, merchant_category string, amount double, original_label int"
        )
        label_ddl = "update_id bigint, txn_id bigint, reported_label int, reported_at timestamp_ntz"
        match_ddl = (
            f"update_id bigint, {txn_ddl}, reported_label int, delay_seconds bigint"
        )
        self._purchases = DeduplicatedEventLog(
            spark, f"{folder}/purchases", txn_ddl, key="txn_id", subject="txn_id"
        )
        self._verdicts = DeduplicatedEventLog(
            spark, f"{folder}/verdicts", label_ddl, key="update_id", subject="txn_id"
        )
        self._matches = BatchTable(spark, f"{folder}/matches", match_ddl)

    def prepare(self, feed: DataFrame, updates: DataFrame) -> DataFrame:
        event_epoch, reported_epoch = (
            epoch_seconds(col).alias("second") for col in ("event_time", "reported_at")
        )
        purchases = filter_valid_event_time(clean(feed)).withColumnRenamed(
            "is_fraud", "original_label"
        )
        purchases = purchases.select(
            "txn_id", "merchant_category", "amount", "original_label", event_epoch
        )
        verdicts = filter_with_verdict(updates).withColumnRenamed(
            "is_fraud", "reported_label"
        )
        verdicts = verdicts.select(
            "update_id", "txn_id", "reported_label", "reported_at", reported_epoch
        )
        return purchases.unionByName(verdicts, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        purchases = self._purchases.admit(batch.filter("update_id IS NULL"), batch_id)
        verdicts = self._verdicts.admit(batch.filter("update_id IS NOT NULL"), batch_id)
        prior_purchases = self._purchases.earlier_events(
            batch_id, verdicts, before=self._period, after=0
        )
        prior_verdicts = self._verdicts.earlier_events(
            batch_id, purchases, before=0, after=self._period
        )
        matches = self._match(verdicts, purchases.union(prior_purchases)).union(
            self._match(prior_verdicts, purchases)
        )
        self._matches.append(matches, batch_id)

    def _match(self, verdicts: DataFrame, purchases: DataFrame) -> DataFrame:
        purchase_time = from_epoch_seconds("second").alias("bought_at")
        purchases = purchases.select(
            "txn_id", "merchant_category", "amount", "original_label", purchase_time
        )
        verdicts = verdicts.select(
            "update_id", "txn_id", "reported_label", "reported_at"
        )
        return (
            skew_join(verdicts, purchases, ["txn_id"], "inner")
            .filter(
                f"reported_at BETWEEN bought_at AND bought_at + INTERVAL {self._period} SECONDS"
            )
            .withColumn("delay_seconds", F.expr("bigint(reported_at - bought_at)"))
        )

    def result(self) -> DataFrame:
        return self._matches.read().drop("batch")
