"""Streaming fraud rate aggregations. As in the batch report, rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.rates import label_totals, pooled_label_totals
from tillwatch.functions.times import DAY, HOUR, epoch_seconds, from_epoch_seconds
from tillwatch.operators.cleaning import clean, filter_valid_event_time
from tillwatch.operators.profiles import (
    MIN_CATEGORY_ROWS,
    fraud_rate_by,
    with_fraud_rate,
)
from tillwatch.operators.ranking import with_risk_level
from tillwatch.scaling.sequences import Sequences, position
from tillwatch.schema import CANONICAL_SCHEMA
from tillwatch.sources.storage import BatchTable
from tillwatch.streaming.job import SmallStateJob, StreamJob
from tillwatch.workspace import materialize


class CategoryRiskAggregator(SmallStateJob):
    """Maintains the ranked category risk table. The streaming state is one row of totals per category."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """
            merchant_category string, total_transactions bigint, fraud_transactions bigint,
            fraud_rate_percent double, avg_amount double, risk_level string, rank int
        """
        self._snapshots = BatchTable(spark, f"{folder}/category_risk", schema)

    def prepare(self, feed: DataFrame) -> DataFrame:
        mean_amount = F.avg("amount").alias("avg_amount")
        return with_risk_level(
            fraud_rate_by(
                clean(feed), ["merchant_category"], MIN_CATEGORY_ROWS, [mean_amount]
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rates = materialize(batch.withColumn("safety", -F.col("fraud_rate_percent")))
        ranked_df = Sequences(rates, [], ["safety", "merchant_category"]).with_running(
            rates, rank=position()
        )
        self._snapshots.append(
            ranked_df.withColumn("rank", F.col("rank").cast("int")), batch_id
        )

    def result(self) -> DataFrame:
        return self._snapshots.latest()


class HourlyStateRateAggregator(StreamJob):
    """Computes the fraud rate per ``state`` in hourly tumbling windows of event time.

    Rows posted more than ``max_delay`` seconds after the purchase are excluded and written to a side table. Lateness
    depends only on the row, so the job needs no watermark or streaming state: each batch stores partial aggregates,
    which are summed on read. The result is therefore independent of arrival order and batch size.
    """

    def __init__(self, spark: SparkSession, folder: str, max_delay: int = DAY):
        super().__init__(spark, folder)
        self._is_late = f"posted_at - event_time > INTERVAL {max_delay} SECONDS"
        totals_schema = "state string, window_start timestamp_ntz, total_transactions bigint, fraud_transactions bigint"
        schema = f"txn_id bigint, card_id bigint, event_time timestamp_ntz, posted_at timestamp_ntz, {CANONICAL_SCHEMA}"
        self._totals = BatchTable(
            spark,
            f"{folder}/hourly_totals",
            totals_schema,
            sorted_by=["window_start", "state"],
        )
        self._late = BatchTable(spark, f"{folder}/late_rows", schema)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return filter_valid_event_time(clean(feed))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        hour = from_epoch_seconds(
            F.floor(epoch_seconds("event_time") / HOUR) * HOUR
        ).alias("window_start")
        self._totals.append(
            batch.filter(f"NOT {self._is_late}")
            .groupBy("state", hour)
            .agg(*label_totals()),
            batch_id,
        )
        self._late.append(batch.filter(self._is_late), batch_id)

    def result(self) -> DataFrame:
        return with_fraud_rate(
            self._totals.read()
            .groupBy("state", "window_start")
            .agg(*pooled_label_totals())
        )

    def late_rows(self) -> DataFrame:
        """Return the cleaned transactions that were posted too late to be counted."""
        return self._late.read().drop("batch")
