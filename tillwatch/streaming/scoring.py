"""Streaming job that scores live transactions with a saved fraud model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.classifier import score
from tillwatch.models.scorecard import Scorecard
from tillwatch.operators.cleaning import clean
from tillwatch.streaming.ingest import table_by_posting_date
from tillwatch.streaming.job import StreamJob


class FraudScorer(StreamJob):
    """Appends one fraud probability per transaction. The model is reloaded from ``model_path`` for every batch."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self._model_path = model_path
        schema = "txn_id bigint, posted_at timestamp_ntz, fraud_probability double"
        self._scores = table_by_posting_date(spark, f"{folder}/scores", schema)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return clean(feed)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        scored_df = score(batch, Scorecard.load(batch.sparkSession, self._model_path))
        self._scores.segments.merge_small()
        self._scores.append_new(
            scored_df.withColumn("posted_date", F.col("posted_at").cast("date"))
        )

    def result(self) -> DataFrame:
        return self._scores.read().drop("posted_date", "posted_month")
