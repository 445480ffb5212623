"""Streaming jobs that clean incoming data and append it to a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.cleaning import clean, with_event_time, with_rejection_reason
from tillwatch.schema import CANONICAL_SCHEMA, FEED_SCHEMA
from tillwatch.sources.exports import export_path, read_exports
from tillwatch.sources.paths import literal_path
from tillwatch.sources.storage import BatchTable, MonthlyTable
from tillwatch.streaming.job import StreamJob


def _file_id() -> Column:
    """Derive an export's ID from its ``file_id=`` directory, falling back to a hash of its path."""
    partition_value = F.regexp_substr(
        "source_file", F.lit(r"(?<=/file_id=)-?\d+(?=/|$)")
    )
    return F.coalesce(partition_value.try_cast("bigint"), F.xxhash64("source_file"))


def table_by_posting_date(spark: SparkSession, path: str, schema: str) -> MonthlyTable:
    """Return a transaction table clustered by ``posted_date``. Duplicates share it, and a live batch spans few days."""
    schema = f"{schema}, posted_date date"
    return MonthlyTable(
        spark, path, schema, key="txn_id", day="posted_date", month="posted_month"
    )


class CleanIngest(StreamJob):
    """Stores each valid transaction once, however late its duplicates arrive, and quarantines invalid rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """
            txn_id bigint, card_id bigint, event_time timestamp_ntz, merchant_category string, amount double,
            state string, is_fraud int, posted_at timestamp_ntz
        """
        self._clean = table_by_posting_date(spark, f"{folder}/transactions", schema)
        self._rejected = BatchTable(
            spark, f"{folder}/rejected", f"{FEED_SCHEMA}, reason string"
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._clean.segments.merge_small()
        self._clean.append_new(
            with_event_time(clean(batch)).withColumn(
                "posted_date", F.expr("date(posted_at)")
            )
        )
        self._rejected.append(
            with_rejection_reason(batch).filter("reason IS NOT NULL"), batch_id
        )

    def result(self) -> DataFrame:
        return self._clean.read().drop("posted_date", "posted_month")

    def rejected(self) -> DataFrame:
        """Return every input row rejected during cleaning, with its ``reason``."""
        return self._rejected.read().drop("batch")


class CsvIngest(StreamJob):
    """Appends the cleaned rows of each new CSV export to a table. Its input comes from ``read_file_path_stream``.

    A file with a missing required column is logged and recorded without failing the stream.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        lineage_schema = "file_id bigint, source_file string"
        self._clean = BatchTable(
            spark, f"{folder}/transactions", f"{CANONICAL_SCHEMA}, {lineage_schema}"
        )
        rejected_schema = (
            f"{lineage_schema}, missing array<string>, repeated array<string>"
        )
        self._refused = BatchTable(spark, f"{folder}/refused_files", rejected_schema)

    def prepare(self, files: DataFrame) -> DataFrame:
        return files

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Collecting is safe: Spark's file source already holds the batch's file list on the driver.
        paths = [literal_path(path) for (path,) in batch.collect()]
        records, layouts = read_exports(batch.sparkSession, paths)
        layouts.log_findings()
        clean_df = clean(records, keep=["source_file"]).withColumn(
            "source_file", export_path("source_file")
        )
        self._clean.append(clean_df.withColumn("file_id", _file_id()), batch_id)
        self._refused.append(
            layouts.refused().withColumn("file_id", _file_id()), batch_id
        )

    def result(self) -> DataFrame:
        """Return the record count, fraud count and total amount loaded from each export."""
        return (
            self.transactions()
            .groupBy("file_id")
            .agg(
                F.count("*").alias("total_records"),
                F.expr("count_if(is_fraud = 1) AS fraud_records"),
                F.sum("amount").alias("total_amount"),
            )
        )

    def transactions(self) -> DataFrame:
        """Return the cleaned rows of all exports ingested so far."""
        return self._clean.read().drop("batch")

    def refused_files(self) -> DataFrame:
        """Return the rejected exports, with their missing or duplicate columns."""
        return self._refused.read().drop("batch").distinct()
