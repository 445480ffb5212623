"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.cleaning import clean
from tillwatch.schema import FEED_SCHEMA, VERDICT_SCHEMA
from tillwatch.sources.archive import ExportArchive
from tillwatch.sources.feeds import read_parquet_stream


def _table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _stream_path(data_dir: str, table_name: str) -> str:
    # A file stream source requires a directory or a glob. The braces form a glob that also matches a single file.
    return f"{data_dir}/{{{table_name}.parquet}}"


def read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed payment feed as delivered, uncleaned and including duplicate transactions."""
    return _table(spark, data_dir, "card_transactions")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the payment feed."""
    return clean(read_raw_transactions(spark, data_dir))


def label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fraud label updates, which arrive days to months after the transaction."""
    return _table(spark, data_dir, "label_updates")


def merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the merchant dimension table, with names and store locations."""
    return _table(spark, data_dir, "merchants")


def state_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state-to-region lookup table."""
    return _table(spark, data_dir, "state_regions")


def read_export_archive(spark: SparkSession, data_dir: str) -> ExportArchive:
    """Read the archive of delivered CSV exports, stored as one row per line."""
    return ExportArchive(_table(spark, data_dir, "export_lines"))


def read_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payment feed as a stream."""
    return read_parquet_stream(
        spark, _stream_path(data_dir, "card_transactions"), FEED_SCHEMA
    )


def read_label_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fraud label updates as a stream."""
    return read_parquet_stream(
        spark, _stream_path(data_dir, "label_updates"), VERDICT_SCHEMA
    )
