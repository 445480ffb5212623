"""Ingestion, validation, cleaning and sampling of the input data."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import intake
from tillwatch.operators import cleaning, quality
from tillwatch.operators.sampling import TRIAL_FRACTION, sample
from tillwatch.schema import CANONICAL_COLUMNS
from tillwatch.sources import catalog
from tillwatch.workspace import make_temp_output_path


def source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header columns of every CSV export, in order."""
    return catalog.read_export_archive(spark, data_dir).columns()


def load_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean transactions from the CSV export files, mapping columns by header."""
    with catalog.read_export_archive(spark, data_dir).restored() as exports:
        return intake.load_exports(
            spark, exports, make_temp_output_path(spark, "loaded-exports")
        )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, lines with the wrong field count and valid rows for each CSV export."""
    audit = intake.audit_exports(
        catalog.read_export_archive(spark, data_dir),
        make_temp_output_path(spark, "export-audit"),
    )
    return audit.drop("missing", "repeated")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column of the feed: nulls, distinct values and frequency of the most common value."""
    return quality.profile_columns(catalog.read_raw_transactions(spark, data_dir))


def normalized_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the feed to the canonical schema without dropping any rows."""
    return cleaning.normalize(
        catalog.read_raw_transactions(spark, data_dir), keep=["txn_id"]
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned fact table with the parsed event time and hour of day."""
    return cleaning.with_event_time(
        catalog.transactions(spark, data_dir).select("txn_id", *CANONICAL_COLUMNS)
    )


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows rejected during cleaning to a quarantine table and return them with their rejection reasons."""
    rejected = intake.quarantine_rejected(
        catalog.read_raw_transactions(spark, data_dir),
        make_temp_output_path(spark, "quarantine"),
    )
    return rejected.select("txn_id", "reason", "category", "state", "is_fraud")


def fraud_rows_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all cleaned transactions labelled as fraud, for investigators."""
    return cleaning.filter_fraud(catalog.transactions(spark, data_dir)).select(
        "txn_id", *CANONICAL_COLUMNS
    )


def sample_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 10% random sample of the cleaned transactions."""
    sampled = sample(catalog.transactions(spark, data_dir), TRIAL_FRACTION)
    return sampled.select("txn_id", "merchant_category", "amount", "state", "is_fraud")


def sample_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of cards with their full histories. The sample is deterministic regardless of file layout."""
    sampled = sample(
        catalog.transactions(spark, data_dir), TRIAL_FRACTION, key="card_id"
    )
    return sampled.select(
        "txn_id", "card_id", "merchant_category", "amount", "state", "is_fraud"
    )


def feed_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, rejected, missing-timestamp and late-arriving rows per posting date."""
    return quality.feed_health_by_day(catalog.read_raw_transactions(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories and states that differ from a more frequent value only in case or whitespace."""
    return quality.spelling_variants(catalog.transactions(spark, data_dir))


def repeated_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each CSV export that duplicate a line in the same or an earlier export."""
    return quality.repeated_export_lines(catalog.read_export_archive(spark, data_dir))
