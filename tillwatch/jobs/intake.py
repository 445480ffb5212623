"""Raw data ingestion: load and audit CSV exports, and quarantine rejected rows."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.cleaning import REJECTION_REASONS, clean, with_rejection_reason
from tillwatch.operators.profiles import overview
from tillwatch.operators.quality import audit_archive
from tillwatch.operators.sampling import validate_fraction, sample
from tillwatch.sources.archive import ExportArchive
from tillwatch.sources.exports import read_exports
from tillwatch.sources.storage import write_tables

log = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when the clean and rejected row counts do not add up to the input row count."""


def load_exports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    sample_fraction: float | None = None,
) -> DataFrame:
    """Clean and optionally sample the CSV exports, then write and return the ``transactions`` table.

    Also writes a ``files`` table listing each export's present and missing columns. Logs the file layouts, the
    rejected files, and the loaded row and fraud counts.
    """
    validate_fraction(sample_fraction)
    records, layouts = read_exports(spark, input_folder)
    layouts.log_findings()
    tables = {
        "transactions": sample(clean(records), sample_fraction),
        "files": layouts.exports(),
    }
    transactions = write_tables(tables, output_folder)["transactions"]
    log.info(
        "Kept %d rows, of which %d are frauds (%.2f%%)", *overview(transactions).first()
    )
    return transactions


def audit_exports(archive: ExportArchive, output_folder: str) -> DataFrame:
    """Write the audit tables ``files`` (missing columns per file) and ``ragged_lines``, and return ``files``."""
    return write_tables(audit_archive(archive), output_folder)["files"]


def quarantine_rejected(raw_df: DataFrame, output_folder: str) -> DataFrame:
    """Write and return the ``rejected`` table: the rows dropped by cleaning, with all columns plus a ``reason``.

    Logs the row count per reason, and raises :class:`ReconciliationError` if any row is unaccounted for.
    """
    observation = Observation()
    reason_metrics = (
        F.expr(f"count_if(reason = '{reason}') AS {reason}")
        for reason in REJECTION_REASONS
    )
    observed_df = with_rejection_reason(raw_df).observe(
        observation, F.count("*").alias("input"), *reason_metrics
    )
    rejected_df = write_tables(
        {"rejected": observed_df.filter("reason IS NOT NULL")}, output_folder
    )["rejected"]

    counts = observation.get
    input_count = counts.pop("input")
    clean_count = clean(raw_df).count()
    rejected_count = rejected_df.count()
    log.info(
        "Of %d rows, %d are clean and %d rejected: %s",
        input_count,
        clean_count,
        rejected_count,
        counts,
    )
    if clean_count + rejected_count != input_count:
        raise ReconciliationError(
            f"{clean_count} clean and {rejected_count} rejected rows do not add up to {input_count}"
        )
    return rejected_df
