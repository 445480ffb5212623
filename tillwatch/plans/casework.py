"""Output tables for reviewers, investigators, risk managers and external analysts."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import limits, release, review
from tillwatch.sources import catalog
from tillwatch.workspace import make_temp_output_path


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily queue of suspicious cards, ranked by the number of detectors triggered."""
    transactions = catalog.transactions(spark, data_dir)
    merchants = catalog.merchants(spark, data_dir)
    return review.write_review_queue(
        transactions, merchants, make_temp_output_path(spark, "review")
    )


def fraud_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each defrauded card's frauds and surrounding transactions to nested JSON case files and return them."""
    transactions = catalog.transactions(spark, data_dir)
    updates = catalog.label_updates(spark, data_dir)
    merchants = catalog.merchants(spark, data_dir)
    return review.write_case_files(
        transactions, updates, merchants, make_temp_output_path(spark, "case-files")
    )


def spending_limit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four daily spending limits, reporting the fraud blocked and legitimate transactions declined by each."""
    return limits.replay_limits(
        catalog.transactions(spark, data_dir),
        make_temp_output_path(spark, "limit-replay"),
    )


def deidentified_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export transactions without identifiers, suppressing quasi-identifiers shared by fewer than five cards."""
    return release.write_release(
        catalog.transactions(spark, data_dir), make_temp_output_path(spark, "release")
    )
