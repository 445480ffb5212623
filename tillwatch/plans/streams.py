"""Streaming jobs, run over all input currently available in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models import classifier
from tillwatch.plans.detection import TEST_FROM
from tillwatch.sources import catalog
from tillwatch.sources.feeds import read_file_path_stream
from tillwatch.streaming.cards import CardSessions, CardTestingAlerts, VelocityAlerts
from tillwatch.streaming.ingest import CleanIngest, CsvIngest
from tillwatch.streaming.rates import CategoryRiskAggregator, HourlyStateRateAggregator
from tillwatch.streaming.scoring import FraudScorer
from tillwatch.streaming.verdicts import TransactionLabelJoiner
from tillwatch.workspace import make_temp_output_path


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned rows to a table as CSV export files arrive and return totals per export."""
    with catalog.read_export_archive(spark, data_dir).restored() as exports:
        return (
            CsvIngest(spark, make_temp_output_path(spark, "csv-ingest"))
            .catch_up(read_file_path_stream(spark, exports))
            .result()
        )


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and store the transaction stream."""
    job = CleanIngest(spark, make_temp_output_path(spark, "clean-ingest"))
    return job.catch_up(catalog.read_transaction_stream(spark, data_dir)).result()


def stream_category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the category risk table as transactions arrive."""
    job = CategoryRiskAggregator(spark, make_temp_output_path(spark, "category-risk"))
    return job.catch_up(catalog.read_transaction_stream(spark, data_dir)).result()


def stream_hourly_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's fraud rate in hourly tumbling windows, dropping rows posted more than a day late."""
    job = HourlyStateRateAggregator(
        spark, make_temp_output_path(spark, "hourly-state-rates")
    )
    return job.catch_up(catalog.read_transaction_stream(spark, data_dir)).result()


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cards with five or more transactions in a one-hour sliding window."""
    job = VelocityAlerts(spark, make_temp_output_path(spark, "velocity-alerts"))
    return job.catch_up(catalog.read_transaction_stream(spark, data_dir)).result()


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's transactions and report the frauds per session."""
    job = CardSessions(spark, make_temp_output_path(spark, "card-sessions"))
    return job.catch_up(catalog.read_transaction_stream(spark, data_dir)).result()


def stream_card_testing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag large charges that follow a small test charge within an hour."""
    job = CardTestingAlerts(spark, make_temp_output_path(spark, "card-testing"))
    return job.catch_up(catalog.read_transaction_stream(spark, data_dir)).result()


def stream_label_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join verdicts to their transactions within a 60-day dispute window."""
    streams = catalog.read_transaction_stream(
        spark, data_dir
    ), catalog.read_label_update_stream(spark, data_dir)
    return (
        TransactionLabelJoiner(spark, make_temp_output_path(spark, "label-match"))
        .catch_up(*streams)
        .result()
    )


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on transactions posted before ``TEST_FROM`` and score the rest as a stream with the saved model."""
    is_train = F.col("posted_at").cast("date") < F.lit(TEST_FROM)
    model_path = make_temp_output_path(spark, "model")
    classifier.train(catalog.transactions(spark, data_dir).filter(is_train)).save(
        spark, model_path
    )
    job = FraudScorer(spark, make_temp_output_path(spark, "fraud-scoring"), model_path)
    return job.catch_up(
        catalog.read_transaction_stream(spark, data_dir).filter(~is_train)
    ).result()
