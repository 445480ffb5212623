"""Incrementally maintained tables and label corrections from late-arriving verdicts."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.addresses import AddressHistory
from tillwatch.jobs.deliveries import ProfileStore, TransactionStore
from tillwatch.jobs.labels import LabelStore
from tillwatch.operators import verdicts
from tillwatch.sources import catalog
from tillwatch.workspace import make_temp_output_path


def monthly_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery into a store partitioned by transaction month and return a monthly summary."""
    store = TransactionStore(spark, make_temp_output_path(spark, "transaction-store"))
    store.load_all(catalog.transactions(spark, data_dir))
    return store.summary()


def incremental_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivery into the stored aggregates and return the profile snapshot after each."""
    store = ProfileStore(spark, make_temp_output_path(spark, "profile-store"))
    store.refresh_all(catalog.transactions(spark, data_dir))
    return store.history()


def merge_label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the transactions, merge the label updates and return each transaction's current label."""
    store = LabelStore(spark, make_temp_output_path(spark, "label-store"))
    store.add_transactions(catalog.read_raw_transactions(spark, data_dir))
    store.merge(catalog.label_updates(spark, data_dir))
    return store.read().select(
        "txn_id", "original_label", "is_fraud", "changed", "update_id", "reported_at"
    )


def restated_category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's fraud rate and risk level before and after applying late-arriving verdicts."""
    updates = catalog.label_updates(spark, data_dir)
    return verdicts.restated_category_risk(
        catalog.transactions(spark, data_dir), updates
    )


def label_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fraud reporting delay in days, by transaction month."""
    return verdicts.label_delay_by_month(
        catalog.transactions(spark, data_dir), catalog.label_updates(spark, data_dir)
    )


def verdict_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overturn rates of verdicts from cardholders, chargebacks and analysts."""
    return verdicts.verdict_reliability(catalog.label_updates(spark, data_dir))


def fraud_loss_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and projected ultimate fraud loss per category and month."""
    return verdicts.fraud_loss_projection(
        catalog.transactions(spark, data_dir), catalog.label_updates(spark, data_dir)
    )


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store in daily batches, compact the resulting small files and return a monthly summary."""
    store = TransactionStore(spark, make_temp_output_path(spark, "transaction-store"))
    store.load_days(catalog.transactions(spark, data_dir))
    return store.compact()


def cardholder_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every delivery to the per-card home address history table and return the table."""
    history = AddressHistory(
        spark,
        make_temp_output_path(spark, "address-history"),
        catalog.state_regions(spark, data_dir),
    )
    history.apply_all(catalog.transactions(spark, data_dir))
    return history.read()
