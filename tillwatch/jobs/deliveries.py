"""Tables loaded incrementally by delivery. A delivery is the batch of rows posted in one calendar month."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.rates import fraud_counts, pooled_label_totals
from tillwatch.functions.times import month_start
from tillwatch.operators.cleaning import with_event_time
from tillwatch.operators.profiles import dimension_totals, with_fraud_rate
from tillwatch.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA
from tillwatch.sources.paths import literal_path, glob_paths
from tillwatch.sources.storage import BatchTable, MonthlyTable
from tillwatch.workspace import materialize, scratch_folder


def split_by_delivery(df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each ``delivery`` month and its rows, oldest first. The source is scanned once, not once per month."""
    spark = df.sparkSession
    schema = df.drop("delivery").schema
    with scratch_folder(spark) as folder:
        df.write.parquet(folder, "append", partitionBy="delivery")
        for path in sorted(glob_paths(spark, folder, "delivery=*")):
            yield date.fromisoformat(path.rpartition("=")[2]), spark.read.schema(
                schema
            ).parquet(literal_path(path))


def next_batch_id(table: BatchTable, month: date) -> int | None:
    """Return the batch ID for a delivery month, such as 202403, or None if ``table`` already contains it."""
    batch_id = month.year * 100 + month.month
    applied_ids = table.batches()
    if batch_id in applied_ids:
        return None
    if applied_ids and batch_id < applied_ids[-1]:
        raise ValueError(
            f"The delivery of {month:%Y-%m} comes after a later one, which was applied without it"
        )
    return batch_id


class TransactionStore:
    """Clean, deduplicated transactions, partitioned by purchase month."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"txn_id bigint, posted_at timestamp_ntz, {CANONICAL_SCHEMA}, txn_date date"
        )
        self._table = MonthlyTable(
            spark, path, schema, key="txn_id", day="txn_date", month="txn_month"
        )

    def load(self, delivery: DataFrame) -> None:
        """Append transactions that are not stored yet. Late-arriving rows go to their purchase month's partition."""
        self._table.append_new(self._stored_form(delivery))

    def load_all(self, transactions: DataFrame) -> None:
        """Deduplicate a whole backlog up front, then load it one delivery at a time, oldest first."""
        deduplicated_df = self._stored_form(transactions).distinct()
        for _, delivery in split_by_delivery(
            deduplicated_df.withColumn("delivery", month_start("posted_at"))
        ):
            self._table.append_new(delivery, has_copies=False)

    def load_days(self, transactions: DataFrame) -> None:
        """Load a backlog in one job, producing the same file layout as one :meth:`load` per posting day."""
        posting_day = F.col("posted_at").cast("date")
        self._table.append_new(self._stored_form(transactions), load=posting_day)

    def compact(self) -> DataFrame:
        """Compact each month's small files and return monthly statistics with file counts before and after.

        New files are verified to contain the same rows and then swapped in atomically, so readers see each row exactly
        once even if the job is interrupted. Already compacted months are skipped. Replaced files that this run did not
        write remain on disk as orphans; :meth:`leftovers` lists them.
        """
        counts_before = materialize(
            self._files().withColumnRenamed("files", "files_before")
        )
        self._table.segments.compact()
        posting_days = F.count_distinct(F.col("posted_at").cast("date")).alias(
            "posting_days"
        )
        monthly_stats = self.read().groupBy("txn_month")
        monthly_stats = monthly_stats.agg(
            *fraud_counts(), F.sum("amount").alias("total_amount"), posting_days
        )
        for file_counts in (
            counts_before,
            self._files().withColumnRenamed("files", "files_after"),
        ):
            monthly_stats = monthly_stats.join(
                file_counts, F.expr("txn_month <=> month")
            ).drop("month")
        return monthly_stats

    def leftovers(self) -> list[str]:
        """List the store's orphaned folders, which readers no longer use."""
        return self._table.segments.leftovers()

    def read(self) -> DataFrame:
        """Return the stored transactions. ``txn_date`` and ``txn_month`` are null for unparseable timestamps."""
        return self._table.read()

    def summary(self) -> DataFrame:
        """Return monthly totals, including the number of transactions posted in a later month."""
        late_count = F.count_if(month_start("posted_at") > F.col("txn_month")).alias(
            "late_transactions"
        )
        return (
            self.read()
            .groupBy("txn_month")
            .agg(*fraud_counts(), F.sum("amount").alias("total_amount"), late_count)
        )

    def _files(self) -> DataFrame:
        files = self.read().select(
            F.col("txn_month").alias("month"), F.input_file_name().alias("file")
        )
        return files.groupBy("month").agg(F.count_distinct("file").alias("files"))

    @staticmethod
    def _stored_form(transactions: DataFrame) -> DataFrame:
        txn_date = F.expr("date(event_time) AS txn_date")
        return with_event_time(transactions).select(
            "txn_id", "posted_at", *CANONICAL_COLUMNS, txn_date
        )


class ProfileStore:
    """Running totals by category, state and hour, with a snapshot saved after every delivery.

    A refresh reads only the latest snapshot and the new delivery. A snapshot's batch ID is its month (202403),
    which also marks the delivery as applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "dimension string, subject string, total_transactions bigint, fraud_transactions bigint"
        self._table = BatchTable(spark, path, schema)

    def refresh(self, month: date, delivery: DataFrame) -> None:
        """Add one delivery's transactions to the totals. No-op if that month was already applied."""
        self._merge(month, dimension_totals(delivery))

    def refresh_all(self, transactions: DataFrame) -> None:
        """Aggregate a backlog of deliveries in a single scan and apply them, oldest first."""
        totals = dimension_totals(
            transactions.withColumn("delivery", month_start("posted_at")), "delivery"
        )
        for month, delivery_totals in split_by_delivery(totals):
            self._merge(month, delivery_totals)

    def current(self) -> DataFrame:
        """Return the latest profiles, covering all applied deliveries."""
        return with_fraud_rate(self._table.latest())

    def history(self) -> DataFrame:
        """Return the profile snapshot as of each delivery."""
        as_of_month = "make_date(batch div 100, batch % 100, 1) AS as_of_month"
        return with_fraud_rate(
            self._table.read().selectExpr(as_of_month, "*").drop("batch")
        )

    def _merge(self, month: date, totals: DataFrame) -> None:
        if (batch_id := next_batch_id(self._table, month)) is not None:
            combined_totals = self._table.latest().unionByName(totals)
            self._table.write(
                combined_totals.groupBy("dimension", "subject").agg(
                    *pooled_label_totals()
                ),
                batch_id,
            )
