"""Idempotent Parquet table writers that let a job be interrupted at any point and safely rerun."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.scaling.small import run_concurrently, create_local_df
from tillwatch.sources.paths import literal_path, glob_paths
from tillwatch.sources.segments import Segment, SegmentStore

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Use point lookups for up to _MAX_LOOKUPS rows per batch, if reading one page for each (at about _ROW_BYTES per stored
# row) is cheaper than scanning their month partitions. The days of the remaining rows are scanned in full.
_MAX_LOOKUPS = 1000
_ROW_BYTES = 16

# Parquet only skips pages by individual value for IN lists up to this length.
_VALUES_PER_LIST = 10

# Spark trims values when it writes CSV, which would merge categories that differ only in whitespace.
_CSV_TABLE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, Spark truncates timestamps to milliseconds when it writes JSON.
_JSON_TABLE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> dict[str, DataFrame]:
    """Write each table to ``folder/<name>`` in overwrite mode, and return DataFrames that read the written files.

    The folder is created if it is missing, and its other contents are left untouched. CSV does not support arrays,
    so in that format string arrays are joined with semicolons.
    """
    options = {"csv": _CSV_TABLE_OPTIONS, "json": _JSON_TABLE_OPTIONS}.get(
        file_format, {}
    )

    def write_table(name: str) -> DataFrame:
        df, path = tables[name], f"{folder}/{name}"
        if file_format == "csv":
            array_columns = [
                column
                for column, data_type in df.dtypes
                if data_type == "array<string>"
            ]
            df = df.withColumns(
                {column: F.array_join(column, ";") for column in array_columns}
            )
        df.write.save(path, file_format, "overwrite", partition_by, **options)
        return spark.read.load(
            literal_path(path), file_format, df.schema, **options
        ).select(df.columns)

    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, write_table, tables), strict=True))


class Lookup(NamedTuple):
    """A filter for stored rows in an inclusive date range, or for rows with a null date if both bounds are None.

    If ``values`` is given, only rows with one of those values in the table's ``sorted_by`` column match.
    """

    first_day: date | None
    last_day: date | None
    values: Sequence[int] | None = None

    def reaches(self, month: str) -> bool:
        """Return whether the given month partition can contain matching rows."""
        if self.first_day is None:
            return month == _NULL_PARTITION
        return str(self.first_day.replace(day=1)) <= month <= str(self.last_day)

    def condition(self, day: str, column: str) -> str:
        """Build a SQL predicate that can be pushed down to the Parquet reader."""
        date_filter = (
            f"BETWEEN DATE '{self.first_day}' AND DATE '{self.last_day}'"
            if self.first_day
            else "IS NULL"
        )
        return f"{day} {date_filter} AND {self.among(column)}"

    def among(self, column: str) -> str:
        """Build the part of the predicate that restricts ``column`` to ``values``."""
        if self.values is None:
            return "true"
        chunks = (
            self.values[i : i + _VALUES_PER_LIST]
            for i in range(0, len(self.values), _VALUES_PER_LIST)
        )
        return (
            "("
            + " OR ".join(
                f"{column} IN ({', '.join(f'{value}L' for value in chunk)})"
                for chunk in chunks
            )
            + ")"
        )


@dataclass(frozen=True)
class MonthlyTable:
    """A Parquet table partitioned by month and deduplicated on ``key``.

    Duplicates share the date column ``day``, from which the partition column ``month`` is derived, and the integer
    column ``sorted_by``, which defaults to the key. New rows are therefore checked only against stored rows of the same
    days, and a few late-arriving rows only against the pages (``page_rows`` rows each) that can contain their values.

    Appends are staged and then published month by month. After an interruption, the rerun skips the keys that were
    already published and appends the rest. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    day: str
    month: str
    sorted_by: str | None = None
    page_rows: int = 2048

    @property
    def segments(self) -> SegmentStore:
        """The underlying segment store, used to compact the table."""
        sort_columns = [self.day, self.sorted_by or self.key, self.key]
        return SegmentStore(
            self.spark,
            self.path,
            self.schema,
            sort_columns,
            self.page_rows,
            f"{self.month}=*/",
        )

    def read(self, lookups: Collection[Lookup] | None = None) -> DataFrame:
        """Read all rows, or only those matching ``lookups``. The result is empty if nothing has been written yet."""
        segments = self.segments.live() if lookups is None else self._reached(lookups)
        schema = f"{self.schema}, {self.month} date"
        if not segments:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, batch string").option(
            "basePath", self.path
        )
        df = reader.parquet(*(literal_path(segment.path) for segment in segments)).drop(
            "batch"
        )
        if lookups is None:
            return df
        return df.filter(
            " OR ".join(
                lookup.condition(self.day, self.sorted_by or self.key)
                for lookup in lookups
            )
        )

    def lookups(self, df: DataFrame) -> list[Lookup]:
        """Build lookups that cover any stored duplicates of ``df``: one per distinct day, regardless of row count."""
        column = self.sorted_by or self.key
        day_counts = sorted(
            df.groupBy(self.day).count().collect(), key=lambda row: row["count"]
        )
        totals = accumulate(count for _, count in day_counts)
        sparse = [
            Lookup(day, day)
            for (day, _), total in zip(day_counts, totals, strict=True)
            if total <= _MAX_LOOKUPS
        ]
        values_by_day = {}
        max_pages = sum(count for _, count in day_counts[: len(sparse)])
        if (
            self.segments.size(self._reached(sparse))
            > max_pages * self.page_rows * _ROW_BYTES
        ):
            sparse_df = df.filter(
                " OR ".join(lookup.condition(self.day, column) for lookup in sparse)
            )
            distinct_values = F.when(
                F.every(F.isnotnull(column)), F.collect_set(column)
            )
            values_by_day = dict(
                sparse_df.groupBy(self.day).agg(distinct_values).collect()
            )
        return [Lookup(day, day, values_by_day.get(day)) for day, _ in day_counts]

    def append_new(
        self, df: DataFrame, has_copies: bool = True, load: Column | None = None
    ) -> list[Lookup] | None:
        """Deduplicate ``df`` and append the rows whose key is not stored yet. Rows with the same key must be identical.

        Passing ``has_copies=False`` avoids a shuffle. Rows with different values of the ``load`` expression are stored
        as if appended separately. Returns the lookups to pass to :meth:`read` to read the rows back.
        """
        df = df.select(*StructType.fromDDL(self.schema).names)
        new_df = df.distinct() if has_copies else df
        lookups = None
        next_batch = defaultdict(
            int, {_get_segment_month(seg): seg.last + 1 for seg in self.segments.live()}
        )
        if next_batch:
            lookups = self.lookups(df)
            new_df = new_df.join(
                self.read(lookups).select(self.key), self.key, "left_anti"
            )

        partition_cols = {
            "load": F.lit(0) if load is None else load,
            self.month: F.trunc(self.day, "month"),
        }
        with self.segments.attempt() as staging_dir:
            sorted_df = new_df.withColumns(partition_cols).sortWithinPartitions(
                *partition_cols, *self.segments.order
            )
            self.segments.write(sorted_df, staging_dir, *partition_cols)
            moves = []
            for staged_path in sorted(glob_paths(self.spark, staging_dir, "load=*/*")):
                month = staged_path.rpartition("=")[2]
                moves.append(
                    (
                        staged_path,
                        f"{self.path}/{self.month}={month}",
                        next_batch[month],
                        next_batch[month],
                    )
                )
                next_batch[month] += 1
            run_concurrently(
                self.spark, lambda move: self.segments.publish(*move), moves
            )
        return lookups

    def _reached(self, lookups: Collection[Lookup]) -> list[Segment]:
        return [
            s
            for s in self.segments.live()
            if any(lookup.reaches(_get_segment_month(s)) for lookup in lookups)
        ]


def _get_segment_month(segment: Segment) -> str:
    return segment.partition.rpartition("=")[2]


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table written in numbered batches, each in its own ``batch=<number>`` directory.

    Batch writes are atomic, and writing a committed batch again is a no-op. Old batches can be merged if the batch
    IDs are contiguous. Filters on the ``sorted_by`` columns can skip Parquet pages of ``page_rows`` rows.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    sorted_by: Sequence[str] = ()
    page_rows: int = 20_000

    @property
    def segments(self) -> SegmentStore:
        """The underlying segment store, used to merge old batches."""
        sort_columns = self.sorted_by or ["batch", self.schema.split()[0]]
        return SegmentStore(
            self.spark,
            self.path,
            f"{self.schema}, batch bigint",
            sort_columns,
            self.page_rows,
        )

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            batch_id for segment in self.segments.live() for batch_id in segment.batches
        ]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if not any(batch_id in segment.batches for segment in self.segments.live()):
            self._write(df, batch_id, batch_id)

    def rewrite(self, df: DataFrame) -> None:
        """Write ``df`` as the next batch, atomically replacing all earlier batches on commit."""
        batch_ids = self.batches()
        self._write(df, min(batch_ids, default=0), max(batch_ids, default=-1) + 1)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Merge old batches to keep the segment count low, then :meth:`write` the next batch of a stream."""
        self.segments.merge_small()
        self.write(df, batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches, including the ``batch`` ID column."""
        return self._read(self.segments.live())

    def latest(self) -> DataFrame:
        """Read the latest committed batch, for tables in which each batch is a full snapshot."""
        latest_segments = self.segments.live()[-1:]
        return (
            self._read(latest_segments)
            .filter(F.col("batch").isin([s.last for s in latest_segments]))
            .drop("batch")
        )

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        batch_df = df.select(
            *StructType.fromDDL(self.schema).names,
            F.lit(last).cast("long").alias("batch"),
        )
        if self.sorted_by:
            batch_df = batch_df.sortWithinPartitions(*self.sorted_by)
        with self.segments.attempt() as staging_dir:
            self.segments.write(batch_df, staging_dir)
            self.segments.publish(staging_dir, self.path, first, last)

    def _read(self, segments: Sequence[Segment]) -> DataFrame:
        return (
            self.segments.read(segments)
            if segments
            else create_local_df(self.spark, [], self.segments.schema)
        )


def get_latest_versions(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row for each key, for a :class:`BatchTable` whose batches contain only changed rows."""
    version_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("batch"))
    )
    return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age", "batch")
