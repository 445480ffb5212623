"""Crash-safe Parquet storage that appends and compacts data in whole segments.

A segment is a subdirectory ``batch=<number>``, or ``batch=<first>-<last>-<attempt>`` if it was merged from others. It
is committed once it has a ``_SUCCESS`` marker, and then supersedes any segment whose batch range lies within its own.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.scaling.joins import total_bytes
from tillwatch.scaling.small import run_concurrently
from tillwatch.sources.paths import resolve_hadoop_path, literal_path, glob_paths

SUCCESS_MARKER = "_SUCCESS"

# A single task reads and sorts each merged file, so files are capped by uncompressed size as well as by row count.
# Each additional file requires a minimum number of rows, regardless of row width.
ROWS_PER_FILE = 4_000_000
BYTES_PER_FILE = 256 << 20
MIN_ROWS_PER_EXTRA_FILE = 100_000

# Number of similarly sized segments merged at a time, which limits write amplification to a few rewrites per row.
FAN_IN = 8

# Paths of the segments written by this process. Only these are ever deleted.
_written: set[str] = set()


class CompactionError(RuntimeError):
    """Raised when merged files do not contain the same rows as their source files."""


class Segment(NamedTuple):
    """A directory containing the rows of batches ``first`` through ``last``."""

    first: int
    last: int
    path: str

    @classmethod
    def at(cls, path: str) -> "Segment":
        """Parse a segment from its directory path."""
        batch_ids = path.rpartition("batch=")[2].split("-")[:2]
        return cls(int(batch_ids[0]), int(batch_ids[-1]), path)

    @property
    def partition(self) -> str:
        """The parent partition directory. Segments are only merged within a partition."""
        return self.path.rpartition("/")[0]

    @property
    def batches(self) -> range:
        """The batch IDs covered by this segment."""
        return range(self.first, self.last + 1)


@dataclass(frozen=True)
class SegmentStore:
    """Manages the segments of the table at ``path``, stored under the ``partitions`` glob or else at the table root.

    Files use ``schema``, have Parquet pages of ``page_rows`` rows, and are sorted by ``order`` once merged.
    """

    spark: SparkSession
    path: str
    schema: str
    order: Sequence[str]
    page_rows: int
    partitions: str = ""

    def live(self) -> list[Segment]:
        """Return the committed segments that are not superseded, ordered by partition and then oldest first."""
        markers = glob_paths(
            self.spark, self.path, f"{self.partitions}batch=*/{SUCCESS_MARKER}"
        )
        committed = (
            Segment.at(marker.removesuffix(f"/{SUCCESS_MARKER}")) for marker in markers
        )
        live = []
        for segment in sorted(
            committed, key=lambda seg: (seg.partition, seg.first, -seg.last)
        ):
            if (
                not live
                or live[-1].partition != segment.partition
                or live[-1].last < segment.last
            ):
                live.append(segment)
        return live

    def by_partition(self) -> dict[str, list[Segment]]:
        """Group the :meth:`live` segments by partition directory."""
        grouped = defaultdict(list)
        for segment in self.live():
            grouped[segment.partition].append(segment)
        return grouped

    def size(self, segments: Sequence[Segment]) -> int:
        """Return the total file size of the given segments, in bytes."""
        resolved_paths = (
            resolve_hadoop_path(self.spark, segment.path) for segment in segments
        )
        return sum(
            file_system.getContentSummary(path).getLength()
            for file_system, path in resolved_paths
        )

    def leftovers(self) -> list[str]:
        """List unused directories: superseded segments and partial output from interrupted writes."""
        segment_dirs = glob_paths(self.spark, self.path, f"{self.partitions}batch=*")
        unused_dirs = set(segment_dirs) - {segment.path for segment in self.live()}
        return sorted(unused_dirs) + glob_paths(self.spark, self.path, "_attempt-*")

    def release_replaced(self) -> None:
        """Delete the :meth:`leftovers` that were written by this process."""
        for segment_dir in _written.intersection(self.leftovers()):
            file_system, path = resolve_hadoop_path(self.spark, segment_dir)
            file_system.delete(path, True)
            _written.discard(segment_dir)

    @contextmanager
    def attempt(self) -> Iterator[str]:
        """Yield a unique hidden staging directory, so that no write can publish another's partial output."""
        staging_dir = f"{self.path}/_attempt-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            file_system, path = resolve_hadoop_path(self.spark, staging_dir)
            file_system.delete(path, True)

    def publish(self, staging_dir: str, partition: str, first: int, last: int) -> None:
        """Move a fully written staging directory into place, and only then commit it with a success marker."""
        file_system, source = resolve_hadoop_path(self.spark, staging_dir)
        _, target = resolve_hadoop_path(self.spark, f"{partition}/batch={first}")
        if first != last or file_system.exists(target):
            target = target.suffix(f"-{last}-{uuid.uuid4().hex[:8]}")
        file_system.mkdirs(target.getParent())
        if not file_system.rename(source, target):
            raise OSError(f"Could not move {staging_dir} to {target.toString()}")
        file_system.create(target.suffix(f"/{SUCCESS_MARKER}")).close()
        _written.add(file_system.makeQualified(target).toString())

    def write(self, df: DataFrame, staging_dir: str, *partition_by: str) -> None:
        """Write ``df`` to a staging directory from :meth:`attempt`, with Spark's own success marker disabled."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.option("parquet.page.row.count.limit", self.page_rows).partitionBy(
            *partition_by
        ).parquet(staging_dir)

    def merge_small(self) -> None:
        """Run size-tiered compaction. Calling this before every append keeps the segment count logarithmic.

        Superseded segments are deleted by the next call, which gives readers one batch interval to finish.
        """
        self.release_replaced()
        while True:
            runs = (
                segments[-FAN_IN:]
                for segments in self.by_partition().values()
                if len(segments) >= FAN_IN
            )
            ready = [
                run
                for run in runs
                if len(run[0].batches) < FAN_IN * len(run[-1].batches)
            ]
            if not ready:
                return
            run_concurrently(
                self.spark,
                lambda run: self._merge(run, run[-1].last, _checksum(self.read(run))),
                ready,
            )

    def compact(self) -> None:
        """Rewrite each partition that exceeds its target file count as one segment, then clean up the old ones."""

        def compact_partition(segments: list[Segment]) -> None:
            df = self.read(segments)
            file_count = len(df.inputFiles())
            if file_count > 1 and file_count > _target_file_count(
                before := _checksum(df)
            ):
                # Extend the batch range by one so that the new segment supersedes even a single old segment.
                self._merge(segments, segments[-1].last + 1, before)

        run_concurrently(self.spark, compact_partition, self.by_partition().values())
        self.release_replaced()

    def read(self, segments: Sequence[Segment]) -> DataFrame:
        """Read one or more segments into a DataFrame."""
        return self._read(*(segment.path for segment in segments))

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(literal_path, paths))

    def _merge(self, segments: Sequence[Segment], last: int, before: Row) -> None:
        repartitioned_df = self.read(segments).repartitionByRange(
            _target_file_count(before), *self.order
        )
        with self.attempt() as staging_dir:
            self.write(repartitioned_df.sortWithinPartitions(*self.order), staging_dir)
            if _checksum(self._read(staging_dir)) != before:
                raise CompactionError(
                    f"The merged files of {segments[0].partition} differ from the stored ones"
                )
            self.publish(staging_dir, segments[0].partition, segments[0].first, last)


def _checksum(df: DataFrame) -> Row:
    hash_sum = F.expr("sum(cast(xxhash64(*) AS decimal(20))) AS hashes")
    return df.select(
        F.count("*").alias("rows"), total_bytes(df).alias("bytes"), hash_sum
    ).first()


def _target_file_count(checksum: Row) -> int:
    """Return the number of files the data needs. The current layout is ignored, so compaction is idempotent."""
    extra_files_by_size = min(
        checksum.bytes // BYTES_PER_FILE, checksum.rows // MIN_ROWS_PER_EXTRA_FILE
    )
    return 1 + max(checksum.rows // ROWS_PER_FILE, extra_files_by_size)
