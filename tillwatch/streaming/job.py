"""Base classes that give streaming jobs a folder, a checkpoint and common run modes."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch import settings
from tillwatch.workspace import releasing

_SMALL_STATE_PARTITIONS = 8


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one ``folder``, and resumes from them.

    After a failure, Spark replays the uncommitted batch with the same batch ID, so :meth:`process`
    must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Transform the raw feeds into the streaming DataFrame whose micro-batches are passed to :meth:`process`."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output. It can be read while the stream is running."""

    def start(self, *feeds: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background with a Spark trigger, such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(*feeds)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process_and_release)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def run(self, *feeds: DataFrame, **trigger) -> Self:
        """Like :meth:`start`, but block until the query terminates. Raises if the query fails."""
        query = self.start(*feeds, **trigger)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def catch_up(self, *feeds: DataFrame) -> Self:
        """Process everything that has arrived since the last run, then stop."""
        return self.run(*feeds, availableNow=True)

    def _process_and_release(self, batch: DataFrame, batch_id: int) -> None:
        with releasing(self.spark):
            self.process(batch, batch_id)


class SmallStateJob(StreamJob):
    """A streaming job whose aggregation keys have low cardinality, regardless of data volume.

    Spark gives a new query one state store per shuffle partition, and commits each in every batch. A session tuned
    for large shuffles would have thousands of nearly empty stores, so the query starts with only a few partitions.
    """

    def start(self, *feeds: DataFrame, **trigger) -> StreamingQuery:
        with settings.overridden(
            self.spark, {"spark.sql.shuffle.partitions": str(_SMALL_STATE_PARTITIONS)}
        ):
            return super().start(*feeds, **trigger)
