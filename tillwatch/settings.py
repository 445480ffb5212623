"""Size thresholds for choosing between a simple query plan and one built for very large or skewed input.

Both are read from the Spark session config and can be set with ``--conf``. They affect plans, never results.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SLICE_ROWS_KEY = "spark.tillwatch.sliceRows"
BROADCAST_BYTES_KEY = "spark.tillwatch.broadcastBytes"

# Average number of rows sampled per slice for hot key detection.
SAMPLES_PER_SLICE = 20


def get_slice_rows(spark: SparkSession) -> int:
    """Return the target rows per task for one key. Keys with about twice as many are split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_KEY, "50000"))


def get_sample_stride(spark: SparkSession) -> int:
    """Return the number of input rows per sampled row for hot key detection."""
    return max(1, get_slice_rows(spark) // SAMPLES_PER_SLICE)


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
