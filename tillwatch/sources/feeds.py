"""Streaming file sources that monitor directories for new files."""

from pyspark.sql import DataFrame, SparkSession

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
BATCH_BYTES = 256 * 1024**3


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream rows from Parquet files as they arrive, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def read_file_path_stream(
    spark: SparkSession, input_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the ``path`` of each file that arrives anywhere under ``input_dir``, without opening the files."""
    reader = spark.readStream.format("binaryFile").option(
        "maxBytesPerTrigger", batch_bytes
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        reader.schema(schema).load(input_dir, recursiveFileLookup=True).select("path")
    )
