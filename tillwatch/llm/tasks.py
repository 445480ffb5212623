"""Helpers for running NumPy code inside Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.frames import text_bytes
from tillwatch.sources.paths import resolve_hadoop_path
from tillwatch.workspace import make_unique_path

# Intermediate arrays are tens of times larger than the input, so texts are processed in chunks of about this size.
CHUNK_BYTES = 1 << 19

Columns = Sequence[Sequence]


def with_text_columns(
    docs: DataFrame,
    text: str,
    func: Callable[[list[bytes]], Columns],
    schema: str,
    slab_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``func`` computes from a list of UTF-8 texts. Does not shuffle."""
    _ship_library(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = (
            _to_record_batch(func(chunk), arrow_schema)
            for chunk in chunk_texts(texts, slab_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Unlike a projection, a generator is not inlined into a downstream filter, so the UDF processes each text once.
    return docs.drop(*spark_schema.names).select(
        "*", F.inline(F.array(compute_columns(text_bytes(text))))
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns in ``schema`` order."""
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, spark_schema)


def chunk_texts(
    texts: pa.Array, slab_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield the values of a binary array in lists of about ``slab_bytes`` bytes. A longer text is never split."""
    chunk, size = [], 0
    for value in texts:
        chunk.append(value.as_py())
        size += len(chunk[-1])
        if size >= slab_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Add the library to the executors' Python path, once per session, so they do not need it installed."""
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_module_sources(
            resources.files("tillwatch"), "tillwatch"
        ):
            zip_file.writestr(name, source)
    file_system, path = resolve_hadoop_path(
        spark, f"{make_unique_path(spark, 'library')}.zip"
    )
    stream = file_system.create(path)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(path)
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
