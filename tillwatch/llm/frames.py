"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import settings
from tillwatch.workspace import stage_as_parquet

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes(column: str) -> Column:
    """Encode a text column as UTF-8, replacing null with empty bytes."""
    return text_or_empty(column).cast("binary")


def row_key(doc_id: str, text: str) -> Column:
    """Build a join key for documents whose ids may be null or duplicated. Rows match only on both id and text hash."""
    return F.struct(
        F.xxhash64(text_or_empty(text)).alias("digest"), F.col(doc_id).alias("id")
    )


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int, draw: Column) -> DataFrame:
    """Sample up to ``limit`` rows with the smallest :func:`uniform_draw`. Inputs within the limit are kept in full."""
    fraction = 1.25 * limit / max(df.count(), 1)
    return df.filter(draw < fraction).orderBy(draw).limit(limit)


def pack_original_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the original columns into a ``row`` struct to avoid name collisions, and add the working columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items())
    )


def restore(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Undo :func:`pack_original_columns` and append the new columns, replacing any with the same name."""
    original_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    # Rename after the select so that original columns cannot be resolved as working columns in the same projection.
    return df.select(
        *(F.col("row")[name] for name in original_names), *new_columns.values()
    ).toDF(*original_names, *new_columns)


def stage_and_clean_shuffle(
    df: DataFrame, purpose: str, scratch_dir: str | None = None
) -> DataFrame:
    """Stage ``df`` with :func:`~tillwatch.workspace.stage_as_parquet` and delete its shuffle files immediately."""
    with settings.overridden(df.sparkSession, {_SHUFFLE_CLEANUP: "true"}):
        return stage_as_parquet(df, purpose, scratch_dir)
