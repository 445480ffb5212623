"""Store intermediate results on shared storage so that jobs can recover from executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.paths import resolve_hadoop_path, literal_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Temporary directories created so far in the innermost ``releasing`` block.
_scoped_temp_dirs: ContextVar[list[str] | None] = ContextVar(
    "owned_folders", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwatch-")
        fs, path = resolve_hadoop_path(spark, checkpoint_dir)
        fs.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory that is deleted when the enclosing :func:`releasing` block or the application exits."""
    temp_dir = make_unique_path(spark, prefix)
    fs, path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    if (scoped_dirs := _scoped_temp_dirs.get()) is not None:
        scoped_dirs.append(temp_dir)
    return temp_dir


def make_temp_output_path(spark: SparkSession, name: str) -> str:
    """Return a nonexistent output path for a one-off run, inside a new directory from :func:`create_temp_dir`."""
    return f"{create_temp_dir(spark, 'run')}/{name}"


@contextmanager
def releasing(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary directories created in this block on exit. Write out results before leaving the block."""
    scoped_dirs: list[str] = []
    token = _scoped_temp_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in scoped_dirs:
            _delete_temp_dir(spark, temp_dir)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new, uniquely named scratch directory and delete it on exit."""
    scratch_dir = create_temp_dir(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        _delete_temp_dir(spark, scratch_dir)


def _delete_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    fs, path = resolve_hadoop_path(spark, temp_dir)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that downstream steps do not recompute it from its source."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(
    df: DataFrame, prefix: str, scratch_dir: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    Prefer this to :func:`materialize` for wide rows that benefit from column pruning. It is also required for
    iterative self-joins: a checkpoint retains Spark's size estimate, which each join squares, until computing the
    estimate alone takes minutes. Reading from Parquet resets the estimate based on the actual file sizes.

    Files are written to ``scratch_dir`` (from :func:`scratch_folder`) if given, or otherwise to a new directory from
    :func:`create_temp_dir`.
    """
    spark = df.sparkSession
    path = (
        f"{scratch_dir or create_temp_dir(spark, 'staged')}/{prefix}-{uuid.uuid4().hex}"
    )
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(literal_path(path))
