"""Fault injection that simulates a job crashing mid-write, with no cleanup."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stop_while_writing(table: Path) -> Iterator[None]:
    """Fail the block's first write under ``table``, leaving the files that a killed process would.

    Completed task output remains in ``_temporary``, where the next job writing to that directory would commit it.
    """
    original_write = DataFrameWriter.parquet
    task_dirs = {}

    def write_then_fail(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        if not Path(path).is_relative_to(table):
            return original_write(writer, path, *args, **kwargs)
        staging_dir = table.with_name(f"stopped{Path(path).name}")
        original_write(writer, str(staging_dir), *args, **kwargs)
        task_dirs[staging_dir] = Path(
            path, "_temporary", "0", "task_202401010000000000_0001_m_000000"
        )
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        yield
    for staging_dir, task_dir in task_dirs.items():
        assert list(staging_dir.rglob("part-*.parquet"))
        shutil.copytree(
            staging_dir, task_dir, ignore=shutil.ignore_patterns("*_SUCCESS*")
        )
