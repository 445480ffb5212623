"""Path utilities for any file system that Spark is configured to use."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def literal_path(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths in ``base_dir`` that match a glob pattern, or an empty list if the directory does not exist."""
    file_system, path = resolve_hadoop_path(
        spark, f"{literal_path(base_dir)}/{pattern}"
    )
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]
