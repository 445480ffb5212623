"""SparkSession setup for the CLI. Library functions use the caller's session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs reuse more generated classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, memory and partition counts are left to ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName("tillwatch")
        .setAll(list({**_DEFAULTS, **(overrides or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
