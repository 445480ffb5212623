import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tillwatch import settings
from tillwatch.session import build_session

# The suite runs thousands of tiny jobs, which finish too quickly to benefit from the optimising JIT compiler.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            # File creation is a major overhead for tiny jobs, so write fewer files and skip their checksums.
            "spark.default.parallelism": "4",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_scale_plans(spark) -> Iterator[None]:
    """Force large-scale query plans on small inputs: split hot keys into slices and disable broadcast joins."""
    overrides = {
        settings.SLICE_ROWS_KEY: "20",
        settings.BROADCAST_BYTES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings.overridden(spark, overrides):
        yield


@pytest.fixture(params=["direct", "large_scale"])
def either_plan(request) -> str:
    if request.param == "large_scale":
        request.getfixturevalue("large_scale_plans")
    return request.param


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
