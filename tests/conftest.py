"""Shared fixtures for the Spark session and test data directories."""

import os
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, settings

from tablewright.cluster import create_local_df
from tablewright.session import build_session
from tests.support import datasets

# Tuned for thousands of tiny jobs: each finishes before the optimizing JIT compiler would pay off,
# and Hadoop spawns a process for every local file it creates.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=400m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    max_examples=15,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session that retries failed tasks once, in a time zone with DST gaps at midnight."""
    session = build_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from lists of values keyed by column name."""

    def build_df(columns_by_name=None, **columns):
        return create_local_df(spark, pa.table({**(columns_by_name or {}), **columns}))

    return build_df


@pytest.fixture(scope="session")
def typical_dir():
    """Return the directory of generated tables with typical size and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables, each stored out of order in several files."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.awkward_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty tables."""
    tables = {
        name: table.slice(0, 0) for name, table in datasets.awkward_tables().items()
    }
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), tables, n_files=1)


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the typical, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
