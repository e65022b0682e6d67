from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from slipway.operators.skew import HOT_KEY_ROWS_CONF
from slipway.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Spark's Python workers must be able to import the package, regardless of the working directory.
    repo_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = build_session(
        "slipway tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.driver.memory": "6g",
            # The tests run many tiny jobs, too short to benefit from the optimising JIT compiler. Without its
            # native library, Hadoop also forks a process for every local file it creates.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
                + " -Djdk.lang.Process.launchMechanism=vfork"
                * (sys.platform == "linux")
            ),
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["whole keys", "split keys"])
def either_way(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default skew threshold, then treating keys with more than three rows as hot."""
    if request.param == "split keys":
        spark.conf.set(HOT_KEY_ROWS_CONF, "3")
    yield
    spark.conf.unset(HOT_KEY_ROWS_CONF)


@pytest.fixture
def setting(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Callable[[str, object], None]:
    """Return a function that sets a library config value for the duration of the test."""

    def set_conf(key: str, value: object) -> None:
        spark.conf.set(key, str(value))
        request.addfinalizer(lambda: spark.conf.unset(key))

    return set_conf


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
