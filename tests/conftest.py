"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from shelfcast.runtime import build_session
from tests import builders

# The tests run thousands of small query plans once each, so the optimizing JIT compiler never pays off.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            # Simulate executors without the library: workers cannot import it from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def two_partitions(spark):
    """Use two shuffle partitions. Model fitting makes dozens of passes, and task startup dominates on tiny tables."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Small input tables that cover edge cases."""
    return builders.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def habits(tmp_path_factory) -> Path:
    """Order headers and lines with recurring purchase patterns that a model should learn."""
    return builders.write_recurring_purchases(tmp_path_factory.mktemp("habits"))
