from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyflow.operators.skew import HOT_KEY_MIN_ROWS
from tallyflow.session import build_session, session_settings
from tests.awkward import generate_edge_case_tables
from tests.builders import SMALL_STATE_CONFIG, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "tallyflow-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large, fractional-hour UTC offset with DST exposes time-zone-dependent results.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # Let the suite's many sessions share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # The suite runs thousands of tiny jobs, so C2 JIT compilation is not worth its cost.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the input directories of the sample, edge-case and empty datasets, keyed by name."""
    root = os.environ["TEST_DATA_DIR"]
    return {
        **{name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def splitting_small_keys(spark: SparkSession) -> Iterator[None]:
    """Disable the minimum row count for hot keys so that skew handling applies to tiny tables."""
    with session_settings(spark, {HOT_KEY_MIN_ROWS: "0"}):
        yield


@pytest.fixture
def few_state_partitions(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, SMALL_STATE_CONFIG):
        yield
