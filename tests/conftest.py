from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_rows
from tests.building import settings, write_tables
from tillmart.operators.skew import HOT_KEY_ROWS_CONF
from tillmart.session import build_session

# Make small tables behave like large ones: no auto broadcast or partition coalescing, and a 20-row hot key threshold.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    HOT_KEY_ROWS_CONF: "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Dderby.stream.error.method=java.io.Writer.nullWriter",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def awkward(tmp_path_factory, like_a_cluster) -> str:
    """Write tables with many ties, duplicates and edge cases, and apply the cluster-like session config."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given input tables to a new folder. Omitted tables are written empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)
