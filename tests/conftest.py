"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import session_settings, write_shop_tables
from winback.operators.skew import HOT_KEY_ROWS_CONF
from winback.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small data: skew handling, many partitions, no broadcasts."""
    settings = {
        HOT_KEY_ROWS_CONF: "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_shop(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_shop_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop_tables(tmp_path_factory.mktemp("empty"))
