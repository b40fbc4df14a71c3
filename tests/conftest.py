"""Shared fixtures for the Spark session and test data directories."""

import os
import random
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gradewatch.session import (
    BROADCAST_BYTES,
    BROADCAST_TREE_NODES,
    TASK_ROWS,
    build_session,
    configured,
)
from gradewatch.settings import BoostingSettings, ForestSettings, Settings
from gradewatch.sources.store import Outputs
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour offset with DST checks that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest sample tables."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables with a few thousand rows each."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    with configured(spark, {TASK_ROWS: 2, BROADCAST_BYTES: 0, BROADCAST_TREE_NODES: 0}):
        yield


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    """Return an output store in a new temporary directory."""
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def small_models() -> Settings:
    """Return settings with small tree ensembles, for testing code that uses the models."""
    return Settings(
        random_forest=ForestSettings(tree_count=30, max_depth=8),
        gradient_boosting=BoostingSettings(stage_count=5),
    )
