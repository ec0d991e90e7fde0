"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from commitlake.session import build_session
from tests.awkward import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession with a non-UTC time zone to expose time zone dependencies."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("commitlake-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    """Return the path to a sample dataset of about 10,000 commits."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_data(data_root) -> str:
    """Return the path to a sample dataset large enough for model evaluation."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write a small edge-case dataset with ties, nulls and malformed values and return its path."""
    return str(write_dataset(tmp_path_factory.mktemp("awkward")))
