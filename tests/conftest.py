"""Shared fixtures for the Spark session and sample data directories."""

import os

import pytest

from tests.messy_tables import write_messy_tables
from yearahead.session import build_session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    """Directory of small generated tables containing edge-case rows."""
    output_dir = str(tmp_path_factory.mktemp("messy"))
    write_messy_tables(spark, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def tiny_dir():
    """Directory of sample tables with about 20 stocks."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    """Directory of sample tables with about 200 stocks."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Directory of sample tables with about 2,000 stocks."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session", params=["messy_dir", "small_dir"])
def data_dir(request):
    """Data directory, parametrized over the edge-case and small sample datasets."""
    return request.getfixturevalue(request.param)
