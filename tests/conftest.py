"""Shared fixtures for the Spark session, test data folders and empty output tables."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quotelake.schemas import QUOTE_HISTORY_SCHEMA
from quotelake.stores.scratch import create_scratch_table
from tests.awkward_market import write_edge_case_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session that retries a failed task once, to mimic retries on a cluster."""
    folder = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(folder / "shared"))
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_market(folder)
    return str(folder)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def catalog_table(spark):
    return create_scratch_table(spark, "quotes")


@pytest.fixture(params=["catalog_table", "embedded_table"])
def any_table(request):
    return request.getfixturevalue(request.param)
