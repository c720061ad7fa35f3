"""Shared test fixtures. ``TEST_DATA_DIR`` must point to the directory of sample tables."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from snapmart.session import build_session, settings
from snapmart.sources.inputs import SCHEMAS
from snapmart.sources.warehouse import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import LARGE_INPUT_SETTINGS, make_arrow_table, write_inputs

hypothesis_settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "snapmart-tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            # The suite's many tiny jobs run faster without the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "4",
            # Use a zone with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema (or input table name) and rows."""

    def create_df(schema, rows):
        return spark.createDataFrame(
            make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
        )

    return create_df


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        message = "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
