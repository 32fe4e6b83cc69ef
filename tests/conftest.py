"""SparkSession and test data fixtures shared by all tests."""

import os

import pytest

from quayside.plans.run import RunContext
from quayside.queries.common import RUN_TIME
from quayside.session import build_session, create_literal_df
from tests.odd_tables import write_edge_case_tables

# On tiny tables, the optimizing JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession with a non-UTC time zone, to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone=America/New_York -Dderby.system.home={base_dir} {FAST_STARTUP_JVM_OPTIONS}",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("quayside-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The directory containing the test tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def folder(data_dir, tmp_path_factory):
    """A directory containing the tables at the smallest scale factor, with edge-case rows added."""
    target = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(f"{data_dir}/sf0.001", target)
    return str(target)


@pytest.fixture
def table(spark):
    """A factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def run(spark, tmp_path):
    """A dev run context with an empty lake."""
    return RunContext(spark, str(tmp_path / "lake"), "dev", RUN_TIME)
