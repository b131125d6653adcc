import os
from pathlib import Path

import pytest

from ratewright.session import build_session
from tests import awkward
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # The JVM's optimising JIT compiler costs more than it saves across thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a fractional UTC offset so that any job that depends on the session time zone fails.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied():
    """Source directory of a realistic portfolio with 30,000 policies."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def supplied_small():
    """Source directory of a realistic portfolio with 3,000 policies."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    """Source directory of small tables covering edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    """Source directory in which all tables except the saved models are empty."""
    tables = {
        name: rows if name.startswith("saved_") else []
        for name, rows in awkward.tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")
