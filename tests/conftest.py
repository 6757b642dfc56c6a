"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from roadmart.operators import joins
from roadmart.session import session_builder
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # A time zone far from UTC with DST gaps at midnight, to catch dates that are converted through timestamps.
        "spark.sql.session.timeZone": "America/Asuncion",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so tests can simulate task failures and retries on a cluster.
    session = (
        session_builder("roadmart-tests")
        .master("local[*, 2]")
        .config(map=conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def small_hot_keys(monkeypatch):
    """Lower the hot key threshold so skewed keys in the synthetic tables trigger salted joins."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 300)


@pytest.fixture(scope="session")
def sample_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return a data directory with enough rows to measure the accuracy of models and sketches."""
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory with populated lookup tables and no accidents."""
    tables = made_up.make_edge_case_tables()
    lookup_tables = {
        name: tables[name]
        for name in ("state_regions", "holiday_periods", "dashboard_selections")
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), **lookup_tables)


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
