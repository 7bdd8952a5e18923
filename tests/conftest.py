"""Shared fixtures: one local session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from marquee import build_session

TABLES = (
    "title_basics",
    "title_ratings",
    "title_principals",
    "request_log",
    "model_loads",
    "probe_titles",
    "eval_cases",
    "eval_outputs",
)


def data_dir(scale: str) -> str:
    """Folder of the test tables at one scale ('sf0.001', 'sf0.01', 'sf0.1', 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marquee-tests-")
    session = build_session(
        "local[4]",
        app_name="marquee-tests",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
