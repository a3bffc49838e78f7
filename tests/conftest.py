"""Shared fixtures: one local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from martlet.session import get_session

RAW_TABLES = ("transactions_train", "customers", "articles", "chart_specs")


def data_dir(scale: str) -> str:
    """Folder of one test scale (``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    # Tests run without a cluster: the shared folder is a fresh local one.
    session = get_session("local[4]", app_name="martlet-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="martlet-tests-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_oracle(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, places: int | None):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) if places is not None else v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df, places: int | None = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def assert_same_rows(df, expected_cols, expected_rows, places: int | None = 9):
    """The DataFrame holds exactly the expected multiset of rows (floats to ``places``)."""
    assert df.columns == list(expected_cols), (df.columns, expected_cols)
    got = rows_of(df, places)
    want = Counter(tuple(_norm(v, places) for v in r) for r in expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}")
