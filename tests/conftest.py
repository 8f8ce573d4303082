"""Shared fixtures: a local Spark session, the scale folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "transactions", "grid_readings", "food_counts", "movies", "movie_factors", "ratings",
    "user_actions", "model_versions", "metric_log", "report_drafts", "agent_responses", "search_results",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="fieldwork-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("fieldwork-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        v = float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, cols: list[str] | None = None, tol: float = 1e-6):
    """Compare two frames as multisets of rows, floats to ``tol``."""
    cols = cols or list(expected.columns)
    a = rows_of(actual, cols)
    e = rows_of(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"

    def key(r):
        return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 3)) for x in r)

    a.sort(key=lambda r: repr(key(r)))
    e.sort(key=lambda r: repr(key(r)))
    for ra, re_ in zip(a, e):
        for x, y, c in zip(ra, re_, cols):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"{c}: {ra} vs {re_}"
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"{c}: {x} != {y} in {ra} vs {re_}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {ra} vs {re_}"


def check_against_sql(df, con, sql: str, tol: float = 1e-6):
    """Run ``sql`` in DuckDB and compare with the Spark result row for row."""
    expected = con.execute(sql).df()
    actual = df.toPandas()
    assert list(actual.columns) == list(expected.columns), f"{list(actual.columns)} != {list(expected.columns)}"
    assert len(expected) > 0, "oracle returned no rows"
    assert_same_rows(actual, expected, tol=tol)
    return actual
