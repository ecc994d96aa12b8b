"""Shared fixtures: one local Spark session, the test data folder, and a
comparison of a query's rows with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from ledgerlake.session import apply_defaults
from ledgerlake.sources.tables import SHOP_TABLES


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    """The folder of the scale used by the comparisons (sf0.01)."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("ledgerlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    session = builder.getOrCreate()
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-tests-"))
    apply_defaults(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _duckdb_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="session")
def normalized_rows():
    """``normalized_rows(rows)`` counts equal rows, floats to 9 digits."""
    return _normalized_rows


@pytest.fixture(scope="session")
def duckdb_rows():
    """``duckdb_rows(sql, data_dir)`` runs SQL in DuckDB over the tables of a folder."""
    return _duckdb_rows


@pytest.fixture(scope="session")
def matches_sql():
    """``matches_sql(df, sql, data_dir)`` asserts equal rows as bags, floats to 9 digits."""

    def check(df, sql: str, data_dir: str, ordered: bool = False):
        got = [tuple(r) for r in df.collect()]
        want = _duckdb_rows(sql, data_dir)
        assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
        if ordered:
            assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
        else:
            g, w = _normalized_rows(got), _normalized_rows(want)
            assert g == w, f"differences: got-only {list((g - w).items())[:5]} want-only {list((w - g).items())[:5]}"

    return check
