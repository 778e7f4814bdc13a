"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparison helper.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the ``TEST_DATA_DIR``
environment variable."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from kpiforge.session import build_session

TABLES = ["feed_actions", "message_actions", "invoices", "trial_users", "trial_payments", "report_outbox"]


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kpiforge-test-"))
    yield session


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    return v


def canonical(rows) -> list[tuple]:
    """Order-insensitive form of result rows with doubles rounded to 6 places."""
    out = [tuple(_canon(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_matches_sql(df, con, sql: str):
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    expected = canonical(res.fetchall())
    got = canonical([tuple(r) for r in df.collect()])
    assert df.columns == cols
    assert len(got) == len(expected)
    assert got == expected
