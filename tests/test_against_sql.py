"""Every job that carries an equivalent DuckDB query (a ``<NAME>_SQL`` constant beside a job
function ``<name>``) must return the same rows as that query, on the regular tables and on the
small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import inspect

import pytest

from kpiforge.plans import alerts, audience, experiment, feed, report, rfm, streams
from tests.conftest import assert_matches_sql, duck

MODULES = [rfm, report, alerts, audience, feed, experiment, streams]
# Jobs checked against a query that states the same result in other words.
ALIASES = {"rfm_segmentation": (rfm, "RFM_SEGMENTS_SQL"),
           "stream_message_bucket_counts": (alerts, "STREAM_MESSAGE_BUCKET_COUNTS_SQL"),
           "message_alert_stream": (alerts, "MESSAGE_ALERT_STREAM_SQL")}


def _pairs():
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if name in ALIASES:
                src, const = ALIASES[name]
                found.append((name, fn, getattr(src, const)))
            elif hasattr(module, f"{name.upper()}_SQL"):
                found.append((name, fn, getattr(module, f"{name.upper()}_SQL")))
    return sorted(found, key=lambda t: t[0])


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql_sf001(spark, data_root, name, fn, sql):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(fn(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql_odd(spark, data_root, name, fn, sql):
    data_dir = f"{data_root}/odd"
    assert_matches_sql(fn(spark, data_dir), duck(data_dir), sql)
