"""Nearest neighbours against all distances."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.llm import neighbours

SCHEMA = "vec_id long, embedding array<{}>, score string"


def search(spark, rows, kind="float"):
    df = spark.createDataFrame([(key, vector, "x") for key, vector in rows], SCHEMA.format(kind)).repartition(3)
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 100 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(map(tuple, found.collect()))


def expected(rows, count=10):
    """All distances; an id with several vectors counts once, with its nearest."""
    sound = [(key, np.array(vector, dtype=float)) for key, vector in rows
             if key is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector)]
    out = []
    for query in sorted({key for key, _ in sound if key % 100 == 0}):
        far = {}
        for own in (vector for key, vector in sound if key == query):
            for key, vector in sound:
                if key != query and len(vector) == len(own):
                    far[key] = min(far.get(key, math.inf), float(np.sqrt(((vector - own) ** 2).sum())))
        out += [(query, rank, key, score) for rank, (score, key) in enumerate(sorted((s, k) for k, s in far.items())[:count], 1)]
    return out


@pytest.mark.parametrize("kind", ["float", "double"])
def test_small_tables_are_searched_whole(spark, kind):
    draw = np.random.default_rng(1)
    rows = [(key, [float(x) for x in draw.integers(-2, 3, 4)]) for key in range(0, 1500, 10)]  # many ties
    rows += [(key, [1.0, 0.0, 0.0, 0.5]) for key in range(2000, 2300)]  # one vector very often
    rows += [(300, None), (400, []), (500, [0.0] * 4), (600, [1.0, None, 0.0, 0.0]), (700, [1.0, math.nan, 0.0, 0.0]),
             (800, [math.inf] * 4), (None, [1.0] * 4), (100, [9.0, 9.0, 9.0, 9.0]), (100, [9.0, 9.0, 9.0, 9.0]),
             (3000, [1.0, 2.0]), (3001, [1.0, 2.0]), (3002, [4.0, 6.0]), (3100, [1.0])]
    got = search(spark, rows, kind)
    want = expected(rows)
    assert [row[:3] for row in got] == [row[:3] for row in want]
    assert [row[3] for row in got] == pytest.approx([row[3] for row in want], abs=1e-12)


def test_no_vectors(spark):
    assert search(spark, []) == [] and search(spark, [(100, None), (1, [0.0])]) == [] and search(spark, [(100, [1.0])]) == []


def test_recall_over_many_lists(spark, monkeypatch):
    # Lists of a few vectors, in several blocks, from a sample of a fifth of the rows.
    for name, value in (("LIST_ROWS", 20), ("SAMPLE", 1200), ("BLOCK", 8)):
        monkeypatch.setattr(neighbours, name, value)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(60, 16))
    rows = [(key, (centres[key % 60] + 0.4 * draw.normal(size=16)).tolist()) for key in range(0, 30_000, 5)]
    got, want = search(spark, rows, "double"), expected(rows)
    assert len(got) == len(want)
    distances = {row[:1] + row[2:3]: row[3] for row in want}
    hits = [row for row in got if (row[0], row[2]) in distances]
    assert len(hits) >= 0.9 * len(want)
    assert all(row[3] == pytest.approx(distances[row[0], row[2]], abs=1e-12) for row in hits)


def test_balance_and_graph():
    draw = np.random.default_rng(3)
    sample = np.concatenate([draw.normal(size=(3000, 8)), 0.01 * draw.normal(size=(1000, 8)) + 3])
    centroids = neighbours.balanced_centroids(sample, 100)
    sizes = np.bincount(neighbours._nearest(sample, centroids), minlength=len(centroids))
    assert 90 <= len(centroids) <= 100 and sizes.min() > 0 and sizes.max() <= 5 * 40
    index = neighbours.Index(centroids, neighbours.link_centroids(centroids))
    queries = draw.normal(size=(200, 8))
    found, far = neighbours.search_graph(index, queries, width=20)
    exact = np.sqrt(((queries[:, None] - centroids) ** 2).sum(axis=2))
    assert np.allclose(far, np.take_along_axis(exact, found, axis=1)) and (np.diff(far) >= 0).all()
    assert np.mean(far[:, 0] == exact.min(axis=1)) > 0.98
    # With room for all centroids the walk reaches all.
    assert (np.sort(neighbours.search_graph(index, queries, width=1000)[0]) == np.arange(len(centroids))).all()
