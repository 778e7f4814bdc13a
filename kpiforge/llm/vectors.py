"""Near-duplicate vectors: all pairs by cosine, compared in tiles ordered by principal components.

The vectors are turned so that the first coordinates hold most of their length. Tiles are ranges of the
first coordinate; two tiles too far apart there can't hold a pair above the threshold and never meet. Within
two tiles, products are added up over the leading coordinates first. What the rest can still add is at most
the product of the lengths of both rests, and pairs that can't reach the threshold with it stop there. Only
the others are computed in full, in double precision.

Vectors that are null, empty, zero or hold null or non-finite components link with nothing, as do vectors of
different length. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.groups import connected_components, roots, together, whole_groups
from kpiforge.sources.storage import materialize

#: Vectors per tile.
TILE = 8192
#: Part of the squared length that the leading coordinates hold, on average.
LEADING = 0.55
_STEP = 1024


def _unit(column: pa.Array) -> np.ndarray:
    size = len(column[0].as_py()) if len(column) else 0
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if len(batch):
            unit = _unit(batch["vector"])
            own = unit.T @ unit
            total = own if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["moments"])


def _turn(axes: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turned = _unit(batch["vector"]) @ axes if len(batch) else np.zeros((0, len(axes)))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["copies"], pa.array(turned[:, 0]),
                                          pa.array([row.tobytes() for row in turned], pa.binary())],
                                         ["id", "copies", "first", "turned"])


def _pairs(a: np.ndarray, b: np.ndarray, lead: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` with a product of ``threshold`` or more."""
    rest = [np.sqrt((x[:, lead:] ** 2).sum(axis=1)).astype(np.float32) for x in (a, b)]
    short = [x[:, :lead].astype(np.float32) for x in (a, b)]
    left, right = [], []
    for i in range(0, len(a), _STEP):
        for j in range(0, len(b), _STEP):
            most = short[0][i:i + _STEP] @ short[1][j:j + _STEP].T
            most += rest[0][i:i + _STEP, None] * rest[1][None, j:j + _STEP]
            x, y = np.nonzero(most >= threshold - 1e-5)
            for at in range(0, len(x), 1 << 16):
                p, q = x[at:at + (1 << 16)] + i, y[at:at + (1 << 16)] + j
                near = np.einsum("ij,ij->i", a[p], b[q]) >= threshold
                left.append(p[near])
                right.append(q[near])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _compare(size: int, lead: int, threshold: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, ("low", "high"), 1, 1):
        ids, copies, tile = (table[name].to_numpy() for name in ("id", "copies", "tile"))
        rows = np.frombuffer(b"".join(table["turned"].to_pylist()), dtype=float).reshape(-1, size)
        for low, high in zip(bounds, bounds[1:]):
            one = np.arange(low, high)[tile[low:high] == tile[low:high].min()]
            other = np.arange(low, high)[tile[low:high] != tile[one[0]]]
            inside = table["low"][int(low)] == table["high"][int(low)]
            if not inside and not len(other):
                continue
            a, b = _pairs(rows[one], rows[one if inside else other], lead, threshold)
            a, b = one[a], (one if inside else other)[b]
            a, b = a[a != b], b[a != b]
            links = np.bincount(a - low, copies[b], high - low)
            if not inside:
                links += np.bincount(b - low, copies[a], high - low)
            root = roots(high - low, a - low, b - low)
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[low + linked]), pa.array(ids[low + root[linked]]),
                                              pa.array(links[linked].astype(np.int64))], ["a", "b", "links"])


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """For every row of ``vectors`` (``vec_id`` unique, ``embedding``): ``n_links`` (other vectors with a cosine of
    ``threshold`` or more), ``component_id`` (smallest ``vec_id`` reachable over links, itself included) and
    ``kept`` (true for that smallest one)."""
    value = F.col("embedding")
    sound = ((F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists(value, lambda x: x != 0))
    rows = vectors.select("vec_id", F.when(sound, value).alias("vector"))
    classes = materialize(rows.where("vector is not null").groupBy("vector")
                          .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    found = [_links_of_size(classes.where(F.size("vector") == size), size, threshold)
             for (size,) in classes.select(F.size("vector")).distinct().collect()]
    result = rows.select("vec_id", "vector").join(classes, "vector", "left")
    own = F.coalesce(F.col("copies") - 1, F.lit(0))
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = materialize(links)
    counted = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    return (result.join(counted, "id", "left").join(connected_components(links), "id", "left")
            .select("vec_id", (own + F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _links_of_size(classes: DataFrame, size: int, threshold: float) -> DataFrame:
    moments = sum(np.array(row[0]) for row in classes.select("vector").mapInArrow(
        _moments, "moments array<double>").toLocalIterator())
    energy, axes = np.linalg.eigh(moments.reshape(size, size))
    axes, energy = axes[:, ::-1], np.cumsum(energy[::-1]) / energy.sum()
    lead = int(np.searchsorted(energy, LEADING)) + 1
    turned = materialize(classes.select("id", "copies", "vector").mapInArrow(
        partial(_turn, np.ascontiguousarray(axes)), "id long, copies long, first double, turned binary"))
    tiles = -(-turned.count() // TILE)
    cuts = turned.approxQuantile("first", [k / tiles for k in range(1, tiles)], 0.1 / tiles) if tiles > 1 else []
    # Unit vectors this far apart in one coordinate are below the threshold.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9
    edges = np.array([-np.inf, *cuts, np.inf])
    first = [int(np.searchsorted(cuts, edges[k] - reach, side="left")) for k in range(tiles)]
    last = [int(np.searchsorted(cuts, edges[k + 1] + reach, side="right")) for k in range(tiles)]
    own = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("first"))) if cuts else F.lit(0)
    near = F.explode(F.sequence(F.element_at(F.array(*map(F.lit, first)), F.col("tile") + 1),
                                F.element_at(F.array(*map(F.lit, last)), F.col("tile") + 1)))
    dealt = (turned.withColumn("tile", own).withColumn("other", near)
             .select("id", "copies", "tile", "turned", F.least("tile", "other").alias("low"),
                     F.greatest("tile", "other").alias("high")))
    return together(dealt, "low", "high").mapInArrow(partial(_compare, size, lead, threshold),
                                                     "a long, b long, links long")
