"""Approximate nearest neighbours by Euclidean distance, with an index of balanced posting lists.

The centroids come from a sample that is halved again and again at its median, so the lists are about equal in
size. Every vector goes to the list of its nearest centroid, and those near a boundary also to the lists behind
it, so a search needs few lists. The centroids stand in a graph in which each is linked to its neighbours; a
query walks it from one centroid to nearer ones, and searches the lists whose centroids are hardly farther than
the nearest. Lists and the queries for them are dealt to tasks in blocks, so neither has to fit into one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.groups import together, whole_groups
from kpiforge.sources.storage import materialize

#: Different vectors per list, as long as there are no more than MOST_LISTS lists.
LIST_ROWS, MOST_LISTS = 200, 4096
#: The centroids are fitted on about this many different vectors at most.
SAMPLE = 65_536
#: A vector goes to up to COPIES lists whose centroids are at most this much farther than the nearest.
COPIES, BOUNDARY = 2, 1.08
#: A query searches lists up to this much farther than the nearest, out of the WIDTH nearest.
REACH, WIDTH = 1.3, 128
#: Links of a centroid to its nearest ones.
LINKS = 16
#: Vectors and queries in a block.
BLOCK = 8192


@dataclass
class Index:
    """Centroids, and for each the centroids it is linked to (repeated to fill the row). All can be reached from 0."""

    centroids: np.ndarray
    links: np.ndarray


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``, up to rounding."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def _nearest(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate([_squares(rows[at:at + 4096], centroids).argmin(axis=1) for at in range(0, len(rows), 4096)])


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 3) -> np.ndarray:
    """Centres of ``lists`` parts of the sample of about equal size, each the nearest centre of some row."""
    heap = [(-len(sample), 0, np.arange(len(sample)))]
    while len(heap) < lists and heap[0][0] < -1:
        _, _, rows = heapq.heappop(heap)
        own = sample[rows] - sample[rows].mean(axis=0)
        axis = own[(own * own).sum(axis=1).argmax()]
        for _ in range(5):  # towards the direction in which the rows differ most
            axis = (own @ axis) @ own
            axis = axis / (np.sqrt(axis @ axis) or 1)
        order = np.argsort(own @ axis, kind="stable")
        for number, half in enumerate(np.array_split(order, 2)):
            heapq.heappush(heap, (-len(half), 2 * int(rows[0]) + number, rows[half]))
    centroids = np.stack([sample[rows].mean(axis=0) for *_, rows in heap])
    for _ in range(rounds):
        used, near, counts = np.unique(_nearest(sample, centroids), return_inverse=True, return_counts=True)
        centroids = np.zeros((len(used), sample.shape[1]))
        np.add.at(centroids, near, sample)
        centroids /= counts[:, None]
    return centroids[np.unique(_nearest(sample, centroids))]


def link_centroids(centroids: np.ndarray) -> np.ndarray:
    """Each centroid with its ``LINKS`` nearest ones, in both directions. A link from the nearest one that comes
    before it makes sure that every centroid can be reached from the first."""
    links = [set() for _ in centroids]
    for at in range(len(centroids)):
        far = _squares(centroids[at:at + 1], centroids)[0]
        far[at] = np.inf
        near = set(np.argsort(far)[:min(LINKS, len(centroids) - 1)].tolist()) | ({int(far[:at].argmin())} if at else set())
        links[at] |= near
        for other in near:
            links[other].add(at)
    width = max(1, *map(len, links))
    return np.array([(sorted(own) + [at] * width)[:width] for at, own in enumerate(links)])


def search_graph(index: Index, queries: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroids found for each query, nearest first, and their distances (infinite where fewer).

    All queries walk together: each step follows the links of the nearest centroid not yet tried, and keeps the
    ``width`` nearest. A query is done when it has tried all that it keeps."""
    width = min(width, len(index.centroids))
    found = np.zeros((len(queries), width), dtype=np.int64)
    far = np.full((len(queries), width), np.inf)
    far[:, 0] = ((queries - index.centroids[0]) ** 2).sum(axis=1)
    tried = far == np.inf
    seen = np.zeros((len(queries), len(index.centroids)), dtype=bool)
    seen[:, 0] = True
    open_ = np.arange(len(queries))
    while len(open_):
        best = np.where(tried[open_], np.inf, far[open_]).argmin(axis=1)
        tried[open_, best] = True
        fresh = index.links[found[open_, best]]
        gap = ((queries[open_, None, :] - index.centroids[fresh]) ** 2).sum(axis=2)
        gap[seen[open_[:, None], fresh]] = np.inf
        seen[open_[:, None], fresh] = True
        # A centroid that fills up its own row has been seen already.
        everything = np.concatenate([far[open_], gap], axis=1)
        kept = np.argsort(everything, axis=1, kind="stable")[:, :width]
        far[open_] = np.take_along_axis(everything, kept, axis=1)
        found[open_] = np.take_along_axis(np.concatenate([found[open_], fresh], axis=1), kept, axis=1)
        tried[open_] = np.take_along_axis(np.concatenate([tried[open_], gap == np.inf], axis=1), kept, axis=1)
        open_ = open_[~tried[open_].all(axis=1)]
    return found, np.sqrt(far)


def _vectors(column: pa.Array, kind: str) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _dealt(rows: np.ndarray, lists: np.ndarray, batch: pa.RecordBatch, vectors: np.ndarray) -> pa.RecordBatch:
    packed = pa.array([row.tobytes() for row in vectors], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(lists.astype(np.int32)), batch["ids"].take(pa.array(rows)),
                                       packed.take(pa.array(rows))], ["list", "ids", "packed"])


def _post(centroids, kind: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector with the lists it belongs to."""
    centres = centroids.value.centroids
    for batch in batches:
        for at in range(0, len(batch), 2048):
            part = batch.slice(at, 2048)
            vectors = _vectors(part["vector"], kind)
            far = np.sqrt(_squares(vectors.astype(float), centres))
            near = np.argpartition(far, min(COPIES, len(centres)) - 1, axis=1)[:, :COPIES]
            gaps = np.take_along_axis(far, near, axis=1)
            rows, place = np.nonzero(gaps <= gaps.min(axis=1, keepdims=True) * BOUNDARY)
            yield _dealt(rows, near[rows, place], part, vectors)


def _ask(index, kind: str, neighbours: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query with the lists it searches."""
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch.slice(at, 512)
            vectors = _vectors(part["vector"], kind)
            found, far = search_graph(index.value, vectors.astype(float))
            # Every list is the nearest one of some vector, so one list more than neighbours holds enough of them.
            chosen = (far <= far[:, :1] * REACH) | (np.arange(far.shape[1]) <= neighbours)
            rows, place = np.nonzero(chosen & (far < np.inf))
            yield _dealt(rows, found[rows, place], part, vectors)


def _search(kind: str, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest ``most`` vectors of a block for every query of a block."""
    for table, bounds in whole_groups(batches, ("list", "low", "high"), 20_000):
        asks = table["asks"].combine_chunks().to_numpy(zero_copy_only=False)
        rows = np.frombuffer(b"".join(table["packed"].to_pylist()), dtype=kind).reshape(len(table), -1).astype(float)
        query, other, score = [], [], []
        for low, high in zip(bounds, bounds[1:]):
            asking = low + np.flatnonzero(asks[low:high])
            posted = low + np.flatnonzero(~asks[low:high])
            if not len(posted):
                continue
            for at in range(0, len(asking), 256):
                own = asking[at:at + 256]
                near = _squares(rows[own], rows[posted])
                limit = np.partition(near, min(most, len(posted)) - 1, axis=1)[:, min(most, len(posted)) - 1]
                # Room for rounding; the distance itself is taken from the vectors' difference.
                room = 1e-10 * ((rows[own] ** 2).sum(axis=1) + limit)
                a, b = np.nonzero(near <= (limit + room)[:, None])
                query.append(own[a])
                other.append(posted[b])
                score.append(np.sqrt(((rows[own[a]] - rows[posted[b]]) ** 2).sum(axis=1)))
        if query:
            ids = table["ids"].combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.concatenate(query))).flatten(), ids.take(pa.array(np.concatenate(other))),
                 pa.array(np.concatenate(score))], ["query_id", "ids", "score"])


def nearest_neighbours(vectors: DataFrame, asks: Column, neighbours: int = 10) -> DataFrame:
    """For the rows of ``vectors`` (``vec_id``, ``embedding``) for which ``asks`` is true, the nearest other rows
    that the index finds: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance in double precision.
    Equal distances go by ``vec_id``. A query with fewer candidates gets all of them.

    Rows without ``vec_id`` and vectors that are null, empty, zero or hold null or non-finite components take no
    part, neither do vectors of another length than the query's. An id with several vectors is as near as its nearest.
    Every vector is in the index, whose centroids are fitted on a sample of bounded size. Of equal vectors, only the
    smallest ids can be among the nearest; the others aren't repeated."""
    value = F.col("embedding")
    sound = ((F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists(value, lambda x: x != 0) & F.col("vec_id").isNotNull())
    rows = vectors.where(sound)
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    different = materialize(rows.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector"))
                            .withColumn("place", place).where(F.col("place") <= neighbours + 1)
                            .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    queries = rows.where(asks).select(F.array(F.col("vec_id").cast("long")).alias("ids"), value.alias("vector"))
    kind = "f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "f8"
    found = [_found(different.where(F.size("vector") == size), queries.where(F.size("vector") == size), count, kind, neighbours)
             for size, count in different.groupBy(F.size("vector")).count().collect()]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    nearest = (pairs.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
               .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return nearest.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _found(different: DataFrame, queries: DataFrame, count: int, kind: str, neighbours: int) -> DataFrame:
    """``query_id``, ``ids`` (of equal vectors) and ``score`` of the nearest vectors in each block searched."""
    lists = min(MOST_LISTS, -(-count // LIST_ROWS))
    share = int(min(1.0, SAMPLE / count) * (1 << 30))
    sampled = different.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < share).select("vector").toArrow()
    centroids = balanced_centroids(_vectors(sampled["vector"].combine_chunks(), "f8"), lists)
    index = different.sparkSession.sparkContext.broadcast(Index(centroids, link_centroids(centroids)))
    columns = "list int, ids array<long>, packed binary"
    # Both are computed twice, to count and to deal them, which is cheaper than to store every copy.
    posted = different.mapInArrow(partial(_post, index, kind), columns)
    asked = queries.mapInArrow(partial(_ask, index, kind, neighbours), columns)

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    # Every block of a list meets every block of its queries. There is one row per list here.
    sizes = F.broadcast(blocks(posted, "lows").join(blocks(asked, "highs"), "list"))

    def dealt(rows: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str, asks: bool) -> DataFrame:
        return rows.join(sizes, "list").select(
            "list", "ids", "packed", F.lit(asks).alias("asks"),
            F.pmod(F.xxhash64("ids"), F.col(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)).alias(other))

    both = dealt(posted, "low", "lows", "high", "highs", False).unionByName(dealt(asked, "high", "highs", "low", "lows", True))
    return together(both, "list", "low", "high").mapInArrow(
        partial(_search, kind, neighbours + 1), "query_id long, ids array<long>, score double")
