"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures, confirmed exactly.

Each document becomes the set of its word shingles and a signature of 64 MinHash values. Signatures
that differ in at most ``MAX_DISTANCE`` = 31 values must, by the pigeonhole principle, have one of 16
chunks of 4 values with at most one error; looking up every chunk with each of its values left out
finds all such pairs. (Of documents with similarity 0.8, one pair in 12 million differs in more.) The pairs found form clusters; inside a cluster all shingle sets are compared exactly.

Only documents with different sets are compared: equal sets are put together first. Groups of any
size are split into blocks, and only links that join something new are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.groups import connected_components, numbered, pair_blocks, roots, together, whole_groups
from kpiforge.llm.words import ColumnOrName, find_words, mix, per_text, run_ranges, text_bytes
from kpiforge.sources.storage import materialize

CHUNKS, CHUNK_VALUES = 16, 4
VALUES = CHUNKS * CHUNK_VALUES
#: Largest number of differing signature values for which finding a pair is guaranteed.
MAX_DISTANCE = 2 * CHUNKS - 1
#: Documents of a group that go to one block.
BLOCK = 512

_SEEDS = mix(np.arange(1, VALUES + 1)) | np.uint64(1)
_LOW = np.uint64((1 << 48) - 1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words (48-bit hashes, sorted) of all texts end to end, and the
    bounds of each text. A text with fewer words is one shingle; one without words has none."""
    words = find_words(texts, lower=True)
    count = len(words.hashes)
    if not count:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    place = np.arange(count)
    left = np.repeat(words.first[1:], words.counts) - place
    value = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        value = np.where(left > k, mix(value * np.uint64(3) + words.hashes[np.minimum(place + k, count - 1)]), value)
    keep = (left >= size) | (place == np.repeat(words.first[:-1], words.counts))
    key = np.sort((words.text_of[keep].astype(np.uint64) << np.uint64(48)) | (value[keep] & _LOW))
    key = key[np.append(True, key[1:] != key[:-1])]
    return key & _LOW, np.searchsorted(key, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48))


def _sketch(size: int, texts: pa.Array) -> dict:
    parts = [_sketch_few(size, texts.slice(at, 50_000)) for at in range(0, max(len(texts), 1), 50_000)]
    return {name: pa.concat_arrays([part[name] for part in parts]) for name in parts[0]}


def _sketch_few(size: int, texts: pa.Array) -> dict:
    shingles, bounds = shingle_sets(texts, size)
    filled = np.flatnonzero(np.diff(bounds))
    signature = np.zeros((len(texts), VALUES), dtype=np.uint32)
    digest = np.zeros(len(texts), dtype=np.uint64)
    if len(filled):
        value = mix(shingles + np.uint64(1))
        digest[filled] = np.add.reduceat(value, bounds[filled])
        for k, seed in enumerate(_SEEDS):
            signature[filled, k] = np.minimum.reduceat((value * seed) >> np.uint64(32), bounds[filled])
    raw = pa.py_buffer(signature.tobytes())
    ends = pa.py_buffer((np.arange(len(texts) + 1, dtype=np.int32) * VALUES * 4).tobytes())
    return {"n_shingles": pa.array(np.diff(bounds)), "digest": pa.array(digest.view(np.int64)),
            "signature": pa.Array.from_buffers(pa.binary(), len(texts), [None, ends, raw])}


def sketch(text: ColumnOrName, shingle_words: int) -> Column:
    """Struct of a text's set size, a digest of the whole set, and its MinHash signature."""
    return per_text(partial(_sketch, shingle_words), "n_shingles long, digest long, signature binary",
                    2 << 20)(text)


def _matrix(column: pa.Array, kind: type, values: int = VALUES) -> np.ndarray:
    width = values * np.dtype(kind).itemsize
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    start = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset] if len(column) else 0
    return data[start:start + len(column) * width].view(kind).reshape(-1, values)


def _shorten(values: np.ndarray) -> np.ndarray:
    """The low four bits of every signature value, two to a byte. Different values may become equal, never the
    other way round, so no close pair is lost."""
    low = (values & 15).astype(np.uint8)
    return low[:, ::2] << 4 | low[:, 1::2]


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chunk of every signature with each of its values left out, as one hash. The signature
    goes along in short."""
    for batch in batches:
        values = _matrix(batch["signature"], np.uint32)
        short = pa.array([row.tobytes() for row in _shorten(values)], pa.binary())
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK_VALUES):
                key = np.full(len(values), chunk * CHUNK_VALUES + left_out + 1, dtype=np.uint64)
                for k in range(CHUNK_VALUES):
                    if k != left_out:
                        key = mix(key * np.uint64(3) + values[:, chunk * CHUNK_VALUES + k])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch["id"], short],
                                                 ["key", "id", "short"])


def _links(ids: np.ndarray, left: list[np.ndarray], right: list[np.ndarray]) -> pa.RecordBatch:
    """Of the links between rows, just enough to hold the same rows together."""
    none = np.zeros(0, dtype=np.int64)
    root = roots(len(ids), np.concatenate([none, *left]), np.concatenate([none, *right]))
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])


def _close_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    small = 24
    for table, bounds in whole_groups(batches, ("key", "low", "high")):
        packed = _matrix(table["short"].combine_chunks(), np.uint8, VALUES // 2)
        short = np.concatenate([packed >> 4, packed & 15], axis=1)
        left, right = [], []
        size = np.diff(bounds)
        end = np.repeat(bounds[1:], size)
        few = np.flatnonzero(np.repeat(size, size) <= small)
        for step in range(1, small):
            few = few[few + step < end[few]]
            near = few[(short[few] != short[few + step]).sum(axis=1) <= MAX_DISTANCE]
            left.append(near)
            right.append(near + step)
        for group in np.flatnonzero(size > small):
            rows = short[bounds[group]:bounds[group + 1]]
            for at in range(0, len(rows), 128):
                a, b = np.nonzero((rows[at:at + 128, None] != rows[None]).sum(axis=2, dtype=np.uint8) <= MAX_DISTANCE)
                left.append(a + at + bounds[group])
                right.append(b + bounds[group])
        yield _links(table["id"].to_numpy(), left, right)


def _common(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of shingles that each two of the sets share."""
    count = len(bounds) - 1
    owner = np.repeat(np.arange(count), np.diff(bounds))
    order = np.argsort(shingles)
    ranked = shingles[order]
    fresh = np.append(True, ranked[1:] != ranked[:-1])
    shared = ~fresh
    shared[:-1] |= ~fresh[1:]
    column, owner = np.cumsum(fresh & shared)[shared] - 1, owner[order][shared]
    common = np.zeros((count, count), dtype=np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        few = slice(*np.searchsorted(column, [at, at + 4096]))
        holds = np.zeros((count, 4096), dtype=np.float32)
        holds[owner[few], column[few] - at] = 1
        common += holds[:, :column[few][-1] - at + 1] @ holds[:, :column[few][-1] - at + 1].T
    return common.astype(np.int64)


def _similar_sets(size: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, ("cluster", "low", "high"), 10_000, 8 << 20):
        texts = table["text"].combine_chunks()
        sets, count = [], []
        for at, to in run_ranges(text_bytes(texts)[1], 2 << 20):
            shingles, ends = shingle_sets(texts.slice(at, to - at), size)
            sets.append(shingles)
            count.append(np.diff(ends))
        shingles, count = np.concatenate(sets), np.concatenate(count)
        ends = np.append(0, np.cumsum(count))
        left, right = [], []
        for low, high in zip(bounds, bounds[1:]):
            common = _common(shingles[ends[low]:ends[high]], ends[low:high + 1] - ends[low])
            either = count[low:high, None] + count[None, low:high] - common
            a, b = np.nonzero(100 * common >= percent * either)
            left.append(a + low)
            right.append(b + low)
        yield _links(table["id"].to_numpy(), left, right)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest ``doc_id`` reachable
    over links, itself included) and ``kept`` (true for one row with that smallest one) of every document.

    Two documents are linked when the intersection of their sets of ``shingle_words``-word shingles
    is at least ``percent`` per cent of the union, letters A-Z in lower case. Null texts and texts
    without words have no shingles and link with nothing. Rows with a null or repeated ``doc_id`` are
    documents of their own; null comes after all other ids."""
    return _near_duplicates(numbered(docs.select("doc_id", "text")), shingle_words, percent).drop("_row")


def _near_duplicates(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The same with the ``_row`` of each document."""
    sketches = materialize(rows.select("_row", "doc_id", sketch("text", shingle_words).alias("s"))
                           .select("_row", "doc_id", "s.*"))
    # Structs compare field by field, so the smallest one has the smallest id.
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    classes = materialize(sketches.where("n_shingles > 0").groupBy("digest", "n_shingles")
                          .agg(F.min(F.struct(own.alias("own"), "signature")).alias("first"))
                          .select("digest", "n_shingles", F.col("first.own._row").alias("id"), "first.*"))
    keys = classes.select("id", "signature").mapInArrow(_chunk_keys, "key long, id long, short binary")
    near = (together(pair_blocks(keys, "key", "id", BLOCK), "key", "low", "high")
            .mapInArrow(_close_signatures, "a long, b long"))
    clusters = connected_components(near).select(F.col("id").alias("_row"), F.col("component").alias("cluster"))
    members = materialize(rows.select("_row", "text").join(clusters, "_row")
                          .select("cluster", F.col("_row").alias("id"), "text"))
    links = (together(pair_blocks(members, "cluster", "id", BLOCK // 2), "cluster", "low", "high")
             .mapInArrow(partial(_similar_sets, shingle_words, percent), "a long, b long"))
    linked = connected_components(links).join(classes.select("id", "own"), "id")
    first = linked.join(linked.groupBy("component").agg(F.min("own").alias("first")), "component").select("id", "first")
    component = classes.select("digest", "n_shingles", "id", "own").join(first, "id", "left").select(
        "digest", "n_shingles", F.coalesce("first", "own").alias("first"))
    return (sketches.join(component, ["digest", "n_shingles"], "left").withColumn("first", F.coalesce("first", own))
            .select("_row", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
                    (F.col("first._row") == F.col("_row")).alias("kept")))


def keep_first_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns as they were."""
    # Renamed, so that no column of the documents has the name of one that is added.
    rows = numbered(docs.toDF(*[f"of_{name}" for name in docs.columns]))
    texts = rows.select("_row", F.col("of_doc_id").alias("doc_id"), F.col("of_text").alias("text"))
    kept = _near_duplicates(texts, shingle_words, percent).where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*[F.col(f"`of_{name}`").alias(name) for name in docs.columns])
