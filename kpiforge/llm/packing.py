"""Pack tokenised documents into sequences of fixed length, best fit first.

Lengths are whole numbers up to the sequence length, so documents of equal length are alike, and so are
gaps of equal size. One loop on the driver goes through the lengths, longest first, and puts the documents
of each into the smallest gaps that still hold them; those without a gap open new sequences. It needs only
the number of documents of each length, a table of as many rows as a sequence has tokens. Spark counts,
ranks and places the documents themselves.

Null texts count as empty. A document is its tokens and an end token; only documents longer than a
sequence are cut. Repeated ``doc_id`` are packed each for itself.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.words import Words, distinct, find_words, run_ranges, text_bytes
from kpiforge.sources.storage import materialize

SEQUENCE_TOKENS = 2048
END_TOKEN = 0

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    return Tokenizer.from_file(path)


class _Spelled:
    """Token ids of words met before by this process, by the hash of the word."""

    #: Words kept; beyond that the memory is filled anew.
    MOST = 1_000_000

    def __init__(self, path: str):
        self.path = path
        self.clear()

    def clear(self) -> None:
        self.place: dict[int, int] = {}
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.store = np.zeros(0, dtype=np.uint32)

    def look_up(self, words: Words, kinds: np.ndarray) -> np.ndarray:
        """Places in the table of the given words, encoding those that are new."""
        if len(self.place) > self.MOST:
            self.clear()
        hashes = words.hashes[kinds].tolist()
        new = [at for at, key in enumerate(hashes) if key not in self.place]
        if new:
            ids = [e.ids for e in _tokenizer(self.path).encode_batch_fast(words.texts(kinds[new]), add_special_tokens=False)]
            size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            self.begin = np.concatenate([self.begin, len(self.store) + np.cumsum(size) - size])
            self.size = np.concatenate([self.size, size])
            self.store = np.concatenate([self.store, np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum()))])
            self.place.update(zip([hashes[at] for at in new], range(len(self.place), len(self.place) + len(new))))
        return np.fromiter(map(self.place.__getitem__, hashes), np.int64, len(hashes))


@lru_cache(maxsize=1)
def _spelled(path: str) -> _Spelled:
    return _Spelled(path)


def token_ids(texts: pa.Array, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, each text closed by the end token, and the bounds of each.

    The tokenizer never joins characters across a blank, so each kind of word is encoded once."""
    words = find_words(texts)
    kinds, kind = distinct(words)
    known = _spelled(tokenizer_path)
    place = known.look_up(words, kinds)[kind] if len(kinds) else kind
    size = known.size[place] if len(kinds) else kind
    before = np.append(0, np.cumsum(size))
    flat = known.store[np.repeat(known.begin[place] - before[:-1], size) + np.arange(before[-1])] if len(kinds) else []
    ends = before[words.first]
    bounds = ends + np.arange(len(texts) + 1)
    ids = np.full(int(bounds[-1]), END_TOKEN, dtype=np.uint32)
    keep = np.ones(len(ids), dtype=bool)
    keep[bounds[1:] - 1] = False
    ids[keep] = flat
    return ids, bounds


def _pieces(path: str, most: int, with_ids: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, seen = TaskContext.get().partitionId(), np.zeros(most + 1, dtype=np.int64)
    for batch in batches:
        for at, to in run_ranges(text_bytes(batch["text"])[1]):
            ids, bounds = token_ids(batch["text"].slice(at, to - at), path)
            count = -(-np.diff(bounds) // most)
            row = np.repeat(np.arange(to - at), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = bounds[row] + piece * most
            end = np.minimum(start + most, bounds[row + 1])
            length = end - start
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            place = np.empty(len(row), dtype=np.int64)
            place[order] = np.arange(len(row)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=most + 1)
            columns = {
                "doc_id": batch["doc_id"].slice(at, to - at).take(pa.array(row)),
                "piece": pa.array(piece, pa.int32()), "start": pa.array(piece * most), "length": pa.array(length),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(start, end)], pa.int64()),
                "part": pa.array(np.full(len(row), part), pa.int32()), "place": pa.array(place)}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(start, len(ids)), pa.int32()),
                                                          pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)


def best_fit(counts: dict[int, int], most: int) -> np.ndarray:
    """Match documents with gaps, given the number of documents of each length.

    Returns rows ``length, rank, sequence, offset, each``: documents of that length from that rank on
    go to sequences from that number on, ``each`` per sequence, the first of them at ``offset``."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # size -> runs of sequences (first, number)
    sizes: list[int] = []
    rows, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, number = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first, number = most, opened, -(-left // (most // length))
                opened += number
            each = size // length
            full = min(number, left // each)
            rest = min(left - full * each, each) if full < number else 0
            rows.append((length, rank, first, most - size, each))
            parts = [(size - each * length, first, full), (size - rest * length, first + full, int(rest > 0)),
                     (size, first + full + (rest > 0), number - full - (rest > 0))]
            for gap, begin, some in parts:
                if gap and some:
                    if gap not in gaps:
                        gaps[gap] = []
                        bisect.insort(sizes, gap)
                    gaps[gap].append((begin, some))
            rank, left = rank + full * each + rest, left - full * each - rest
    return np.array(rows, dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, most: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``) in sequences of ``most`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in it, and
    with ``with_ids`` the token ``ids``. ``tokenizer_path`` must be readable on every machine."""
    pieces = materialize(docs.select("doc_id", "text").mapInArrow(
        partial(_pieces, tokenizer_path, most, with_ids), _PIECES + ", ids array<int>" * with_ids))
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("_count"))
    plan = best_fit({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_count").alias("n")).collect()},
                    most)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        stride = int(plan[:, 1].max()) + 1 if len(plan) else 1
        row = plan[np.searchsorted(plan[:, 0] * stride + plan[:, 1], length * stride + np.minimum(rank, stride - 1),
                                   side="right") - 1]
        beyond = rank - row[:, 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + beyond // row[:, 4]),
                                           pa.array(row[:, 3] + beyond % row[:, 4] * length)],
                                          ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("part", "length", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_first"))
    return (pieces.join(first, ["part", "length"])
            .withColumn("_at", place("length", F.col("_first") + F.col("place")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "_at.*", *["ids"] * with_ids))
