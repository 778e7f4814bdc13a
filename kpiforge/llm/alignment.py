"""Align the tokens of two tokenizers over the same text.

Two tokens are linked when their bytes overlap, and where tokens of both end together the text is cut into
groups. All texts of a batch are merged in lockstep: one state vector holds, for every segment of every text,
the next token of each side. A step emits the link between both and a cut where they end together, moves on
the side that ends first (or both), and drops finished segments from the vector.

Both tokenizers always begin a new token at a space or line break that follows another character (except a
no-break space), so texts are cut into segments there. Equal segments have equal tokens and links and are merged once per process; a text's result is
put together from those of its segments. :func:`align` checks the vocabularies for this.

How often a pair of ids is linked in the whole corpus is counted from the links of all texts. Pairs that make up
a large part of them are few, whatever the size of the corpus, and are sent to every task; the rest are looked up
by a join.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.words import BLANK, Words, distinct, find_segments, run_ranges, text_bytes, totals
from kpiforge.sources.storage import materialize

#: Pairs that make up at least this part of all links are sent to every task. There are at most as many as
#: one over it.
FREQUENT = 1 / (1 << 19)
#: Segments that a process remembers; beyond that it forgets the rare ones.
MOST_SEGMENTS = 200_000
#: Bytes of text aligned at a time. The arrays for them take many times that, and a process keeps most of their room.
RUN_BYTES = 1 << 19
#: How the first tokenizer splits a text before it joins bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
#: A pair is its A id times this, plus its B id.
_B_IDS = 1 << 24


def merge_lockstep(ends_a: np.ndarray, first_a: np.ndarray, ends_b: np.ndarray,
                   first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links of all segments in order: segment, A token, B token, and whether both end together.

    Segment ``i`` has the tokens ``first[i]:first[i + 1]`` of each side; ``ends`` are their last bytes, counted
    alike on both sides. Both sides of a segment end at the same byte."""
    segment = np.flatnonzero(np.diff(first_a))
    at_a, at_b, last = first_a[segment], first_b[segment], first_a[segment + 1]
    steps = []
    while len(segment):
        end_a, end_b = ends_a[at_a], ends_b[at_b]
        steps.append((segment, at_a, at_b, end_a == end_b))
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        unfinished = at_a < last
        if not unfinished.all():
            segment, at_a, at_b, last = (state[unfinished] for state in (segment, at_a, at_b, last))
    if not steps:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.astype(bool)
    segment, a, b, together = map(np.concatenate, zip(*steps))
    order = np.argsort(segment, kind="stable")
    return segment[order], a[order], b[order], together[order]


class _Aligner:
    """Counts, links and groups of the segments that this process has met, by the segment's hash."""

    def __init__(self, path_a: str, path_b: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        with open(path_a, "rb") as lines:
            ranks = {b64decode(token): int(number) for token, number in map(bytes.split, lines)}
        if any(re.search(rb"(?<=[^ \t-\r])(?<!\xc2\xa0)[ \n]", token) for token in ranks):
            raise ValueError(f"{path_a} joins a blank to what stands before it")
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.size_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.size_a[list(ranks.values())] = list(map(len, ranks))
        self.b = SentencePieceProcessor(model_file=path_b)
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()
                        for number, piece in ((n, self.b.id_to_piece(n)) for n in range(self.b.get_piece_size()))]
        if any(re.search(rb"[^ \t-\r][ \n]|.\n|\n.", piece) for piece in self.bytes_b):
            raise ValueError(f"{path_b} joins a blank to what stands before it")
        self.size_b = np.fromiter(map(len, self.bytes_b), np.int64, len(self.bytes_b))
        # Each id as text, once within a group and once at its end.
        self.written = [f"{n}{end}" for ids, ends in ((len(self.size_a), ",|"), (len(self.size_b), ",;"))
                        for n in range(ids) for end in ends]
        self.place: dict[int, int] = {}
        self.labels: list[str] = []
        self.counts = np.zeros((0, len(_COUNTS)), dtype=np.int64)
        self.runs = np.zeros(0, dtype=np.int64)
        self.first = np.zeros(1, dtype=np.int64)
        self.pairs = np.zeros(0, dtype=np.int64)

    def forget(self) -> None:
        """Keep only the segments met in more than one run of texts lately, if those leave room for new ones."""
        kept = np.flatnonzero(self.runs > 1)
        kept = kept[:0] if len(kept) > MOST_SEGMENTS // 2 else kept
        keys = list(self.place)
        self.place = {keys[at]: number for number, at in enumerate(kept.tolist())}
        self.labels = [self.labels[at] for at in kept.tolist()]
        self.pairs, self.first = self.pairs_of(kept)
        self.counts, self.runs = self.counts[kept], np.zeros(len(kept), dtype=np.int64)

    def places(self, words: Words, kinds: np.ndarray) -> np.ndarray:
        """Where the segments ``kinds`` stand in ``labels``, ``counts`` and ``first``. Segments that don't come
        out of a tokenizer as they went in have -1 tokens."""
        hashes = words.hashes[kinds].tolist()
        new = [at for at, key in enumerate(hashes) if key not in self.place]
        if new:
            self._add(words.texts(kinds[new]))
            self.place.update(zip([hashes[at] for at in new], range(len(self.place), len(self.place) + len(new))))
        places = np.fromiter(map(self.place.__getitem__, hashes), np.int64, len(hashes))
        self.runs[places] += 1
        return places

    def _add(self, texts: list[str]) -> None:
        a = list(map(self.a.encode_ordinary, texts))
        # A line break is never joined to anything, so what follows it comes out as within a text.
        b = [ids[2:] for ids in self.b.encode(["\n" + text for text in texts], num_threads=1)]
        if b"".join([self.bytes_b[n] for n in chain.from_iterable(b)]) != "".join(texts).encode():
            for at, text in enumerate(texts):
                if b"".join([self.bytes_b[n] for n in b[at]]) != text.encode():
                    a[at], b[at] = [], []
        flat_a, first_a, ends_a = _laid_out(a, self.size_a)
        flat_b, first_b, ends_b = _laid_out(b, self.size_b)
        segment, link_a, link_b, together = merge_lockstep(ends_a, first_a, ends_b, first_b)
        links = np.bincount(segment, minlength=len(texts))
        counts = np.stack([np.diff(first_a), np.diff(first_b), np.bincount(segment[together], minlength=len(texts)), links], axis=1)
        counts[links == 0] = -1
        self.labels += self._labels(flat_a, link_a[together], flat_b, link_b[together], first_a + first_b)
        self.counts = np.concatenate([self.counts, counts])
        self.runs = np.concatenate([self.runs, np.zeros(len(texts), dtype=np.int64)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(links)])
        self.pairs = np.concatenate([self.pairs, flat_a[link_a] * _B_IDS + flat_b[link_b]])

    def _labels(self, ids_a: np.ndarray, last_a: np.ndarray, ids_b: np.ndarray, last_b: np.ndarray,
                first: np.ndarray) -> list[str]:
        """The groups of each segment as text, ``a1,a2|b1;a3|b2,b3;``, given the last tokens of each group."""
        text_a, text_b = 2 * ids_a, 2 * (ids_b + len(self.size_a))
        text_a[last_a] += 1
        text_b[last_b] += 1
        # A token stands behind all tokens of its own side before it, and those of the other side's groups before it.
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        order = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        order[np.arange(len(ids_a)) + np.repeat(last_b + 1 - size_b, size_a)] = text_a
        order[np.arange(len(ids_b)) + np.repeat(last_a + 1, size_b)] = text_b
        texts = list(map(self.written.__getitem__, order.tolist()))
        bounds = first.tolist()
        return ["".join(texts[low:high]) for low, high in zip(bounds, bounds[1:])]

    def pairs_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs of the given segments end to end, and the bounds of each segment in them."""
        size = self.first[places + 1] - self.first[places]
        first = np.append(0, np.cumsum(size))
        return self.pairs[np.repeat(self.first[places] - first[:-1], size) + np.arange(first[-1])], first


def _laid_out(ids: list[list[int]], size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids end to end, the first of each segment, and the byte up to which each reaches, from the first one on."""
    first = np.append(0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))))
    flat = np.fromiter(chain.from_iterable(ids), np.int64, first[-1])
    return flat, first, np.cumsum(size[flat])


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> _Aligner:
    return _Aligner(path_a, path_b)


def _segments(texts: pa.Array) -> Words:
    """Segments of all texts, each text with a space before it; none for null and empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    space, nothing = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    before = pc.if_else(pc.greater(pc.binary_length(texts), 0), space, nothing)
    data, bounds = text_bytes(pc.binary_join_element_wise(before, texts, nothing))
    begins = (data == 0x20) | (data == 0x0A)
    begins[1:] &= ~BLANK[data[:-1]]
    begins[2:] &= (data[:-2] != 0xC2) | (data[1:-1] != 0xA0)
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    return find_segments(data, bounds, begins)


def _runs(column: pa.Array, aligner: _Aligner) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts of bounded size: their range, and for the distinct segments their places, for every segment
    the number of its kind, and the first segment of each text. Segments of texts that can't be aligned are
    left out."""
    for at, to in run_ranges(text_bytes(column)[1], RUN_BYTES):
        words = _segments(column.slice(at, to - at))
        kinds, kind = distinct(words)
        if len(aligner.place) + len(kinds) > MOST_SEGMENTS:
            aligner.forget()
        places = aligner.places(words, kinds) if len(kinds) else kinds
        lost = np.zeros(to - at, dtype=bool)
        if len(kinds):
            lost[words.text_of[aligner.counts[places, 0][kind] < 0]] = True
        kept = ~lost[words.text_of]
        yield at, to, places, kind[kept], np.append(0, np.cumsum(np.where(lost, 0, words.counts)))


def _align(path_a: str, path_b: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, digest and all links of every text."""
    yield from _aligned(path_a, path_b, batches)
    # The process stays for later tasks, and would keep the room that these texts took.
    pa.default_memory_pool().release_unused()


def _aligned(path_a: str, path_b: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aligner, row = _aligner(path_a, path_b), TaskContext.get().partitionId() << 33
    for rows in batches:
        for at, to, places, kind, first in _runs(rows["text"], aligner):
            links, bounds = aligner.pairs_of(places[kind])
            labels = list(map(aligner.labels.__getitem__, places[kind].tolist()))
            digests = [hashlib.sha256("".join(labels[low:high])[:-1].encode()).hexdigest() if high > low else ""
                       for low, high in zip(first.tolist(), first[1:].tolist())]
            columns = [pa.array(row + np.arange(to - at)), rows["doc_id"].slice(at, to - at),
                       *map(pa.array, np.ascontiguousarray(totals(aligner.counts[places[kind]], first).T)),
                       pa.array(digests, pa.string()), pa.ListArray.from_arrays(pa.array(bounds[first], pa.int32()), pa.array(links))]
            row += to - at
            yield pa.RecordBatch.from_arrays(columns, ["_row", "doc_id", *_COUNTS, "groups_sha256", "links"])


def align(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Align the tokens of every text of ``docs`` (``doc_id``, ``text``) with a space before it.

    ``tokenizer_a`` is a rank file of a byte-level BPE for the library tiktoken, ``tokenizer_b`` a sentencepiece model
    that adds the space itself; both must be readable on every machine. One row per document, in long:
    ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids is the most
    frequent of its B id in the corpus, ties included), ``count_sum`` (sum over links of how often their pair
    is linked in the corpus) and ``groups_sha256``, the digest of the groups as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer changes (such as those with U+2581), have no tokens: all
    counts are 0 and the digest is empty. Null and repeated ``doc_id`` are documents of their own. Other columns
    are not read."""
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    aligned = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_align, tokenizer_a, tokenizer_b), f"_row long, doc_id long, {counts}, groups_sha256 string, links array<long>"))
    of_b = Window.partitionBy(F.col("pair") % _B_IDS)
    pairs = materialize(aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("times"))
                        .withColumn("best", (F.col("times") == F.max("times").over(of_b)).cast("int")))
    every = pairs.agg(F.sum("times")).first()[0] or 0
    frequent = F.broadcast(pairs.where(F.col("times") >= every * FREQUENT))
    links = aligned.select("_row", F.explode("links").alias("pair"))
    rare = links.join(frequent, "pair", "left_anti").groupBy("_row", "pair").agg(F.count("*").alias("links")).join(pairs, "pair")
    sums = (links.join(frequent, "pair").select("_row", "best", "times")
            .unionByName(rare.select("_row", (F.col("links") * F.col("best")).alias("best"),
                                     (F.col("links") * F.col("times")).alias("times")))
            .groupBy("_row").agg(F.sum("best").alias("n_best"), F.sum("times").alias("count_sum")))
    return aligned.join(sums, "_row", "left").select(
        "doc_id", *_COUNTS, *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")], "groups_sha256")
