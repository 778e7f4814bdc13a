"""Language-model scores by prediction by partial matching (PPM) over bytes.

A trie holds how often each byte follows each context of up to five bytes. A byte is predicted from the
longest context that has seen it; every longer context that hasn't costs an escape, whose probability is
estimated from the number of different bytes seen there, and the bytes seen there are excluded from the
shorter context. A document's code length is the sum over its bytes.

Texts are read as their words, each closed by a blank, and an end mark; letters A-Z in lower case. The trie is a
table that grows with the corpus. Every task holds the contexts with at least one part in ``CONTEXTS`` of all bytes;
what follows rarer ones is looked up by a join.

Beside it stands a plain model of whole words, for comparison. Counts of frequent words are at hand
everywhere (there can be at most ``FREQUENT`` of them); all others are joined.

Null texts count as empty: they have the end mark alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.words import Words, distinct, find_words, mix, run_ranges, text_bytes, totals
from kpiforge.sources.storage import materialize

ORDER = 5
CONTEXTS = 1 << 20
FREQUENT = 100_000
RUN_BYTES = 2 << 20
END = b"\n"

#: Marks the key of a context alone, as a signed number.
_ESCAPE = -1 << 63


class Lookup:
    """Numbers by 64-bit key, for whole arrays of keys at once (open addressing). No key may be 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(3 * len(keys)).bit_length()))
        self.mask = (1 << (64 - int(self.shift))) - 1
        self.keys = np.zeros(self.mask + 1, dtype=np.uint64)
        self.values = np.zeros(self.mask + 1)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 where there is none, and whether there is one."""
        slot = self._slot(keys)
        held = self.keys[slot]
        found = held == keys
        out = self.values[slot] * found
        search = np.flatnonzero(~found & (held != 0))
        slot = slot[search]
        while len(search):
            slot = (slot + 1) & self.mask
            held = self.keys[slot]
            hit = held == keys[search]
            out[search[hit]] = self.values[slot[hit]]
            found[search[hit]] = True
            go_on = ~hit & (held != 0)
            search, slot = search[go_on], slot[go_on]
        return out, found


def byte_contexts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts as the model reads them, with the ``ORDER`` bytes before it as one number, and
    where each text begins. What lies before a text counts as end marks."""
    texts = len(words.first) - 1
    word = np.arange(len(words.start)) + words.text_of
    size = np.ones(len(words.start) + texts, dtype=np.int64)
    size[word] += words.end - words.start
    after = np.cumsum(size)
    shift = np.zeros(len(size), dtype=np.int64)
    shift[word] = words.start - (after - size)[word]
    source = np.repeat(shift, size)
    source += np.arange(len(source))
    text = words.data[np.minimum(source, len(words.data) - 1)] if len(words.data) else np.zeros(len(source), np.uint8)
    text[after - 1] = 0x20
    closing = after[words.first[1:] + np.arange(texts)]
    text[closing - 1] = END[0]
    begin = np.append(0, closing[:-1])
    text = np.concatenate([np.full(ORDER, END[0], dtype=np.uint8), text]).astype(np.uint64)
    value = text[ORDER:].copy()
    for back in range(1, ORDER + 1):
        value |= text[ORDER - back:-back] << np.uint64(8 * back)
    # The first bytes of a text don't see the text before it.
    for place in range(ORDER):
        at = begin[closing - begin > place] + place
        unseen = int.from_bytes(END * (ORDER - place)) << 8 * (place + 1)
        value[at] = (value[at] & np.uint64((1 << 8 * (place + 1)) - 1)) | np.uint64(unseen)
    return value, begin


def _key(value: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes, marked with their number."""
    return (value & np.uint64((1 << 8 * length) - 1)) | np.uint64(length << 56)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["hash", "word", "count"]
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([END]), pa.array([len(batch)])], names)
        for at, to in run_ranges(text_bytes(batch["text"])[1], RUN_BYTES):
            words = find_words(batch["text"].slice(at, to - at), lower=True)
            kinds, kind = distinct(words)
            size = words.end[kinds] - words.start[kinds]
            ends = np.append(0, np.cumsum(size))
            spelled = words.data[np.repeat(words.start[kinds] - ends[:-1], size) + np.arange(ends[-1])]
            yield pa.RecordBatch.from_arrays([
                pa.array(words.hashes[kinds].view(np.int64)),
                pa.Array.from_buffers(pa.binary(), len(kinds),
                                      [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(spelled)]),
                pa.array(np.bincount(kind, minlength=len(kinds)))], names)


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to in run_ranges(text_bytes(batch["text"])[1], RUN_BYTES):
            value = np.sort(byte_contexts(find_words(batch["text"].slice(at, to - at), lower=True))[0])
            fresh = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
            yield pa.RecordBatch.from_arrays([pa.array(value[fresh].view(np.int64)),
                                              pa.array(np.diff(np.append(fresh, len(value))))], ["bytes", "count"])


@dataclass
class Model:
    """``keys`` are contexts with a following byte, or contexts alone (marked 128 higher); ``values`` the log10
    probability of the byte, or of an escape from the context."""

    keys: np.ndarray
    values: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray
    end_count: int
    tokens: int
    kinds: int

    @property
    def base_total(self) -> float:
        return self.tokens + 0.5 * (self.kinds + 1)


def _trie(seen: DataFrame) -> DataFrame:
    """Turn counts of contexts with a following byte (``length``, ``last``, ``count``) into probabilities and
    escapes: ``key``, ``value`` as in :class:`Model`, and ``total``, how often the context was seen."""
    siblings = Window.partitionBy("length", F.shiftright("last", 8))
    bytes_ = materialize(
        seen.withColumns({"total": F.sum("count").over(siblings), "different": F.count("*").over(siblings)})
        .withColumn("probability", F.col("count") / (F.col("total") + F.col("different"))))
    shorter = bytes_.select((F.col("length") + 1).alias("length"), F.col("last").alias("end"),
                            F.col("probability").alias("lower"))
    end = F.expr("last & (shiftleft(1L, 8 * (length - 1)) - 1)")
    # What the shorter context gives to bytes seen here is taken out before the escape is shared.
    excluded = F.least(F.sum(F.coalesce("lower", F.lit(1 / 256))), F.lit(1 - 1e-9))
    escape = F.when(F.col("different") == 256, 1e-9).otherwise(
        F.col("different") / (F.col("total") + F.col("different")) / (1 - F.col("excluded")))
    escapes = (bytes_.withColumn("end", end).join(shorter, ["length", "end"], "left")
               .groupBy("length", F.shiftright("last", 8).alias("context"))
               .agg(F.first("total").alias("total"), F.first("different").alias("different"), excluded.alias("excluded"))
               .select(_column_key(F.col("context"), F.col("length") - 1).bitwiseOR(_ESCAPE).alias("key"),
                       F.log10(escape).alias("value"), "total"))
    return bytes_.select(_column_key(F.col("last"), F.col("length")).alias("key"),
                         F.log10("probability").alias("value"), "total").union(escapes)


def _column_key(last: Column, length: Column) -> Column:
    return last.bitwiseOR(F.shiftleft(length.cast("long"), 56))


def fit(docs: DataFrame) -> tuple[Model, DataFrame, DataFrame]:
    """Learn from all ``docs`` (``text``). Returns the model, the word counts that it doesn't hold, and the whole
    trie."""
    words = materialize(docs.select("text").mapInArrow(_count_words, "hash long, word binary, count long")
                        .groupBy("hash", "word").agg(F.sum("count").alias("count")))
    tokens, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    end = words.where("hash = 0").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    often = F.col("count") >= max(1, tokens / FREQUENT)
    frequent = words.where(often & (F.col("hash") != 0)).select("hash", "count").toPandas()
    # Counts of shorter contexts are sums over the longest ones.
    longest = (docs.select("text").mapInArrow(_count_contexts, "bytes long, count long")
               .groupBy("bytes").agg(F.sum("count").alias("count")))
    lengths = F.explode(F.array(*[F.struct(
        F.lit(n).alias("length"), F.col("bytes").bitwiseAND((1 << 8 * n) - 1).alias("last")) for n in range(1, ORDER + 2)]))
    seen = longest.select(lengths.alias("of"), "count").groupBy("of.length", "of.last").agg(F.sum("count").alias("count"))
    trie = materialize(_trie(seen))
    all_bytes = trie.agg(F.coalesce(F.max("total"), F.lit(0))).first()[0]
    held = trie.where(F.col("total") >= all_bytes / CONTEXTS).select("key", "value").toArrow()
    model = Model(held["key"].to_numpy().view(np.uint64), held["value"].to_numpy(),
                  frequent["hash"].to_numpy().view(np.uint64), frequent["count"].to_numpy(dtype=float), end, tokens, kinds)
    return model, words.where(~often).select("hash", "count"), trie.select("key", "value")


def code_lengths(trie: Lookup, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """log10 probability of each text, without the bytes after contexts that ``trie`` doesn't hold. These are
    returned with their contexts, and the text of each."""
    value, begin = byte_contexts(words)
    cost = np.zeros(len(value))
    open_ = []
    for low in range(0, len(value), 1 << 17):
        part, out = value[low:low + (1 << 17)], cost[low:low + (1 << 17)]
        found, hit = trie.get(_key(part, ORDER + 1))
        out += found
        left = np.flatnonzero(~hit)
        for order in range(ORDER, -1, -1):
            if order < ORDER:
                found, hit = trie.get(_key(part[left], order + 1))
                out[left] += found
                left = left[~hit]
            escape, held = trie.get(_key(part[left] >> np.uint64(8), order) | np.uint64(0x80 << 56))
            if order == ORDER:
                # A context that is held has all its bytes, and so have the shorter ones.
                open_.append(left[~held] + low)
                left, escape = left[held], escape[held]
            out[left] += escape
        out[left] -= np.log10(256)
    at = np.concatenate([np.zeros(0, dtype=np.int64), *open_])
    return np.add.reduceat(cost, begin), value[at], np.searchsorted(begin, at, side="right") - 1


def _pairs(text: np.ndarray, kind: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text with each kind in it, and how many times."""
    pair, times = np.unique(text * np.int64(kinds + 1) + kind, return_counts=True)
    return pair // (kinds + 1), pair % (kinds + 1), times


def _score(model: Model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its sums, and one per rare word and per byte after a rare context, still to be
    looked up."""
    trie = Lookup(model.keys, model.values)
    frequent = Lookup(model.frequent, model.frequent_counts)
    end_base = np.log10((model.end_count + 0.5) / model.base_total)
    names = ["row", "doc_id", "hash", "bytes", "times", "n_tokens", "n_known", "base_score", "score"]
    for batch in batches:
        for at, to in run_ranges(text_bytes(batch["text"])[1], RUN_BYTES):
            ids, rows = batch["doc_id"].slice(at, to - at), batch["row"].slice(at, to - at)
            words = find_words(batch["text"].slice(at, to - at), lower=True)
            kinds, kind = distinct(words)
            count, known = frequent.get(words.hashes[kinds])
            base = np.where(known, np.log10((count + 0.5) / model.base_total), 0.0)
            sums = totals(np.column_stack([known, base])[kind], words.first)
            score, after, text_of = code_lengths(trie, words)
            yield pa.RecordBatch.from_arrays([
                rows, ids, pa.array(mix(words.bounds[:-1] + at + 1).view(np.int64)), pa.nulls(to - at, pa.int64()),
                pa.array(np.zeros(to - at, dtype=np.int64)),
                pa.array(words.counts + 1), pa.array(sums[:, 0].astype(np.int64) + int(model.end_count > 0)),
                pa.array(sums[:, 1] + end_base), pa.array(score)], names)
            rare = ~known[kind]
            values, value = np.unique(after, return_inverse=True)
            for keys, (text, which, times) in (
                    ("hash", _pairs(words.text_of[rare], kind[rare], len(kinds))),
                    ("bytes", _pairs(text_of, value, len(values)))):
                none, null = np.zeros(len(text), dtype=np.int64), pa.nulls(len(text), pa.int64())
                own = pa.array((words.hashes[kinds] if keys == "hash" else values)[which].view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    rows.take(pa.array(text)), ids.take(pa.array(text)), own if keys == "hash" else null,
                    own if keys == "bytes" else null, pa.array(times), pa.array(none), pa.array(none),
                    pa.array(none.astype(float)), pa.array(none.astype(float))], names)


def _costs(asked: DataFrame, trie: DataFrame) -> DataFrame:
    """``bytes`` and ``cost``: log10 probability of the last of each ``bytes`` after those before it."""
    longest = _column_key(F.col("bytes"), F.lit(ORDER + 1))
    direct = materialize(asked.withColumn("key", longest).join(trie, "key", "left").select("bytes", F.col("value").alias("cost")))
    steps = []
    for order in range(ORDER + 1):
        last = F.col("bytes").bitwiseAND((1 << 8 * (order + 1)) - 1)
        steps += [F.struct(F.lit(f"byte{order}").alias("step"), _column_key(last, F.lit(order + 1)).alias("key")),
                  F.struct(F.lit(f"escape{order}").alias("step"),
                           _column_key(F.shiftright(last, 8), F.lit(order)).bitwiseOR(_ESCAPE).alias("key"))]
    cost = F.lit(-float(np.log10(256)))
    for order in range(ORDER + 1):
        byte, escape = (F.max(F.when(F.col("step") == f"{name}{order}", F.col("value"))) for name in ("byte", "escape"))
        cost = F.coalesce(byte, F.coalesce(escape, F.lit(0.0)) + cost)
    fresh = (direct.where("cost IS NULL").select("bytes", F.explode(F.array(*steps)).alias("of")).select("bytes", "of.*")
             .join(trie, "key", "left").groupBy("bytes").agg(cost.alias("cost")))
    return direct.where("cost IS NOT NULL").union(fresh)


def score_documents(docs: DataFrame, model: Model, rare: DataFrame, trie: DataFrame) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``) with what :func:`fit` returned: ``n_tokens`` (words and the
    end mark), ``n_known`` of them seen in training, ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts) and ``score`` (log10 probability by the byte model)."""
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        partial(_score, model), "row long, doc_id long, hash long, bytes long, times long, n_tokens long, n_known long, "
                                "base_score double, score double"))
    seen = F.coalesce("count", F.lit(0))
    base = F.col("times") * F.log10((seen + 0.5) / F.lit(model.base_total))
    by_word = (rows.where("bytes IS NULL").join(rare, "hash", "left")
               .select("row", "doc_id", "n_tokens", "score", F.when(seen > 0, F.col("n_known") + F.col("times"))
                       .otherwise(F.col("n_known")).alias("n_known"), (F.col("base_score") + base).alias("base_score")))
    after_rare = rows.where("bytes IS NOT NULL").select("row", "doc_id", "bytes", "times")
    by_byte = after_rare.join(_costs(after_rare.select("bytes").distinct(), trie), "bytes").select(
        "row", "doc_id", F.lit(0).alias("n_tokens"), (F.col("times") * F.col("cost")).alias("score"),
        F.lit(0).alias("n_known"), F.lit(0.0).alias("base_score"))
    return (by_word.union(by_byte).groupBy("row", "doc_id")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                 F.lit(model.tokens).cast("long").alias("train_tokens"),
                 F.sum("base_score").alias("base_score"), F.sum("score").alias("score")).drop("row"))
