"""Language identification by unigram models over the pieces of a fixed public vocabulary.

A word can be cut into vocabulary pieces in many ways. Its probability in a language is the sum over
all of them, found by the forward algorithm; the piece probabilities of each language are fitted to
labelled texts by expectation maximisation over the same sum. A text belongs to the language in which
its words are likeliest, all languages being equally likely beforehand.

The vocabulary is a byte-level rank file, so every text can be cut. Letters A-Z count as lower case.
Null texts and texts without a letter are ``und`` with score 0.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.words import ColumnOrName, cut_long, distinct, find_words, per_text, run_ranges, text_bytes, totals

UNDETERMINED = "und"
#: Labelled documents per language, about, from which the model is fitted.
SAMPLE_PER_LANGUAGE = 1000
ROUNDS = 3
#: Longest piece and longest run of a word scored in one go, in bytes.
PIECE_BYTES = 8
WORD_BYTES = 48


@dataclass
class PieceTable:
    """Vocabulary pieces by length: sorted big-endian byte values and the number of each piece."""

    keys: list[np.ndarray]
    ids: list[np.ndarray]
    size: int

    @classmethod
    def read(cls, path: str) -> PieceTable:
        with open(path, "rb") as lines:
            pieces = {base64.b64decode(line.split()[0]).lower() for line in lines}
        pieces |= {bytes([b]) for b in range(256)}
        by_length = [sorted(p for p in pieces if len(p) == n) for n in range(1, PIECE_BYTES + 1)]
        first = np.cumsum([0, *map(len, by_length)])
        return cls([np.array([int.from_bytes(p) for p in some], dtype=np.uint64) for some in by_length],
                   [np.arange(a, b) for a, b in zip(first, first[1:])], int(first[-1]))

    def find(self, length: int, values: np.ndarray) -> np.ndarray:
        """Number of the piece with these bytes; ``size`` where there is none."""
        keys = self.keys[length - 1]
        if length == 1:
            return self.ids[0][values.astype(np.int64)]
        if not len(keys):
            return np.full(len(values), self.size)
        at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
        return np.where(keys[at] == values, self.ids[length - 1][at], self.size)


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: PieceTable
    probability: np.ndarray  # piece x language, and a last row of zeros


def _by_length(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as a byte matrix with a leading blank, and which words they are."""
    length = end - start
    for size in np.unique(length):
        which = np.flatnonzero(length == size)
        matrix = np.full((size + 1, len(which)), 0x20, dtype=np.uint64)
        matrix[1:] = data[start[which] + np.arange(size)[:, None]]
        yield which, matrix


def _arcs(pieces: PieceTable, matrix: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Every stretch of the words that can be a piece: from, to, and each word's piece number."""
    for at in range(len(matrix)):
        value = np.zeros(matrix.shape[1], dtype=np.uint64)
        for to in range(at + 1, min(at + PIECE_BYTES, len(matrix)) + 1):
            value = (value << np.uint64(8)) | matrix[to - 1]
            yield at, to, pieces.find(to - at, value)


def word_scores(model: LanguageModel, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Natural log of each word's probability in each language, over all ways to cut it."""
    out = np.empty((len(start), len(model.languages)))
    for which, matrix in _by_length(data, start, end):
        forward = np.zeros((len(matrix) + 1, len(which), len(model.languages)))
        forward[0] = 1
        for at, to, piece in _arcs(model.pieces, matrix):
            known = np.flatnonzero(piece < model.pieces.size)
            if len(known):
                forward[to, known] += forward[at, known] * model.probability[piece[known]]
        out[which] = np.log(forward[-1])
    return out


def _expected(pieces: PieceTable, probability: np.ndarray, text: np.ndarray, end: np.ndarray,
              weight: np.ndarray) -> np.ndarray:
    """Expected uses of every piece when the words of ``text``, each seen ``weight`` times, are cut as
    ``probability`` has it."""
    uses = np.zeros(pieces.size + 1)
    start = np.append(0, end[:-1])
    for which, matrix in _by_length(text, start, end):
        size, arcs = len(matrix), list(_arcs(pieces, matrix))
        forward = np.zeros((size + 1, len(which)))
        backward = np.zeros((size + 1, len(which)))
        forward[0] = backward[-1] = 1
        for at, to, piece in arcs:
            forward[to] += forward[at] * probability[piece]
        for at, to, piece in reversed(arcs):
            backward[at] += backward[to] * probability[piece]
        share = weight[which] / forward[-1]
        for at, to, piece in arcs:
            uses += np.bincount(piece, forward[at] * backward[to] * share, len(uses)) * probability
    return uses[:-1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, bounds = text_bytes(batch["text"])
        for at, to in run_ranges(bounds):
            words = cut_long(find_words(batch["text"].slice(at, to - at), lower=True), WORD_BYTES)
            if not len(words.start):
                continue
            lang, names = np.unique(np.array(batch["lang"].slice(at, to - at).to_pylist()), return_inverse=True)[::-1]
            kinds, kind = distinct(words)
            pair, count = np.unique(lang[words.text_of] * len(kinds) + kind, return_counts=True)
            chosen = kinds[pair % len(kinds)]
            yield pa.RecordBatch.from_arrays([
                pa.array(names[pair // len(kinds)]),
                pa.array([words.data[a:b].tobytes() for a, b in zip(words.start[chosen], words.end[chosen])]),
                pa.array(count)], ["lang", "word", "count"])


def fit_languages(labelled: DataFrame, vocabulary: str, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit piece probabilities to documents (``doc_id``, ``text``, ``lang``) with a language.

    About ``sample`` documents of each language are used, picked by a hash of ``doc_id``, so what
    reaches Spark's driver doesn't grow with the input."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    share = known.groupBy("lang").agg((F.lit(sample) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per language; the texts stay where they are.
    rows = (known.join(F.broadcast(share), "lang").where(draw < F.col("_share")).select("lang", "text")
            .mapInArrow(_count_words, "lang string, word binary, count long")
            .groupBy("lang", "word").agg(F.sum("count").alias("count")).toArrow())
    pieces = PieceTable.read(vocabulary)
    languages = sorted(rows["lang"].unique().to_pylist())
    probability = np.zeros((pieces.size + 1, len(languages)))
    for column, language in enumerate(languages):
        own = rows.filter(pc.equal(rows["lang"], language))
        text = np.frombuffer(b"".join(own["word"].to_pylist()), dtype=np.uint8)
        end = np.cumsum(pc.binary_length(own["word"]).to_numpy())
        weight = own["count"].to_numpy().astype(float)
        # A small count for every piece keeps unseen ones possible.
        current = np.append(np.full(pieces.size, 1 / pieces.size), 0.0)
        for _ in range(ROUNDS):
            uses = sum(_expected(pieces, current, text[end[at - 1] if at else 0:], end[at:at + 20_000]
                                 - (end[at - 1] if at else 0), weight[at:at + 20_000])
                       for at in range(0, len(end), 20_000)) + 0.01
            current = np.append(uses / uses.sum(), 0.0)
        probability[:, column] = current
    return LanguageModel(languages, pieces, probability)


def _has_letter(texts: pa.Array, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    plain = np.append(0, np.cumsum((data >= 0x61) & (data <= 0x7A)))
    found = plain[bounds[1:]] > plain[bounds[:-1]]
    for row in np.flatnonzero(~found & (bounds[1:] > bounds[:-1])):
        found[row] = any(map(str.isalpha, texts[int(row)].as_py()))
    return found


def _identify(model: LanguageModel, texts: pa.Array) -> dict[str, np.ndarray]:
    words = cut_long(find_words(texts, lower=True), WORD_BYTES)
    found = _has_letter(texts, words.data, words.bounds)
    if not model.languages or not len(words.start):
        return {"lang": np.full(len(texts), UNDETERMINED), "score": np.zeros(len(texts))}
    kinds, kind = distinct(words)
    score = totals(word_scores(model, words.data, words.start[kinds], words.end[kinds])[kind], words.first)
    share = np.exp(score - score.max(axis=1, keepdims=True))
    best = np.array(model.languages)[score.argmax(axis=1)]
    return {"lang": np.where(found, best, UNDETERMINED), "score": np.where(found, 1 / share.sum(axis=1), 0.0)}


def identify_language(model: LanguageModel, text: ColumnOrName) -> Column:
    """Struct of the likeliest language (``lang``) and its probability (``score``)."""
    return per_text(partial(_identify, model), "lang string, score double")(text)


def keep_languages(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The documents in one of the model's languages, with all their columns as they were. A model
    without a language, from a corpus without labels, drops nothing."""
    if not model.languages:
        return docs
    found = identify_language(model, "text")
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= least_score))
