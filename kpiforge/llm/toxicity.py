"""Toxicity by a weighted grammar of clauses, with weights learned from labelled documents.

An insult is a word with a beginning that labelled toxic documents hold far more often than others, so
inflected forms are accepted too. Each clause (a stretch between punctuation marks) with an insult or a threat
is read by the transducers of :mod:`kpiforge.llm.clauses`, which tell its kind: aimed at somebody, negated,
reported, a threat. A document is scored on the evidence in its clauses of each kind. How much a kind counts is
fitted too, starting from what the grammar presumes: a targeted insult weighs more, a negated or reported one less.

Null and empty texts have no clause and get the score of a text without a match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.clauses import CLASS_OF, KINDS, read_clause
from kpiforge.llm.words import ColumnOrName, Words, distinct, find_words, per_text, run_ranges, text_bytes
from kpiforge.sources.storage import materialize

#: Labelled documents, about, from which lexicon and weights are fitted.
SAMPLE = 20_000
#: Length of the word beginnings that the insult machine can accept, in bytes; a blank ends a word.
SHORTEST, LONGEST = 3, 7
#: Least evidence (likelihood ratio) for a beginning, and least ratio of its shares in both classes.
LEAST_EVIDENCE, LEAST_RATIO = 16.0, 30.0
#: A beginning must explain at least so many toxic documents that stronger ones don't, or have this part of
#: the strongest one's evidence without being the start of a longer one.
LEAST_EXPLAINED, SURE = 3, 0.15
#: Most beginnings considered, strongest first.
LEXICON = 20_000

#: What each kind counts before labels are seen.
PRESUMED = np.array([1.0, 1.2, 0.8, 0.8, 1.2, 1.2, 0.8, 0.8])
#: Evidence of a threat alone: that of the weakest insult.
THREAT_EVIDENCE = float(np.log(LEAST_RATIO))

_CLAUSE_END = np.isin(np.arange(256), list(b".,;:!?|"))
_TRIM = "\"'“”«»()[].,;:!?|*#$%&"


@dataclass
class Grammar:
    """Beginnings of insults as numbers, sorted; how sure each is an insult (log of the ratio of its shares
    in toxic and clean documents); weights of the clause kinds."""

    beginnings: np.ndarray
    odds: np.ndarray
    weights: np.ndarray
    bias: float


def _beginnings(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the words that are long enough and their first bytes (with a blank after a
    whole word) as a number that also tells the length. Leading punctuation is part of a word."""
    size = words.end - words.start
    value = np.zeros(len(size), dtype=np.uint64)
    for length in range(1, LONGEST + 1):
        at = np.minimum(words.start + length - 1, len(words.data) - 1)
        byte = words.data[at].astype(np.uint64)
        ended = size < length
        # Punctuation ends a word as a blank does.
        byte[ended | ((byte < 0x61) & (byte != 0x27)) | ((byte > 0x7A) & (byte < 0x80))] = 0x20
        value = (value << np.uint64(8)) | byte
        if length >= SHORTEST:
            whole = np.flatnonzero(size >= length - 1)
            yield whole, value[whole] | np.uint64(length << 56)


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for at, to in run_ranges(text_bytes(batch["text"])[1]):
            words = find_words(batch["text"].slice(at, to - at), lower=True)
            owner = words.text_of
            for which, value in _beginnings(words):
                order = np.lexsort((owner[which], value))
                value, text = value[order], owner[which][order]
                once = np.ones(len(value), dtype=bool)
                once[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
                kinds, kind = np.unique(value[once], return_inverse=True)
                bad = toxic[at + text[once]] == 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(kinds.view(np.int64)), pa.array(np.bincount(kind, minlength=len(kinds))),
                    pa.array(np.bincount(kind[bad], minlength=len(kinds)))], ["beginning", "docs", "toxic"])


def _matches(grammar: Grammar, texts: pa.Array) -> list[list[int]]:
    """Which beginnings of the lexicon each text holds."""
    words = find_words(texts, lower=True)
    found: list[set[int]] = [set() for _ in range(len(texts))]
    for which, value in _beginnings(words):
        at = np.minimum(np.searchsorted(grammar.beginnings, value), len(grammar.beginnings) - 1)
        hit = grammar.beginnings[at] == value
        for text, number in zip(words.text_of[which[hit]], at[hit]):
            found[text].add(int(number))
    return [sorted(numbers) for numbers in found]


def _explaining(grammar: Grammar, evidence: np.ndarray, matches: Sequence[Sequence[float]]) -> np.ndarray:
    """Beginnings that explain documents of their own, strongest and then longest first. This leaves out
    the rare words of a toxic text that was copied often: its insults already explain all copies."""
    documents: dict[int, set[int]] = {}
    for document, numbers in enumerate(matches):
        for number in numbers:
            documents.setdefault(int(number), set()).add(document)
    explained: set[int] = set()
    needed, taken = [], []
    for number in np.lexsort((-(grammar.beginnings >> np.uint64(56)).astype(int), -evidence)):
        own = documents.get(int(number), set()) - explained
        size, text = divmod(int(grammar.beginnings[number]), 1 << 56)
        longer = any(known >> 8 * (length - size) == text for length, known in taken if length > size)
        if len(own) >= LEAST_EXPLAINED or (evidence[number] >= SURE * evidence.max() and not longer):
            taken.append((size, text))
            needed.append(int(number))
            explained |= own
    return np.array(sorted(needed), dtype=np.int64)


def clause_evidence(grammar: Grammar, texts: pa.Array) -> np.ndarray:
    """Evidence of the strongest matched clause of each kind in each text."""
    words = find_words(texts, lower=True)
    found = np.zeros((len(texts), len(KINDS)))
    if not len(words.start):
        return found
    match = np.zeros(len(words.start))
    for which, value in _beginnings(words) if len(grammar.beginnings) else ():
        at = np.minimum(np.searchsorted(grammar.beginnings, value), len(grammar.beginnings) - 1)
        hit = grammar.beginnings[at] == value
        match[which[hit]] = np.maximum(match[which[hit]], grammar.odds[at[hit]])
    kinds, kind_number = distinct(words)
    spell = lambda k: words.data[words.start[k]:words.end[k]].tobytes().decode("utf-8", "replace")
    names = np.array([CLASS_OF.get(spell(k).strip(_TRIM), "other") for k in kinds], dtype=object)[kind_number]
    names[match > 0] = "insult"
    # A clause begins with a text and after each word that holds a punctuation mark.
    marks = np.append(0, np.cumsum(_CLAUSE_END[words.data]))
    begins = np.append(True, marks[words.end[:-1]] > marks[words.start[:-1]])
    begins[words.first[:-1][words.counts > 0]] = True
    clauses = np.append(np.flatnonzero(begins), len(begins))
    texts_of = words.text_of
    for clause in np.unique(np.cumsum(begins)[(names == "insult") | (names == "threat")] - 1):
        first, last = clauses[clause], clauses[clause + 1]
        kind = read_clause(names[first:last])
        if kind:
            place = texts_of[first], KINDS.index(kind)
            found[place] = max(found[place], match[first:last].sum() or THREAT_EVIDENCE)
    return found


def _fit_weights(evidence: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method, drawn towards the presumed weights."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    prior = np.append(PRESUMED, np.log(toxic.mean() / (1 - toxic.mean())))
    strength = np.append(np.full(len(KINDS), 0.1), 0.01)

    def loss(w: np.ndarray) -> float:
        total = x @ w
        return float(np.sum(np.logaddexp(0, total) - toxic * total) + 0.5 * np.sum(strength * (w - prior) ** 2))

    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + strength * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(strength), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return np.maximum(w[:-1], 0.0), float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Grammar:
    """Learn a grammar from documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic`` 0 or 1).

    Null labels are left out; of several labels of one id the highest counts. About ``sample`` labelled
    ids are used, picked by a hash, so their labels are few enough to send to every task and no text
    moves but those used."""
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = max(known.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = F.broadcast(known.where(draw < sample / rows))
    some = materialize(docs.select("doc_id", "text").join(picked, "doc_id").select("text", "toxic"))
    total, bad = some.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    grammar = Grammar(np.zeros(0, dtype=np.uint64), np.zeros(0), PRESUMED, -3.0)
    if not 0 < bad < total:
        return grammar
    share = bad / total
    n, k = F.col("docs"), F.col("toxic")
    evidence = 2 * (k * F.log(k / (n * share)) + F.when(n > k, (n - k) * F.log((n - k) / (n * (1 - share)))).otherwise(0))
    ratio = (k / bad) / ((n - k + 0.5) / (total - bad))
    chosen = (some.mapInArrow(_count_beginnings, "beginning long, docs long, toxic long")
              .groupBy("beginning").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
              .where((k > 0) & (ratio >= LEAST_RATIO))
              .select("beginning", evidence.alias("evidence"), F.log(ratio).alias("odds"))
              .where(F.col("evidence") >= LEAST_EVIDENCE)
              .orderBy(F.desc("evidence"), "beginning").limit(LEXICON).toPandas())
    if len(chosen):
        values = chosen["beginning"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        grammar = replace(grammar, beginnings=values[order], odds=chosen["odds"].to_numpy()[order])
        inside = per_text(lambda texts: {"m": pa.array(_matches(grammar, texts), pa.list_(pa.float64()))}, "m array<double>")
        found = some.where("toxic = 1").select(inside("text").alias("k")).select("k.m").toPandas()["m"]
        needed = _explaining(grammar, chosen["evidence"].to_numpy()[order], found)
        grammar = replace(grammar, beginnings=grammar.beginnings[needed], odds=grammar.odds[needed])
    kinds = per_text(lambda texts: {"e": pa.array(clause_evidence(grammar, texts).tolist())}, "e array<double>")
    seen = some.select(kinds("text").alias("k"), "toxic").select("k.e", "toxic").toPandas()
    weights, bias = _fit_weights(np.stack(seen["e"]), seen["toxic"].to_numpy())
    return replace(grammar, weights=weights, bias=bias)


def _score(grammar: Grammar, texts: pa.Array) -> dict[str, np.ndarray]:
    total = clause_evidence(grammar, texts) @ grammar.weights + grammar.bias
    return {"score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))}


def toxicity(grammar: Grammar, text: ColumnOrName) -> Column:
    """Probability that a text is toxic."""
    return per_text(partial(_score, grammar), "score double")(text)["score"]
