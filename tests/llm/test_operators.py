"""The text operators against brute-force versions on small invented rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kpiforge.llm import (clauses, compression, groups, language, licences, mixing, near_duplicates, packing, repetition,
                          toxicity, vectors, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string"


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def random_texts(count: int, alphabet: str, longest: int = 60) -> list[str]:
    draw = random.Random(1)
    return [" ".join(draw.choice(alphabet) for _ in range(draw.randint(0, longest))) for _ in range(count)]


def test_repetition_counts():
    def expected(text):
        text = text or ""
        words = WORD.findall(text)
        covered = []
        for size in (5, 4):
            windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
            often, inside = Counter(windows), set()
            for i, window in enumerate(windows):
                if often[window] > 1:
                    inside |= set(range(i, i + size))
            covered.append(len(inside))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        longest = max((n for n in range(4, len(words)) if len({tuple(words[i:i + n]) for i in range(len(words) - n + 1)})
                       < len(words) - n + 1), default=0)
        return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                *covered, longest]

    texts = [None, "", " ", "a", "\n\na b\na b\n\n", "x " * 50, *random_texts(200, "abé\n#")]
    found = repetition._profile(pa.array(texts))
    assert [list(map(int, row)) for row in zip(*found.values())] == [expected(text) for text in texts]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # so that groups span several blocks
    draw, rows = random.Random(3), []
    for _ in range(25):
        base = [str(draw.randrange(400)) for _ in range(draw.choice([1, 3, 20, 150]))]
        for _ in range(draw.choice([1, 2, 12])):
            own = list(base)
            for _ in range(len(own) // 25):
                own[draw.randrange(len(own))] = str(draw.randrange(400))
            rows.append((3 * len(rows), " ".join(own)))
    rows += [(5000, None), (5001, ""), (5002, " \n")]
    sets = {}
    for key, text in rows:
        words = words_of(text)
        sets[key] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (90, 90)], "a long, b long")
    found = {r["id"]: r["component"] for r in groups.connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(41)}, 90: 90, 100: 90}


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 50)
    draw = np.random.default_rng(2)
    base = draw.normal(size=(60, 16))
    rows = np.concatenate([base, base + draw.normal(size=base.shape) * 0.2, base[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = [(k, row) for k, row in enumerate([*rows.tolist(), *odd])]
    unit = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = {r["vec_id"]: r for r in vectors.near_vectors(
        spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()}
    assert [found[k]["n_links"] for k in range(len(table))] == [*links, *[0] * len(odd)]
    assert all(found[k]["component_id"] == k for k in range(len(rows), len(table)))
    assert found[120]["component_id"] == 0 and links.sum() > 20


def test_mix_follows_weights(spark):
    draw = random.Random(5)
    sources = ["a", "b", "c", None]
    rows = [(k, "w " * draw.randint(0, 9), draw.choice(sources)) for k in range(3000)] + [(9999, None, "d")]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    plan = {r["doc_id"]: r for r in mixing.mix_plan(docs).collect()}
    assert len(plan) == len(rows) and max(len(r["places"]) for r in plan.values()) <= 3
    for source, share in (("a", 5 / 13), ("b", 2 / 13), ("c", 1 / 13), (None, 2 / 13), ("d", 0)):
        own = [plan[k] for k, _, s in rows if s == source]
        total = sum(r["size"] for r in plan.values())
        taken = sum(r["size"] * len(r["places"]) for r in own)
        assert abs(taken - own[0]["target"]) <= 10
        assert source == "d" or own[0]["target"] >= share * total or own[0]["target"] == 3 * own[0]["source_size"]
    assert mixing.mixed_documents(docs).count() == sum(len(r["places"]) for r in plan.values())


def test_null_and_repeated_ids_are_documents_of_their_own(spark):
    long = " ".join(map(str, range(60)))
    rows = [(None, long), (4, long + " x"), (4, long + " x"), (3, long), (None, "a b c"), (None, "a b c"), (None, "d e f"),
            (9, "g h i"), (9, "j k l"), (None, None), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == Counter(
        [(None, 3), (4, 3), (4, 3), (3, 3), *[(None, None)] * 5, *[(9, 9)] * 3])
    kept = near_duplicates.keep_first_copies(docs)
    assert Counter(map(tuple, kept.collect())) == Counter([(3, long), (None, "a b c"), *rows[6:]])
    # Four sources of one word a row, so that the mix takes some rows more than once but none over three times.
    rows = [(None if k % 3 else k % 5, f"w{k // 2}", "abcd"[k // 2 % 4]) for k in range(400)]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    mixed, given = Counter(map(tuple, mixing.mixed_documents(docs).collect())), Counter(rows)
    assert sum(mixed.values()) == sum(len(r["places"]) for r in mixing.mix_plan(docs).collect())
    assert all(count <= 3 * given[row] for row, count in mixed.items()) and abs(sum(mixed.values()) - len(rows)) <= 4


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    rows = [(k, f"text number {k} of a few words", "s", k, -k, "m", "d") for k in range(40)]
    docs = spark.createDataFrame(rows, DOCS + ", source string, _row long, _place long, place string, doc string")
    docs.write.parquet(f"{tmp_path}/docs")
    for given in (docs, spark.read.parquet(f"{tmp_path}/docs")):  # computed rows, and rows read from files
        for stage in (near_duplicates.keep_first_copies, mixing.mixed_documents):
            found = stage(given)
            assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == rows


def test_packing_round_trip(spark):
    tokenizer = packing._tokenizer(path := os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "Don't  stop, I'LL go", "<|endoftext|> x", "b́ c　d", *random_texts(200, "abcdefgh", 90)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3)
    rows = sorted(packing.pack_documents(docs, path, most=32, with_ids=True).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    for before, row in zip([None, *rows], rows):
        joins = before is not None and before["sequence_id"] == row["sequence_id"]
        assert row["offset"] == (before["offset"] + before["length"] if joins else 0)
        assert row["offset"] + row["length"] <= 32
    for key, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == key), key=lambda r: r["piece"])
        assert sum((r["ids"] for r in own), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert len({r["sequence_id"] for r in rows}) <= 1.02 * sum(r["length"] for r in rows) / 32 + 1


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "x\r\n\r\ny é"), (2, None, None), (3, "http://c", "x\r\n\r\ny é"), (4, "u", ""), (5, "v", "z")]
    warc.write_archives(spark.createDataFrame(pages, "key long, uri string, payload string"), f"{tmp_path}/w", "2025-01-01T00:00:00Z")
    found = {r["key"]: r for r in warc.resolved(warc.read_archives(spark, f"{tmp_path}/w")).collect()}
    assert {k: r["original"] for k, r in found.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    for key, _, payload in pages:
        data = (payload or "").encode()
        assert found[key]["payload_bytes"] == len(data)
        assert found[key]["digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[key]["type"] == "revisit" or found[key]["payload"] == (payload or "")


def test_language_and_toxicity_are_learned(spark):
    draw = random.Random(7)
    speak = lambda parts: " ".join("".join(draw.choice(parts) for _ in range(3)) for _ in range(30))
    rows = [(k, speak(["the", "ing", "ou"] if k % 2 else ["sch", "ung", "ei"]), "en" if k % 2 else "de") for k in range(300)]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    model = language.fit_languages(docs.where("doc_id < 200"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = docs.where("doc_id >= 200").select("lang", language.identify_language(model, "text")["lang"].alias("l"))
    assert found.where("l <> lang").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3"), (4, "½ ② ²"), (5, "É")], DOCS)
    assert [r[0] for r in odd.select(language.identify_language(model, "text")["lang"]).collect()][:4] == ["und"] * 4
    # Made-up insults: every fourth text holds a form of the invented stem "grobz".
    rude = docs.withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int")).withColumn(
        "text", F.when(F.col("toxic") == 1, F.concat("text", F.lit(" grobz"), F.substring("text", 1, 3), F.lit(" end."))).otherwise(F.col("text")))
    grammar = toxicity.fit_toxicity(rude, rude.where("doc_id < 200").select("doc_id", "toxic"))
    wrong = rude.where("doc_id >= 200").where((toxicity.toxicity(grammar, "text") >= 0.7).cast("int") != F.col("toxic"))
    assert wrong.count() == 0


def test_threats_match_without_an_insult():
    # Made-up sentences; "grobz" is an invented insult.
    value = int.from_bytes(b"grobz") | 5 << 56
    grammar = toxicity.Grammar(np.array([value], dtype=np.uint64), np.array([5.0]), toxicity.PRESUMED, -3.0)
    far = "word " * 40
    texts = ["a plain text", "I will hurt you", "I will hurt, you see", "I will not hurt you", f"you {far}grobz", f"grobz {far}said", None]
    found = toxicity.clause_evidence(grammar, pa.array(texts))
    kinds = [[toxicity.KINDS[k] for k in np.flatnonzero(row)] for row in found]
    assert kinds == [[], ["threat alone"], [], ["negated threat"], ["targeted"], ["reported"], []]
    scores = toxicity._score(grammar, pa.array(texts))["score"]
    assert scores[1] > 0.7 > scores[0] == scores[2]


def test_clauses_follow_their_best_path():
    def listed(classes):
        """Every path through the grammar, one arc after the other."""
        paths = [(start, 0.0) for start in clauses.GRAMMAR.starts]
        for read in classes:
            paths = [(to, weight + more) for state, weight in paths for to, _, more in clauses.GRAMMAR.arcs(state, read)]
        ended = [(weight, state) for state, weight in paths if clauses.GRAMMAR.ends(state)]
        return {clauses.kind_of(state) for weight, state in ended if weight == max(ended, key=lambda e: e[0])[0]}

    for size in range(1, 5):
        for some in itertools.product(["insult", "other", *clauses.CLASSES], repeat=size):
            assert {clauses.read_clause(some)} == listed(some)
    # Made-up clauses; "grobz" is an invented insult.
    for text, kind in {"you grobz": "targeted", "you are not a grobz": "negated", "he said grobz": "reported",
                       "grobz he said": "reported", "that grobz said nothing of it": "plain", "you hurt": None,
                       "ich will dich schlagen": "threat alone", "he said kill them": "reported threat",
                       "not now but you grobz": "targeted", "i will kill you grobz": "threat"}.items():
        assert clauses.read_clause("insult" if w == "grobz" else clauses.CLASS_OF.get(w, "other") for w in text.split()) == kind, text


def test_scores_are_log_probabilities(spark):
    rows = list(enumerate([None, "", "the cat", "The dog the cat", *random_texts(50, "abc")]))
    docs = spark.createDataFrame(rows, DOCS)
    model, rare, trie_table = compression.fit(docs)
    count = Counter(w for _, text in rows for w in [*words_of(text), "\n"])
    total, kinds = sum(count.values()), len(count)
    for r in compression.score_documents(docs, model, rare, trie_table).collect():
        tokens = [*words_of(rows[r["doc_id"]][1]), "\n"]
        base = sum(np.log10((count[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens)
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), len(tokens))
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    # After any context, the probabilities of all bytes add up to one.
    trie, one = compression.Lookup(model.keys, model.values), 0.0
    for byte in range(256):
        value, cost = int.from_bytes(b"\n\nthe" + bytes([byte])), 0.0
        for order in range(compression.ORDER, -1, -1):
            found, hit = trie.get(compression._key(np.array([value], dtype=np.uint64), order + 1))
            if hit[0]:
                cost += found[0]
                break
            cost += trie.get(compression._key(np.array([value >> 8], dtype=np.uint64), order) | np.uint64(0x80 << 56))[0][0]
        else:
            cost -= np.log10(256)
        one += 10 ** cost
    assert one == pytest.approx(1.0, abs=1e-6)


def test_rare_contexts_count_in_scores(spark, monkeypatch):
    texts = [None, "", *random_texts(60, "abcdefgh"), "a b c d", "a b c d", "zebra zebu xylophone"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a b"), (None, "zebra"), (7, "a b")], DOCS)
    scores = []
    for held in (1 << 20, 8):  # all contexts in every task, and nearly all by a join
        monkeypatch.setattr(compression, "CONTEXTS", held)
        learned = compression.fit(docs.where("doc_id < 40"))
        found = compression.score_documents(docs, *learned).collect()
        scores.append(sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_tokens"], r["score"]) for r in found))
    assert len(scores[0]) == len(texts) + 3
    assert np.array(scores[1]) == pytest.approx(np.array(scores[0]))


def test_licences_are_found(spark):
    plain = [(k, text) for k, text in enumerate(random_texts(200, "abcdefg"))]
    docs = spark.createDataFrame([*plain, (500, "Some words.\nReleased under the MIT License.\nmore"), (501, None),
                                  (502, "Licensed under the Apache License, Version 2.0.")], DOCS)
    found = {(r["doc_id"], r["paragraph"], r["family"]) for r in licences.find_licences(docs).collect()}
    assert found == {(500, 1, "MIT"), (502, 0, "Apache-2.0")}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS + ", source string, lang string, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, rare, trie_table = compression.fit(docs)
    for result in (near_duplicates.near_duplicates(docs), mixing.mix_plan(docs), packing.pack_documents(docs, path),
                   repetition.repetition_report(docs), licences.find_licences(docs),
                   compression.score_documents(docs, model, rare, trie_table),
                   docs.select(toxicity.toxicity(toxicity.fit_toxicity(docs, docs), "text")),
                   vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0
