"""Alignment of two tokenizers against whole texts encoded one by one."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kpiforge.llm import alignment

# The first two are the same vocabulary for different libraries.
A, RANKS, B = (os.path.join(os.environ["TOKENIZER_DIR"], name)
               for name in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest
    from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def expected(texts):
    a, b, byte = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B), byte_of_character()
    a.encode_special_tokens = True
    names = {n: bytes(byte[c] for c in token) for token, n in a.get_vocab().items() if all(c in byte for c in token)}
    links, results = [], []
    for text in texts:
        own, groups = [], []
        if text:
            one, two = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            left = [names[n] for n in one]
            right = [bytes([int(b.id_to_piece(n)[3:5], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace("▁", " ").encode()
                     for n in two]
            if b"".join(left) == b"".join(right) == (" " + text).encode():
                ends = [np.cumsum(list(map(len, side))) for side in (left, right)]
                starts = [side - list(map(len, tokens)) for side, tokens in zip(ends, (left, right))]
                own = [(one[i], two[j]) for i in range(len(one)) for j in range(len(two))
                       if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
                low = 0
                for cut in sorted(set(ends[0]) & set(ends[1])):
                    groups.append("|".join(",".join(str(n) for n, end in zip(ids, side) if low < end <= cut)
                                           for ids, side in ((one, ends[0]), (two, ends[1]))))
                    low = cut
                results.append([len(one), len(two), len(groups)])
        if not own:
            results.append([0, 0, 0])
        links.append(own)
        results[-1] += [len(own), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""]
    count = Counter(link for own in links for link in own)
    most = Counter()
    for (_, piece), n in count.items():
        most[piece] = max(most[piece], n)
    return [(*r[:4], sum(count[link] == most[link[1]] for link in own), sum(count[link] for link in own), r[4])
            for r, own in zip(results, links)]


TEXTS = [None, "", " ", "\n", "a", "  two  blanks  ", "a\n\nb\n", "\tx\r\n y\x0b\x0c z", "it's 3,000 <|endoftext|> </s>", "a▁b", "\x00\x1c b",
         "naïve Straße   b 　 c d ", "日本語の 文章 です。", "word " * 40, "x" * 3000, "🙂 é ﬁ ①", "foo;\r\nbar() {\r\n}\r"]


@pytest.mark.parametrize("share,segments", [(1 / (1 << 19), 400_000), (1 / 20, 12)])
def test_alignment_equals_whole_texts(spark, monkeypatch, share, segments):
    # The second case looks most pairs up by the join and forgets segments all the time.
    monkeypatch.setattr(alignment, "FREQUENT", share)
    draw = random.Random(1)
    pieces = ["the", "Quick", " ", "  ", "\n", "\t", "über", "don't", "42", "…", " ", " ", "\x85", "東京", "\r", "!?", "aaaaab"]
    texts = TEXTS + ["".join(draw.choice(pieces) for _ in range(draw.randrange(60))) for _ in range(150)]
    rows = [(i if i % 9 else None, text, "x") for i, text in enumerate(texts)] + [(1, texts[1], "y"), (1, "twice", "y"), (1, "twice", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(3)
    found = alignment.align(docs, RANKS, B)
    assert found.columns == ["doc_id", *COLUMNS]
    wanted = [(row[0], *result) for row, result in zip(rows, expected([text for _, text, _ in rows]))]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(wanted, key=repr)


def test_forgetting_segments_changes_nothing(monkeypatch):
    import pyarrow as pa
    aligner = alignment._Aligner(RANKS, B)
    texts = pa.array(TEXTS * 3)
    before = [np.bincount(kind) for *_, kind, _ in alignment._runs(texts, aligner)]
    monkeypatch.setattr(alignment, "MOST_SEGMENTS", 5)
    assert all(map(np.array_equal, before, (np.bincount(kind) for *_, kind, _ in alignment._runs(texts, aligner))))


def test_long_texts_and_empty_tables(spark):
    long = " ".join(f"w{i % 5000}" for i in range(500_000))  # more than a run of texts
    docs = spark.createDataFrame([(1, long), (2, "w1 w2"), (3, long)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in alignment.align(docs, RANKS, B).collect()}
    assert found[1][1:] == found[3][1:] and found[1]["n_a"] == len(Tokenizer.from_file(A).encode(" " + long).ids)
    assert alignment.align(docs.limit(0), RANKS, B).isEmpty()


def test_room_of_aligned_texts_is_given_back(monkeypatch):
    released = []
    monkeypatch.setattr(alignment, "_aligned", lambda *_: iter(["rows"]))
    monkeypatch.setattr(alignment.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(True)))
    assert list(alignment._align("", "", iter([]))) == ["rows"] and released


def test_many_texts_need_little_room(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(alignment, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rows = pa.record_batch({"doc_id": range(4000), "text": [" ".join(f"w{(i + j) % 5000}" for j in range(200)) for i in range(4000)]})
    alignment._aligner(RANKS, B)  # loads the tokenizers
    tracemalloc.start()
    try:
        found = sum(batch.num_rows for batch in alignment._aligned(RANKS, B, iter([rows])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 4000 and peak < 40 << 20
