"""Find licence notices paragraph by paragraph.

A logistic regression over hashed single words and word pairs names the licence family of each paragraph, or
none. It is trained on cuttings of the notices below against ordinary paragraphs of the corpus itself. The
probability from which a family is believed is set on ordinary paragraphs kept out of the training, so that
about one in ``FALSE_ALARMS`` of them would pass. What passes must also share enough word pairs with a notice of
that family.

A paragraph is a line with at least one word. Null and empty texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.words import find_words, mix, run_ranges, text_bytes, totals

#: Usual notices of each licence family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction"],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public domain": [
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain."],
    "all rights reserved": [
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher."],
}
FAMILIES = [*NOTICES]

FEATURES = 1 << 12
#: Ordinary paragraphs, about, that train and calibrate the classifier.
SAMPLE = 6000
FALSE_ALARMS = 1000
#: Least part of the word pairs of the shorter of paragraph and notice that both share.
LEAST_SHARED = 0.6


@dataclass
class Classifier:
    weights: np.ndarray  # feature x (no licence, families...)
    bias: np.ndarray
    least: float


def _features(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every word and of the pair it begins; the last word of a paragraph pairs with 0."""
    follow = np.append(hashes[1:], np.uint64(0)) if len(hashes) else hashes
    last = first[1:][first[1:] > first[:-1]] - 1
    follow[last] = 0
    pairs = mix(hashes * np.uint64(3) + follow)
    return (hashes % np.uint64(FEATURES)).astype(np.int64), (pairs % np.uint64(FEATURES)).astype(np.int64)


def _probabilities(model: Classifier, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    one, two = _features(hashes, first)
    count = np.maximum(np.diff(first), 1)[:, None]
    total = totals(model.weights[one] + model.weights[two], first) / np.sqrt(2 * count) + model.bias
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


def _pairs(text: str) -> set[tuple[str, ...]]:
    words = [w.strip(".,;:()\"'") for w in text.lower().split()]
    return {tuple(words[k:k + 2]) for k in range(max(len(words) - 1, 1))}


_NOTICE_PAIRS = {family: [_pairs(notice) for notice in notices] for family, notices in NOTICES.items()}


def shared_with_notice(text: str, family: str) -> float:
    """Largest part of the word pairs of the shorter of ``text`` and a notice of the family that both hold."""
    own = _pairs(text)
    return max(len(own & notice) / min(len(own), len(notice)) for notice in _NOTICE_PAIRS[family])


def train(ordinary: list[str], seed: int = 0) -> Classifier:
    """Fit to cuttings of the notices and ``ordinary`` paragraphs, every third of which calibrates."""
    draw = np.random.default_rng(seed)
    ordinary = [text for text in ordinary if max(shared_with_notice(text, f) for f in FAMILIES) < LEAST_SHARED / 2]
    texts = [text for k, text in enumerate(ordinary) if k % 3]
    labels = [0] * len(texts)
    for number, notices in enumerate(NOTICES.values(), 1):
        for notice in notices:
            words = notice.split()
            for _ in range(40):
                size = draw.integers(max(2, int(0.7 * len(words))), len(words) + 1)
                at = draw.integers(0, len(words) - size + 1)
                texts.append(" ".join(words[at:at + size]))
                labels.append(number)
    words = find_words(pa.array(texts, pa.string()), lower=True)
    one, two = _features(words.hashes, words.first)
    x = np.zeros((len(texts), FEATURES), dtype=np.float32)
    np.add.at(x, (words.text_of, one), 1)
    np.add.at(x, (words.text_of, two), 1)
    x /= np.sqrt(2 * np.maximum(words.counts, 1))[:, None]
    wanted = np.eye(len(FAMILIES) + 1, dtype=np.float32)[labels]
    weights, bias = np.zeros((FEATURES, wanted.shape[1]), dtype=np.float32), np.zeros(wanted.shape[1], dtype=np.float32)
    for _ in range(200):
        total = x @ weights + bias
        p = np.exp(total - total.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - wanted) / len(x)
        weights -= 20 * (x.T @ error + 1e-5 * weights)
        bias -= 20 * error.sum(axis=0)
    model = Classifier(weights, bias, 0.5)
    held = find_words(pa.array(ordinary[::3], pa.string()), lower=True)
    if len(held.counts):
        alarm = _probabilities(model, held.hashes, held.first)[:, 1:].max(axis=1)
        model.least = float(max(0.5, np.quantile(alarm, 1 - 1 / FALSE_ALARMS)))
    return model


def _scan(model: Classifier, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "paragraph", "family", "probability", "shared", "notice"]
    for batch in batches:
        for at, to in run_ranges(text_bytes(batch["text"])[1]):
            words = find_words(batch["text"].slice(at, to - at), lower=True)
            begin = np.union1d(words.bounds[:-1], np.flatnonzero(words.data == 0x0A) + 1)
            first = np.append(np.searchsorted(words.start, begin), len(words.start))
            filled = np.diff(first) > 0
            first = np.append(first[:-1][filled], len(words.start))
            begin = begin[filled]
            if not len(begin):
                continue
            p = _probabilities(model, words.hashes, first)[:, 1:]
            text = np.searchsorted(words.bounds, begin, side="right") - 1
            number = np.arange(len(begin)) - np.searchsorted(text, text)
            rows = []
            for k in np.flatnonzero(p.max(axis=1) >= model.least):
                notice = words.data[begin[k]:words.end[first[k + 1] - 1]].tobytes().decode("utf-8", "replace")
                family = FAMILIES[int(p[k].argmax())]
                shared = shared_with_notice(notice, family)
                if shared >= LEAST_SHARED:
                    rows.append((batch["doc_id"][at + int(text[k])].as_py(), int(number[k]), family, float(p[k].max()),
                                 shared, notice))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence notices in ``docs`` (``doc_id``, ``text``): the document, the number of the paragraph among those with
    words, the family with its probability, the part shared with a known notice, and the notice in lower case."""
    docs = docs.select("doc_id", "text")
    rows = max(docs.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    some = (docs.where((draw < SAMPLE / rows) & F.col("text").isNotNull())
            .select(F.explode(F.slice(F.shuffle(F.split("text", "\n"), 1), 1, 2)).alias("line"))
            .where(F.col("line").rlike(r"\S")).select(F.substring("line", 1, 2000).alias("line")))
    ordinary = sorted(row[0] for row in some.limit(SAMPLE).collect())
    return docs.mapInArrow(partial(_scan, train(ordinary)), "doc_id long, paragraph long, family string, "
                                                            "probability double, shared double, notice string")
