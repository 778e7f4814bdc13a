"""Quality rules on repetition inside a text, from its suffix array.

The words of a text are sorted by the suffix that starts at each (prefix doubling). Neighbours in
that order share their longest common prefix, so the intervals of long common prefixes are exactly
the repeated passages. Their spans are united; a text is rejected when too large a part of its words
lies in repeated passages, or when one repeated passage is very long.

A null or empty text has no words: all counts are 0, and it fails the minimum length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.words import ColumnOrName, Words, _hashes, find_words, per_text

#: Repeated passages count from this many words.
MIN_PASSAGE = 4
#: Shortest text that can pass, in words.
MIN_WORDS = 10
#: Most words in five-word passages found twice or more, in per cent of all words.
MAX_REPEATED_PERCENT = 20
#: Most words in repeated passages of ``MIN_PASSAGE`` words or more, in per cent of all words.
MAX_COVERED_PERCENT = 25
#: Longest repeated passage that a text may hold, in words.
MAX_PASSAGE = 400

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def repeated_prefixes(words: Words) -> np.ndarray:
    """For each word, how many words from there on are found elsewhere in the same text too: the
    longer of the common prefixes with both neighbours in the suffix array. Values below
    ``MIN_PASSAGE`` are given as 0."""
    count = len(words.hashes)
    longest = np.zeros(count, dtype=np.int64)
    if count < 2:
        return longest
    stop = np.repeat(words.first[1:], words.counts)
    # Level k holds, for every place, a number shared by exactly those places of the same text whose
    # next 2**k words are equal. The text's number leads the first sort, so texts never mix.
    order = np.argsort((words.text_of.astype(np.uint64) << np.uint64(44)) | (words.hashes >> np.uint64(20)))
    keys = words.text_of[order], words.hashes[order]
    fresh = np.ones(count, dtype=bool)
    fresh[1:] = (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])
    group = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))
    level = np.empty(count, dtype=np.int64)
    level[order] = group
    levels, step = [level], 1
    while True:
        shared = ~fresh
        shared[:-1] |= ~fresh[1:]
        slots = np.flatnonzero(shared)
        if not len(slots):
            break
        places = order[slots]
        after = places + step
        inside = after < stop[places]
        follow = np.where(inside, level[np.minimum(after, count - 1)] + 1, 0)
        key = level[places] * np.int64(count + 1) + follow
        by = np.argsort(key, kind="stable")
        order[slots], key = places[by], key[by]
        fresh = fresh.copy()
        fresh[slots[1:]] = key[1:] != key[:-1]
        fresh[slots[0]] = True
        group = slots[np.maximum.accumulate(np.where(fresh[slots], np.arange(len(slots)), 0))]
        level = level.copy()
        level[order[slots]] = group
        levels.append(level)
        step *= 2
    base = MIN_PASSAGE.bit_length() - 1
    if len(levels) <= base:
        return longest
    left, right = order[:-1], order[1:]
    tied = levels[base][left] == levels[base][right]
    left, right = left[tied], right[tied]
    common = np.zeros(len(left), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < stop[left]) & (b < stop[right])
        equal = inside & (levels[k][np.minimum(a, count - 1)] == levels[k][np.minimum(b, count - 1)])
        common += equal * (1 << k)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def _covered(words: Words, longest: np.ndarray, least: int) -> np.ndarray:
    """Words of each text inside a repeated passage of ``least`` words or more."""
    start = np.flatnonzero(longest >= least)
    change = np.bincount(start, minlength=len(longest) + 1) - np.bincount(
        start + longest[start], minlength=len(longest) + 1)
    inside = np.append(0, np.cumsum(np.cumsum(change)[:-1] > 0))
    return inside[words.first[1:]] - inside[words.first[:-1]]


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    texts = len(words.first) - 1
    if not len(words.data):
        return np.zeros(texts, dtype=np.int64)
    text = words.data != 0x0A
    begins = text.copy()
    edge = np.zeros(len(words.data) + 1, dtype=bool)
    edge[words.bounds] = True
    begins[1:] &= ~text[:-1] | edge[1:-1]
    start = np.flatnonzero(begins)
    words_before = np.searchsorted(words.start, np.append(start, len(words.data)))
    filled = np.diff(words_before) > 0
    line = _hashes(words.data, text, start)[filled]
    owner = (np.searchsorted(words.bounds, start[filled], side="right") - 1)
    order = np.lexsort((line, owner))
    line, owner = line[order], owner[order]
    again = (line[1:] == line[:-1]) & (owner[1:] == owner[:-1])
    return np.bincount(owner[1:][again], minlength=texts)


def _profile(texts: pa.Array) -> dict[str, np.ndarray]:
    words = find_words(texts)
    inside = np.append(0, np.cumsum(((words.data & 0xC0) != 0x80)))
    chars = np.append(0, np.cumsum(inside[words.end] - inside[words.start])) if len(words.start) else np.zeros(1, int)
    symbols = np.append(0, np.cumsum(_SYMBOLS[words.data]))
    longest = repeated_prefixes(words)
    peak = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(peak, words.text_of, longest)
    return {
        "n_words": words.counts,
        "word_chars": chars[words.first[1:]] - chars[words.first[:-1]],
        "n_symbols": symbols[words.bounds[1:]] - symbols[words.bounds[:-1]],
        "n_dup_lines": _repeated_lines(words),
        "n_repeat_words": _covered(words, longest, 5),
        "covered_words": _covered(words, longest, MIN_PASSAGE),
        "longest_repeat": peak,
    }


_profile_column = per_text(_profile, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                     "n_repeat_words long, covered_words long, longest_repeat long")


def repetition_profile(text: ColumnOrName) -> Column:
    """Struct of a text's counts: words, their code points, symbols, repeated lines, words in
    repeated five-word passages, words in any repeated passage, and the longest such passage."""
    return _profile_column(text)


def base_failed(profile: Column) -> Column:
    """True for texts that are too short or hold too many repeated five-word passages."""
    return ((profile["n_words"] < MIN_WORDS)
            | (100 * profile["n_repeat_words"] > MAX_REPEATED_PERCENT * profile["n_words"]))


def passes(profile: Column) -> Column:
    """True for texts that pass the base rules and the limits on repeated passages."""
    return (~base_failed(profile)
            & (100 * profile["covered_words"] <= MAX_COVERED_PERCENT * profile["n_words"])
            & (profile["longest_repeat"] <= MAX_PASSAGE))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document of ``docs`` (``doc_id``, ``text``)."""
    profile = F.col("_profile")
    return (docs.select("doc_id", repetition_profile("text").alias("_profile"))
            .select("doc_id", "_profile.*", base_failed(profile).alias("base_failed"), passes(profile).alias("kept")))


def keep_unrepetitive(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns as they were."""
    return docs.where(passes(repetition_profile("text")))
