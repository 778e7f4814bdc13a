"""Words of many texts at once, found in the raw UTF-8 bytes of an Arrow column with NumPy.

A word is a longest run of bytes other than the six ASCII blanks (space, tab to carriage return),
so non-ASCII text is never split. Everything here works on a whole batch of texts without a Python
loop over words, which is what keeps the text operators affordable on large corpora.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

ColumnOrName = Column | str

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Odd multiplier of the polynomial word hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (one-to-one), so that every output bit depends on all input bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a batch: where each starts and ends in ``data``, its 64-bit hash, and for text
    ``i`` the range ``first[i]:first[i + 1]`` of its words."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self, chosen: np.ndarray) -> list[str]:
        """The chosen words as strings."""
        low, size = self.start[chosen], self.end[chosen] - self.start[chosen]
        bounds = np.append(0, np.cumsum(size))
        data = self.data[np.repeat(low - bounds[:-1], size) + np.arange(bounds[-1])]
        return pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(bounds), pa.py_buffer(data)).to_pylist()

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the bounds of each text in them. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def find_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Words of every text of ``column``; ``lower`` folds the letters A-Z first."""
    data, bounds = text_bytes(column)
    if lower:
        data = LOWER[data]
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, bounds, none, none, np.zeros(len(bounds), dtype=np.int64), none.astype(np.uint64))
    inside = ~BLANK[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, bounds)
    return Words(data, bounds, start, end, first, _hashes(data, inside, start))


def find_segments(data: np.ndarray, bounds: np.ndarray, begins: np.ndarray) -> Words:
    """Texts cut at every place where ``begins`` is true, without a gap. Each text must begin with a cut."""
    start = np.flatnonzero(begins)
    return Words(data, bounds, start, np.append(start[1:], len(data))[:len(start)], np.searchsorted(start, bounds),
                 _hashes(data, np.ones(len(data), dtype=bool), start))


def cut_long(words: Words, longest: int) -> Words:
    """The same words, those of more than ``longest`` bytes cut into runs of that many bytes."""
    pieces = -(-(words.end - words.start) // longest)
    if not len(pieces) or pieces.max() == 1:
        return words
    before = np.append(0, np.cumsum(pieces))
    rank = np.arange(before[-1]) - np.repeat(before[:-1], pieces)
    start = np.repeat(words.start, pieces) + rank * longest
    end = np.minimum(start + longest, np.repeat(words.end, pieces))
    return Words(words.data, words.bounds, start, end, before[words.first],
                 _hashes(words.data, ~BLANK[words.data], start))


def totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of a per-word array (one or more columns) for each text; 0 for texts without words."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), dtype=values.dtype)
    filled = np.flatnonzero(first[1:] > first[:-1])
    if len(filled):
        out[filled] = np.add.reduceat(values, first[filled], axis=0)
    return out


def distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Index of one word of each kind, and for every word the number of its kind."""
    order = np.argsort(words.hashes)
    ranked = words.hashes[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    kind = np.empty(len(order), dtype=np.int64)
    kind[order] = np.cumsum(fresh) - 1
    return order[fresh], kind


def _hashes(data: np.ndarray, inside: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word: bytes weighted by a power of their place, summed per word and
    divided by the power of the word's own place. Cut in blocks so that the tables stay in cache."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    out, block, at = np.empty(len(start), dtype=np.uint64), 1 << 18, 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(start, low + block)))
        high = start[to] if to < len(start) else len(data)
        size = int(high - low)
        values = (data[low:high].astype(np.uint64) + np.uint64(1)) * inside[low:high]
        values *= _power_table(_BASE, size)[:size]
        place = start[at:to] - low
        out[at:to] = np.add.reduceat(values, place) * _power_table(_INVERSE, size)[place]
        at = to
    return mix(out)


def text_runs(texts: pa.Array, most_bytes: int = 2 << 20) -> Iterator[pa.Array]:
    """Cut a text array into runs that hold about ``most_bytes`` at most (a longer single text stays
    whole), to bound the memory of what is computed from them."""
    _, bounds = text_bytes(texts)
    for at, to in run_ranges(bounds, most_bytes):
        yield texts.slice(at, to - at)


def run_ranges(bounds: np.ndarray, most_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """The same cut, as ranges of row numbers."""
    at, rows = 0, len(bounds) - 1
    while at < rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, side="right")) - 1)
        yield at, to
        at = to


def per_text(compute: Callable[[pa.Array], dict[str, np.ndarray]], fields: str,
             most_bytes: int = 2 << 20) -> Callable[[ColumnOrName], Column]:
    """A column function from a text column to a struct of ``fields`` (such as ``"a long, b double"``).

    ``compute`` gets an Arrow array of texts and returns an array per field. It is called on runs of
    texts of about ``most_bytes`` at most, whatever the size of Spark's batches."""
    kind = StructType()
    for field in fields.split(","):
        name, of = field.split()
        kind = kind.add(name, ArrayType(DoubleType()) if of == "array<double>" else of)
    names = kind.names

    @F.arrow_udf(kind)
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for run in text_runs(texts, most_bytes):
                values = compute(run)
                parts.append(pa.StructArray.from_arrays([pa.array(values[n]) for n in names], names))
            yield pa.concat_arrays(parts) if parts else pa.StructArray.from_arrays(
                [pa.array(v) for v in compute(texts).values()], names)

    return column
