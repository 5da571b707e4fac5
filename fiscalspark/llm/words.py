"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are handled in slices of a few megabytes, so
a task's memory does not depend on how many texts a batch has. One text is never
divided: hashing its words takes some 40 bytes of memory for each of its own, so a
text of 50 MB needs about 2 GB.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
SLICE_ROWS = 20_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_FOLDED_VALUES = BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    p = np.full(n, base % 2**64, np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()


@dataclass
class Words:
    """``text``: index of each word's text; ``start`` and ``end``: its bytes; ``first``: each text's first word."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, bounds, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[bounds[0]:bounds[-1]], bounds - bounds[0])


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``SLICE_BYTES`` at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            n = max(1, min(SLICE_ROWS, int(np.searchsorted(ends, before + SLICE_BYTES, "right")) - at))
            yield batch.slice(at, n)
            at += n


def find_words(texts: Texts) -> Words:
    """Places of all words."""
    letters = ~_SPACE[texts.data]
    begins, ends = letters.copy(), letters.copy()
    begins[1:] &= ~letters[:-1]
    ends[:-1] &= ~letters[1:]
    edges = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(letters))]
    begins[edges] = letters[edges]
    ends[edges - 1] = letters[edges - 1]
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, texts.bounds)
    return Words(np.repeat(np.arange(len(texts)), np.diff(first)), start, np.flatnonzero(ends) + 1, first)


def hash_words(texts: Texts, words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``fold_case`` takes A-Z as a-z."""
    n = len(texts.data)
    totals = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else BYTE_VALUES)[texts.data] * powers(BASE, n), out=totals[1:])
    return mix((totals[words.end] - totals[words.start]) * powers(BASE_INVERSE, n + 1)[words.start])


def hash_windows(hashes: np.ndarray, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of each run of ``width`` words within one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(BASE, width + 1)[1:]):
        total += hashes[k:k + n] * factor
    inside = np.flatnonzero(words.text[:n] == words.text[width - 1:])
    return inside, mix(total[inside])


def keyed(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One sortable value for each (text, hash): 16 bits of text index over 48 of hash."""
    return (text.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))


def distinct(keys: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of ``keyed`` in order, and where each text's begin (one more entry than texts)."""
    keys = np.sort(keys)
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    return keys, np.searchsorted(keys >> np.uint64(48), np.arange(texts + 1))
