"""Vectorised word scanning and rolling hashes over Arrow string columns.

Texts are scanned as UTF-8 bytes.  All separators are ASCII, so no multi-byte
character is ever cut.  Work proceeds in slabs of bounded size, which keeps
memory proportional to the number of words and not to a multiple of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])

SLAB_BYTES = 1 << 17
_POSITIONS = 1 << 16
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_random = np.random.default_rng(20)
_BYTE_VALUES = _random.integers(1, _MASK, 256, dtype=np.uint64)
_BYTE_POWERS = powers(int(_random.integers(1, _MASK, dtype=np.uint64)) | 1, _POSITIONS)
_WORD_BASE = int(_random.integers(1, _MASK, dtype=np.uint64)) | 1
_WORD_BASE_INVERSE = pow(_WORD_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes separate words, and the value each other byte adds to a word's hash."""

    separator: np.ndarray
    values: np.ndarray


def alphabet(separators: bytes = BLANKS, fold_case: bool = False) -> Alphabet:
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    values = _BYTE_VALUES.copy()
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[is_separator] = 0
    return Alphabet(is_separator, values)


PLAIN = alphabet()


@dataclass(frozen=True)
class Words:
    """The words of several texts in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and ``ends``
    are byte positions in ``data``, the joined texts.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One polynomial hash for each word, slab by slab."""
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + SLAB_BYTES, "right")))
        begin, end = starts[done], ends[upto - 1]
        at = starts[done:upto] - begin
        place = np.arange(end - begin) - np.repeat(at, np.diff(at, append=end - begin))
        terms = values[data[begin:end]] * _BYTE_POWERS[place & (_POSITIONS - 1)]
        if upto == done + 1 and len(place) > _POSITIONS:  # a word longer than the table of powers
            terms *= (place // _POSITIONS * 2 + 1).astype(np.uint64)
        hashes[done:upto] = np.add.reduceat(terms, at)
        done = upto
    return mix(hashes + (ends - starts).astype(np.uint64))


def scan(texts: pa.Array, letters: Alphabet = PLAIN) -> Words:
    """Find and hash the words of every text."""
    data, at = text_bytes(texts)
    inside = ~letters.separator[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, _hash_words(data, starts, ends, letters.values), np.searchsorted(starts, at))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` consecutive words, one per position that has room for them."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(_WORD_BASE, n), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * powers(_WORD_BASE_INVERSE, n - width + 1))


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """True at each position of ``rolling`` whose words all belong to one text."""
    n = int(first[-1])
    room = np.zeros(max(n - width + 1, 0), bool)
    whole = first[1:] - width + 1
    marks = np.zeros(n + 1, np.int32)
    long_enough = whole > first[:-1]
    np.add.at(marks, first[:-1][long_enough], 1)
    np.add.at(marks, whole[long_enough], -1)
    room[:] = np.cumsum(marks)[: len(room)] > 0
    return room


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of ``column``, or one longer text."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
        pa.default_memory_pool().release_unused()  # workers live on between stages
