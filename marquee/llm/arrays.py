"""Vectorised text handling inside Arrow tasks: byte views, words, hashes.

Texts of a batch are seen as one byte array with row offsets, so splitting and
hashing cost a few numpy passes and no Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

#: Blank characters that separate words: space and 0x09 to 0x0D.
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SYMBOL = np.random.default_rng(20_240_131).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_KEPT_POWERS = CHUNK_BYTES + 1
_powers: list[np.ndarray] = []


def _powers_of(base: int, n: int) -> np.ndarray:
    step = np.full(n, base, dtype=np.uint64)
    step[0] = 1
    return np.multiply.accumulate(step)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each.

    Those for a usual chunk are kept; a longer text's are freed with it.
    """
    if n > _KEPT_POWERS:
        return _powers_of(_BASE, n), _powers_of(_INVERSE, n)
    if not _powers:
        _powers.extend((_powers_of(_BASE, _KEPT_POWERS), _powers_of(_INVERSE, _KEPT_POWERS)))
    return _powers[0], _powers[1]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective 64-bit finaliser; different seeds give independent values."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of any stretch of a symbol array in constant time each."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = powers(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * up[: len(symbols)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of ``length`` symbols, by its start."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n] + np.uint64(length))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text.

    A longer text makes a chunk of its own.
    """
    for batch in batches:
        ends = byte_view(batch.column(column))[1][1:]
        row = 0
        while row < batch.num_rows:
            begin = ends[row - 1] if row else 0
            upto = max(row + 1, int(np.searchsorted(ends, begin + limit, "right")))
            yield batch.slice(row, upto - row)
            row = upto


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the row offsets; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def byte_symbols(raw: np.ndarray) -> np.ndarray:
    return _SYMBOL[raw]


class Words:
    """Words of a column: maximal runs without blanks, numbered over all rows.

    ``start`` and ``end`` are byte positions, ``hash`` one value per word,
    ``offsets`` the first word of each row, and ``stretch`` hashes any bytes.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.raw, self.rows = byte_view(texts)
        raw = _LOWER[self.raw] if lower else self.raw
        blank = _BLANK[raw]
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[self.rows] = True
        before, after = edge.copy(), edge
        before[1:] |= blank
        after[:-1] |= blank
        word = ~blank
        self.start = np.flatnonzero(word & before[:-1])
        self.end = np.flatnonzero(word & after[1:]) + 1
        self.offsets = np.searchsorted(self.start, self.rows)
        self.stretch = Rolling(_SYMBOL[raw])
        self.hash = self.stretch(self.start, self.end)

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.offsets))


def distinct_shingles(words: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each row: values sorted within rows, and row offsets.

    A row with fewer words than ``length`` has its whole sequence as the only
    shingle; a row without words has none.
    """
    counts = np.diff(words.offsets)
    rolled = Rolling(words.hash)
    full = np.maximum(counts - length + 1, 0)
    row = np.repeat(np.arange(len(counts)), full)
    first = np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full) + words.offsets[row]
    value = rolled(first, first + length)
    short = np.flatnonzero((counts > 0) & (counts < length))
    row = np.concatenate([row, short])
    value = np.concatenate([value, rolled(words.offsets[short], words.offsets[short + 1])])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    row, value = row[new], value[new]
    return value, np.searchsorted(row, np.arange(len(counts) + 1))
