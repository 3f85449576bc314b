"""Long repeats found by way of anchors, and a count-min sketch of the anchors.

Every stretch of ``length`` symbols holds pieces of ``piece`` symbols; the one
with the least hash is its anchor.  Neighbouring stretches mostly share an
anchor, so there are far fewer anchors than stretches, and equal stretches have
equal anchors: a stretch can only recur if its anchor does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import Rolling, chunks, mix

_PLACE = 31  # bits of a position; the rest of a key orders pieces by hash
_CELLS = 1 << 16
#: A sketch row has at most two to this power cells, 128 MB as bits; a full sketch only lets more through.
MAX_BITS = 30


class Runs(NamedTuple):
    """Neighbouring stretches with one anchor: first start, how many, and hashes of anchor and whole run."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray
    rolled: Rolling

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(*(x[chosen] for x in self[:4]), self.rolled)


def anchored(symbols: np.ndarray, rows: np.ndarray, length: int, piece: int) -> Runs:
    """Runs of all stretches of ``length`` symbols that lie within one row."""
    n, rolled = len(symbols), Rolling(symbols)
    if n < length:
        none = np.zeros(0, dtype=np.int64)
        return Runs(none, none, none.view(np.uint64), none.view(np.uint64), rolled)
    hashes = rolled.every(piece)
    least = (hashes >> np.uint64(_PLACE) << np.uint64(_PLACE)) | np.arange(len(hashes), dtype=np.uint64)
    width, step = length - piece + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[: step - width], least[width - step :])
    at = (least & np.uint64((1 << _PLACE) - 1)).astype(np.int64)
    ends = rows[1:-1]
    crossing = np.zeros(len(at) + 1, dtype=np.int64)
    np.add.at(crossing, np.clip(ends - length + 1, 0, len(at)), 1)
    np.add.at(crossing, np.clip(ends, 0, len(at)), -1)
    at[np.cumsum(crossing[:-1]) > 0] = -1
    start = np.flatnonzero(np.diff(at, prepend=-2))
    count = np.diff(start, append=len(at))
    inside = at[start] >= 0
    start, count = start[inside], count[inside]
    return Runs(start, count, hashes[at[start]], rolled(start, start + count + length - 1), rolled)


def _cells(values: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(values, 11 + row) >> np.uint64(64 - bits)).astype(np.int64)


def sketch_repeats(docs: DataFrame, runs_of: Callable[[pa.RecordBatch], Runs], expected: int) -> tuple[int, np.ndarray]:
    """Count-min sketch of all anchors, reduced to which cells were counted at least twice.

    Tasks send the cells they hit, at most twice each, by block of cells; blocks
    are added up in Spark.  Returns the cell bits and two packed rows of flags,
    whose size follows the ``expected`` number of anchors up to MAX_BITS.
    """
    bits = min(max(17, (4 * expected).bit_length()), MAX_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate([np.zeros(0, np.uint64), *(runs_of(b).anchor for b in chunks(batches))])
        for row in (0, 1):
            cells = np.sort(_cells(values, row, bits))
            third = np.zeros(len(cells), dtype=bool)
            third[2:] = cells[2:] == cells[:-2]
            cells = cells[~third]
            starts = np.flatnonzero(np.diff(cells // _CELLS, prepend=-1))
            parts = np.split((cells % _CELLS).astype(np.uint16), starts[1:]) if len(starts) else []
            yield pa.record_batch([pa.array((row << 32) + cells[starts] // _CELLS), pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist()):
                hit = np.minimum(np.bincount(np.frombuffer(cells, np.uint16), minlength=_CELLS), 2).astype(np.uint8)
                total[block] = np.minimum(total[block] + hit, 2) if block in total else hit
        yield pa.record_batch([pa.array(total, pa.int64()), pa.array([np.packbits(t > 1).tobytes() for t in total.values()], pa.binary())], ["block", "cells"])

    kind = "block long, cells binary"
    flags = np.zeros((2, (1 << bits) // 8), dtype=np.uint8)
    merged = docs.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind)
    for block, cells in merged.toLocalIterator():  # at most the packed rows
        at = (block & 0xFFFFFFFF) * _CELLS // 8
        flags[block >> 32, at : at + _CELLS // 8] = np.frombuffer(cells, np.uint8)
    return bits, flags


def counted_twice(sketch: tuple[int, np.ndarray], values: np.ndarray) -> np.ndarray:
    """False only for values that certainly occur once."""
    bits, flags = sketch
    often = np.ones(len(values), dtype=bool)
    for row in (0, 1):
        cell = _cells(values, row, bits)
        often &= (flags[row][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
    return often


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n symbols lie in a stretch of ``length`` from one of the starts."""
    edge = np.bincount(starts, minlength=n + 1)[: n + 1].astype(np.int64)
    edge -= np.bincount(starts + length, minlength=n + 1)[: n + 1]
    return np.cumsum(edge[:n]) > 0


def marked_starts(marks: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Symbol positions from a column of (at, mask) lists: bit i of a mask marks at + i in its row."""
    lists = marks.fill_null([])
    flat = lists.flatten()
    sizes = np.diff(lists.offsets.to_numpy())
    at = flat.field("at").to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(rows[:-1], sizes)
    mask = flat.field("mask").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.concatenate([np.zeros(0, np.int64)] + [at[(mask >> np.uint64(i) & np.uint64(1)).astype(bool)] + i for i in range(64)])
