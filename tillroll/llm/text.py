"""Byte-level text helpers for code that runs on Arrow batches inside Spark tasks.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.  Words
and runs of words are named by 64-bit hashes, computed for a whole text at once
from a running polynomial sum: the hash of a span is the difference of two sums
scaled back to the span's start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# One random 64-bit value per byte, from a fixed seed so that every task hashes alike.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)


class _Powers:
    """Powers of an odd factor modulo 2**64, extended when a longer text comes."""

    def __init__(self, factor: int):
        self.factor, self.values = np.uint64(factor), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            factors = np.full(max(n, 1 << 16), self.factor)
            factors[0] = 1
            self.values = np.multiply.accumulate(factors)
        return self.values[:n]


_UP, _DOWN = _Powers(_STEP), _Powers(_STEP_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def running_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _UP.upto(len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end) of the sequence behind ``sums``."""
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(sums))[starts])


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of one text, given as its UTF-8 bytes."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], IS_WORD[text], [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def word_hashes(text: np.ndarray) -> np.ndarray:
    starts, ends = word_spans(text)
    return span_hashes(running_sums(_BYTE_VALUES[text]), starts, ends)


def byte_sums(text: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` names any span of the text's bytes."""
    return running_sums(_BYTE_VALUES[text])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = running_sums(words)
    return mix((sums[size:] - sums[:n]) * _DOWN.upto(n))


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's UTF-8 bytes as a view of the Arrow buffer; a null text is empty."""
    for start, end, data in _spans(column):
        yield data[start:end]


def _spans(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1].tolist()
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    for start, end in zip(offsets, offsets[1:]):
        yield start, end, data


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice hold about ``limit`` bytes, one text at least."""
    for batch in batches:
        first, held = 0, 0
        for i, (start, end, _) in enumerate(_spans(batch.column(column))):
            if held and held + end - start > limit:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += end - start
        if first < batch.num_rows:
            yield batch.slice(first)
