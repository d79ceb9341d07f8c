"""A bitmap of fixed size that spares rows without a match the way through a join.

Later scans of the corpus need the texts of some documents only.  A sieve holds
one bit per hashed key, so its size is ``2**bits / 8`` bytes whatever the number
of keys, and can be given to every task.  It lets through every key that it was
made from and a few others; the join behind it settles those.  When keys fill
it up, it lets everything through: more rows reach the join, none is lost.

Each task marks its keys in a bitmap of its own and sends it on in compressed
parts, so a key that many rows repeat costs no more than its bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillroll.llm.text import mix

BITS = 26
PARTS_SCHEMA = "part int, bits binary"
_PARTS = 16


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


class Sieve:
    """Tells which keys may be among those that the sieve was made from."""

    def __init__(self, shared: Broadcast, bits: int):
        self.shared, self.bits = shared, bits

    def passes(self, keys: np.ndarray) -> np.ndarray:
        slots = _slots(keys, self.bits)
        return (self.shared.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    held = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in parts.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(held, pa.binary())], names=["part", "bits"])


def _unpacked(held: bytes, bits: int) -> np.ndarray:
    size = (1 << bits) // 8 // _PARTS
    return np.frombuffer(pa.decompress(held, size, "zstd", asbytes=True), np.uint8)


def marked(keys: Iterable[np.ndarray], bits: int = BITS) -> pa.RecordBatch:
    """The bitmap of all the keys of one task, as rows of ``PARTS_SCHEMA``."""
    held = np.zeros((1 << bits) // 8, np.uint8)
    for some in keys:
        slots = _slots(some, bits)
        np.bitwise_or.at(held, slots >> 3, np.uint8(1) << (slots & 7).astype(np.uint8))
    return _packed({i: part for i, part in enumerate(held.reshape(_PARTS, -1)) if part.any()})


def merged_sieve(parts: DataFrame, bits: int = BITS) -> Sieve:
    """One sieve from what ``marked`` made in many tasks."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, held in zip(batch.column("part").to_pylist(), batch.column("bits")):
                merged[part] = merged.get(part, np.uint8(0)) | _unpacked(held.as_py(), bits)
        yield _packed(merged)

    held = np.zeros((_PARTS, (1 << bits) // 8 // _PARTS), np.uint8)
    for row in parts.repartitionById(_PARTS, "part").mapInArrow(merge, PARTS_SCHEMA).collect():  # 2**bits / 8 bytes at most
        held[row["part"]] = _unpacked(bytes(row["bits"]), bits)
    return Sieve(parts.sparkSession.sparkContext.broadcast(held.ravel()), bits)


def make_sieve(keys: DataFrame, bits: int = BITS) -> Sieve:
    """A sieve of the only column of ``keys``, non-null longs; keys may repeat."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield marked((batch.column(0).to_numpy() for batch in batches), bits)

    return merged_sieve(keys.mapInArrow(mark, PARTS_SCHEMA), bits)
