"""Compact exchange of hashed keys between tasks.

Probing every window or segment of a corpus makes many more keys than words of
payload would allow as rows.  Each task therefore packs the keys of a few
megabytes of text into one row per bucket, with the ids of their owners written
once per run, and every bucket is one shuffle partition.  The receiving task
sorts its keys as one array; partitions are sized by
``spark.sql.shuffle.partitions``, as for any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "bucket int, kind int, owners binary, runs binary, numbers binary, keys binary"
SLICE_BYTES = 2 << 20


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of every value, byte by byte, so that equal high bytes compress away."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _unplanes(raw: np.ndarray, width: int) -> np.ndarray:
    wide = np.zeros((8, len(raw) // width), np.uint8)
    wide[:width] = raw.reshape(width, -1)
    return wide.T.copy().view("<u8").ravel()


def packed(
    kind: int, bucket: np.ndarray, owner: np.ndarray, number: np.ndarray | None, key: np.ndarray, width: int = 8
) -> pa.RecordBatch:
    """One row per bucket from one entry per key; entries of an owner should follow one another.

    ``number`` goes with each entry: a place below 2**32, any 64 bits as unsigned
    integers, or nothing, which arrives as 0; ``key`` keeps its lowest ``width`` bytes.
    """
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    bucket, owner, key = bucket[order], owner[order], key[order]
    number = None if number is None else number[order]
    edges = np.concatenate(([0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)])) if len(bucket) else np.zeros(1, int)
    rows = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        mine = owner[start:end]
        runs = np.concatenate(([0], np.flatnonzero(np.diff(mine)) + 1))
        if number is None:
            steps = b""
        elif number.dtype == np.uint64:
            steps = _planes(number[start:end], 8)
        else:  # places ascend, so their steps compress well
            steps = _planes(np.diff(number[start:end].astype(np.int64), prepend=0) & 0xFFFFFFFF, 4)
        rows.append((
            int(bucket[start]), kind, mine[runs].astype("<i8").tobytes(),
            _planes(np.diff(np.append(runs, len(mine))), 4), steps, _planes(key[start:end], width),
        ))
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
    columns = list(zip(*rows)) or [()] * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], names=["bucket", "kind", "owners", "runs", "numbers", "keys"]
    )


def unpacked(batches: list[pa.RecordBatch], kind: int, width: int = 8, places: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owners, numbers and keys of all entries of one kind; ``places`` tells how the numbers were sent.

    The rows are read where they lie, into arrays made for the whole bucket.
    """
    rows = []
    for batch in batches:
        columns = [batch.column(c) for c in ("owners", "runs", "numbers", "keys")]
        for i in np.flatnonzero(batch.column("kind").to_numpy() == kind).tolist():
            rows.append([np.frombuffer(column[i].as_buffer(), np.uint8) for column in columns])
    total = sum(len(row[3]) for row in rows) // width
    owners, keys = np.empty(total, np.int64), np.empty(total, np.uint64)
    numbers = np.zeros(total, np.int64 if places else np.uint64)
    end = 0
    for held, runs, number, key in rows:
        start, end = end, end + len(key) // width
        owners[start:end] = np.repeat(held.view("<i8"), _unplanes(runs, 4).astype(np.int64))
        keys[start:end] = _unplanes(key, width)
        if len(number):
            numbers[start:end] = np.cumsum(_unplanes(number, 4)) & np.uint64(0xFFFFFFFF) if places else _unplanes(number, 8)
    return owners, numbers, keys


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts the keys, where each run of equal keys starts, and how long it is."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return order, starts, np.diff(np.append(starts, len(keys)))


def bucket_count(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def exchange(
    rows: DataFrame,
    send: Callable[[Iterator[pa.RecordBatch], int], Iterator[pa.RecordBatch]],
    receive: Callable[[list[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Send packed rows to their buckets, then hand each bucket to ``receive`` as a whole."""
    buckets = bucket_count(rows)
    return received(rows.mapInArrow(lambda batches: send(batches, buckets), SCHEMA), receive, schema)


def received(sent: DataFrame, receive: Callable[[list[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Hand each bucket of rows that are packed already to ``receive`` as a whole."""
    return sent.repartitionById(bucket_count(sent), "bucket").mapInArrow(lambda batches: receive(list(batches)), schema)
