"""Which columns of a table determine which others, and how many rows stand against it.

Every value is named by a 64-bit hash, so that rows are short arrays of numbers.
Each task counts the pairs of values of every two columns in its own rows and
sends each distinct pair once, packed by pair of columns and hash; what arrives is
merged, turned into one entry per value for either direction, and merged again by
value.  So neither a frequent value nor a column of keys gathers in one task, and
a group holds about ``GROUP_ROWS`` entries whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tillroll.operators.cleaning import dedup_rows
from tillroll.session import checkpoint_root

CHUNK_ROWS = 1 << 18  # rows whose pairs are counted at once
GROUP_ROWS = 1 << 21
_PAIRS = "i int, j int, part int, a binary, b binary, n binary"
_VALUES = "of int, on int, part int, value binary, kinds binary, most binary, n binary"
_FOUND = "of int, on int, values long, conflicts long, exceptions long"


def _name(df: DataFrame, name: str) -> Column:
    """A hash that is equal where the value is, NULL for NULL; both zeros of a double are one value."""
    value = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)
    return F.when(value.isNotNull(), F.xxhash64(value.cast("string")))


def _runs(*ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal entries starts."""
    changed = np.zeros(max(0, len(ordered[0]) - 1), bool)
    for column in ordered:
        changed |= column[1:] != column[:-1]
    return np.concatenate(([0], np.flatnonzero(changed) + 1)) if len(ordered[0]) else np.zeros(0, np.int64)


def _by_part(key: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple]:
    """The columns as bytes, cut by the part that each key belongs to."""
    if parts == 1:
        yield 0, *(c.tobytes() for c in columns)
        return
    part = ((key.view(np.uint64) >> np.uint64(20)) % np.uint64(parts)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    columns = [c[order] for c in columns]
    for p in np.flatnonzero(np.diff(edges)).tolist():
        yield p, *(c[edges[p] : edges[p + 1]].tobytes() for c in columns)


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def _entries(table: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), np.int64)


def _count_pairs(columns: list[pa.Array], parts: int) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of values of every two columns, with how many rows hold them."""
    coded = []
    for column in columns:
        known = column.is_valid().to_numpy(zero_copy_only=False)
        values, codes = np.unique(column.fill_null(0).to_numpy(), return_inverse=True)
        coded.append((known, values, codes.astype(np.int64)))
    for i, (known, left, high) in enumerate(coded):
        rows = []
        for j, (also_known, right, low) in enumerate(coded[i + 1 :], i + 1):
            keys = np.sort((high * len(right) + low)[known & also_known])
            starts = _runs(keys)
            a, b = np.divmod(keys[starts], len(right))
            a, b, n = left[a], right[b], np.diff(np.append(starts, len(keys)))
            rows += [(i, j, *sent) for sent in _by_part(a * 31 + b, parts, a, b, n)] if len(n) else []
        yield _rows(rows, _PAIRS)


def _merge_pairs(table: pa.Table, parts: int) -> pa.Table:
    """Both columns' values, each with the kinds of values it occurs with, its rows, and those of the most frequent kind."""
    i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
    a, b, n = (_entries(table, c) for c in ("a", "b", "n"))
    order = np.lexsort((b, a))
    a, b, n = a[order], b[order], n[order]
    starts = _runs(a, b)
    a, b, n = a[starts], b[starts], np.add.reduceat(n, starts)
    rows = []
    for of, on, value in ((i, j, a), (j, i, b)):
        order = np.argsort(value, kind="stable")
        value, held = value[order], n[order]
        starts = _runs(value)
        kinds = np.diff(np.append(starts, len(value)))
        sums = (value[starts], kinds, np.maximum.reduceat(held, starts), np.add.reduceat(held, starts))
        rows += [(of, on, *sent) for sent in _by_part(sums[0], parts, *sums)]
    return pa.Table.from_batches([_rows(rows, _VALUES)])


def _judge_values(table: pa.Table) -> pa.Table:
    """How many values there are, how many have several kinds, and the rows outside the most frequent kind."""
    value, kinds, most, n = (_entries(table, c) for c in ("value", "kinds", "most", "n"))
    order = np.argsort(value, kind="stable")
    starts = _runs(value[order])
    kinds, n = (np.add.reduceat(c[order], starts) for c in (kinds, n))
    against = n - np.maximum.reduceat(most[order], starts)
    found = (table.column("of")[0].as_py(), table.column("on")[0].as_py(), len(starts), int((kinds > 1).sum()), int(against.sum()))
    return pa.Table.from_batches([_rows([found], _FOUND)])


def column_dependencies(df: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per ordered pair of different columns, over the distinct rows where neither is NULL.

    ``conflicting_values`` are the determinant's values that occur with several
    values of the dependent; ``exceptions`` is the fewest rows to leave out so
    that none does.  Two of n values share a hash with a chance of n**2 / 2**65.
    """
    checkpoint_root(df.sparkSession)
    names = df.columns
    values = dedup_rows(df).select(*[_name(df, c).alias(f"c{i}") for i, c in enumerate(names)]).checkpoint()
    parts = -(-max(1, values.count()) // group_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= CHUNK_ROWS:
                yield from _count_pairs(pa.Table.from_batches(held).combine_chunks().columns, parts)
                held, size = [], 0
        if size:
            yield from _count_pairs(pa.Table.from_batches(held).combine_chunks().columns, parts)

    pairs = values.mapInArrow(count, _PAIRS)
    by_value = pairs.groupBy("i", "j", "part").applyInArrow(lambda table: _merge_pairs(table, parts), _VALUES)
    judged = by_value.groupBy("of", "on", "part").applyInArrow(_judge_values, _FOUND)
    found = judged.groupBy("of", "on").agg(*[F.sum(c).alias(f"_{c}") for c in ("values", "conflicts", "exceptions")])
    every = df.sparkSession.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(names) for j, b in enumerate(names) if i != j],
        "of int, on int, determinant string, dependent string",
    )
    conflicts = F.coalesce("_conflicts", F.lit(0))
    return every.join(found, ["of", "on"], "left").select(
        "determinant",
        "dependent",
        F.coalesce("_values", F.lit(0)).alias("determinant_values"),
        conflicts.alias("conflicting_values"),
        F.coalesce("_exceptions", F.lit(0)).alias("exceptions"),
        (conflicts == 0).alias("holds"),
    )
