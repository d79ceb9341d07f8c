"""Orderings over whole tables without funnelling rows through one task.

Spark runs a window with no PARTITION BY, or one whose partition is a hot key,
in a single task.  These operators give the same answers with a plan whose
work spreads over the cluster, at the price of one shuffle:

1. range-partition the rows on the full sort key (which is made unique), so a
   value held by a third of the rows is still split across many tasks;
2. sort within partitions and, in one walk over the sorted rows, number them,
   note where each group or tied value starts and take the previous row's values;
3. write the result to the shared work folder, so every later branch sees the
   same partition boundaries even if executors are lost and work is redone;
4. add what earlier partitions hold from a table with one row per partition, a
   size bounded by the partition count, which is therefore safe to broadcast.

Ranks, row numbers, lags and tiles are then arithmetic on positions.  A group or
a tied value that spans partitions is carried from one to the next by that same
small table, so no row is ever joined to its group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.session import new_output_dir

SEQ = "_seq"
_MONO = "_mono"
_PART = "_part"
_ROW = "_row"
_RUN_ROW = "_run_row"
_BEFORE = "_before_"
_LOCAL_BITS = 33


def _as_cols(items: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _written(rows: DataFrame) -> DataFrame:
    folder = new_output_dir(rows.sparkSession, "ordered")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _laid_out(df: DataFrame, order: Sequence) -> DataFrame:
    """Range-partitioned, locally sorted rows with ``_mono``, their partition and place in it."""
    keys = _as_cols(order)
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(_MONO, F.monotonically_increasing_id())


def _small(table: DataFrame) -> DataFrame:
    """A table with one row per partition, worked out once and sent to every task."""
    return F.broadcast(table.sparkSession.createDataFrame(table.collect(), table.schema))


def _placed(written: DataFrame) -> DataFrame:
    """``_mono`` taken apart into ``_part`` and ``_row``."""
    place = F.col(_MONO).bitwiseAND((1 << _LOCAL_BITS) - 1)
    return written.withColumns({_PART: F.shiftright(_MONO, _LOCAL_BITS), _ROW: place}).drop(_MONO)


def _changes(column: pa.Array) -> np.ndarray:
    """Does each value but the first differ from the one before it?  NULL equals NULL."""
    now, before = column[1:], column[:-1]
    differs = pc.fill_null(pc.not_equal(now, before), False)
    return pc.or_(differs, pc.xor(pc.is_null(now), pc.is_null(before))).to_numpy(zero_copy_only=False)


def _walk(keys: Sequence[str], lags: Sequence[str]):
    """Add to sorted rows where, in their partition, their run of equal ``keys`` starts, and the row before's ``lags``."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, at, start = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            # Each column with the value before the batch in front; the very first row stands in for its own.
            column = lambda c: pa.concat_arrays([batch.column(c)[:1] if last is None else last.column(c), batch.column(c)])
            new = np.zeros(batch.num_rows, bool)
            for key in keys:
                new |= _changes(column(key))
            starts = np.maximum.accumulate(np.where(new, np.arange(at, at + batch.num_rows), start))
            before = [column(c)[:-1] for c in lags]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(starts), *before], names=[*batch.schema.names, _RUN_ROW, *(_BEFORE + c for c in lags)]
            )
            last, at, start = batch.slice(batch.num_rows - 1), at + batch.num_rows, int(starts[-1])

    return walk


def _with_run_starts(df: DataFrame, keys: Sequence[str], order: Sequence, lags: Sequence[str] = ()) -> DataFrame:
    """Add ``_seq``, ``_start``, the position of the first row with the same ``keys``, and the row before's ``lags``.

    ``order`` begins with ``keys``, so equal keys lie side by side.  A run that
    starts within a partition is found there; only a partition's first run can
    continue an earlier one, and its start comes from a table with one row per
    partition.
    """
    sorted_rows = _laid_out(df, order)
    added = [StructField(_RUN_ROW, LongType())] + [StructField(_BEFORE + c, df.schema[c].dataType) for c in lags]
    rows = _placed(_written(sorted_rows.mapInArrow(_walk(keys, lags), StructType(sorted_rows.schema.fields + added))))

    run = F.struct(*keys) if keys else F.lit(0)
    held = F.struct(*lags) if lags else F.lit(0)
    parts = rows.groupBy(F.col(_PART).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(run, _ROW).alias("_first"), F.max_by(run, _ROW).alias("_last"),
        F.max(_RUN_ROW).alias("_last_start"), F.max_by(held, _ROW).alias("_held"),
    )
    by_part = Window.orderBy("_p")
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.coalesce(F.lag("_n").over(by_part).isNotNull() & F.col("_first").eqNullSafe(F.lag("_last").over(by_part)), F.lit(False))
    offset = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    parts = parts.select("*", goes_on.alias("_goes_on"), offset.alias("_offset"), F.lag("_held").over(by_part).alias("_held_before"))
    own = F.when(~(F.col("_goes_on") & (F.col("_last_start") == 0)), F.col("_offset") + F.col("_last_start"))
    parts = parts.withColumn("_own", own).select(
        "_p", "_offset", "_held_before", F.when(F.col("_goes_on"), F.last("_own", ignorenulls=True).over(earlier)).alias("_carried")
    )
    carried = (F.col(_RUN_ROW) == 0) & F.col("_carried").isNotNull()
    return rows.join(_small(parts), F.col(_PART) == F.col("_p")).select(
        *df.columns,
        (F.col("_offset") + F.col(_ROW)).alias(SEQ),
        F.when(carried, F.col("_carried")).otherwise(F.col("_offset") + F.col(_RUN_ROW)).alias("_start"),
        *[F.when(F.col(_ROW) == 0, F.col("_held_before")[c]).otherwise(F.col(_BEFORE + c)).alias(_BEFORE + c) for c in lags],
    )


def _partition_offsets(rows: DataFrame, value: str | None = None) -> DataFrame:
    """One row per partition: its id, the rows (and value sum) in all earlier partitions."""
    sums = {"_offset": F.count(F.lit(1))} | ({"_sum_offset": F.sum(value)} if value else {})
    sizes = rows.groupBy(F.col(_PART).alias("_p")).agg(*[total.alias(name) for name, total in sums.items()])
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_p", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in sums])


def with_sequence(df: DataFrame, order: Sequence) -> DataFrame:
    """Add ``_seq``, the 0-based position of each row in ``order``.

    ``order`` must be a strict total order: end it with a unique key.
    """
    rows = _placed(_written(_laid_out(df, order)))
    joined = rows.join(_small(_partition_offsets(rows)), F.col(_PART) == F.col("_p"))
    return joined.select(*df.columns, (F.col(_ROW) + F.col("_offset")).alias(SEQ))


def with_running_sum(df: DataFrame, order: Sequence, value: str, name: str) -> DataFrame:
    """Add ``_seq`` and ``name``, the inclusive running sum of ``value`` in ``order``.

    ``order`` must be a strict total order; ``value`` should be exact (integer or
    decimal) so that the sum does not depend on the partitioning.
    """
    rows = _placed(_written(_laid_out(df, order)))
    in_part = Window.partitionBy(_PART).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, 0)
    staged = rows.withColumn("_local_sum", F.sum(value).over(in_part))
    joined = staged.join(_small(_partition_offsets(rows, value)), F.col(_PART) == F.col("_p"))
    return joined.select(
        *df.columns, (F.col(_ROW) + F.col("_offset")).alias(SEQ), (F.col("_local_sum") + F.col("_sum_offset")).alias(name)
    )


def row_number_within(df: DataFrame, group: Sequence[str], order: Sequence, name: str) -> DataFrame:
    """ROW_NUMBER() OVER (PARTITION BY group ORDER BY order), safe for hot groups.

    ``group + order`` must be a strict total order.
    """
    runs = _with_run_starts(df, group, [F.col(g).asc_nulls_first() for g in group] + list(order))
    return runs.select(*[F.col(c) for c in df.columns], (F.col(SEQ) - F.col("_start") + 1).cast("int").alias(name))


def lag_within(df: DataFrame, group: Sequence[str], order: Sequence, cols: dict[str, str]) -> DataFrame:
    """LAG(col) OVER (PARTITION BY group ORDER BY order) for each ``{col: name}``.

    ``group + order`` must be a strict total order.  The previous row is the one
    just before in the sorted rows, so no group is gathered into one task.
    """
    rows = _with_run_starts(df, group, [F.col(g).asc_nulls_first() for g in group] + list(order), list(cols))
    first = F.col(SEQ) == F.col("_start")
    return rows.select(*df.columns, *[F.when(~first, F.col(_BEFORE + c)).alias(name) for c, name in cols.items()])


def rank_by(df: DataFrame, value: Column, value_name: str, tiebreak: Sequence, name: str) -> DataFrame:
    """RANK() OVER (ORDER BY value) over the whole table.

    ``value`` carries its direction and NULL placement; ``tiebreak`` makes the
    order strict.  rank = 1 + position of the first row with the value.
    """
    runs = _with_run_starts(df, [value_name], [value] + list(tiebreak))
    return runs.select(*[F.col(c) for c in df.columns], (F.col("_start") + 1).cast("int").alias(name))


def dense_rank_within(
    df: DataFrame, group: Sequence[str], value: Column, value_name: str, name: str
) -> DataFrame:
    """DENSE_RANK() OVER (PARTITION BY group ORDER BY value), safe for large groups.

    Distinct (group, value) pairs are numbered in order; a pair's dense rank is
    its position minus the position of its group's first pair.
    """
    pinned = _written(df)
    pairs = pinned.select(*group, value_name).distinct()
    numbered = row_number_within(pairs, group, [value], "_dense")
    cond = F.lit(True)
    renamed = numbered.select(*[F.col(c).alias("_d_" + c) for c in list(group) + [value_name]], "_dense")
    for c in list(group) + [value_name]:
        cond = cond & pinned[c].eqNullSafe(renamed["_d_" + c])
    return pinned.join(renamed, cond).select(*[F.col(c) for c in df.columns], F.col("_dense").alias(name))


def ntile_by(df: DataFrame, order: Sequence, tiles: int, name: str) -> DataFrame:
    """NTILE(tiles) OVER (ORDER BY order) over the whole table.

    With n = tiles x q + r rows, the first r tiles hold q + 1 rows and the rest
    q, in order.  ``order`` must be a strict total order.
    """
    return ntiles_by(df, {name: order}, tiles)


def ntiles_by(df: DataFrame, orders: dict[str, Sequence], tiles: int) -> DataFrame:
    """Several NTILE columns, one per ``{name: order}``; each order must be strict."""
    out = df
    for name, order in orders.items():
        seq = with_sequence(out, order)
        n = seq.select(F.count(F.lit(1))).scalar()
        q = F.floor(n / tiles)
        r = n - q * tiles
        edge = r * (q + 1)
        tile = F.when(F.col(SEQ) < edge, F.floor(F.col(SEQ) / (q + 1)) + 1).otherwise(
            r + F.floor((F.col(SEQ) - edge) / q) + 1
        )
        out = seq.select(*[F.col(c) for c in out.columns], tile.cast("int").alias(name))
    return out
