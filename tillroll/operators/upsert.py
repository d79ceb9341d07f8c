"""Type-1 upserts without a table format: compute the merged table, write it anew.

A change batch overwrites every column of the customers it names and inserts
new ones; untouched rows stay.  When several batches are applied in order, a
key ends with its row from the highest batch that holds it.  Both forms are one
partial aggregation per key (``max_by`` on the batch number), so a key held by
a large share of rows never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is largest in ``order`` (then in all columns)."""
    cols = df.columns
    rest = [c for c in cols if c not in order]
    best = F.max_by(F.struct(*cols), F.struct(*order, *rest))
    return df.groupBy(*keys).agg(best.alias("_row")).select("_row.*")


def merge_upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Type-1 merge of one batch: changed keys take the change row, new keys are inserted."""
    kept = target.join(changes.select(key).distinct(), key, "left_anti")
    return kept.unionByName(changes.select(*target.columns))


def apply_batches(target: DataFrame, changes: DataFrame, key: str, batch: str) -> DataFrame:
    """Apply change batches in ascending ``batch`` order as successive type-1 merges.

    Equivalent to keeping, per key, its row from the highest batch that holds
    it, else its target row.  Rows of one batch and key must be identical copies.
    """
    cols = target.columns
    staged = target.select(*cols, F.lit(None).cast(changes.schema[batch].dataType).alias(batch)).unionByName(
        changes.select(*cols, batch)
    )
    winner = F.max_by(F.struct(*cols), F.coalesce(F.col(batch), F.lit(-(2**31))))
    return staged.groupBy(key).agg(winner.alias("_row")).select("_row.*")


def batch_audit(target: DataFrame, changes: DataFrame, key: str, batch: str) -> DataFrame:
    """Per batch: rows, keys updated and inserted, target keys untouched, table size after.

    A key is updated by batch b when it was in the target or in an earlier batch,
    else inserted.  The size before batch b is the target's key count plus the
    inserts of earlier batches, a running sum over one row per batch.
    """
    batches = changes.dropDuplicates()
    keys = target.select(key, F.lit(0).alias("_first")).unionByName(batches.select(key, F.col(batch).alias("_first")))
    first = keys.groupBy(key).agg(F.min("_first").alias("_first"))
    per_batch = batches.join(first, key).groupBy(batch).agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(F.col("_first") < F.col(batch)).alias("updated"),
        F.count_if(F.col("_first") == F.col(batch)).alias("inserted"),
    )
    base = target.select(key).distinct().select(F.count(F.lit(1))).scalar()
    earlier = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    before = base + F.coalesce(F.sum("inserted").over(earlier), F.lit(0))
    audit = per_batch.withColumn("_before", before)
    return audit.select(
        F.col(batch).cast("int").alias("batch_id"),
        "batch_rows",
        "updated",
        "inserted",
        (F.col("_before") - F.col("updated")).alias("untouched"),
        (F.col("_before") + F.col("inserted")).alias("total_after"),
    ).orderBy("batch_id")
