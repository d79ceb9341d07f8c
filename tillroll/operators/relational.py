"""Relational helpers: projections, renames, safe casts, ordered heads and tails, grouped totals."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from tillroll.functions.money import money, r2


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in that order."""
    return df.select(*cols)


def snake_name(name: str, lower: bool = False, keep: Sequence[str] = ()) -> str:
    """Spaces and hyphens become underscores; optionally lower-cased (names in ``keep`` stay)."""
    if name in keep:
        return name
    out = re.sub(r"[ \-]", "_", name)
    return out.lower() if lower else out


def rename_columns(df: DataFrame, lower: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Rename every column with :func:`snake_name`."""
    return df.withColumnsRenamed({c: snake_name(c, lower, keep) for c in df.columns if snake_name(c, lower, keep) != c})


def safe_cast(c: Column, to: DataType) -> Column:
    """Cast text to a number; text that does not parse becomes NULL instead of failing.

    Whole-number targets go through a decimal first, so ``'2.0'`` reads as 2.
    """
    if isinstance(to, IntegralType):
        return c.try_cast("decimal(38,10)").try_cast(to)
    return c.try_cast(to)


def cast_columns(df: DataFrame, types: dict[str, DataType]) -> DataFrame:
    return df.withColumns({name: safe_cast(F.col(name), t) for name, t in types.items()})


def mask_and_default(df: DataFrame, col: str, condition: Column, default=None) -> DataFrame:
    """Set ``col`` to NULL where ``condition`` holds, then optionally fill with ``default``."""
    masked = F.when(condition, F.lit(None)).otherwise(F.col(col))
    return df.withColumn(col, masked if default is None else F.coalesce(masked, F.lit(default)))


def with_group_totals(df: DataFrame, keys: Sequence[str], totals: dict[str, Column], hot_share: int = 1000) -> DataFrame:
    """Add each group's totals to all its rows, wherever they lie.

    A group that holds more than one in ``hot_share`` rows is not gathered: there
    are at most ``hot_share`` such groups, so their totals go to every task.  The
    rest is joined by key.  NULL keys form a group.
    """
    per_group = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *[total.alias(name) for name, total in totals.items()])
    is_hot = F.col("_rows") * hot_share > per_group.select(F.sum("_rows")).scalar()

    def named(groups: DataFrame, prefix: str) -> tuple[DataFrame, Column]:
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(prefix + k)) for k in keys])
        return groups.select([F.col(c).alias(prefix + c) for c in groups.columns]), same

    hot, in_hot = named(per_group.where(is_hot), "_h_")
    others, in_other = named(per_group.where(~is_hot), "_o_")
    # Rows of hot groups have their totals by now: a number of their own spreads them over the second join.
    alone = F.when(F.col("_h__rows").isNotNull(), F.monotonically_increasing_id() + 1).otherwise(0)
    marked = df.join(F.broadcast(hot), in_hot, "left").withColumn("_alone", alone)
    # Always 0, as counts are positive; a literal would be dropped from the join's keys.
    joined = marked.join(others.withColumn("_none", F.least("_o__rows", F.lit(0))), in_other & (F.col("_alone") == F.col("_none")), "left")
    return joined.select(*df.columns, *[F.coalesce("_h_" + name, "_o_" + name).alias(name) for name in totals])


def head_rows(df: DataFrame, n: int, order: Sequence) -> DataFrame:
    """The first n rows in ``order`` (end it with a unique key for a stable cut)."""
    return df.orderBy(*order).limit(n)


def tail_rows(df: DataFrame, n: int, cols: Sequence[str]) -> DataFrame:
    """The last n rows in ascending order of ``cols``, returned in that order."""
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in cols]).limit(n).orderBy(*cols)


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Multi-key sort in mixed directions with explicit NULL placement in each key."""
    return df.orderBy(*keys)


def total_by(df: DataFrame, key: str, measure: str, name: str | None = None) -> DataFrame:
    """Exact grouped sum of a measure, rounded to cents, largest first."""
    out = name or f"total_{measure}"
    return df.groupBy(key).agg(r2(F.sum(money(measure))).alias(out)).orderBy(F.col(out).desc_nulls_last())


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
