"""Cleaning operators: de-duplication, fills, blank handling, rule-based splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.text import is_blank


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one of each exact repeated row (NULL equals NULL).

    Runs as a partial aggregation, so a row repeated a million times collapses
    inside each map task before the shuffle.
    """
    return df.dropDuplicates()


def fill_text(df: DataFrame, text: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Every NULL in a string column becomes ``text``; numeric NULLs stay NULL."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]
    return df.na.fill(text, subset=cols) if cols else df


def fill_nulls(df: DataFrame, defaults: dict) -> DataFrame:
    """Per-column defaults for NULLs, such as 0 for measures and 'Unknown' for labels."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()})


def replace_empty(df: DataFrame, cols: Sequence[str], text: str) -> DataFrame:
    """Exactly-empty text becomes ``text``; NULL and text of spaces stay."""
    return df.withColumns({c: F.when(F.col(c) == "", F.lit(text)).otherwise(F.col(c)) for c in cols})


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row if any listed column is NULL."""
    return df.na.drop(subset=list(cols))


def split_missing_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, rejected) by whether ``key`` is NULL or blank."""
    missing = is_blank(F.col(key))
    return df.filter(~missing), df.filter(missing)


def drop_zero_quantity(df: DataFrame, col: str = "quantity") -> DataFrame:
    """Drop quantity 0 and keep returns (negative) and unknown (NULL) quantities."""
    return df.filter(~F.col(col).eqNullSafe(0))


def drop_after(df: DataFrame, ts: Column, as_of: str) -> DataFrame:
    """Keep rows dated at or before ``as_of``; undatable rows go too."""
    return df.filter(ts <= F.lit(as_of).cast("timestamp_ntz"))


def broken_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """The names of the rules a row breaks, as an array (empty when the row is clean).

    A rule whose test is NULL counts as kept; pair it with a not-null rule.
    """
    return F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in rules]))
