"""Profiling operators: shape, completeness, numeric summaries, repeated rows.

Each profile is one aggregation pass over the table (partial aggregation, no
collect), reshaped with ``stack`` into one row per column.  Exact quartiles use
the distributed global order instead of gathering a column into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType, ByteType

from tillroll.operators.ordering import SEQ, with_sequence

NUMERIC = (IntegerType, LongType, DoubleType, FloatType, ShortType, ByteType)


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: position, simple type name, row and column counts, non-NULL and NULL counts."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(cols)])
    pieces = ", ".join(
        f"{i + 1}, {_sql_string(c)}, {_sql_string(df.schema[c].dataType.simpleString())}, _n{i}" for i, c in enumerate(cols)
    )
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(cols)}, {pieces}) as (position, column_name, data_type, non_null)"),
        F.col("_rows").alias("row_count"),
    ).select(
        "table_name",
        F.col("position").cast("int"),
        "column_name",
        "data_type",
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.col("non_null").cast("bigint"),
        (F.col("row_count") - F.col("non_null")).cast("bigint").alias("nulls"),
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def _long_values(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One row per present (non-NULL, non-NaN) numeric value: (table_name, column_name, value)."""
    pieces = ", ".join(f"{_sql_string(c)}, cast(`{c}` as double)" for c in cols)
    long = df.select(F.expr(f"stack({len(cols)}, {pieces}) as (column_name, value)"))
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value")).select(
        F.lit(table).alias("table_name"), "column_name", "value"
    )


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _with_all_columns(stats: DataFrame, spark, tables: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Keep columns with no present value: count 0 and every statistic NULL."""
    names = spark.createDataFrame([(t, c) for t, cols in tables for c in cols], "table_name string, column_name string")
    return names.join(stats, ["table_name", "column_name"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    )


QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def numeric_profile(frames: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation) and max.

    Quartile p of n values lies at position p x (n - 1) of the sorted values; the
    two neighbouring values are found by position in one distributed sort of
    (column, value), through a broadcast table of at most six positions per column.
    """
    tables = [(t, numeric_columns(df)) for t, df in frames]
    longs = [_long_values(df, t, cols) for (t, df), (_, cols) in zip(frames, tables) if cols]
    long = longs[0]
    for part in longs[1:]:
        long = long.unionByName(part)
    spark = long.sparkSession
    moments = _moments(long)
    # A row id breaks ties, so a value held by many rows still spreads over range partitions.
    long = long.withColumn("_row", F.monotonically_increasing_id())
    order = [F.col("table_name"), F.col("column_name"), F.col("value"), F.col("_row")]
    seq = with_sequence(long, order).withColumnRenamed(SEQ, "_seq")
    starts = seq.groupBy("table_name", "column_name").agg(F.min("_seq").alias("_start"), F.count(F.lit(1)).alias("_n"))
    picks = []
    for name, p in QUARTILES:
        pos = F.lit(p) * (F.col("_n") - 1)
        lo = F.floor(pos)
        picks.append(
            starts.select(
                "table_name", "column_name", F.lit(name).alias("_q"), (pos - lo).alias("_frac"),
                (F.col("_start") + lo).alias("_lo"), (F.col("_start") + F.ceil(pos)).alias("_hi"),
            )
        )
    wanted = picks[0]
    for part in picks[1:]:
        wanted = wanted.unionByName(part)
    needed = wanted.select(F.col("_lo").alias("_at")).unionByName(wanted.select(F.col("_hi").alias("_at"))).distinct()
    values = seq.join(needed, seq["_seq"] == needed["_at"], "left_semi").select(F.col("_seq").alias("_at"), "value")
    lo_v = values.select(F.col("_at").alias("_lo"), F.col("value").alias("_vlo"))
    hi_v = values.select(F.col("_at").alias("_hi"), F.col("value").alias("_vhi"))
    q = wanted.join(lo_v, "_lo").join(hi_v, "_hi").select(
        "table_name", "column_name", "_q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("_v")
    )
    quart = q.groupBy("table_name", "column_name").pivot("_q", [n for n, _ in QUARTILES]).agg(F.first("_v"))
    stats = moments.join(quart, ["table_name", "column_name"], "left")
    return _with_all_columns(stats, spark, tables).select(
        "table_name", "column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def numeric_profile_approx(frames: Sequence[tuple[str, DataFrame]], accuracy: int = 10000) -> DataFrame:
    """Like :func:`numeric_profile` with quartiles from ``percentile_approx``.

    Each quartile is a present value whose rank is within count / ``accuracy``
    of the exact rank; all statistics come from one aggregation pass.
    """
    tables = [(t, numeric_columns(df)) for t, df in frames]
    longs = [_long_values(df, t, cols) for (t, df), (_, cols) in zip(frames, tables) if cols]
    long = longs[0]
    for part in longs[1:]:
        long = long.unionByName(part)
    stats = long.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [p for _, p in QUARTILES], accuracy).alias("_q"),
        F.max("value").alias("max"),
    )
    stats = stats.select("*", *[F.col("_q")[i].alias(n) for i, (n, _) in enumerate(QUARTILES)]).drop("_q")
    return _with_all_columns(stats, long.sparkSession, tables).select(
        "table_name", "column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def duplicate_profile(df: DataFrame, table: str) -> DataFrame:
    """Total rows, distinct rows (every column compared, NULL equal to NULL) and repeats."""
    distinct = df.distinct().select(F.count(F.lit(1))).scalar()
    return df.agg(F.count(F.lit(1)).alias("total_rows")).select(
        F.lit(table).alias("table_name"),
        "total_rows",
        distinct.alias("distinct_rows"),
        (F.col("total_rows") - distinct).alias("repeated_rows"),
    )
