"""The distributed orderings agree with Spark's single-task windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import (
    dense_rank_within,
    lag_within,
    ntile_by,
    rank_by,
    row_number_within,
    with_running_sum,
    with_sequence,
)


def _frame(spark, n=500, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group and one hot value, plus NULLs, to exercise splits and ties.
        g = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "c", None])
        v = rng.choice([None, 5, 5, 5, 1, 2, 3, rng.randint(0, 50)])
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id long, g string, v int").repartition(7)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


def test_sequence_matches_row_number(spark):
    df = _frame(spark)
    order = [F.col("v").desc_nulls_first(), F.col("id")]
    got = with_sequence(df, order).select("id", "_seq").collect()
    want = df.select("id", (F.row_number().over(Window.orderBy(*order)) - 1).alias("_seq")).collect()
    assert _sorted(got) == _sorted(want)


def test_rank_and_ntile(spark):
    df = _frame(spark)
    got = rank_by(df, F.col("v").desc_nulls_first(), "v", [F.col("id")], "r").select("id", "r").collect()
    want = df.select("id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_first())).alias("r")).collect()
    assert _sorted(got) == _sorted(want)
    order = [F.col("v").desc_nulls_last(), F.col("id")]
    got = ntile_by(df, order, 4, "t").select("id", "t").collect()
    want = df.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("t")).collect()
    assert _sorted(got) == _sorted(want)


def test_grouped_row_number_lag_and_dense_rank(spark):
    df = _frame(spark)
    order = [F.col("v").desc_nulls_last(), F.col("id")]
    w = Window.partitionBy("g").orderBy(*order)
    got = row_number_within(df, ["g"], order, "rn").select("id", "rn").collect()
    want = df.select("id", F.row_number().over(w).alias("rn")).collect()
    assert _sorted(got) == _sorted(want)
    got = lag_within(df, ["g"], order, {"v": "pv", "id": "pid"}).select("id", "pv", "pid").collect()
    want = df.select("id", F.lag("v").over(w).alias("pv"), F.lag("id").over(w).alias("pid")).collect()
    assert _sorted(got) == _sorted(want)
    got = dense_rank_within(df, ["g"], F.col("v").desc_nulls_last(), "v", "d").select("id", "d").collect()
    want = df.select("id", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())).alias("d")).collect()
    assert _sorted(got) == _sorted(want)


def test_running_sum(spark):
    df = _frame(spark).withColumn("w", F.coalesce("v", F.lit(0)).cast("long"))
    order = [F.col("w").desc(), F.col("id")]
    got = with_running_sum(df, order, "w", "cum").select("id", "cum").collect()
    want = df.select("id", F.sum("w").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)).alias("cum")).collect()
    assert _sorted(got) == _sorted(want)
