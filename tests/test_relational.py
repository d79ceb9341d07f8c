"""Relational helpers: renames, safe casts, masks, heads and tails."""

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from tillroll.operators.relational import cast_columns, head_rows, mask_and_default, rename_columns, tail_rows


def test_rename_and_cast(spark):
    df = spark.createDataFrame([("1", "2.0", "x"), ("abc", "", "y")], ["Row ID", "Sub-Category", "Postal Code"])
    renamed = rename_columns(df, lower=True, keep=["Postal Code"])
    assert renamed.columns == ["row_id", "sub_category", "Postal Code"]
    typed = cast_columns(renamed, {"row_id": IntegerType(), "sub_category": IntegerType()})
    assert [tuple(r)[:2] for r in typed.collect()] == [(1, 2), (None, None)]
    assert cast_columns(df.select(F.lit("1.5").alias("v")), {"v": DoubleType()}).first().v == 1.5


def test_mask_and_default(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 2.0)], "sales double, margin double")
    got = [r.margin for r in mask_and_default(df, "margin", F.col("sales") == 0, 0.0).collect()]
    assert got == [0.0, 2.0]
    got = [r.margin for r in mask_and_default(df, "margin", F.col("sales") == 0).collect()]
    assert got == [None, 2.0]


def test_head_and_tail(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "id int").repartition(3)
    assert [r.id for r in head_rows(df, 3, [F.col("id")]).collect()] == [0, 1, 2]
    assert [r.id for r in tail_rows(df, 3, ["id"]).collect()] == [7, 8, 9]
