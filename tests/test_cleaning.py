"""Cleaning operators on small inputs with NULLs and repeated keys."""

from tillroll.operators.cleaning import drop_nulls, fill_nulls, fill_text, replace_empty
from tillroll.operators.upsert import dedup_by_key


def test_drop_and_fill(spark):
    df = spark.createDataFrame(
        [(1, None, None, 2.0), (2, "x", "", None), (3, "y", " ", 1.0)], "id int, a string, b string, v double"
    )
    assert sorted(r.id for r in drop_nulls(df, ["a"]).collect()) == [2, 3]
    filled = fill_text(df, "Not Available")
    assert [(r.a, r.b, r.v) for r in filled.orderBy("id").collect()] == [
        ("Not Available", "Not Available", 2.0), ("x", "", None), ("y", " ", 1.0)
    ]
    defaults = fill_nulls(df, {"v": 0.0, "a": "Unknown"})
    assert [(r.a, r.v) for r in defaults.orderBy("id").collect()] == [("Unknown", 2.0), ("x", 0.0), ("y", 1.0)]
    replaced = replace_empty(df, ["b"], "Unknown")
    assert [r.b for r in replaced.orderBy("id").collect()] == [None, "Unknown", " "]


def test_dedup_by_key_keeps_the_latest_row(spark):
    df = spark.createDataFrame(
        [(1, "old", 1), (1, "new", 2), (2, "only", 1), (2, "only", 1)], "k int, name string, version int"
    )
    got = sorted(tuple(r) for r in dedup_by_key(df, ["k"], ["version"]).collect())
    assert got == [(1, "new", 2), (2, "only", 1)]
