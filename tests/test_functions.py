"""Column rules: dates, names, emails, prices, classes, percent text."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions.dates import standardize_timestamp, text_changed
from tillroll.functions.money import net_value, percent_text, signed_percent_text
from tillroll.functions.text import is_valid_email, parse_price_text, title_case
from tillroll.plans.flat_sales import revenue_band, revenue_class


def _col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.out for r in df.select(fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_standardize_timestamp_shapes(spark):
    got = _col(spark, ["03-04-2025", "2025-6-1", "31-02-2025", "  ", None, "2024-02-30 10:00:00", " 2025-01-02 3:04:05\t", "2065-01-01"], standardize_timestamp)
    assert got == [
        dt.datetime(2025, 4, 3), dt.datetime(2025, 6, 1), None, None, None, None,
        dt.datetime(2025, 1, 2, 3, 4, 5), dt.datetime(2065, 1, 1),
    ]


def test_changed_flag(spark):
    df = spark.createDataFrame([("2025-01-02 03:04:05",), ("2025-1-2 3:4:5",), ("N/A",), (None,)], "raw string")
    ts = standardize_timestamp(F.col("raw"))
    assert [r.c for r in df.select(text_changed(F.col("raw"), ts).alias("c")).collect()] == [False, True, True, False]


def test_title_case(spark):
    got = _col(spark, ["  two-way t-bar (3-pack) 4k\t", "sMaRT série", None, "USB-C CABLE"], title_case)
    assert got == ["Two-Way T-Bar (3-Pack) 4K", "Smart Série", None, "Usb-C Cable"]
    again = _col(spark, got, title_case)
    assert again == got


def test_email_rule(spark):
    # Made-up addresses for the test.
    values = ["a.b@example.com", "zoë.x@example.com", " a@example.com", "a@example", "aexample.com", None, "a@b.c\n"]
    assert _col(spark, values, is_valid_email) == [True, True, False, False, False, False, False]


def test_price_text(spark):
    got = _col(spark, ['"₹1,250.50"', "₹240", "Rs. 450.00", None, "abc"], parse_price_text)
    assert got == [1250.5, 240.0, None, None, None]


def test_revenue_class_and_band(spark):
    assert _col(spark, [100.0, 500.0, None, 99.99], revenue_class, "double") == ["Medium", "High", "High", "Low"]
    assert _col(spark, [100.0, 500.0, None, 1000.0], revenue_band, "double") == ["Low", "Medium", "Low", "High"]


def test_percent_text(spark):
    df = spark.createDataFrame([(50.0,), (33.33,), (-12.5,), (0.0,), (100.0,)], "v double")
    got = [r.t for r in df.select(percent_text(F.col("v")).alias("t")).collect()]
    assert got == ["50.0%", "33.33%", "-12.5%", "0.0%", "100.0%"]
    got = [r.t for r in df.select(signed_percent_text(F.col("v")).alias("t")).collect()]
    assert got == ["+50.00%", "+33.33%", "-12.50%", "+0.00%", "+100.00%"]


def test_net_is_exact(spark):
    df = spark.createDataFrame([(3, 0.1, 10.0), (-1, 50.0, 0.0), (2, 100.0, 110.0)], "q int, p double, d double")
    got = [float(r.n) for r in df.select(net_value(F.col("q"), F.col("p"), F.col("d")).alias("n")).collect()]
    assert got == [0.27, -50.0, -20.0]


def test_wall_clock_seconds_ignore_daylight_saving(spark):
    from tillroll.functions.dates import wall_seconds_between

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-05-28 12:28:27", "2026-03-08 02:56:50")], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        # 284 calendar days minus 9:31:37 on the clock; the spring-forward hour does not count.
        assert df.select(wall_seconds_between(F.col("a"), F.col("b"))).first()[0] == 284 * 86400 - 34297
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
