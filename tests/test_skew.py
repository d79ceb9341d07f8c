"""A key holding a third of all rows is spread over many tasks, and results stay whole."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import ordering
from tillroll.operators.relational import with_group_totals


@pytest.fixture(autouse=True)
def separate_partitions(spark):
    """These tables are small: without this, few tasks would take all their partitions or files."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "24", "spark.sql.files.maxPartitionBytes": "16k"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _skewed(spark, n=30_000):
    # One customer holds a third of the rows; the rest are spread over many customers.
    return spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 997).cast("string"))).alias("customer_id"),
        (F.col("id") * 7919 % 1000).alias("amount"),
    )


def test_hot_group_is_split_across_range_partitions(spark):
    df = _skewed(spark)
    tagged = ordering._written(ordering._laid_out(df, [F.col("customer_id"), F.col("amount"), F.col("id")]))
    parts = tagged.filter(F.col("customer_id") == "hot").select(F.shiftright("_mono", 33).alias("p")).distinct().count()
    assert parts >= 3
    biggest = tagged.groupBy(F.shiftright("_mono", 33)).count().agg(F.max("count")).first()[0]
    assert biggest < df.count() / 3


def test_hot_group_row_numbers_and_lags_are_whole(spark):
    df = _skewed(spark, 9_000)
    order = [F.col("amount").desc(), F.col("id")]
    got = ordering.lag_within(df, ["customer_id"], order, {"id": "prev_id"})
    want = df.select("id", F.lag("id").over(Window.partitionBy("customer_id").orderBy(*order)).alias("prev_id"))
    assert got.count() == df.count()
    assert got.select("id", "prev_id").exceptAll(want).count() == 0
    numbered = ordering.row_number_within(df, ["customer_id"], order, "rn")
    hot = numbered.filter(F.col("customer_id") == "hot").agg(F.min("rn"), F.max("rn"), F.count(F.lit(1))).first()
    assert tuple(hot) == (1, 3000, 3000)


def test_final_tasks_hold_little_of_a_hot_group(spark):
    """Without broadcast joins of the rows, row numbers and ranks still leave a hot key spread out."""
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = _skewed(spark)
        numbered = ordering.row_number_within(df, ["customer_id"], [F.col("amount").desc(), F.col("id")], "n")
        ranked = ordering.rank_by(df, F.col("customer_id"), "customer_id", [F.col("id")], "n")
        for result in (numbered, ranked):
            hot = result.where("customer_id = 'hot'").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
            assert hot <= 2_500  # of 10,000
    finally:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_groups_get_their_totals_without_gathering_a_hot_one(spark):
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = _skewed(spark).withColumn("customer_id", F.when(F.col("id") != 5, F.col("customer_id"))).repartition(8)
        joined = with_group_totals(df, ["customer_id"], {"total": F.sum("amount"), "orders": F.count("*")})
        window = Window.partitionBy("customer_id")
        want = df.select("*", F.sum("amount").over(window).alias("total"), F.count("*").over(window).alias("orders"))
        assert joined.count() == df.count() and joined.exceptAll(want).count() == 0
        hot = joined.where("customer_id = 'hot'").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert hot <= 2_500  # of 10,000
    finally:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
