"""Returned units traced to the purchases they came from, oldest purchase first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import net_value
from tillroll.plans.shop import read_clean_shop
from tillroll.session import checkpoint_root

GROUP = ("customer_id", "product_id")
BLOCK = 1024
_LINE_ORDER = ("order_ts", "item_id", "quantity", "unit_price", "discount_percent")


def _counted(lines: DataFrame) -> DataFrame:
    """The lines of groups with a return, with what had been bought, sent back and left unmatched.

    Adds ``_bought``, ``_returned``: units up to and with the line; ``_short_before``
    and ``_short``: returned units that found no purchase, before and with the line.
    Returns never reach later purchases, so the shortfall is the lowest balance of
    bought less returned units so far, if that is below zero.
    """
    by_day = Window.partitionBy(*GROUP, "_day").orderBy(*_LINE_ORDER)
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    units = F.col("quantity").cast("long")
    checkpoint_root(lines.sparkSession)
    lines = (
        lines.where("quantity <> 0")
        .select(*GROUP, *_LINE_ORDER, F.to_date("order_ts").alias("_day"))
        .repartition(*GROUP, "_day")
        .withColumn("_balance", F.sum(units).over(upto))
        .withColumn("_up", F.sum(F.greatest(units, F.lit(0))).over(upto))
        .withColumn("_low", F.min("_balance").over(upto))
        .withColumn("_low_before", F.min("_balance").over(before))
        .checkpoint()
    )

    # A customer's days with a product are few however many lines they hold, so totals are carried from day to day.
    days = lines.groupBy(*GROUP, "_day").agg(
        F.sum(units).alias("_net"), F.sum(F.greatest(units, F.lit(0))).alias("_buys"), F.min("_balance").alias("_day_low")
    )
    earlier = Window.partitionBy(*GROUP).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        days.withColumn("_returns", F.sum(F.col("_buys") - F.col("_net")).over(Window.partitionBy(*GROUP)))
        .where("_returns > 0")
        .withColumn("_net_before", F.coalesce(F.sum("_net").over(earlier), F.lit(0)))
        .withColumn("_up_before", F.coalesce(F.sum("_buys").over(earlier), F.lit(0)))
        .withColumn("_lowest_before", F.min(F.col("_net_before") + F.col("_day_low")).over(earlier))
        .select(*GROUP, "_day", "_net_before", "_up_before", "_lowest_before")
    )

    def short(low: str) -> Column:
        return -F.least(F.lit(0), F.col("_lowest_before"), F.col("_net_before") + F.col(low))

    bought = F.col("_up_before") + F.col("_up")
    return lines.join(days, [*GROUP, "_day"]).select(
        *GROUP,
        *_LINE_ORDER,
        bought.alias("_bought"),
        (bought - F.col("_net_before") - F.col("_balance")).alias("_returned"),
        short("_low_before").alias("_short_before"),
        short("_low").alias("_short"),
    )


def match_returns(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per return line and purchase line it takes units from, and one for its unmatched units.

    ``lines`` holds customer_id, product_id, order_ts, item_id, quantity, unit_price
    and discount_percent.  The units a customer bought of a product stand in one
    queue, and matched returns take them from its head: both purchases and returns
    are ranges of places in it, and a return comes from the purchases it overlaps.
    Ranges meet in blocks of ``block`` places, each its own join key, so neither a
    hot customer nor a best-seller is compared in one task.
    """
    counted = _counted(lines).checkpoint()
    price = [F.col(c) for c in ("unit_price", "discount_percent")]

    def in_blocks(ranges: DataFrame, start: str, end: str) -> DataFrame:
        blocks = F.sequence(F.floor(F.col(start) / block), F.floor((F.col(end) - 1) / block))
        return ranges.where(F.col(start) < F.col(end)).withColumn("_block", F.explode(blocks))

    purchases = counted.where("quantity > 0").select(
        *GROUP,
        F.col("item_id").alias("purchase_item_id"),
        (F.col("_bought") - F.col("quantity")).alias("_from"),
        F.col("_bought").alias("_to"),
        net_value(F.lit(1), *price).alias("_paid"),
    )
    returns = counted.where("quantity < 0").select(
        *GROUP,
        F.col("item_id").alias("return_item_id"),
        (F.col("_returned") + F.col("quantity") - F.col("_short_before")).alias("_first"),
        (F.col("_returned") - F.col("_short")).alias("_last"),
        (F.col("_short") - F.col("_short_before")).alias("_unmatched"),
        net_value(F.lit(1), *price).alias("_refund"),
    )
    start, end = F.greatest("_from", "_first"), F.least("_to", "_last")
    matched = (
        in_blocks(purchases, "_from", "_to")
        .join(in_blocks(returns, "_first", "_last"), [*GROUP, "_block"])
        .where((start < end) & (F.floor(start / block) == F.col("_block")))  # ranges that share blocks meet once
        .withColumn("units", end - start)
    )
    unmatched = returns.where("_unmatched > 0").select(
        "*", F.lit(None).cast("string").alias("purchase_item_id"), F.col("_unmatched").alias("units"), F.lit(None).cast("double").alias("_paid")
    )
    columns = [
        "return_item_id",
        "purchase_item_id",
        *GROUP,
        "units",
        (F.col("units") * F.col("_refund")).cast("double").alias("refund"),
        (F.col("units") * F.col("_paid")).cast("double").alias("paid"),
    ]
    return matched.select(*columns).unionByName(unmatched.select(*columns))


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned unit of the clean shop with the purchase it came from, its refund and the price paid."""
    return match_returns(read_clean_shop(spark, data_dir).lines)
