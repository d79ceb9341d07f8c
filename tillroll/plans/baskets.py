"""What is bought together: rules between kinds of product, mined from whole baskets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.shop import read_clean_shop
from tillroll.session import checkpoint_root

ONE_IN = 500


def association_rules(baskets: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """antecedent, consequent, baskets, support, confidence and lift over an array column ``items``.

    A set of items is frequent if at least one in ``one_in`` baskets holds it.
    Frequent sets are grown from a tree of common prefixes, never from candidate
    combinations, and every one of two or more gives a rule per member.  Lift is
    one quotient of whole numbers, so both rules of a pair have the same.
    """
    checkpoint_root(baskets.sparkSession)
    baskets = baskets.select("items").where(F.size("items") > 0).checkpoint()
    total = baskets.count()
    # Just under the share, because the miner multiplies it by the count and rounds up; the exact test follows.
    mined = FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / one_in).fit(baskets).freqItemsets
    sets = mined.where(one_in * F.col("freq") >= total).select(F.array_sort("items").alias("items"), "freq").checkpoint()

    member = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    rules = member.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", F.col("freq").alias("baskets"))
    left = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_left"))
    right = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_right"))
    found = F.col("baskets").cast("double")
    return rules.join(left, "antecedent").join(right, "consequent").select(
        "antecedent",
        "consequent",
        "baskets",
        (found / F.lit(total)).alias("support"),
        (found / F.col("_left")).alias("confidence"),
        (found * F.lit(total) / (F.col("_left").cast("double") * F.col("_right"))).alias("lift"),
    )


def cross_sell_rules(spark: SparkSession, data_dir: str, one_in: int = ONE_IN) -> DataFrame:
    """Which product subcategories are bought along with which others, and how much more often than by chance.

    A basket is an order's distinct subcategories on clean lines that are no returns.
    """
    shop = read_clean_shop(spark, data_dir)
    kinds = shop.products.select("product_id", "subcategory")
    bought = shop.lines.where("quantity > 0").select("order_id", "product_id").join(kinds, "product_id")
    return association_rules(bought.groupBy("order_id").agg(F.collect_set("subcategory").alias("items")), one_in)
