"""Clothing listing catalog: cleaning and simple listing queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money
from tillroll.functions.text import parse_price_text
from tillroll.operators.cleaning import fill_text
from tillroll.operators.relational import tail_rows
from tillroll.session import new_output_dir
from tillroll.sources.files import sink_csv
from tillroll.sources.tables import read_table

MISSING_TEXT = "Not Available"
STAR_LEVELS = (5, 4, 3, 2, 1)
_VOTE = r'\{\s*"([1-5])"\s*:\s*(\d+)\s*\}'  # one star level with its votes, such as {"5": 12}
_VOTES = rf"^\s*\[\s*{_VOTE}(\s*,\s*{_VOTE})*\s*\]\s*$"


def purchase_quantity(product_id: Column) -> Column:
    """A purchase quantity from 1 to 5, derived from the listing key so every run agrees."""
    return (F.pmod(product_id, F.lit(5)) + 1).cast("int")


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Fill missing text, parse the price text, add a quantity and the line total.

    No listing is removed.  Numeric NULLs stay NULL; a price that is not plain
    decimal text after removing rupee signs, commas and quotes becomes NULL.
    """
    filled = fill_text(catalog, MISSING_TEXT, exclude=["final_price"])
    price = parse_price_text(F.col("final_price"))
    quantity = purchase_quantity(F.col("product_id"))
    return filled.withColumns({"final_price": price, "quantity": quantity}).withColumn(
        "total_amount", F.col("final_price") * F.col("quantity")
    )


def catalog_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned catalog, also exported as a header CSV under ``out_dir``."""
    out = out_dir or new_output_dir(spark, "catalog-clean")
    cleaned = clean_catalog(read_table(spark, data_dir, "catalog_listings"))
    sink_csv(cleaned, f"{out}/catalog_csv")
    return cleaned


def catalog_top_rated(spark: SparkSession, data_dir: str, floor: float = 4) -> DataFrame:
    """Listings rated strictly above ``floor``, with the raw price text."""
    catalog = read_table(spark, data_dir, "catalog_listings")
    return catalog.filter(F.col("rating") > floor).select("product_id", "title", "rating", "ratings_count", "final_price")


def catalog_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` listings by product id, as stored."""
    return tail_rows(read_table(spark, data_dir, "catalog_listings"), n, ["product_id"])


def star_votes(c: Column, level: int) -> Column:
    """Votes for one star level in JSON such as ``[{"5": 12}, {"4": 3}]``; text of any other form has none."""
    found = F.regexp_extract_all(c, F.lit(_VOTE.replace("[1-5]", str(level))), 2)
    votes = F.aggregate(found, F.lit(0).cast("long"), lambda total, n: total + F.coalesce(n.try_cast("long"), F.lit(0)))
    return F.when(c.rlike(_VOTES), votes).otherwise(F.lit(0))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, star votes and mean price per seller."""
    price = money(parse_price_text(F.col("final_price")))
    stars = {f"stars_{n}": F.sum(star_votes(F.col("amount_of_stars"), n)) for n in STAR_LEVELS}
    per_seller = read_table(spark, data_dir, "catalog_listings").groupBy(
        F.coalesce("seller_name", F.lit(MISSING_TEXT)).alias("seller_name")
    ).agg(
        F.count(F.lit(1)).alias("listings"), *[votes.alias(name) for name, votes in stars.items()],
        F.count(price).alias("priced_listings"), F.sum(price).alias("_prices"),
    )
    votes = sum((F.col(name) for name in stars), F.lit(0))
    levels = sum((F.col(f"stars_{n}") * n for n in STAR_LEVELS), F.lit(0))
    return per_seller.select(
        "seller_name", "listings", *stars, F.try_divide(levels, votes).alias("mean_stars"),
        "priced_listings", F.try_divide(F.col("_prices").cast("double"), F.col("priced_listings")).alias("mean_price"),
    )
