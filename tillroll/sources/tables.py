"""Raw retail tables as the jobs receive them.

Each table is one Parquet dataset named after the table inside a data folder.
Reads are lazy: Catalyst prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = ("shop_customers", "shop_products", "shop_orders", "order_lines")
RETAIL_TABLES = SHOP_TABLES + (
    "flat_sales",
    "customer_master",
    "customer_updates",
    "catalog_listings",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawShop:
    """The four raw web-shop tables."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame


def read_shop(spark: SparkSession, data_dir: str) -> RawShop:
    return RawShop(
        customers=read_table(spark, data_dir, "shop_customers"),
        products=read_table(spark, data_dir, "shop_products"),
        orders=read_table(spark, data_dir, "shop_orders"),
        lines=read_table(spark, data_dir, "order_lines"),
    )
