"""Schema rule checks over the raw shop tables, run as whole-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.constraints import key_violations, missing_parents, not_null_rules, row_rule_violations
from tillroll.plans.shop import CUSTOMER_TYPES, ORDER_STATUSES
from tillroll.sources.tables import read_shop

# Raw table, short name, key column.
SHOP_KEYS = (("customers", "customer_id"), ("products", "product_id"), ("orders", "order_id"), ("lines", "item_id"))
RELATIONSHIPS = (
    "orders.customer_id to customers",
    "order_lines.order_id to orders",
    "order_lines.product_id to products",
)


def _frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = read_shop(spark, data_dir)
    return {"customers": raw.customers, "products": raw.products, "orders": raw.orders, "lines": raw.lines}


def shop_row_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken row rule: NOT NULL columns, allowed sets, non-negative prices, discount range.

    A NULL value breaks only its not-null rule.
    """
    frames = _frames(spark, data_dir)
    extra = {
        "customers": [("customer_type in set", ~F.col("customer_type").isin(*CUSTOMER_TYPES))],
        "products": [("cost_price >= 0", F.col("cost_price") < 0)],
        "orders": [("status in set", ~F.col("status").isin(*ORDER_STATUSES))],
        "lines": [
            ("unit_price >= 0", F.col("unit_price") < 0),
            ("discount_percent 0 to 100", ~F.col("discount_percent").between(0, 100)),
        ],
    }
    parts = [
        row_rule_violations(df, name, df.columns[0], not_null_rules(df) + extra[name]) for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one raw row, and a count of NULL keys, per shop table."""
    frames = _frames(spark, data_dir)
    parts = [key_violations(frames[name], name, key) for name, key in SHOP_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw child rows whose non-NULL reference names no parent, for the three relationships."""
    f = _frames(spark, data_dir)
    return (
        missing_parents(f["orders"], "order_id", "customer_id", f["customers"], "customer_id", RELATIONSHIPS[0])
        .unionByName(missing_parents(f["lines"], "item_id", "order_id", f["orders"], "order_id", RELATIONSHIPS[1]))
        .unionByName(missing_parents(f["lines"], "item_id", "product_id", f["products"], "product_id", RELATIONSHIPS[2]))
    )
