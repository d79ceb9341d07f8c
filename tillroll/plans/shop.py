"""Web-shop cleaning: standardise, validate and quarantine the four raw tables.

The clean shop (kept customers, products, orders and lines) is what every shop
report reads.  Rules are checked parent to child: an order survives only if its
customer survived, a line only if its order and product survived.  Each check
is a left join that brings the parent's attributes along, so the kept lines
already carry everything a fact row needs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import standardize_timestamp, text_changed
from tillroll.functions.money import net_value
from tillroll.functions.text import is_blank, is_valid_email, title_case
from tillroll.operators.cleaning import broken_rules, dedup_rows, drop_after, drop_zero_quantity, split_missing_key
from tillroll.session import new_output_dir
from tillroll.sources.files import path_exists, sink_parquet
from tillroll.sources.tables import RawShop, read_shop, read_table

# End of trading: orders dated later are future-dated typos.
AS_OF = "2026-06-30 23:59:59"
CUSTOMER_TYPES = ("REGULAR", "PREMIUM", "VIP")
ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")


def _not_null(df: DataFrame, cols) -> list:
    return [(f"{c} not null", F.col(c).isNull()) for c in cols]


def annotate_customers(customers: DataFrame) -> DataFrame:
    """Distinct customer rows with ``_broken``, the rules each breaks."""
    c = dedup_rows(customers)
    rules = _not_null(c, c.columns) + [
        ("customer_type in set", ~F.col("customer_type").isin(*CUSTOMER_TYPES)),
    ]
    return c.withColumn("_broken", broken_rules(rules))


def annotate_products(products: DataFrame) -> DataFrame:
    """Distinct product rows, names title-cased, with the rules each breaks."""
    p = dedup_rows(products).withColumn("product_name", title_case(F.col("product_name")))
    rules = _not_null(p, p.columns) + [("cost_price >= 0", F.col("cost_price") < 0)]
    return p.withColumn("_broken", broken_rules(rules))


def annotate_orders(orders: DataFrame, kept_customers: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Distinct orders with ``order_ts``, customer attributes and broken rules."""
    o = dedup_rows(orders).withColumn("order_ts", standardize_timestamp(F.col("order_date")))
    known = kept_customers.select(
        F.col("customer_id").alias("_cid"), "customer_name", "customer_type", "registration_date", F.lit(True).alias("_known")
    )
    o = o.join(known, F.col("customer_id") == F.col("_cid"), "left").drop("_cid")
    rules = [
        ("order_id not null", F.col("order_id").isNull()),
        ("customer_id not blank", is_blank(F.col("customer_id"))),
        ("customer_id known", F.col("_known").isNull()),
        ("order_date valid", F.col("order_ts").isNull()),
        ("order_date not after as_of", F.col("order_ts") > F.lit(as_of).cast("timestamp_ntz")),
        ("status in set", ~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))),
        ("region_code not null", F.col("region_code").isNull()),
    ]
    return o.withColumn("_broken", broken_rules(rules)).drop("_known")


def line_value_rules() -> Column:
    """The rules that a line's own values break."""
    return broken_rules([
        ("item_id not null", F.col("item_id").isNull()),
        ("quantity not null", F.col("quantity").isNull()),
        ("unit_price not null", F.col("unit_price").isNull()),
        ("discount_percent not null", F.col("discount_percent").isNull()),
        ("unit_price >= 0", F.col("unit_price") < 0),
        ("discount_percent 0 to 100", ~F.col("discount_percent").between(0, 100)),
    ])


def annotate_lines(lines: DataFrame, kept_orders: DataFrame, kept_products: DataFrame) -> DataFrame:
    """Distinct lines joined to their kept order and product, with broken rules."""
    li = dedup_rows(lines)
    attrs = [c for c in ORDER_COLUMNS + ["customer_name", "customer_type"] if c != "order_id" and c in kept_orders.columns]
    orders = kept_orders.select(F.col("order_id").alias("_oid"), *attrs)
    products = kept_products.select(F.col("product_id").alias("_pid"), "product_name", "category")
    li = li.join(orders, F.col("order_id") == F.col("_oid"), "left").join(
        products, F.col("product_id") == F.col("_pid"), "left"
    )
    parents = [("order_id known", F.col("_oid").isNull()), ("product_id known", F.col("_pid").isNull())]
    return li.withColumn("_broken", F.concat(broken_rules(parents), line_value_rules())).drop("_oid", "_pid")


def kept_rows(annotated: DataFrame) -> DataFrame:
    """The rows that break no rule."""
    return annotated.filter(F.size("_broken") == 0).drop("_broken")


CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "registration_date", "customer_type"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "subcategory", "cost_price"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_ts", "status", "region_code"]
LINE_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "unit_price", "discount_percent"]
FACT_COLUMNS = [
    "item_id", "order_id", "customer_id", "customer_name", "customer_type", "order_ts", "status",
    "region_code", "product_id", "product_name", "category", "quantity", "unit_price", "discount_percent",
]

# What the load writes: orders carry their customer's attributes, and lines are whole facts, so reports need no joins.
CLEAN_TABLES = ("customers", "products", "orders", "lines")
LOADED_ORDER_COLUMNS = ORDER_COLUMNS + ["customer_name", "customer_type", "registration_date"]
LOAD_COUNTS = "load_counts"  # written last, so its presence tells a complete load


@dataclass(frozen=True)
class CleanShop:
    """Kept rows of the four tables; ``lines`` also carries the fact attributes and exact ``net``."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame


def clean_shop(raw: RawShop, as_of: str = AS_OF) -> CleanShop:
    """The clean shop, as a lazy plan over the raw tables."""
    customers = kept_rows(annotate_customers(raw.customers))
    products = kept_rows(annotate_products(raw.products))
    orders = kept_rows(annotate_orders(raw.orders, customers, as_of))
    lines = kept_rows(annotate_lines(raw.lines, orders, products))
    lines = lines.withColumn("net", net_value(F.col("quantity"), F.col("unit_price"), F.col("discount_percent")))
    return CleanShop(customers, products, orders, lines)


def read_clean_shop(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> CleanShop:
    """The clean shop of a folder: as ``shop_clean_load`` left it there, else cleaned from the raw tables."""
    if not path_exists(spark, f"{data_dir}/{LOAD_COUNTS}"):
        return clean_shop(read_shop(spark, data_dir), as_of)
    customers, products, orders, lines = (spark.read.parquet(f"{data_dir}/{t}") for t in CLEAN_TABLES)
    net = net_value(F.col("quantity"), F.col("unit_price"), F.col("discount_percent"))
    return CleanShop(customers, products, orders, lines.withColumn("net", net))


def facts(clean: CleanShop) -> DataFrame:
    """One fact row per clean line with its exact, unrounded ``net`` (decimal)."""
    return clean.lines.select(*FACT_COLUMNS, "net")


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean shop line with order, customer and product attributes and net value."""
    return facts(read_clean_shop(spark, data_dir)).withColumn("net", F.col("net").cast("double"))


# ---------------------------------------------------------------- cleaning steps


def standardize_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw order with its standardised timestamp and a changed-text flag."""
    orders = dedup_rows(read_table(spark, data_dir, "shop_orders"))
    ts = standardize_timestamp(F.col("order_date"))
    return orders.select(
        "order_id", "order_date", ts.alias("order_ts"), text_changed(F.col("order_date"), ts).alias("changed")
    )


def title_case_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product with its raw name and the trimmed, title-cased name."""
    products = read_table(spark, data_dir, "shop_products")
    return products.select("product_id", "product_name", title_case(F.col("product_name")).alias("clean_name"))


def orders_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows whose customer id is NULL or blank; all other rows are the kept side."""
    _, rejected = split_missing_key(read_table(spark, data_dir, "shop_orders"), "customer_id")
    return rejected


def nonzero_quantity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines without zero quantities; returns and unknown quantities stay."""
    return drop_zero_quantity(read_table(spark, data_dir, "order_lines"))


def orders_not_in_future(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct orders dated at or before ``as_of``; undatable orders are dropped."""
    orders = dedup_rows(read_table(spark, data_dir, "shop_orders"))
    dated = orders.select("order_id", "customer_id", standardize_timestamp(F.col("order_date")).alias("order_ts"))
    return drop_after(dated, F.col("order_ts"), as_of)


def orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines naming an order that is absent once customer-less orders are rejected, or an unknown product."""
    raw = read_shop(spark, data_dir)
    kept_orders, _ = split_missing_key(raw.orders, "customer_id")
    lines = dedup_rows(raw.lines).select("item_id", "order_id", "product_id")
    present = kept_orders.select(F.col("order_id").alias("_oid")).distinct()
    products = raw.products.select(F.col("product_id").alias("_pid")).distinct()
    no_order = lines.join(present, F.col("order_id") == F.col("_oid"), "left_anti").withColumn(
        "reason", F.lit("missing order")
    )
    no_product = lines.join(products, F.col("product_id") == F.col("_pid"), "left_anti").withColumn(
        "reason", F.lit("missing product")
    )
    return no_order.unionByName(no_product).select("item_id", "reason", "order_id", "product_id").distinct()


def invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose email is missing or malformed; they are reported, not removed."""
    customers = read_table(spark, data_dir, "shop_customers")
    return customers.filter(~is_valid_email(F.col("email"))).select("customer_id", "customer_name", "email")


# ---------------------------------------------------------------- clean and load


def shop_clean_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Clean the raw shop, write the clean tables parents first, and report row counts.

    Writes ``customers``, ``products``, ``orders`` and ``lines`` (kept rows),
    ``quarantine`` (every rejected row as JSON with its table and broken rules),
    ``invalid_emails`` and ``_staging`` (every distinct row with its broken rules)
    under ``out_dir``, and last the returned counts.  Shop reports given ``out_dir``
    as their data folder read these tables and clean nothing again.  Each child is validated against
    the parent table as written, which also cuts the lineage between steps.
    Returns one row per table: raw, repeated, kept and quarantined row counts.
    """
    out = out_dir or new_output_dir(spark, "shop-clean")
    raw = read_shop(spark, data_dir)
    counts = {}

    def publish(annotated: DataFrame, name: str, cols, source: DataFrame) -> DataFrame:
        # Each row and its broken rules are computed once and staged; the kept
        # table, the quarantine and the counts are then independent scans of that
        # stage, run as concurrent jobs.
        sink_parquet(annotated, f"{out}/_staging/{name}")
        staged = spark.read.parquet(f"{out}/_staging/{name}")
        bad = staged.filter(F.size("_broken") > 0).select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*[F.col(c) for c in staged.columns if c != "_broken"]), {"ignoreNullFields": "false"}).alias("row"),
            F.col("_broken").alias("rules"),
        )
        tally = staged.agg(F.count_if(F.size("_broken") == 0).alias("kept"), F.count_if(F.size("_broken") > 0).alias("bad"))
        with ThreadPoolExecutor(max_workers=4) as pool:
            jobs = [
                pool.submit(sink_parquet, kept_rows(staged).select(*cols), f"{out}/{name}"),
                pool.submit(sink_parquet, bad, f"{out}/quarantine/table_name={name}"),
                pool.submit(tally.first),
                pool.submit(source.count),
            ]
            _, _, kept_bad, raw_rows = (j.result() for j in jobs)
        counts[name] = (name, raw_rows, raw_rows - kept_bad.kept - kept_bad.bad, kept_bad.kept, kept_bad.bad)
        return spark.read.parquet(f"{out}/{name}")

    with ThreadPoolExecutor(max_workers=3) as pool:
        customers_job = pool.submit(publish, annotate_customers(raw.customers), "customers", CUSTOMER_COLUMNS, raw.customers)
        products_job = pool.submit(publish, annotate_products(raw.products), "products", PRODUCT_COLUMNS, raw.products)
        emails_job = pool.submit(sink_parquet, invalid_emails(spark, data_dir), f"{out}/invalid_emails")
        customers, products = customers_job.result(), products_job.result()
        emails_job.result()
    orders = publish(annotate_orders(raw.orders, customers, as_of), "orders", LOADED_ORDER_COLUMNS, raw.orders)
    publish(annotate_lines(raw.lines, orders, products), "lines", FACT_COLUMNS, raw.lines)
    loaded = spark.createDataFrame(
        [counts[t] for t in CLEAN_TABLES],
        "table_name string, raw_rows bigint, repeated_rows bigint, kept_rows bigint, quarantined_rows bigint",
    )
    sink_parquet(loaded, f"{out}/{LOAD_COUNTS}")
    return loaded
