"""Store-sales reports over the flat, denormalised sales table.

Some reports read the table as stored (repeated rows count, empty text is its
own group); the rest read the cleaned lines of :func:`clean_flat_sales`.
Money is summed exactly and rounded half away from zero; "orders" in these
summaries are lines with an order id, not distinct orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_us_date
from tillroll.functions.money import money, r2, ratio
from tillroll.operators.cleaning import dedup_rows, fill_nulls, replace_empty
from tillroll.operators import relational
from tillroll.session import new_output_dir
from tillroll.sources.files import sink_csv
from tillroll.sources.tables import RETAIL_TABLES, read_table

FLAT_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
]
UNKNOWN = "Unknown"


def read_flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_sales")


def clean_flat_sales(sales: DataFrame) -> DataFrame:
    """Drop repeated rows, fill missing measures with 0 and labels with 'Unknown',
    then turn exactly-empty labels into 'Unknown' (text of spaces stays)."""
    filled = fill_nulls(
        dedup_rows(sales),
        {
            "sales": 0.0, "profit": 0.0, "discount": 0.0, "quantity": 0,
            "region": UNKNOWN, "category": UNKNOWN, "sub_category": UNKNOWN, "segment": UNKNOWN, "ship_mode": UNKNOWN,
        },
    )
    return replace_empty(filled, ["region", "category", "segment", "ship_mode"], UNKNOWN)


def flat_sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned flat sales lines, all 21 columns."""
    return clean_flat_sales(read_flat_sales(spark, data_dir)).select(*FLAT_COLUMNS)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_flat_sales(read_flat_sales(spark, data_dir))


def shipping_days(df: DataFrame) -> Column:
    """Ship date minus order date in whole days, both read as M/d/yyyy; NULL if either is invalid."""
    return F.datediff(parse_us_date(F.col("ship_date")), parse_us_date(F.col("order_date")))


def _sum2(c: str) -> Column:
    return r2(F.sum(money(c)))


def _avg2(c: Column | str, digits: int = 2) -> Column:
    col = money(c) if isinstance(c, str) else c
    return F.round(ratio(F.sum(col), F.count(col)), digits).cast("double")


def _lines() -> Column:
    return F.count("order_id").cast("bigint")


# ---------------------------------------------------------------- summaries of cleaned lines


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sales, profit, mean sales and mean discount per category, largest sales first."""
    return (
        _clean(spark, data_dir)
        .groupBy("category")
        .agg(
            _lines().alias("Total_Orders"),
            _sum2("sales").alias("Total_Sales"),
            _sum2("profit").alias("Total_Profit"),
            _avg2("sales").alias("Avg_Sales"),
            _avg2("discount").alias("Avg_Discount"),
        )
        .orderBy(F.col("Total_Sales").desc(), "category")
    )


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sales, profit and units per region, largest sales first."""
    return (
        _clean(spark, data_dir)
        .groupBy("region")
        .agg(
            _lines().alias("Total_Orders"),
            _sum2("sales").alias("Total_Sales"),
            _sum2("profit").alias("Total_Profit"),
            F.sum("quantity").cast("bigint").alias("Total_Units"),
        )
        .orderBy(F.col("Total_Sales").desc(), "region")
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sales, mean sales and profit per customer segment, largest sales first."""
    return (
        _clean(spark, data_dir)
        .groupBy("segment")
        .agg(
            _lines().alias("Total_Orders"),
            _sum2("sales").alias("Total_Sales"),
            _avg2("sales").alias("Avg_Sales"),
            _sum2("profit").alias("Total_Profit"),
        )
        .orderBy(F.col("Total_Sales").desc(), "segment")
    )


def ship_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, mean shipping days and profit per ship mode, fastest first."""
    df = _clean(spark, data_dir)
    return (
        df.groupBy("ship_mode")
        .agg(
            _lines().alias("Total_Orders"),
            _avg2(shipping_days(df)).alias("Avg_Ship_Days"),
            _sum2("profit").alias("Total_Profit"),
        )
        .orderBy(F.col("Avg_Ship_Days").asc_nulls_last(), "ship_mode")
    )


def regions_above_mean_sales(spark: SparkSession, data_dir: str, floor: float = 200) -> DataFrame:
    """Regions whose mean sales per line, rounded to cents, exceeds ``floor``."""
    return (
        _clean(spark, data_dir)
        .groupBy("region")
        .agg(_avg2("sales").alias("Avg_Sales"))
        .filter(F.col("Avg_Sales") > floor)
        .orderBy(F.col("Avg_Sales").desc(), "region")
    )


def profit_loss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, profitable and loss-making lines; zero profit is neither."""
    return _clean(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("profit") > 0).alias("profitable_lines"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
    )


def revenue_class(sales: Column) -> Column:
    """Low under 100, Medium under 500, else High (NULL sales is High)."""
    return F.when(sales < 100, "Low").when(sales < 500, "Medium").otherwise("High")


def revenue_band(sales: Column) -> Column:
    """High from 1000, Medium from 300, else Low (NULL sales is Low)."""
    return F.when(sales >= 1000, "High").when(sales >= 300, "Medium").otherwise("Low")


def revenue_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per revenue class, largest count first."""
    return (
        _clean(spark, data_dir)
        .groupBy(revenue_class(F.col("sales")).alias("Revenue_Class"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "Revenue_Class")
    )


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of totals and per-line means over the cleaned lines."""
    return _clean(spark, data_dir).agg(
        _sum2("sales").alias("Total_Sales"),
        _sum2("profit").alias("Total_Profit"),
        _avg2("sales").alias("Avg_Sales_Per_Order"),
        _avg2("profit").alias("Avg_Profit_Per_Order"),
        _avg2("discount").alias("Avg_Discount"),
        F.min("sales").alias("Min_Sales"),
        F.max("sales").alias("Max_Sales"),
        F.sum("quantity").cast("bigint").alias("Total_Units_Sold"),
    )


def profit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean and total profit, each rounded to cents."""
    return _clean(spark, data_dir).agg(
        r2(F.min(money("profit"))).alias("Min_Profit"),
        r2(F.max(money("profit"))).alias("Max_Profit"),
        _avg2("profit").alias("Avg_Profit"),
        _sum2("profit").alias("Total_Profit"),
    )


def shipping_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean shipping days; negative days count."""
    df = _clean(spark, data_dir)
    days = shipping_days(df)
    return df.agg(
        F.min(days).cast("int").alias("Min_Shipping_Days"),
        F.max(days).cast("int").alias("Max_Shipping_Days"),
        _avg2(days).alias("Avg_Shipping_Days"),
    )


def top_subcategories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most profitable (category, sub-category) pairs with sales and line counts."""
    return (
        _clean(spark, data_dir)
        .groupBy("category", "sub_category")
        .agg(
            _sum2("profit").alias("Total_Profit"),
            _sum2("sales").alias("Total_Sales"),
            _lines().alias("Order_Count"),
        )
        .orderBy(F.col("Total_Profit").desc(), "category", "sub_category")
        .limit(k)
    )


def top_sales_lines(spark: SparkSession, data_dir: str, floor: float = 1000, k: int = 10) -> DataFrame:
    """The k largest cleaned lines among those with sales above ``floor``."""
    return (
        _clean(spark, data_dir)
        .filter(F.col("sales") > floor)
        .orderBy(F.col("sales").desc(), "row_id")
        .limit(k)
        .select("row_id", "order_id", "customer_name", "category", "region", "sales", "profit")
    )


# ---------------------------------------------------------------- reports over the table as stored


def region_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per region over every stored row, largest first."""
    return (
        read_flat_sales(spark, data_dir)
        .groupBy("region")
        .agg(_sum2("sales").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last(), "region")
    )


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, profit, sales and mean sales per category over every stored row."""
    return (
        read_flat_sales(spark, data_dir)
        .groupBy("category")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            _sum2("profit").alias("total_profit"),
            _sum2("sales").alias("total_sales"),
            _avg2("sales").alias("avg_sales"),
        )
        .orderBy(F.col("total_sales").desc_nulls_last(), "category")
    )


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit per calendar month of the order date, oldest first."""
    df = read_flat_sales(spark, data_dir).withColumn("_d", parse_us_date(F.col("order_date")))
    return (
        df.filter(F.col("_d").isNotNull())
        .groupBy(F.date_format("_d", "yyyy-MM").alias("order_month"))
        .agg(_sum2("sales").alias("total_sales"), _sum2("profit").alias("total_profit"))
        .orderBy("order_month")
    )


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k product names with the highest total sales over every stored row."""
    return (
        read_flat_sales(spark, data_dir)
        .groupBy("product_name")
        .agg(_sum2("sales").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_name").asc_nulls_last())
        .limit(k)
    )


def top_customer_names(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customer names with the highest total sales, with line counts and profit."""
    return (
        read_flat_sales(spark, data_dir)
        .groupBy("customer_name")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            _sum2("sales").alias("total_sales"),
            _sum2("profit").alias("total_profit"),
        )
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("customer_name").asc_nulls_last())
        .limit(k)
    )


def category_region_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For lines with positive sales: lines, sales, profit and mean discount per category and region."""
    return (
        read_flat_sales(spark, data_dir)
        .filter(F.col("sales") > 0)
        .groupBy("category", "region")
        .agg(
            _lines().alias("total_orders"),
            _sum2("sales").alias("total_sales"),
            _sum2("profit").alias("total_profit"),
            _avg2("discount", 3).alias("avg_discount"),
        )
        .orderBy("category", "region")
    )


def west_technology_large_lines(
    spark: SparkSession, data_dir: str, category: str = "Technology", region: str = "West", floor: float = 500
) -> DataFrame:
    """Distinct lines of one category and region with sales above ``floor``."""
    return (
        read_flat_sales(spark, data_dir)
        .filter((F.col("category") == category) & (F.col("region") == region) & (F.col("sales") > floor))
        .select("row_id", "order_id", "customer_name", "product_name", "sales", "profit")
        .distinct()
    )


def lines_by_year_suffix(spark: SparkSession, data_dir: str, year: str = "2024") -> DataFrame:
    """Distinct lines whose order-date text ends with ``year`` (text match, not a parsed date)."""
    return (
        read_flat_sales(spark, data_dir)
        .filter(F.substring("order_date", -4, 4) == F.lit(str(year)))
        .select("row_id", "order_id", "order_date", "sales")
        .distinct()
    )


def top_lines_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Profitable lines ranked in the top k by sales within their category, ties kept.

    Spark plans rank-then-filter as a window group limit, which keeps only the
    top k per category inside each map task before the shuffle, so a large
    category does not travel whole.
    """
    df = read_flat_sales(spark, data_dir).filter(F.col("profit") > 0)
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.col("sales").desc_nulls_last()))
    return (
        df.select("category", "product_name", "sales", "profit", rank.alias("rank_in_category"))
        .filter(F.col("rank_in_category") <= k)
    )


# ---------------------------------------------------------------- quality checks


def null_critical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows missing an order id or a customer name."""
    df = read_flat_sales(spark, data_dir)
    return df.filter(F.col("order_id").isNull() | F.col("customer_name").isNull())


def placeholder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (row_id, check) for zero sales, empty region or empty category."""
    df = read_flat_sales(spark, data_dir)
    checks = F.array_compact(
        F.array(
            F.when(F.col("sales") == 0, F.lit("zero_sales")),
            F.when(F.col("region") == "", F.lit("empty_region")),
            F.when(F.col("category") == "", F.lit("empty_category")),
        )
    )
    return df.select("row_id", F.explode(checks).alias("check_name")).distinct()


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by two or more stored rows: flat-sales order ids and master customer ids."""
    def repeated(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select(F.lit(table).alias("table_name"), "key_value", "copies")
        )

    flat = repeated(read_flat_sales(spark, data_dir), "flat_sales", "order_id")
    master = repeated(read_table(spark, data_dir, "customer_master"), "customer_master", "customer_id")
    return flat.unionByName(master).orderBy(F.col("copies").desc(), "key_value", "table_name")


# ---------------------------------------------------------------- enriched summary pipeline


def summary_lines(sales: DataFrame) -> DataFrame:
    """Lines for the summary pipeline: repeats dropped, measures and labels filled,
    dates parsed, and per-line margin, revenue class and shipping days added.

    The margin is r2(100 x profit / sales), NULL when sales is 0.
    """
    filled = fill_nulls(
        dedup_rows(sales),
        {
            "sales": 0.0, "profit": 0.0, "discount": 0.0, "quantity": 0,
            "region": UNKNOWN, "category": UNKNOWN, "segment": UNKNOWN, "ship_mode": UNKNOWN, "sub_category": UNKNOWN,
        },
    )
    return filled.withColumns(
        {
            "profit_margin": F.round(ratio(money("profit") * 100, money("sales"), 6), 2),
            "revenue_class": revenue_class(F.col("sales")),
            "shipping_days": shipping_days(filled),
        }
    )


def _mean_margin() -> Column:
    return F.round(ratio(F.sum("profit_margin"), F.count("profit_margin")), 2).cast("double")


def _mean_days() -> Column:
    return F.round(ratio(F.sum("shipping_days"), F.count("shipping_days")), 1).cast("double")


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of overall KPIs: revenue, profit, mean line value, mean line margin,
    mean discount, mean shipping days (one decimal) and units."""
    return summary_lines(read_flat_sales(spark, data_dir)).agg(
        _sum2("sales").alias("Total_Revenue"),
        _sum2("profit").alias("Total_Profit"),
        _avg2("sales").alias("Avg_Order_Value"),
        _mean_margin().alias("Avg_Profit_Margin_Pct"),
        _avg2("discount").alias("Avg_Discount"),
        _mean_days().alias("Avg_Shipping_Days"),
        F.sum("quantity").cast("bigint").alias("Total_Units_Sold"),
    )


def region_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and category: lines, sales, profit, mean line margin and mean shipping days."""
    return _region_category(summary_lines(read_flat_sales(spark, data_dir)))


def _region_category(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("region", "category")
        .agg(
            _lines().alias("Total_Orders"),
            _sum2("sales").alias("Total_Sales"),
            _sum2("profit").alias("Total_Profit"),
            _mean_margin().alias("Avg_Profit_Margin_Pct"),
            _mean_days().alias("Avg_Shipping_Days"),
        )
        .orderBy(F.col("Total_Sales").desc(), "region", "category")
    )


def sales_summary_pipeline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and enrich every store-sales line, summarise by region and category, write a header CSV.

    The summary has one row per (region, category), so it is written as a
    single small file.
    """
    out = out_dir or new_output_dir(spark, "sales-summary")
    summary = _region_category(summary_lines(read_flat_sales(spark, data_dir)))
    sink_csv(summary, f"{out}/results", single_file=True)
    # The rows as computed: in CSV an empty label and a missing one read back alike.
    return summary


def table_row_counts(spark: SparkSession, data_dir: str, tables=RETAIL_TABLES) -> DataFrame:
    """One labelled row count per raw table."""
    return relational.table_row_counts({t: read_table(spark, data_dir, t) for t in tables})
