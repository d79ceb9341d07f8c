"""Customer questions over the normalised store sales.

The flat table is split into customer rows, product rows and lines by
distinct projection.  A customer seen in several regions keeps several
customer rows, and totals computed per customer id are joined to each of them
as given.  Rankings over all customer rows use the distributed operators, and
top-k reports sort only what the cut needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money, r2
from tillroll.operators.ordering import rank_by, row_number_within
from tillroll.plans.flat_sales import read_flat_sales
from tillroll.sources.files import sink_table

CUSTOMER_ROW = ["customer_id", "customer_name", "segment", "region"]
PRODUCT_ROW = ["product_id", "product_name", "category", "sub_category"]
LINE_ROW = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id",
    "sales", "quantity", "discount", "profit",
]


@dataclass(frozen=True)
class NormalizedSales:
    customers: DataFrame
    products: DataFrame
    lines: DataFrame


def normalize_sales(sales: DataFrame) -> NormalizedSales:
    """Split the flat table into three distinct projections (NULLs compare equal)."""
    return NormalizedSales(
        customers=sales.select(*CUSTOMER_ROW).distinct(),
        products=sales.select(*PRODUCT_ROW).distinct(),
        lines=sales.select(*LINE_ROW).distinct(),
    )


def _normalized(spark: SparkSession, data_dir: str) -> NormalizedSales:
    return normalize_sales(read_flat_sales(spark, data_dir))


def flat_sales_normalize(spark: SparkSession, data_dir: str, prefix: str = "sales_") -> DataFrame:
    """Save the customer, product and line tables as named tables and report row counts."""
    raw = read_flat_sales(spark, data_dir)
    parts = normalize_sales(raw)
    counts = [raw.select(F.lit("flat_sales").alias("table_name"), F.count(F.lit(1)).alias("row_count"))]
    for name, frame in (("customers", parts.customers), ("products", parts.products), ("lines", parts.lines)):
        saved = sink_table(frame, f"{prefix}{name}")
        counts.append(saved.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _totals(lines: DataFrame) -> DataFrame:
    """Per customer id: exact total sales (rounded) and distinct orders."""
    return lines.groupBy("customer_id").agg(
        F.round(F.sum(money("sales")), 2).alias("_total"),
        F.round(F.sum(money("profit")), 2).alias("_profit"),
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
    )


def _customer_rows_with_totals(n: NormalizedSales) -> DataFrame:
    totals = _totals(n.lines).withColumnRenamed("customer_id", "_cid")
    return n.customers.join(totals, F.col("customer_id") == F.col("_cid")).drop("_cid")


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and distinct orders per customer id, on every customer row of that id."""
    rows = _customer_rows_with_totals(_normalized(spark, data_dir))
    return rows.select(
        *CUSTOMER_ROW, F.col("_total").cast("double").alias("total_sales"), "total_orders"
    ).orderBy(F.col("total_sales").desc_nulls_last(), *CUSTOMER_ROW)


def single_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows whose customer has exactly one distinct order, with total sales."""
    rows = _customer_rows_with_totals(_normalized(spark, data_dir))
    return (
        rows.filter(F.col("total_orders") == 1)
        .select(*CUSTOMER_ROW, F.col("total_orders").alias("order_count"), F.col("_total").cast("double").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last(), *CUSTOMER_ROW)
    )


def lines_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose sales exceed the mean over all lines, once per matching customer row.

    The comparison is exact: sales x count > sum, with both taken as scalar
    subqueries rather than collected to the driver.
    """
    n = _normalized(spark, data_dir)
    stats = n.lines.select(F.struct(F.sum(money("sales")).alias("s"), F.count("sales").alias("c"))).scalar()
    total, count = stats.getField("s"), stats.getField("c")
    above = n.lines.filter(money("sales") * count > total)
    names = n.customers.select(F.col("customer_id").alias("_cid"), "customer_name")
    mean = F.round(F.try_divide(total.cast("decimal(30,10)"), count.cast("decimal(20,0)")), 2)
    return (
        above.join(names, F.col("customer_id") == F.col("_cid"))
        .select(
            "row_id",
            "order_id",
            "customer_name",
            r2(money("sales")).alias("order_sales"),
            mean.cast("double").alias("avg_sales"),
            "sales",
        )
        .orderBy(F.col("sales").desc(), "row_id", "customer_name")
        .drop("sales")
    )


def customer_largest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's largest line (all ties kept) on each of the customer's rows."""
    n = _normalized(spark, data_dir)
    top = n.lines.groupBy(F.col("customer_id").alias("_cid")).agg(F.max("sales").alias("_max"))
    best = n.lines.join(top, (F.col("customer_id") == F.col("_cid")) & (F.col("sales") == F.col("_max"))).drop("_cid", "_max")
    rows = n.customers.select(F.col("customer_id").alias("_cid"), "customer_name", "segment")
    return (
        best.join(rows, F.col("customer_id") == F.col("_cid"))
        .select(
            "customer_id",
            "customer_name",
            "segment",
            "row_id",
            "order_id",
            r2(money("sales")).alias("highest_order_value"),
            "order_date",
        )
        .orderBy(F.col("highest_order_value").desc(), "customer_id", "row_id", "customer_name", "segment")
    )


def customers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose rounded total exceeds the mean of all customers' rounded totals."""
    n = _normalized(spark, data_dir)
    totals = _totals(n.lines)
    stats = totals.select(F.struct(F.sum("_total").alias("s"), F.count("_total").alias("c"))).scalar()
    total, count = stats.getField("s"), stats.getField("c")
    above = totals.filter(F.col("_total") * count > total).withColumnRenamed("customer_id", "_cid")
    mean = F.round(F.try_divide(total.cast("decimal(30,10)"), count.cast("decimal(20,0)")), 2)
    return (
        n.customers.join(above, F.col("customer_id") == F.col("_cid"))
        .select(*CUSTOMER_ROW, F.col("_total").cast("double").alias("total_sales"), mean.cast("double").alias("avg_benchmark"))
        .orderBy(F.col("total_sales").desc(), *CUSTOMER_ROW)
    )


def _tiebreak() -> list:
    """customer_id, region, customer_name, segment ascending with NULL first."""
    return [F.col(c).asc_nulls_first() for c in ("customer_id", "region", "customer_name", "segment")]


def _ranked_rows(n: NormalizedSales) -> DataFrame:
    return _customer_rows_with_totals(n).select(*CUSTOMER_ROW, "_total")


def customer_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition rank of every customer row by its customer's total sales, highest first.

    A NULL total ranks first, as in databases that sort NULL highest.  The rank
    is computed over the whole table without a single-partition window.
    """
    rows = _ranked_rows(_normalized(spark, data_dir))
    ranked = rank_by(rows, F.col("_total").desc_nulls_first(), "_total", _tiebreak(), "sales_rank")
    return ranked.select("sales_rank", *CUSTOMER_ROW, F.col("_total").cast("double").alias("total_sales"))


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row with its sales rank, total sales, total profit and distinct orders."""
    rows = _customer_rows_with_totals(_normalized(spark, data_dir)).select(*CUSTOMER_ROW, "_total", "_profit", "total_orders")
    ranked = rank_by(rows, F.col("_total").desc_nulls_first(), "_total", _tiebreak(), "sales_rank")
    return ranked.select(
        "sales_rank", *CUSTOMER_ROW,
        F.col("_total").cast("double").alias("total_sales"),
        F.col("_profit").cast("double").alias("total_profit"),
        "total_orders",
    )


def top_ranked_customers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Customer rows ranked k or better by total sales, every tie kept.

    Only rows at or above the k-th row's total can rank k or better, and among
    them there are at most k distinct totals, so the ranks come from a table of
    at most k rows.
    """
    rows = _ranked_rows(_normalized(spark, data_dir))
    order = [F.col("_total").desc_nulls_first()] + _tiebreak()
    kth = rows.orderBy(*order).limit(k).select(
        F.struct(F.count(F.lit(1)).alias("n"), F.min("_total").alias("low"), F.count("_total").alias("known"))
    ).scalar()
    n_rows, low, known = kth.getField("n"), kth.getField("low"), kth.getField("known")
    # Fewer than k rows: keep all.  k-th total NULL (only NULLs so far): keep the NULLs.
    keep = (n_rows < k) | F.col("_total").isNull() | ((known > 0) & (F.col("_total") >= low))
    kept = rows.filter(keep)
    levels = kept.groupBy("_total").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy(F.col("_total").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(F.col("_total").alias("_lt"), (F.coalesce(F.sum("_c").over(before), F.lit(0)) + 1).cast("int").alias("sales_rank"))
    ranked = kept.join(F.broadcast(levels), F.col("_total").eqNullSafe(F.col("_lt")))
    return ranked.select("sales_rank", *CUSTOMER_ROW, F.col("_total").cast("double").alias("total_sales"))


def _edge_customers(spark: SparkSession, data_dir: str, k: int, best: bool) -> DataFrame:
    rows = _ranked_rows(_normalized(spark, data_dir))
    value = F.col("_total").desc_nulls_first() if best else F.col("_total").asc_nulls_last()
    cut = rows.orderBy(value, *_tiebreak()).limit(k)
    # Every row ahead of a kept row is kept too, so ranking the k rows gives the global rank.
    rank = F.rank().over(Window.orderBy(value))
    return cut.select(rank.alias("rank"), *CUSTOMER_ROW, F.col("_total").cast("double").alias("total_sales")).orderBy(
        "rank", *_tiebreak()
    )


def best_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k customer rows with the highest totals, with their global rank."""
    return _edge_customers(spark, data_dir, k, best=True)


def weakest_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k customer rows with the lowest totals; rank 1 is the lowest."""
    return _edge_customers(spark, data_dir, k, best=False)


def customer_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's lines 1, 2, ... by sales, largest first.

    A line appears once per customer row of its customer.  Numbering uses the
    distributed row number, so a corporate customer with a large share of all
    lines is spread over many tasks.
    """
    n = _normalized(spark, data_dir)
    rows = n.customers.select(F.col("customer_id").alias("_cid"), "customer_name", "segment", "region")
    joined = n.lines.join(rows, F.col("customer_id") == F.col("_cid")).select(
        "customer_id", "customer_name", "segment", "region", "order_id", "row_id", "order_date", "sales"
    )
    order = [
        F.col("sales").desc_nulls_last(),
        F.col("row_id").asc_nulls_first(),
        F.col("region").asc_nulls_first(),
        F.col("customer_name").asc_nulls_first(),
        F.col("segment").asc_nulls_first(),
    ]
    numbered = row_number_within(joined, ["customer_id"], order, "order_rank_within_customer")
    return numbered.select(
        "customer_id", "customer_name", "order_id", "row_id", "order_date",
        r2(money("sales")).alias("sales"), "order_rank_within_customer",
    )
