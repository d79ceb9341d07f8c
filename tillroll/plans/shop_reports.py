"""Web-shop reports over the clean shop.

Every report reads the fact rows of the clean shop (or its clean orders) and
follows the same money rule: net values are summed exactly, then rounded half
away from zero.  Cancelled and returned orders count and negative quantities
subtract.  Aggregations run before any join with a dimension wherever that is
equivalent, and orderings over all customers use the distributed operators of
``tillroll.operators.ordering`` instead of single-task windows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.dates import month_index, month_text, wall_seconds_between
from tillroll.functions.money import percent_text, r2, ratio, signed_percent_text
from tillroll.operators.constraints import delete_restricted, delete_with_dependents
from tillroll.operators.ordering import SEQ, dense_rank_within, lag_within, ntile_by, ntiles_by, with_running_sum
from tillroll.operators.relational import with_group_totals
from tillroll.plans.shop import AS_OF, CUSTOMER_COLUMNS, LINE_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS, facts, read_clean_shop
from tillroll.session import new_output_dir
from tillroll.sources.files import sink_parquet


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts(read_clean_shop(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per product category, largest first."""
    f = _facts(spark, data_dir)
    return (
        f.groupBy("category")
        .agg(r2(F.sum("net")).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc(), "category")
    )


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the highest total order value (ties by customer id)."""
    f = _facts(spark, data_dir)
    totals = f.groupBy("customer_id", "customer_name", "customer_type").agg(
        r2(F.sum("net")).alias("total_order_value")
    )
    return totals.orderBy(F.col("total_order_value").desc(), "customer_id").limit(k)


def monthly_orders(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Distinct orders per month from ``months`` before the latest order's day, newest first.

    The cutoff is midnight of the same day ``months`` earlier; a day missing in
    that month rolls over into the next (29 February gives 1 March).
    """
    orders = read_clean_shop(spark, data_dir).orders
    last = F.to_date(orders.select(F.max("order_ts")).scalar())
    first_of_month = F.trunc(last, "month")
    cutoff = F.date_add(F.add_months(first_of_month, -months), F.dayofmonth(last) - 1).cast("timestamp_ntz")
    return (
        orders.filter(F.col("order_ts") >= cutoff)
        .groupBy(month_text(F.col("order_ts")).alias("order_month"))
        .agg(F.count_distinct("order_id").cast("bigint").alias("total_orders"))
        .orderBy(F.col("order_month").desc())
    )


def undelivered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least one clean order and none delivered, by customer id."""
    clean = read_clean_shop(spark, data_dir)
    per_customer = clean.orders.groupBy("customer_id").agg(
        F.max((F.col("status") == "DELIVERED").cast("int")).alias("_delivered")
    )
    waiting = per_customer.filter(F.col("_delivered") == 0).select(F.col("customer_id").alias("_cid"))
    return (
        clean.customers.join(waiting, F.col("customer_id") == F.col("_cid"), "left_semi")
        .select("customer_id", "customer_name", "email")
        .orderBy("customer_id")
    )


def _purchased_returned(f: DataFrame):
    return (
        F.sum(F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(0)).cast("bigint"),
        F.sum(F.when(F.col("quantity") < 0, -F.col("quantity")).otherwise(0)).cast("bigint"),
    )


def high_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose returned units exceed their purchased units."""
    f = _facts(spark, data_dir)
    bought, returned = _purchased_returned(f)
    return (
        f.groupBy("product_id", "product_name", "category")
        .agg(bought.alias("total_purchased"), returned.alias("total_returned"))
        .filter(F.col("total_returned") > F.col("total_purchased"))
        .orderBy("product_id")
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units purchased and returned per category with the return rate in percent."""
    f = _facts(spark, data_dir)
    bought, returned = _purchased_returned(f)
    per = f.groupBy("category").agg(bought.alias("items_purchased"), returned.alias("items_returned"))
    rate = F.round(ratio(F.col("items_returned") * 100, F.col("items_purchased")), 2).cast("double")
    return per.withColumn("return_rate_percent", rate).orderBy(
        F.col("return_rate_percent").desc_nulls_last(), "category"
    )


def _daily_by_region(f: DataFrame) -> DataFrame:
    return f.groupBy("region_code", F.to_date("order_ts").alias("order_day")).agg(F.sum("net").alias("_day_net"))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net revenue per region and the running total of the rounded days.

    The window runs per region over its trading days, whose number is bounded by
    the calendar, not by the data volume.
    """
    daily = _daily_by_region(_facts(spark, data_dir)).withColumn(
        "_day", F.round(F.col("_day_net"), 2)
    )
    upto = Window.partitionBy("region_code").orderBy("order_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "region_code",
        F.col("order_day").alias("order_date"),
        F.col("_day").cast("double").alias("daily_revenue"),
        F.sum("_day").over(upto).cast("double").alias("running_total"),
    ).orderBy("region_code", "order_date")


def moving_average_revenue(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per region and trading day, the mean unrounded daily revenue over the last ``days`` days.

    Days without lines are skipped, not counted as zero.
    """
    daily = _daily_by_region(_facts(spark, data_dir))
    trailing = Window.partitionBy("region_code").orderBy(F.unix_date("order_day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "region_code",
        "order_day",
        r2(F.col("_day_net")).alias("daily_revenue"),
        F.round(ratio(F.sum("_day_net").over(trailing), F.count(F.lit(1)).over(trailing)), 2)
        .cast("double")
        .alias("moving_avg"),
    ).orderBy("region_code", "order_day")


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of cleaned product names within each category by net revenue."""
    f = _facts(spark, data_dir)
    per = f.groupBy("category", "product_name").agg(F.round(F.sum("net"), 2).alias("_rev"))
    ranked = dense_rank_within(per, ["category"], F.col("_rev").desc(), "_rev", "rank_in_category")
    return ranked.select(
        "category", "product_name", F.col("_rev").cast("double").alias("total_revenue"), "rank_in_category"
    ).orderBy("category", "rank_in_category", "product_name")


def lag_analysis(spark: SparkSession, data_dir: str, risk_days: float = 30) -> DataFrame:
    """Per order, the gap in days since the customer's previous order, the mean gap and a risk flag.

    Gaps are exact seconds / 86400 rounded to cents of a day; the customer's
    unrounded mean of rounded gaps above ``risk_days`` is At Risk.  The previous
    order is found with the distributed lag, so a reseller with a large share
    of all orders is not gathered into one task.
    """
    orders = read_clean_shop(spark, data_dir).orders.select("customer_id", "order_id", "order_ts")
    lagged = lag_within(orders, ["customer_id"], [F.col("order_ts"), F.col("order_id")], {"order_ts": "previous_order_date"})
    secs = wall_seconds_between(F.col("previous_order_date"), F.col("order_ts"))
    gaps = lagged.withColumn("_gap", F.round(ratio(secs, F.lit(86400)), 2))
    joined = with_group_totals(gaps, ["customer_id"], {"_gap_sum": F.sum("_gap"), "_gaps": F.count("_gap")})
    at_risk = (F.col("_gaps") > 0) & (F.col("_gap_sum") > F.lit(risk_days) * F.col("_gaps"))
    return joined.select(
        "customer_id",
        "order_id",
        F.col("order_ts").alias("order_date"),
        "previous_order_date",
        F.col("_gap").cast("double").alias("days_gap"),
        F.round(ratio(F.col("_gap_sum"), F.col("_gaps")), 2).cast("double").alias("avg_gap"),
        F.when(at_risk, "At Risk").otherwise("Active").alias("risk_status"),
    )


def spend_cohorts(spark: SparkSession, data_dir: str, high: int = 10000, medium: int = 5000) -> DataFrame:
    """Customer-months tiered by net spend, counted per month and tier."""
    f = _facts(spark, data_dir)
    monthly = f.groupBy("customer_id", month_text(F.col("order_ts")).alias("order_month")).agg(
        F.sum("net").alias("_spend")
    )
    tier = (
        F.when(F.col("_spend") > high, "High")
        .when(F.col("_spend") >= medium, "Medium")
        .otherwise("Low")
    )
    return (
        monthly.groupBy("order_month", tier.alias("spend_tier"))
        .agg(F.count(F.lit(1)).alias("customer_count"), r2(F.sum("_spend")).alias("tier_revenue"))
        .orderBy(F.col("order_month").desc(), "spend_tier")
    )


def _customer_value(f: DataFrame) -> DataFrame:
    return f.groupBy("customer_id").agg(F.round(F.sum("net"), 2).alias("_value"))


QUARTILE_LABELS = {1: "Platinum", 2: "Gold", 3: "Silver", 4: "Bronze"}


def ltv_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four equal-count lifetime-value tiles of the customers with lines, best first."""
    value = _customer_value(_facts(spark, data_dir))
    tiled = ntile_by(value, [F.col("_value").desc(), F.col("customer_id")], 4, "quartile")
    label = F.create_map(*[x for k, v in QUARTILE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return tiled.select(
        "customer_id",
        F.col("_value").cast("double").alias("total_value"),
        "quartile",
        label[F.col("quartile")].alias("quartile_label"),
    )


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per year and month against the same month of the nearest earlier year.

    One row per (year, month); the window runs per calendar month over years, a
    size fixed by the calendar.
    """
    f = _facts(spark, data_dir)
    monthly = f.groupBy(F.year("order_ts").alias("year"), F.month("order_ts").alias("_m")).agg(
        F.round(F.sum("net"), 2).alias("_rev")
    )
    prev = F.lag("_rev").over(Window.partitionBy("_m").orderBy("year"))
    staged = monthly.withColumn("_prev", prev)
    growth = F.round(ratio((F.col("_rev") - F.col("_prev")) * 100, F.col("_prev"), 2), 2)
    text = F.when(F.col("_prev").isNull() | (F.col("_prev") == 0), F.lit("N/A")).otherwise(percent_text(growth))
    return staged.select(
        F.col("year").cast("int").alias("year"),
        F.lpad(F.col("_m").cast("string"), 2, "0").alias("month"),
        F.col("_rev").cast("double").alias("revenue"),
        F.coalesce(F.col("_prev"), F.lit(0)).cast("double").alias("prev_year_revenue"),
        text.alias("yoy_growth_percent"),
    ).orderBy(F.col("year").desc(), F.col("month").desc())


def category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of each customer's first and last line (by order time, then item id)."""
    f = _facts(spark, data_dir)
    key = F.struct("order_ts", "item_id")
    per = f.groupBy("customer_id").agg(
        F.min_by("category", key).alias("first_category"), F.max_by("category", key).alias("last_category")
    )
    return per.withColumn(
        "category_shift",
        F.when(F.col("first_category").eqNullSafe(F.col("last_category")), "No").otherwise("Yes"),
    ).orderBy("customer_id")


def cumulative_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto curve: revenue per customer, cumulative revenue from the top and its share.

    Tied customers share one cumulative value: the running sum over customers
    (revenue descending, then id) taken at the last customer of the tie.  The
    running sum is materialised once, so the total and the tie ends read it
    instead of recomputing the fact rows.
    """
    value = _customer_value(_facts(spark, data_dir))
    running = with_running_sum(value, [F.col("_value").desc(), F.col("customer_id")], "_value", "_run")
    total = running.select(F.max_by("_run", SEQ)).scalar()
    joined = with_group_totals(running, ["_value"], {"_cum": F.max_by("_run", SEQ)})
    pct = F.round(ratio(F.col("_cum") * 100, total, 2), 2)
    return joined.select(
        "customer_id",
        F.col("_value").cast("double").alias("revenue"),
        F.col("_cum").cast("double").alias("cumulative_revenue"),
        pct.cast("double").alias("cumulative_percent"),
    ).orderBy(F.col("revenue").desc(), "customer_id")


def co_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of product names bought in the same order, counted per pair of lines.

    Lines are first counted per (order, product), so an order contributes one
    row per pair of distinct products and the pair count is the product of the
    two line counts; no basket is capped.
    """
    f = _facts(spark, data_dir)
    per = f.groupBy("order_id", "product_id", "product_name").agg(F.count(F.lit(1)).alias("_n"))
    a = per.select(F.col("order_id").alias("_o"), F.col("product_id").alias("_pa"), F.col("product_name").alias("product_a"), F.col("_n").alias("_na"))
    b = per.select(F.col("order_id").alias("_o2"), F.col("product_id").alias("_pb"), F.col("product_name").alias("product_b"), F.col("_n").alias("_nb"))
    pairs = a.join(
        b,
        (F.col("_o") == F.col("_o2")) & (F.col("_pa") < F.col("_pb")) & (F.col("product_a") != F.col("product_b")),
    )
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.sum(F.col("_na") * F.col("_nb")).cast("bigint").alias("times_bought_together"))
        .orderBy(F.col("times_bought_together").desc(), "product_a", "product_b")
    )


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per basket size (distinct products in an order), with their lines and the
    product pairs they contribute to the co-purchase count, which sizes that job."""
    per_order = _facts(spark, data_dir).groupBy("order_id").agg(
        F.count_distinct("product_id").alias("basket_size"), F.count(F.lit(1)).alias("_lines")
    )
    return (
        per_order.groupBy(F.col("basket_size").cast("int").alias("basket_size"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("_lines").cast("bigint").alias("lines"),
            F.sum(F.col("basket_size") * (F.col("basket_size") - 1) / 2).cast("bigint").alias("product_pairs"),
        )
        .orderBy("basket_size")
    )


def _retention(members: DataFrame, activity: DataFrame, horizon: int) -> DataFrame:
    """Cohort sizes and distinct active members at month offsets 0..horizon.

    ``members``: (customer_id, cohort_month), one row per customer;
    ``activity``: (cohort_month, customer_id, _k) with ``_k`` the month offset of an order.
    """
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = activity.filter(F.col("_k").between(0, horizon)).select("cohort_month", "customer_id", "_k").distinct()
    active = offsets.groupBy(F.col("cohort_month").alias("_cm")).agg(
        *[F.count_if(F.col("_k") == k).alias(f"_a{k}") for k in range(horizon + 1)]
    )
    joined = sizes.join(active, sizes["cohort_month"].eqNullSafe(active["_cm"]), "left")
    cols = [F.col("cohort_month"), F.col("cohort_size").cast("bigint")]
    for k in range(horizon + 1):
        n = F.coalesce(F.col(f"_a{k}"), F.lit(0)).cast("bigint")
        share = F.round(ratio(n * 100, F.col("cohort_size")), 2)
        cols += [n.alias(f"m{k}_active"), percent_text(share).alias(f"m{k}_retention")]
    return joined.select(*cols).orderBy("cohort_month")


def cohort_retention(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Registration-month cohorts: size and share of members ordering in months 0..horizon.

    Clean orders already carry their customer's registration date, so the
    month offset of every order needs no further join.
    """
    clean = read_clean_shop(spark, data_dir)

    def reg():
        return F.try_to_date(F.col("registration_date"), "yyyy-MM-dd")

    members = clean.customers.select("customer_id", month_text(reg()).alias("cohort_month"))
    activity = clean.orders.select(
        month_text(reg()).alias("cohort_month"),
        "customer_id",
        (month_index(F.col("order_ts")) - month_index(reg())).alias("_k"),
    )
    return _retention(members, activity, horizon)


def first_purchase_retention(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Cohorts by month of first order: size and share ordering in months 0..horizon after it."""
    orders = read_clean_shop(spark, data_dir).orders.select("customer_id", "order_ts")
    cohort = month_text(F.col("_first")).alias("cohort_month")
    members = orders.groupBy("customer_id").agg(F.min("order_ts").alias("_first")).select("customer_id", cohort)
    dated = with_group_totals(orders, ["customer_id"], {"_first": F.min("order_ts")})
    activity = dated.select(cohort, "customer_id", (month_index(F.col("order_ts")) - month_index(F.col("_first"))).alias("_k"))
    return _retention(members, activity, horizon)


def frequency_segments(spark: SparkSession, data_dir: str, as_of: str = AS_OF, churn_days: int = 90) -> DataFrame:
    """Customers by order frequency (One-time, Repeat, Frequent) with a churn flag."""
    orders = read_clean_shop(spark, data_dir).orders
    cut = F.lit(as_of).cast("timestamp_ntz")
    per = orders.filter(F.col("order_ts") <= cut).groupBy("customer_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"), F.max("order_ts").alias("last_order")
    )
    seg = F.when(F.col("orders") == 1, "One-time").when(F.col("orders") <= 9, "Repeat").otherwise("Frequent")
    churned = wall_seconds_between(F.col("last_order"), cut) > churn_days * 86400
    return per.select("customer_id", "orders", seg.alias("frequency_segment"), "last_order", churned.alias("churned"))


def rfm_segments(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and monetary quartile scores (4 best) and the segment name."""
    f = _facts(spark, data_dir)
    cut = F.lit(as_of).cast("timestamp_ntz")
    per = f.filter(F.col("order_ts") <= cut).groupBy("customer_id").agg(
        F.datediff(F.to_date(cut), F.to_date(F.max("order_ts"))).alias("recency_days"),
        F.count_distinct("order_id").cast("bigint").alias("frequency"),
        F.round(F.sum("net"), 2).alias("_money"),
    )
    per = ntiles_by(
        per,
        {
            "r_score": [F.col("recency_days").desc(), F.col("customer_id")],
            "f_score": [F.col("frequency").asc(), F.col("customer_id")],
            "m_score": [F.col("_money").asc(), F.col("customer_id")],
        },
        4,
    )
    loyal = F.col("f_score") >= 3
    recent = F.col("r_score") >= 3
    segment = (
        F.when(loyal & recent, "Core Loyal")
        .when(loyal, "At Risk Loyal")
        .when(recent, "Recent")
        .otherwise("Lapsed")
    )
    return per.select(
        "customer_id",
        F.col("recency_days").cast("int"),
        "frequency",
        F.col("_money").cast("double").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        segment.alias("segment"),
    )


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: net revenue, orders with lines, and revenue per order."""
    f = _facts(spark, data_dir)
    per = f.groupBy(month_text(F.col("order_ts")).alias("order_month")).agg(
        F.sum("net").alias("_rev"), F.count_distinct("order_id").cast("bigint").alias("orders")
    )
    return per.select(
        "order_month",
        r2(F.col("_rev")).alias("revenue"),
        "orders",
        F.round(ratio(F.col("_rev"), F.col("orders")), 2).cast("double").alias("avg_order_value"),
    ).orderBy("order_month")


# ---------------------------------------------------------------- reporting periods


def period_bounds(kind: str, start: str) -> tuple[date, date, date]:
    """(previous start, current start, day after current end) of a reporting period.

    Daily is one day, weekly seven, monthly runs to the end of the start's month;
    the previous period has the same number of days and ends the day before.
    """
    s = date.fromisoformat(start)
    if kind == "daily":
        end = s + timedelta(days=1)
    elif kind == "weekly":
        end = s + timedelta(days=7)
    elif kind == "monthly":
        end = date(s.year + (s.month == 12), s.month % 12 + 1, 1)
    else:
        raise ValueError(f"unknown period kind: {kind}")
    return s - (end - s), s, end


def period_comparison(spark: SparkSession, data_dir: str, kind: str = "monthly", start: str = "2025-03-01") -> DataFrame:
    """Orders, net revenue and customers of a period against the equal-length period before it.

    Orders count whether or not they have lines.  The orders of both periods,
    each with the net of its lines, are aggregated once into the six figures.
    """
    prev_start, cur_start, cur_end = period_bounds(kind, start)
    clean = read_clean_shop(spark, data_dir)
    ts = F.col("order_ts")
    lo, mid, hi = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (prev_start, cur_start, cur_end))
    in_range = (ts >= lo) & (ts < hi)
    now = ts >= mid

    # Clean orders are unique by id.  Each order in the two periods takes the net of
    # its lines (none: no revenue), then orders and revenue are summed per
    # (customer, period) and once more overall, so no figure needs a distinct count.
    orders = clean.orders.filter(in_range).select("order_id", "customer_id", now.alias("_now"))
    per_order_net = facts(clean).filter(in_range).groupBy(F.col("order_id").alias("_oid")).agg(F.sum("net").alias("_net"))
    per_order = orders.join(per_order_net, F.col("order_id") == F.col("_oid"), "left")
    per_customer = per_order.groupBy("customer_id", "_now").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("_net").alias("_net")
    )
    named = F.trim(F.col("customer_id")) != ""
    before, during = ~F.col("_now"), F.col("_now")

    def pair(agg):
        return F.struct(agg(before).alias("_p"), agg(during).alias("_n"))

    counts = per_customer.agg(
        pair(lambda when: F.coalesce(F.sum(F.when(when, F.col("_orders"))), F.lit(0))).alias("orders"),
        pair(lambda when: F.count_if(when & named)).alias("customers"),
        pair(lambda when: F.coalesce(F.round(F.sum(F.when(when, F.col("_net"))), 2), F.lit(0))).alias("revenue"),
    )
    money = DecimalType(38, 2)

    def metric(pos: int, name: str, prev, cur):
        return F.struct(
            F.lit(pos).alias("_pos"), F.lit(name).alias("metric"), prev.cast(money).alias("_prev"), cur.cast(money).alias("_now")
        )

    rows = counts.select(
        F.explode(
            F.array(
                metric(0, "Total Orders", F.col("orders._p"), F.col("orders._n")),
                metric(1, "Total Revenue", F.col("revenue._p"), F.col("revenue._n")),
                metric(2, "Unique Customers", F.col("customers._p"), F.col("customers._n")),
            )
        ).alias("_m")
    ).select("_m.*")
    change = F.round(ratio((F.col("_now") - F.col("_prev")) * 100, F.col("_prev"), 2), 2)
    return rows.select(
        "metric",
        F.col("_prev").cast("double").alias("previous_period"),
        F.col("_now").cast("double").alias("current_period"),
        F.when(F.col("_prev") == 0, F.lit("N/A")).otherwise(signed_percent_text(change)).alias("pct_change"),
    ).orderBy(F.col("_pos"))


def period_top_products(
    spark: SparkSession, data_dir: str, kind: str = "monthly", start: str = "2025-03-01", k: int = 3
) -> DataFrame:
    """The k products with the most units sold in the current period, with their revenue."""
    _, cur_start, cur_end = period_bounds(kind, start)
    f = _facts(spark, data_dir)
    ts = F.col("order_ts")
    cur = f.filter((ts >= F.lit(cur_start.isoformat()).cast("timestamp_ntz")) & (ts < F.lit(cur_end.isoformat()).cast("timestamp_ntz")))
    return (
        cur.groupBy("product_id", "product_name")
        .agg(F.sum("quantity").cast("bigint").alias("qty_sold"), r2(F.sum("net")).alias("prod_rev"))
        .orderBy(F.col("qty_sold").desc(), "product_id")
        .limit(k)
    )


# ---------------------------------------------------------------- maintenance of the clean shop


def order_delete_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete cancelled orders with their lines, then the Toys products no line still uses.

    Writes the surviving orders, lines and products under ``out_dir`` and
    returns one row per delete request with its outcome.
    """
    out = out_dir or new_output_dir(spark, "shop-delete")
    clean = read_clean_shop(spark, data_dir)
    # Cleaned once, then read by the deletes and by their outcomes.
    kept_orders = spark.read.parquet(sink_parquet(clean.orders.select(*ORDER_COLUMNS), f"{out}/_clean/orders"))
    kept_lines = spark.read.parquet(sink_parquet(clean.lines.select(*LINE_COLUMNS), f"{out}/_clean/lines"))
    orders, lines, order_outcome = delete_with_dependents(
        kept_orders, "order_id", F.col("status") == "CANCELLED", kept_lines, "order_id"
    )
    sink_parquet(orders, f"{out}/orders")
    sink_parquet(lines, f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    products, product_outcome = delete_restricted(
        clean.products.select(*PRODUCT_COLUMNS), "product_id", F.col("category") == "Toys", lines, "product_id"
    )
    sink_parquet(products, f"{out}/products")
    return order_outcome.select(F.lit("orders").alias("table_name"), "*").unionByName(
        product_outcome.select(F.lit("products").alias("table_name"), "*")
    )


def new_customer_key(old: Column) -> Column:
    """The new key format: ``CUST`` followed by digits becomes ``C`` and the same digits."""
    return F.regexp_replace(old, r"^CUST(\d+)$", "C$1")


def customer_key_remap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-key the clean customers and carry each new key into their orders.

    The mapping is a pure function of the key, so orders take the new key by the
    same expression, with no join; the re-keyed customers and orders are written
    under ``out_dir``.
    """
    out = out_dir or new_output_dir(spark, "customer-rekey")
    clean = read_clean_shop(spark, data_dir)
    customers = clean.customers.select(*CUSTOMER_COLUMNS).withColumn("customer_id", new_customer_key(F.col("customer_id")))
    orders = clean.orders.select(*ORDER_COLUMNS).withColumn("old_customer_id", F.col("customer_id")).withColumn(
        "customer_id", new_customer_key(F.col("customer_id"))
    )
    sink_parquet(customers, f"{out}/customers")
    sink_parquet(orders.drop("old_customer_id"), f"{out}/orders")
    return orders.select("order_id", "old_customer_id", "customer_id")
