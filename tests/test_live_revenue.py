"""Live revenue totals for any arrival order, with stops, late copies and replays."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import SHOP_SCHEMAS, customer, line, order, product, shop
from tillroll.functions.money import r2
from tillroll.plans.shop import clean_shop, facts
from tillroll.sources.tables import read_shop, read_table
from tillroll.streaming import live_revenue


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def batch_totals(spark, data_dir):
    f = facts(clean_shop(read_shop(spark, data_dir))).groupBy(F.to_date("order_ts").alias("order_day"), "region_code", "category")
    return f.agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"), r2(F.sum("net")).alias("revenue"))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_totals_match_the_clean_shop(spark, data_root, tables):
    folder = str(data_root / tables)
    want = rows_of(batch_totals(spark, folder))
    assert rows_of(live_revenue.live_daily_revenue(spark, folder)) == want and want


def add_file(spark, data_dir, name, rows):
    """One more file in the folder of a table, as a new delivery leaves it."""
    staged = tempfile.mkdtemp(prefix="tillroll-arriving-") + "/rows"
    spark.createDataFrame(rows, SHOP_SCHEMAS[name]).coalesce(1).write.parquet(staged)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    shutil.copy(f"{staged}/{part}", f"{data_dir}/{name}.parquet/{part}")


def test_lines_wait_for_their_orders_across_restarts(spark):
    data = shop(
        spark, [customer("C1")], [product("P1"), product("P2", category="Books")], [order("O1", "C1", "2025-03-01 09:00:00")],
        [line("I1", "O1", "P1", 2, 10.0, 50.0), line("I2", "O2", "P1"), line("I3", "O2", "P2", -1, 4.0), line("I4", "O9", "P1")],
    )
    work = tempfile.mkdtemp(prefix="tillroll-live-")
    run = lambda: live_revenue.run_revenue_stream(spark, data, f"{work}/totals", f"{work}/checkpoint", files_per_trigger=1)
    totals = lambda: [(str(r.order_day), r.category, r.lines, r.units, r.revenue) for r in sorted(live_revenue.current_totals(spark, f"{work}/totals").collect())]
    run()
    assert totals() == [("2025-03-01", "Toys", 1, 2, 10.0)]
    # The order of two waiting lines arrives, with re-sent copies of an order and of a line; a stop lies between.
    add_file(spark, data, "shop_orders", [order("O2", "C1", "2025-03-02 23:59:59"), order("O1", "C1", "2025-03-01 09:00:00")])
    add_file(spark, data, "order_lines", [line("I1", "O1", "P1", 2, 10.0, 50.0), line("I5", "O1", "P1", 1, 0.005), line("I6", "O1", "P1", 1, -1.0)])
    run()
    want = [("2025-03-01", "Toys", 2, 3, 10.01), ("2025-03-02", "Books", 1, -1, -4.0), ("2025-03-02", "Toys", 1, 1, 10.0)]
    assert totals() == want
    run()
    assert totals() == want
    assert rows_of(live_revenue.current_totals(spark, f"{work}/totals")) == rows_of(batch_totals(spark, data))


def test_a_micro_batch_that_runs_again_counts_once(spark, sf0001):
    table = tempfile.mkdtemp(prefix="tillroll-again-")
    customers, products, orders, lines = (read_table(spark, sf0001, t) for t in ("shop_customers", "shop_products", "shop_orders", "order_lines"))
    sold = live_revenue.clean_line_stream(orders, lines, customers, products)
    half = F.col("quantity") % 2 == 0
    live_revenue.add_to_totals(spark, table, sold.where(half), 0)
    for _ in range(2):
        live_revenue.add_to_totals(spark, table, sold.where(~half), 1)
    assert rows_of(live_revenue.current_totals(spark, table)) == rows_of(batch_totals(spark, sf0001))


def test_arrivals_are_kept_in_files_and_merged(spark, monkeypatch):
    monkeypatch.setattr(live_revenue, "MERGE", 2)
    data = shop(spark, [customer("C1")], [product("P1")], [order("O0", "C1")], [line("I0", "O1", "P1")])
    work = tempfile.mkdtemp(prefix="tillroll-merged-")
    for i in range(1, 6):
        query = live_revenue.run_revenue_stream(spark, data, f"{work}/totals", f"{work}/checkpoint")
        assert not query.lastProgress["stateOperators"]
        # Each delivery repeats the first line and brings the order that the line before it waits for.
        add_file(spark, data, "shop_orders", [order(f"O{i}", "C1"), order("O0", "C1")])
        add_file(spark, data, "order_lines", [line(f"I{i}", f"O{i + 1}", "P1"), line("I0", "O1", "P1")])
    live_revenue.run_revenue_stream(spark, data, f"{work}/totals", f"{work}/checkpoint")
    assert [r.lines for r in live_revenue.current_totals(spark, f"{work}/totals").collect()] == [5]
    assert rows_of(live_revenue.current_totals(spark, f"{work}/totals")) == rows_of(batch_totals(spark, data))
