"""Store-sales customer queries, upserts and constraint checks on small inputs."""

import datetime as dt

from helpers import FLAT_SCHEMA, MASTER_SCHEMA, customer, flat_row, line, order, product, shop, write_tables

from tillroll.operators.constraints import missing_parents
from tillroll.operators.upsert import apply_batches, batch_audit, merge_upsert
from tillroll.plans import flat_sales, sales_customers
from tillroll.plans.customers import clean_master
from tillroll.plans.shop_checks import shop_row_rule_violations


def test_lines_versus_distinct_orders(spark):
    d = write_tables(spark, {"flat_sales": ([flat_row(1, "O-1"), flat_row(2, "O-1")], FLAT_SCHEMA)})
    assert [(r.region, r.Total_Orders) for r in flat_sales.region_summary(spark, d).collect()] == [("West", 2)]
    assert [r.total_orders for r in sales_customers.customer_totals(spark, d).collect()] == [1]


def test_rank_repeats_customer_in_two_regions(spark):
    rows = [
        flat_row(1, "O-1", "C-1", region="West", sales=500.0),
        flat_row(2, "O-2", "C-1", region="East", sales=500.0),
        flat_row(3, "O-3", "C-2", region="West", sales=300.0),
    ]
    d = write_tables(spark, {"flat_sales": (rows, FLAT_SCHEMA)})
    got = sorted((r.sales_rank, r.customer_id, r.region) for r in sales_customers.customer_sales_rank(spark, d).collect())
    assert got == [(1, "C-1", "East"), (1, "C-1", "West"), (3, "C-2", "West")]
    top = sorted((r.sales_rank, r.customer_id) for r in sales_customers.top_ranked_customers(spark, d, k=1).collect())
    assert top == [(1, "C-1"), (1, "C-1")]
    best = [(r.rank, r.customer_id, r.region) for r in sales_customers.best_customers(spark, d, k=2).collect()]
    assert best == [(1, "C-1", "East"), (1, "C-1", "West")]
    weak = [(r.rank, r.customer_id) for r in sales_customers.weakest_customers(spark, d, k=2).collect()]
    assert weak == [(1, "C-2"), (2, "C-1")]


def test_profit_margin_of_zero_sales_is_null(spark):
    from tillroll.plans.exports import enrich_sales

    df = spark.createDataFrame([flat_row(1, sales=0.0, profit=5.0)], FLAT_SCHEMA)
    assert enrich_sales(df).select("profit_margin").first()[0] is None


def test_merge_upsert_source_wins_and_is_idempotent(spark):
    # Made-up customers and addresses for the test.
    target = spark.createDataFrame(
        [(1, "A", "a@x.org", "X", "active", dt.date(2025, 1, 1)), (2, "B", "b@x.org", "X", "active", dt.date(2025, 6, 1))], MASTER_SCHEMA
    )
    changes = spark.createDataFrame(
        [(2, "B2", "b2@x.org", "Y", "inactive", dt.date(2024, 1, 1)), (3, "C", None, "Z", "active", dt.date(2025, 1, 1))], MASTER_SCHEMA
    )
    once = merge_upsert(target, changes, "customer_id")
    twice = merge_upsert(once, changes, "customer_id")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted((r.customer_id, r.name) for r in once.collect()) == [(1, "A"), (2, "B2"), (3, "C")]


def test_batches_apply_in_order_and_audit_adds_up(spark):
    # Made-up customers and addresses for the test.
    master = spark.createDataFrame(
        [(1, "A", "a@x.org", "X", "active", dt.date(2025, 1, 1))] * 2 + [(2, "B", None, "X", "active", dt.date(2025, 1, 1))],
        MASTER_SCHEMA,
    )
    rows = [
        (1, "A1", "a@x.org", "X", "active", dt.date(2026, 1, 1), 1),
        (3, "C", "c@x.org", "X", "active", dt.date(2026, 1, 1), 1),
        (1, "A2", "a@x.org", "X", "active", dt.date(2025, 6, 1), 2),
        (3, "C0", "c@x.org", "X", "active", dt.date(2025, 6, 1), 2),
        (2, "B3", "b@x.org", "X", "active", dt.date(2026, 2, 1), 3),
    ]
    updates = spark.createDataFrame(rows, MASTER_SCHEMA + ", batch_id int")
    cleaned = clean_master(master)
    final = apply_batches(cleaned, updates, "customer_id", "batch_id")
    assert sorted((r.customer_id, r.name) for r in final.collect()) == [(1, "A2"), (2, "B3"), (3, "C0")]
    audit = [tuple(r) for r in batch_audit(cleaned, updates, "customer_id", "batch_id").collect()]
    assert audit == [(1, 2, 1, 1, 0, 2), (2, 2, 2, 0, 0, 2), (3, 1, 0, 1, 2, 3)]


def test_orphan_and_rule_checks(spark):
    items = spark.createDataFrame([("I1", "O-missing"), ("I2", None)], "item_id string, order_id string")
    orders = spark.createDataFrame([], "order_id string")
    got = [tuple(r) for r in missing_parents(items, "item_id", "order_id", orders, "order_id", "lines to orders").collect()]
    assert got == [("lines to orders", "I1", "O-missing")]
    d = shop(
        spark,
        customers=[customer("CUST01")],
        products=[product("P1")],
        orders=[order("O1", "CUST01", status="shipped")],
        lines=[line("I0", "O1", "P1", disc=0.0), line("I1", "O1", "P1", disc=100.0), line("I2", "O1", "P1", disc=110.0), line("I3", "O1", "P1", disc=None)],
    )
    got = sorted(tuple(r) for r in shop_row_rule_violations(spark, d).collect())
    assert got == [
        ("lines", "I2", "discount_percent 0 to 100"),
        ("lines", "I3", "discount_percent not null"),
        ("orders", "O1", "status in set"),
    ]


def test_placeholders_and_year_suffix(spark):
    rows = [
        flat_row(1, sales=0.0, region="", order_date="2/30/2024"),
        flat_row(1, sales=0.0, region="", order_date="2/30/2024"),
        flat_row(2, category=" ", order_date=""),
        flat_row(3, category="", order_date=None),
    ]
    d = write_tables(spark, {"flat_sales": (rows, FLAT_SCHEMA)})
    got = sorted(tuple(r) for r in flat_sales.placeholder_rows(spark, d).collect())
    assert got == [(1, "empty_region"), (1, "zero_sales"), (3, "empty_category")]
    assert [r.row_id for r in flat_sales.lines_by_year_suffix(spark, d).collect()] == [1]
