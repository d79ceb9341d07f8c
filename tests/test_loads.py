"""Jobs that load once for many readers: the clean shop, the raw store-sales file, customer history, star votes."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from helpers import MASTER_SCHEMA, customer, order, product, shop, write_tables
from tillroll.plans import customers, report_run, shop_reports, store_sales
from tillroll.plans.catalog import star_votes
from tillroll.plans.shop import shop_clean_load

# Made-up sales lines: a line break and padding in names, a repeated line, values that do not convert.
RAW_SALES = (
    "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,"
    "Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit\n"
    '1,O1,1/5/2025,1/9/2025,,C1," Zo\xe9\nExample",Consumer,US,Troy,NY,01234,West,P1,Toys,Games,"Ball, ""red""",200,2,0,-25.01\n'
    '1,O1,1/5/2025,1/9/2025,,C1," Zo\xe9\nExample",Consumer,US,Troy,NY,01234,West,P1,Toys,Games,"Ball, ""red""",200,2,0,-25.01\n'
    "2,O2,2/30/2025,3/1/2025,First,C2,Al,Consumer,US,Troy,NY,,,P1,Toys,Games,Ball,n/a,,0.1,5\n"
)


def test_raw_store_sales_are_typed_cleaned_and_enriched(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-raw-")
    Path(folder, "raw.csv").write_bytes(RAW_SALES.encode("latin-1"))
    saved = store_sales.load_store_sales(spark, f"{folder}/raw.csv", f"{folder}/out", table="raw_sales_test")
    first, second = saved.orderBy("row_id").collect()
    assert (first.customer_name, first.product_name, first.postal_code) == (" Zo\xe9\nExample", 'Ball, "red"', "01234")
    assert (first.ship_mode, first.profit_margin, first.revenue_class, first.shipping_days) == ("Unknown", -12.51, "Medium", 4)
    assert (second.order_date, second.ship_date, second.shipping_days) == (None, dt.date(2025, 3, 1), None)
    assert (second.sales, second.quantity, second.profit_margin, second.region) == (0.0, 0, 0.0, "Unknown")
    report = spark.read.parquet(f"{folder}/out/load_report").first()
    assert (report.rows_read, report.repeated_rows) == (3, 1)
    assert (report.sales_not_converted, report.order_date_not_converted, report.quantity_not_converted) == (1, 1, 0)


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tillroll-loaded-")
    shop_clean_load(spark, sf0001, out_dir=out)
    return out


@pytest.mark.parametrize("report", sorted(report_run.REPORTS))
def test_reports_agree_on_raw_and_loaded_tables(spark, sf0001, loaded, report):
    job = getattr(shop_reports, report)
    assert job(spark, loaded).collect() == job(spark, sf0001).collect()


def test_reports_on_loaded_tables_clean_nothing(loaded, spark):
    plan = shop_reports.revenue_by_category(spark, loaded)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Aggregate") == 1


def test_report_run_saves_each_report_with_its_total(spark):
    data = shop(
        spark, [customer("C1")], [product("P1")], [order("O1", "C1")], [("I1", "O1", "P1", 2, 10.0, 25.0)]
    )
    rows = {r.report: r for r in report_run.shop_report_run(spark, data).collect()}
    assert set(rows) == set(report_run.REPORTS)
    assert (rows["revenue_by_category"].row_count, rows["revenue_by_category"].control_total) == (1, 15.0)
    assert (rows["period_top_products"].row_count, rows["period_top_products"].control_total) == (0, 0.0)
    assert rows["co_purchase"].control_total is None
    assert spark.table("top_customers").count() == 1


def test_customer_history_has_a_version_per_batch(spark):
    # Made-up customers: 1 changes twice (once sent twice), 2 never, 3 is new, 4 has no email until batch 2.
    day = dt.date(2025, 6, 1)
    master = [(1, "A", "a@example.com", "X", "active", day), (2, "B", "b@example.com", "X", "active", day), (4, "D", None, "X", "active", day)]
    changes = [
        (1, "A2", None, "Y", "active", day, 3), (1, "A2", None, "Y", "active", day, 3), (1, "A1", "a@example.com", "X", "active", day, 1),
        (3, "C", None, "X", "active", day, 1), (4, "D", "d@example.com", "X", "active", day, 2),
    ]
    data = write_tables(spark, {"customer_master": (master, MASTER_SCHEMA), "customer_updates": (changes, MASTER_SCHEMA + ", batch_id int")})
    rows = customers.customer_master_history(spark, data).orderBy("customer_id", "version").collect()
    first, third = dt.date(2026, 1, 1), dt.date(2026, 1, 29)
    assert [(r.customer_id, r.version, r.name, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        (1, 1, "A", day, first, False), (1, 2, "A1", first, third, False), (1, 3, "A2", third, None, True),
        (2, 1, "B", day, None, True), (3, 1, "C", first, None, True), (4, 1, "D", dt.date(2026, 1, 15), None, True),
    ]


@pytest.mark.parametrize(
    "text, votes",
    [('[{"5": 12}, {"4": 3}]', 12), ('[{"5":1},{"5":2}]', 3), ('[{"4": 3}]', 0), (None, 0), ("", 0), ("[]", 0), ('[{"5": 12}] more', 0), ('{"5": 12}', 0)],
)
def test_star_votes(spark, text, votes):
    found = spark.createDataFrame([(text,)], "t string")
    assert found.select(star_votes(found["t"], 5)).first()[0] == votes
