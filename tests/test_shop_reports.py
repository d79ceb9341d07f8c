"""Shop reports on small hand-built shops with worked answers."""

import datetime as dt

from helpers import customer, line, order, product, shop

from tillroll.plans import shop as shop_plans
from tillroll.plans import shop_reports as R


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_counts_returns_and_cancelled_orders(spark):
    d = shop(
        spark,
        customers=[customer("CUST01")],
        products=[product("P1", category="Toys"), product("P2", category="Toys")],
        orders=[order("O1", "CUST01", status="CANCELLED"), order("O2", "CUST01")],
        lines=[line("I1", "O1", "P1", 2, 100.0, 10.0), line("I2", "O2", "P2", -1, 50.0, 0.0)],
    )
    assert _rows(R.revenue_by_category(spark, d)) == [("Toys", 130.0)]


def test_monthly_orders_cutoff_rolls_over_leap_day(spark):
    d = shop(
        spark,
        customers=[customer("CUST01")],
        orders=[
            order("O1", "CUST01", "2023-02-28 12:00:00"),
            order("O2", "CUST01", "2023-03-01 00:00:00"),
            order("O3", "CUST01", "2024-02-29 08:00:00"),
        ],
    )
    assert _rows(R.monthly_orders(spark, d)) == [("2024-02", 1), ("2023-03", 1)]


def test_lag_analysis_gaps_and_risk(spark):
    d = shop(
        spark,
        customers=[customer("CUST01"), customer("CUST02"), customer("CUST03")],
        orders=[
            order("O1", "CUST01", "2025-01-01 00:00:00"),
            order("O2", "CUST01", "2025-01-31 00:00:00"),
            order("O3", "CUST02", "2025-01-01 00:00:00"),
            order("O4", "CUST02", "2025-01-31 12:00:00"),
            order("O5", "CUST03", "2025-02-01 00:00:00"),
        ],
    )
    got = {r.order_id: (r.days_gap, r.avg_gap, r.risk_status) for r in R.lag_analysis(spark, d).collect()}
    assert got == {
        "O1": (None, 30.0, "Active"),
        "O2": (30.0, 30.0, "Active"),
        "O3": (None, 30.5, "At Risk"),
        "O4": (30.5, 30.5, "At Risk"),
        "O5": (None, None, "Active"),
    }


def test_yoy_growth_uses_nearest_earlier_year(spark):
    d = shop(
        spark,
        customers=[customer("CUST01")],
        products=[product("P1")],
        orders=[order("O1", "CUST01", "2021-03-05 10:00:00"), order("O2", "CUST01", "2023-03-05 10:00:00")],
        lines=[line("I1", "O1", "P1", 1, 100.0), line("I2", "O2", "P1", 1, 150.0)],
    )
    assert _rows(R.yoy_growth(spark, d)) == [(2023, "03", 150.0, 100.0, "50.0%"), (2021, "03", 100.0, 0.0, "N/A")]


def test_cohort_retention_month_offsets(spark):
    d = shop(
        spark,
        customers=[customer("CUST01", reg="2025-01-31"), customer("CUST02", reg="2025-01-31"), customer("CUST03", reg="2025-01-31")],
        orders=[order("O1", "CUST01", "2025-02-01 09:00:00"), order("O2", "CUST01", "2025-02-01 10:00:00")],
    )
    assert _rows(R.cohort_retention(spark, d)) == [
        ("2025-01", 3, 0, "0.0%", 1, "33.33%", 0, "0.0%", 0, "0.0%")
    ]


def test_co_purchase_counts_line_pairs(spark):
    d = shop(
        spark,
        customers=[customer("CUST01")],
        products=[product("PA", "Apple"), product("PB", "Bread"), product("PC", "apple ")],
        orders=[order("O1", "CUST01")],
        lines=[line("I1", "O1", "PA"), line("I2", "O1", "PA"), line("I3", "O1", "PB"), line("I4", "O1", "PC")],
    )
    # PA and PC clean to the same name, so that pair is skipped.
    assert _rows(R.co_purchase(spark, d)) == [("Apple", "Bread", 2), ("Bread", "Apple", 1)]


def test_period_bounds_have_equal_length():
    assert R.period_bounds("monthly", "2025-03-01") == (dt.date(2025, 1, 29), dt.date(2025, 3, 1), dt.date(2025, 4, 1))
    assert R.period_bounds("weekly", "2025-03-01") == (dt.date(2025, 2, 22), dt.date(2025, 3, 1), dt.date(2025, 3, 8))


def test_period_comparison_zero_base(spark):
    d = shop(
        spark,
        customers=[customer("CUST01")],
        products=[product("P1")],
        orders=[order("O1", "CUST01", "2025-03-02 10:00:00"), order("O2", "CUST01", "2025-02-10 10:00:00")],
        lines=[line("I1", "O1", "P1", 2, 10.0)],
    )
    assert _rows(R.period_comparison(spark, d)) == [
        ("Total Orders", 1.0, 1.0, "+0.00%"),
        ("Total Revenue", 0.0, 20.0, "N/A"),
        ("Unique Customers", 1.0, 1.0, "+0.00%"),
    ]


def test_cumulative_dist_ties_share(spark):
    d = shop(
        spark,
        customers=[customer("CUST01"), customer("CUST02"), customer("CUST03")],
        products=[product("P1")],
        orders=[order("O1", "CUST01"), order("O2", "CUST02"), order("O3", "CUST03")],
        lines=[line("I1", "O1", "P1", 1, 50.0), line("I2", "O2", "P1", 1, 25.0), line("I3", "O3", "P1", 1, 25.0)],
    )
    assert _rows(R.cumulative_dist(spark, d)) == [
        ("CUST01", 50.0, 50.0, 50.0), ("CUST02", 25.0, 100.0, 100.0), ("CUST03", 25.0, 100.0, 100.0)
    ]


def test_ltv_tiles(spark):
    ids = [f"CUST0{i}" for i in range(1, 7)]
    d = shop(
        spark,
        customers=[customer(c) for c in ids],
        products=[product("P1")],
        orders=[order(f"O{i}", c) for i, c in enumerate(ids)],
        lines=[line(f"I{i}", f"O{i}", "P1", 1, 10.0 * (i + 1)) for i in range(6)],
    )
    got = {r.customer_id: r.quartile for r in R.ltv_segmentation(spark, d).collect()}
    assert got == {"CUST06": 1, "CUST05": 1, "CUST04": 2, "CUST03": 2, "CUST02": 3, "CUST01": 4}


def test_return_rate_null_without_purchases(spark):
    d = shop(
        spark,
        customers=[customer("CUST01")],
        products=[product("P1", category="Books")],
        orders=[order("O1", "CUST01")],
        lines=[line("I1", "O1", "P1", -2, 10.0)],
    )
    assert _rows(R.return_rates(spark, d)) == [("Books", 0, 2, None)]


def test_lines_of_rejected_orders_are_rejected(spark):
    d = shop(
        spark,
        customers=[customer("CUST01")],
        products=[product("P1")],
        orders=[order("O1", "  "), order("O2", "CUST01"), order("O2", "CUST01")],
        lines=[line("I1", "O1", "P1"), line("I2", "O2", "P1"), line("I3", "O2", "P1", 1, 10.0, 110.0)],
    )
    counts = {r.table_name: tuple(r)[1:] for r in shop_plans.shop_clean_load(spark, d).collect()}
    assert counts["orders"] == (3, 1, 1, 1)
    assert counts["lines"] == (3, 0, 1, 2)
    assert [r.item_id for r in shop_plans.order_line_facts(spark, d).collect()] == ["I2"]


def test_future_and_undatable_orders_dropped(spark):
    d = shop(spark, orders=[order("O1", "C", "2026-06-30 23:59:59"), order("O2", "C", "2026-07-05 10:00:00"), order("O3", "C", "N/A")])
    assert [r.order_id for r in shop_plans.orders_not_in_future(spark, d).collect()] == ["O1"]


def test_zero_quantities_dropped_returns_kept(spark):
    d = shop(spark, lines=[line("I1", "O", "P", 2), line("I2", "O", "P", 0), line("I3", "O", "P", -1), line("I4", "O", "P", None)])
    assert sorted(r.item_id for r in shop_plans.nonzero_quantity_lines(spark, d).collect()) == ["I1", "I3", "I4"]


def test_delete_outcomes_do_not_clean_the_shop_again(spark):
    d = shop(
        spark, [customer("C1")], [product("P1"), product("P2")],
        [order("O1", "C1", "2025-03-01 09:00:00", status="CANCELLED"), order("O2", "C1", "2025-03-02 09:00:00")],
        [line("I1", "O1", "P1"), line("I2", "O1", "P2"), line("I3", "O2", "P2")],
    )
    outcome = R.order_delete_cascade(spark, d)
    assert sorted(_rows(outcome)) == [("orders", "O1", "deleted", 2), ("products", "P1", "deleted", 0), ("products", "P2", "blocked", 0)]
    assert not [f for f in outcome.inputFiles() if "shop_orders" in f or "order_lines" in f]
