"""The sales cube on a small hand-built shop with worked answers."""

import random
from itertools import product as combinations

import pytest
from helpers import customer, line, order, product, shop

from tillroll.plans import sales_cube
from tillroll.plans.sales_cube import DIMENSIONS, shop_sales_cube


def test_orders_and_customers_count_once_per_combination(spark):
    d = shop(
        spark,
        customers=[customer("C1"), customer("C2", kind="VIP")],
        products=[product("P1", category="Toys", cost=4.0), product("P2", category="Books", cost=1.0)],
        orders=[order("O1", "C1", "2025-01-31 23:59:59"), order("O2", "C1", "2025-02-01 00:00:00"), order("O3", "C2", "2025-02-02 08:00:00")],
        lines=[line("I1", "O1", "P1", 2), line("I2", "O1", "P2", 1), line("I3", "O2", "P1", -1), line("I4", "O3", "P1", 1, 10.0, 50.0)],
    )
    found = {tuple(r[c] for c in DIMENSIONS): tuple(r)[len(DIMENSIONS):] for r in shop_sales_cube(spark, d).collect()}
    nothing = (None,) * 5
    # lines, orders, customers, units, revenue, gross profit
    assert found[nothing] == (4, 3, 2, 3, 25.0, 16.0)
    assert found[(None, None, "Toys", None, None)] == (3, 3, 2, 2, 15.0, 7.0)
    assert found[("2025-01", None, None, None, None)] == (2, 1, 1, 3, 30.0, 21.0)
    assert found[(None, None, None, "REGULAR", None)] == (3, 2, 1, 2, 20.0, 15.0)
    assert found[("2025-02", "EU-NORTH", "Toys", "VIP", "DELIVERED")] == (1, 1, 1, 1, 5.0, 1.0)


def test_empty_shop_has_no_rows(spark):
    assert shop_sales_cube(spark, shop(spark)).count() == 0


@pytest.mark.parametrize("chunk_rows", [1, sales_cube.CHUNK_ROWS])
def test_distinct_keys_match_sets_of_keys(spark, chunk_rows):
    random.seed(5)
    rows = [(f"K{min(random.randrange(60), 40)}", *(random.choice("abc") for _ in DIMENSIONS)) for _ in range(900)]
    held = {}
    for key, *values in rows:
        for flags in combinations([True, False], repeat=len(DIMENSIONS)):
            held.setdefault(tuple(v if kept else None for v, kept in zip(values, flags)), set()).add(key)
    table = spark.createDataFrame(rows, ["key", *DIMENSIONS])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = sales_cube.distinct_keys(table, "key", "n", chunk_rows).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {tuple(r)[:-1]: r.n for r in found} == {cell: len(keys) for cell, keys in held.items()} and len(found) == len(held)


def test_only_totals_multiply(spark, sf0001):
    plan = shop_sales_cube(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1
