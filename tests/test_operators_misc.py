"""Key remapping, SQL over views, and the rank guarantee of approximate quartiles."""

import duckdb

from tillroll.operators.constraints import remap_keys
from tillroll.plans import profiles
from tillroll.sources.files import sql_over_views


def test_remap_keys_carries_new_keys(spark):
    orders = spark.createDataFrame([("O1", "CUST1"), ("O2", "CUST2"), ("O3", None)], "order_id string, customer_id string")
    mapping = spark.createDataFrame([("CUST1", "C1")], "old_key string, new_key string")
    got = sorted(tuple(r) for r in remap_keys(orders, "customer_id", mapping).collect())
    assert got == [("O1", "C1"), ("O2", "CUST2"), ("O3", None)]


def test_sql_over_views_binds_parameters(spark):
    df = spark.createDataFrame([("West", 10.0), ("East", 5.0), ("West", 1.0)], "region string, sales double")
    out = sql_over_views(spark, {"sales_view": df}, "SELECT sum(sales) AS s FROM sales_view WHERE region = :r", {"r": "West"})
    assert out.first().s == 11.0


def test_approximate_quartiles_are_present_values_near_the_exact_rank(spark, sf001):
    approx = profiles.numeric_profile_approx(spark, sf001).collect()
    con = duckdb.connect()
    for row in approx:
        if row["count"] == 0:
            continue
        values = sorted(
            v for (v,) in con.execute(
                f"SELECT {row.column_name}::DOUBLE FROM '{sf001}/{row.table_name}.parquet' "
                f"WHERE {row.column_name} IS NOT NULL AND NOT isnan({row.column_name}::DOUBLE)"
            ).fetchall()
        )
        n = len(values)
        assert n == row["count"]
        assert row.q1 <= row.median <= row.q3
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert q in values
            lo, hi = values.index(q), n - 1 - values[::-1].index(q)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
