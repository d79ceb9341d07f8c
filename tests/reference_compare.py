"""Compare a Spark job with its DuckDB reference SQL over the same Parquet tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "shop_customers", "shop_products", "shop_orders", "order_lines", "flat_sales",
    "customer_master", "customer_updates", "catalog_listings",
)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "quantize"):
        return round(float(v), 6) + 0.0
    return v


def same_rows(spark_df, duck_cols, duck_rows_):
    """Multiset equality of rows (floats to 6 decimals) and equal column names."""
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck_rows_)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
