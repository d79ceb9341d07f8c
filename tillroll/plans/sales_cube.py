"""One table of shop sales totals for every combination of the dashboard's filters.

The dashboard filters by month, region, category, customer type and status.  Each
subset of these has its totals, so that a dashboard reads a row and adds nothing up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import PRICE, QUANTITY, r2
from tillroll.plans.shop import facts, read_clean_shop
from tillroll.session import new_output_dir
from tillroll.sources.files import sink_parquet

DIMENSIONS = ["order_month", "region_code", "category", "customer_type", "status"]
ADDITIVE = ["lines", "units", "revenue", "gross_profit"]
CHUNK_ROWS = 1 << 19


def _per_subset(rows: DataFrame, *others: str) -> DataFrame:
    """Each row once for every subset of the dimensions; those outside the subset are NULL."""
    subsets = [
        F.struct(*[(F.col(d) if kept else F.lit(None).cast("string")).alias(d) for d, kept in zip(DIMENSIONS, flags)])
        for flags in product([True, False], repeat=len(DIMENSIONS))
    ]
    return rows.select(*others, F.explode(F.array(*subsets)).alias("cell")).select(*others, "cell.*")


def _dense(codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number the different rows of ``codes`` from 0: where each first stands, and each row's number."""
    number = np.zeros(len(codes[0]), np.int64)
    for code in codes:
        _, first, number = np.unique(number * (int(code.max()) + 1) + code, return_index=True, return_inverse=True)
    return first, number


def _keys_per_cell(held: pa.Table, key: str, name: str) -> pa.RecordBatch:
    """For every subset of the dimensions, how many keys each combination has; rows come sorted by key."""
    keys = held[key].combine_chunks()
    owner = np.append(0, np.cumsum(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False), dtype=np.int64))
    values = [held[d].combine_chunks().dictionary_encode() for d in DIMENSIONS]
    codes = [v.indices.to_numpy().astype(np.int64) for v in values]
    first, cell = _dense(codes)
    codes = [c[first] for c in codes]
    found, counts = [[] for _ in DIMENSIONS], []
    for flags in product([True, False], repeat=len(DIMENSIONS)):
        shown = [c if kept else np.zeros_like(c) for c, kept in zip(codes, flags)]
        at, group = _dense(shown)
        met = np.sort(owner * len(at) + group[cell])
        counts.append(np.bincount(met[np.append(True, met[1:] != met[:-1])] % len(at), minlength=len(at)))
        for column, c, v, kept in zip(found, codes, values, flags):
            column.append(v.dictionary.take(pa.array(c[at])) if kept else pa.nulls(len(at), pa.string()))
    columns = [pa.concat_arrays([a.cast(pa.string()) for a in c]) for c in found]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(counts))], names=[*DIMENSIONS, name])


def distinct_keys(rows: DataFrame, key: str, name: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """How many different keys each combination has, for every subset of the dimensions.

    A key's combinations are brought together and counted for many keys at once, so
    only counts leave a task.  A busy key has at most one row per combination.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if size >= chunk_rows and batch.num_rows:
                # The last key may go on in this batch; its rows wait.
                table = pa.Table.from_batches(held)
                last = pc.index(table[key], table[key][-1]).as_py()
                if last:
                    yield _keys_per_cell(table.slice(0, last), key, name)
                held = table.slice(last).to_batches()
                size = 0
            held.append(batch)
            size += batch.num_rows
        if sum(b.num_rows for b in held):
            yield _keys_per_cell(pa.Table.from_batches(held), key, name)

    held = rows.select(key, *DIMENSIONS).distinct().repartition(key).sortWithinPartitions(key)
    schema = ", ".join(f"{d} string" for d in DIMENSIONS) + f", {name} long"
    return held.mapInArrow(count, schema).groupBy(*DIMENSIONS).agg(F.sum(name).alias(name))


def shop_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders, customers, units, revenue and gross profit per combination of the dimensions; NULL means all."""
    clean = read_clean_shop(spark, data_dir)
    cost = F.col("quantity").cast(QUANTITY) * F.col("cost_price").cast(PRICE)
    lines = (
        facts(clean)
        .join(clean.products.select("product_id", "cost_price"), "product_id")
        .withColumns({"order_month": F.date_format("order_ts", "yyyy-MM"), "profit": F.col("net") - cost})
        .select("order_id", "customer_id", *DIMENSIONS, "quantity", "net", "profit")
    )
    # Cleaned once, then read by the totals and by both counts of keys.
    written = f"{new_output_dir(spark, 'sales-cube')}/lines"
    sink_parquet(lines, written)
    lines = spark.read.parquet(written)
    totals = lines.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("net").alias("revenue"),
        F.sum("profit").alias("gross_profit"),
    )
    parts = _per_subset(totals, *ADDITIVE)
    for key, name in (("order_id", "orders"), ("customer_id", "customers")):
        parts = parts.unionByName(distinct_keys(lines, key, name), allowMissingColumns=True)
    return parts.groupBy(*DIMENSIONS).agg(
        F.sum("lines").alias("lines"),
        F.sum("orders").alias("orders"),
        F.sum("customers").alias("customers"),
        F.sum("units").alias("units"),
        r2(F.sum("revenue")).alias("revenue"),
        r2(F.sum("gross_profit")).alias("gross_profit"),
    )
