"""Plan shape: no Python evaluation, no Cartesian product, no single-task window over
unbounded input, and filters and projections reaching the scan."""

import importlib
import re

import pytest

from tillroll.plans import exports, flat_sales
from tillroll.plans.reference_sql import job_path, reference_sql

BAD = re.compile(r"(CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|MapInPandas)")
# Single-partition windows allowed only over tables bounded by configuration:
# one row per range partition, one row per change batch, or at most k ranked totals.
BOUNDED_WINDOWS = re.compile(r"Window \[(sum\((_n|inserted|_c)#|lag\(_last#|lag\(_from#|last\(_fresh#)")


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _single_task_consumers(lines):
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        j = i - 1
        while j >= 0 and re.match(r"^\W*(Sort|AQEShuffleRead|ShuffleQueryStage)", lines[j].strip().lstrip(":+- ")):
            j -= 1
        yield lines[j].strip().lstrip(":+- ") if j >= 0 else ""


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_plan_has_no_single_task_window_or_cross_join(spark, sf0001, name):
    module, func = job_path(name)
    lines = _plan(getattr(importlib.import_module(module), func)(spark, sf0001))
    assert not [l for l in lines if BAD.search(l)]
    for consumer in _single_task_consumers(lines):
        if consumer.startswith("Window"):
            assert BOUNDED_WINDOWS.match(consumer), consumer


def test_partition_and_filter_pushdown(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    scan = [l for l in _plan(exports.partitioned_export_scan(spark, sf0001)) if "FileScan" in l][0]
    assert "PartitionFilters: [isnotnull(category" in scan and "= Technology)" in scan
    assert "GreaterThan(sales,500.0)" in scan
    assert "ReadSchema: struct<row_id:bigint,order_id:string,order_date:date,sales:double,profit:double>" in scan
    scan = [l for l in _plan(flat_sales.west_technology_large_lines(spark, sf0001)) if "FileScan" in l][0]
    assert "EqualTo(category,Technology)" in scan and "GreaterThan(sales,500.0)" in scan
    assert "ship_date" not in scan.split("ReadSchema:")[1]
