"""Each job with reference SQL returns the same rows as DuckDB running that SQL at sf0.01."""

import importlib

import pytest

from reference_compare import duck_rows, same_rows
from tillroll.plans.reference_sql import job_path, reference_sql

CASES = sorted(reference_sql())


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, sf001, name):
    module, func = job_path(name)
    job = getattr(importlib.import_module(module), func)
    cols, rows = duck_rows(sf001, reference_sql()[name])
    same_rows(job(spark, sf001), cols, rows)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The same comparison over the small tables with NULLs, repeated rows and repeated keys."""
    module, func = job_path(name)
    job = getattr(importlib.import_module(module), func)
    cols, rows = duck_rows(odd_dir, reference_sql()[name])
    same_rows(job(spark, odd_dir), cols, rows)


DATE_JOBS = [
    "standardize_order_dates", "lag_analysis", "frequency_segments", "monthly_orders", "running_totals",
    "moving_average_revenue", "rfm_segments", "cohort_retention", "period_comparison", "profitable_sales_export",
]


@pytest.mark.parametrize("name", DATE_JOBS)
def test_date_jobs_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        module, func = job_path(name)
        job = getattr(importlib.import_module(module), func)
        cols, rows = duck_rows(sf001, reference_sql()[name])
        same_rows(job(spark, sf001), cols, rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
