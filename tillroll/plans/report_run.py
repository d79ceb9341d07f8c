"""One load of the clean shop, then every shop report from the loaded tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import shop_reports
from tillroll.plans.shop import CLEAN_TABLES, shop_clean_load
from tillroll.session import new_output_dir
from tillroll.sources.files import sink_table, sql_over_views

# Each report with the money column that its control total sums.
REPORTS = {
    "revenue_by_category": "total_revenue",
    "top_customers": "total_order_value",
    "monthly_orders": None,
    "undelivered_customers": None,
    "high_returns": None,
    "return_rates": None,
    "running_totals": "daily_revenue",
    "product_ranking": "total_revenue",
    "lag_analysis": None,
    "spend_cohorts": "tier_revenue",
    "ltv_segmentation": "total_value",
    "yoy_growth": "revenue",
    "category_shift": None,
    "cumulative_dist": "revenue",
    "cohort_retention": None,
    "co_purchase": None,
    "period_comparison": None,
    "period_top_products": "prod_rev",
}
_COUNT = "SELECT :report AS report, count(*) AS row_count, CAST(NULL AS DOUBLE) AS control_total FROM IDENTIFIER(:report)"
_TOTAL = """
SELECT :report AS report, count(*) AS row_count,
  CAST(coalesce(sum(CAST(IDENTIFIER(:money) AS DECIMAL(28, 6))), 0) AS DOUBLE) AS control_total
FROM IDENTIFIER(:report)
"""


def shop_report_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, options: dict[str, dict] | None = None
) -> DataFrame:
    """Load the clean shop once and save every report as a table of its name; rows and control total of each.

    ``options`` holds arguments by report, such as ``{"top_customers": {"k": 20}}``.
    The loaded tables are available as views ``clean_customers`` and so on.
    """
    out = out_dir or new_output_dir(spark, "shop-reports")
    loaded = f"{out}/clean"
    shop_clean_load(spark, data_dir, loaded)
    views = {f"clean_{t}": spark.read.parquet(f"{loaded}/{t}") for t in CLEAN_TABLES}

    def save(report: str) -> DataFrame:
        rows = getattr(shop_reports, report)(spark, loaded, **(options or {}).get(report, {}))
        sink_table(rows, report, path=f"{out}/reports/{report}")
        money = REPORTS[report]
        args = {"report": report} | ({"money": money} if money else {})
        return sql_over_views(spark, views, _TOTAL if money else _COUNT, args)

    with ThreadPoolExecutor(max_workers=4) as pool:
        saved = list(pool.map(save, REPORTS))
    result = saved[0]
    for frame in saved[1:]:
        result = result.unionByName(frame)
    return result
