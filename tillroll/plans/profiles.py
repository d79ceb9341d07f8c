"""Table profiles: completeness, numeric summaries and repeated rows of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import profiling
from tillroll.operators.dependencies import column_dependencies
from tillroll.sources.tables import RETAIL_TABLES, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_profile(spark: SparkSession, data_dir: str, tables=RETAIL_TABLES) -> DataFrame:
    """Per table and column: position, type, row and column counts, non-NULL and NULL counts."""
    return _union([profiling.column_profile(read_table(spark, data_dir, t), t) for t in tables])


def numeric_profile(spark: SparkSession, data_dir: str, tables=("catalog_listings", "flat_sales")) -> DataFrame:
    """Exact numeric summaries (count, mean, std, min, quartiles, max) of every numeric column."""
    return profiling.numeric_profile([(t, read_table(spark, data_dir, t)) for t in tables])


def numeric_profile_approx(
    spark: SparkSession, data_dir: str, tables=("order_lines", "flat_sales", "catalog_listings")
) -> DataFrame:
    """Numeric summaries of the largest tables with approximate quartiles, in one pass."""
    return profiling.numeric_profile_approx([(t, read_table(spark, data_dir, t)) for t in tables])


def duplicate_profile(spark: SparkSession, data_dir: str, tables=RETAIL_TABLES) -> DataFrame:
    """Per table: stored rows, distinct rows and exact repeats."""
    return _union([profiling.duplicate_profile(read_table(spark, data_dir, t), t) for t in tables])


def flat_sales_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which store-sales columns determine which others, to see how the table can be split without contradictions."""
    return column_dependencies(read_table(spark, data_dir, "flat_sales"))
