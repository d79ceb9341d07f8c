"""Loading the raw store-sales file: text with spaced headers to a typed, enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_us_date
from tillroll.functions.money import money, ratio
from tillroll.operators.cleaning import dedup_rows, fill_nulls
from tillroll.operators.relational import cast_columns, mask_and_default, rename_columns
from tillroll.plans.exports import flat_sales_schema
from tillroll.plans.flat_sales import FLAT_COLUMNS, UNKNOWN, revenue_class
from tillroll.sources.files import scan_csv_text, sink_parquet, sink_table

DATES = ("order_date", "ship_date")
DEFAULTS = {"sales": 0.0, "profit": 0.0, "discount": 0.0, "quantity": 0} | dict.fromkeys(
    ("region", "category", "sub_category", "segment", "ship_mode"), UNKNOWN
)


def typed_lines(text: DataFrame) -> DataFrame:
    """The text columns as numbers and dates; what does not convert becomes NULL."""
    numbers = {f.name: f.dataType for f in flat_sales_schema() if f.dataType.simpleString() != "string"}
    return cast_columns(text, numbers).withColumns({c: parse_us_date(F.col(c)) for c in DATES})


def enriched_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with defaults for missing values, margin in percent, revenue class and days to ship."""
    filled = fill_nulls(dedup_rows(lines), DEFAULTS)
    margin = F.round(ratio(money("profit") * 100, money("sales"), 6), 2).cast("double")
    return mask_and_default(filled.withColumn("profit_margin", margin), "profit_margin", F.col("sales") == 0, 0.0).withColumns(
        {"revenue_class": revenue_class(F.col("sales")), "shipping_days": F.datediff("ship_date", "order_date")}
    )


def load_store_sales(spark: SparkSession, csv_path: str, out_dir: str, table: str = "store_sales", encoding: str = "ISO-8859-1") -> DataFrame:
    """Load a raw store-sales CSV into the named table and return it.

    ``load_report`` under ``out_dir`` holds one row: lines read, repeated lines
    dropped and, for every typed column, values that did not convert.
    """
    raw = rename_columns(scan_csv_text(spark, csv_path, encoding), lower=True).select(*FLAT_COLUMNS)
    raw = raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in FLAT_COLUMNS])
    saved = sink_table(enriched_lines(typed_lines(raw)), table, path=f"{out_dir}/{table}")

    typed = [c for c, kind in typed_lines(raw).dtypes if kind != "string"]
    both = typed_lines(raw.withColumns({f"_{c}": F.col(c) for c in typed}))
    failed = [F.count_if(F.col(f"_{c}").isNotNull() & F.col(c).isNull()).alias(f"{c}_not_converted") for c in typed]
    read = both.agg(F.count(F.lit(1)).alias("rows_read"), *failed)
    kept = saved.select(F.count(F.lit(1))).scalar()
    sink_parquet(read.withColumn("repeated_rows", F.col("rows_read") - kept), f"{out_dir}/load_report")
    return saved
