"""File jobs: exports, round trips through CSV, file checks and copies.

Each job writes with Spark's own writers and reads back with the matching
reader, so the work stays distributed; a CSV written "as one file" is one
dataset with one part file per task, which is how a large export stays
parallel.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tillroll.functions.dates import parse_us_date
from tillroll.functions.money import money, ratio
from tillroll.plans.flat_sales import FLAT_COLUMNS, read_flat_sales, revenue_band
from tillroll.plans.customers import MASTER_COLUMNS
from tillroll.session import new_output_dir
from tillroll.sources.files import file_manifest, scan_csv_inferred, scan_csv_typed, sink_csv, sink_parquet
from tillroll.sources.tables import RETAIL_TABLES, read_table, table_path


def flat_sales_schema() -> StructType:
    """The declared schema of the flat sales CSV: all text except ids and measures."""
    types = {"row_id": LongType(), "sales": DoubleType(), "discount": DoubleType(), "profit": DoubleType(), "quantity": IntegerType()}
    return StructType([StructField(c, types.get(c, StringType())) for c in FLAT_COLUMNS])


def enrich_sales(sales: DataFrame) -> DataFrame:
    """Parse dates and add margin, shipping days, revenue band and order year.

    Missing discount and profit become 0 only after the margin is computed, so
    a line without profit has no margin.
    """
    order_date = parse_us_date(F.col("order_date"))
    ship_date = parse_us_date(F.col("ship_date"))
    margin = F.round(ratio(money("profit") * 100, money("sales"), 6), 2).cast("double")
    enriched = sales.withColumns({"order_date": order_date, "ship_date": ship_date}).withColumns(
        {
            "profit_margin": margin,
            "days_to_ship": F.datediff(F.col("ship_date"), F.col("order_date")).cast("int"),
            "revenue_band": revenue_band(F.col("sales")),
            "order_year": F.year("order_date").cast("int"),
        }
    )
    return enriched.withColumns({"discount": F.coalesce("discount", F.lit(0.0)), "profit": F.coalesce("profit", F.lit(0.0))})


def profitable_sales(sales: DataFrame, max_discount: float = 0.3) -> DataFrame:
    """Enriched lines with profit above 0 and discount at most ``max_discount``; repeats kept."""
    return enrich_sales(sales).filter((F.col("profit") > 0) & (F.col("discount") <= max_discount))


def profitable_sales_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the profitable lines as Parquet partitioned by category and as a header CSV."""
    out = out_dir or new_output_dir(spark, "profitable-sales")
    rows = profitable_sales(read_flat_sales(spark, data_dir))
    sink_parquet(rows, f"{out}/parquet", partition_by="category")
    sink_csv(rows, f"{out}/csv")
    # The rows as computed: a partition folder cannot tell an empty category from NULL.
    return rows


def partitioned_export_scan(
    spark: SparkSession, data_dir: str, category: str = "Technology", floor: float = 500, out_dir: str | None = None
) -> DataFrame:
    """Read one category of the partitioned profitable-sales export with a filter and projection.

    The category filter prunes to that partition's folder and the sales filter
    and column list reach the Parquet scan.
    """
    out = out_dir or new_output_dir(spark, "profitable-scan")
    rows = profitable_sales(read_flat_sales(spark, data_dir))
    sink_parquet(rows, f"{out}/parquet", partition_by="category")
    export = spark.read.parquet(f"{out}/parquet")
    return export.filter((F.col("category") == category) & (F.col("sales") > floor)).select(
        "row_id", "order_id", "order_date", "sales", "profit"
    )


def flat_sales_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None, encoding: str = "ISO-8859-1") -> DataFrame:
    """Write flat sales as a quoted ISO-8859-1 CSV, read it back typed, count each distinct row."""
    out = out_dir or new_output_dir(spark, "sales-csv")
    sink_csv(read_flat_sales(spark, data_dir).select(*FLAT_COLUMNS), f"{out}/flat_sales_csv", encoding=encoding)
    back = scan_csv_typed(spark, f"{out}/flat_sales_csv", flat_sales_schema(), encoding=encoding)
    return back.groupBy(*FLAT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def master_csv_inferred_read(spark: SparkSession, data_dir: str, out_dir: str | None = None, batch: int = 1) -> DataFrame:
    """Write the master and one change batch as header CSVs and report the inferred schema."""
    out = out_dir or new_output_dir(spark, "master-csv")
    files = {
        "master": read_table(spark, data_dir, "customer_master").select(*MASTER_COLUMNS),
        "changes": read_table(spark, data_dir, "customer_updates").filter(F.col("batch_id") == batch).select(*MASTER_COLUMNS),
    }
    result = None
    for name, frame in files.items():
        sink_csv(frame, f"{out}/{name}")
        back = scan_csv_inferred(spark, f"{out}/{name}")
        counts = back.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNotNull() & (F.col(c).cast("string") != "")).alias(f"_n{i}") for i, c in enumerate(back.columns)],
        )
        stack = ", ".join(
            f"{i + 1}, '{c}', '{back.schema[c].dataType.simpleString()}', _n{i}" for i, c in enumerate(back.columns)
        )
        part = counts.select(
            F.lit(name).alias("file"),
            F.expr(f"stack({len(back.columns)}, {stack}) as (position, column_name, inferred_type, non_null)"),
            F.col("_rows").alias("row_count"),
        ).select("file", F.col("position").cast("int"), "column_name", "inferred_type", F.col("non_null").cast("bigint"), "row_count")
        result = part if result is None else result.unionByName(part)
    return result


def file_check_and_copy(
    spark: SparkSession, data_dir: str, target: str | None = None, tables=RETAIL_TABLES
) -> DataFrame:
    """Check each input file's metadata, copy its rows to ``target`` and reconcile both sides.

    Empty files are reported and not copied.  The copy matches when it holds
    the same multiset of rows as the source (``exceptAll`` both ways).
    """
    out = target or new_output_dir(spark, "file-copy")
    manifest = file_manifest(spark, data_dir)
    wanted = [table_path(data_dir, n).rsplit("/", 1)[1] for n in tables]
    sizes = {r.file_name: r.size_bytes for r in manifest.collect()}
    names = [n for n in wanted if n in sizes]

    def check(name: str) -> tuple:
        if sizes[name] == 0:
            return name, 0, 0, False
        source = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}")
        n = source.count()
        if n == 0:
            return name, 0, 0, False
        source.write.mode("overwrite").parquet(f"{out}/{name}")
        copy = spark.read.parquet(f"{out}/{name}")
        copied = copy.count()
        # Equal sizes and nothing of the copy missing from the source: the same multiset.
        return name, n, copied, copied == n and copy.exceptAll(source).limit(1).count() == 0

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(names)))) as pool:
        rows = list(pool.map(check, names))
    checks = spark.createDataFrame(rows, "file_name string, source_rows long, copied_rows long, matched boolean")
    return manifest.join(checks, "file_name").select(
        "file_name",
        "size_bytes",
        F.col("modified_at").cast("timestamp").alias("modified_at"),
        ((F.col("size_bytes") == 0) | (F.col("source_rows") == 0)).alias("is_empty"),
        "source_rows",
        "copied_rows",
        "matched",
    )
