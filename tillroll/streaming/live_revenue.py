"""Daily shop revenue kept up to date while orders and order lines arrive.

Orders and lines are two streams whose rows may come in any order.  Every clean
row is kept once, beside the totals, with the micro-batch that brought it; a copy
that comes later is dropped.  A micro-batch joins its new lines with all orders and
its new orders with the lines that waited, so each line is added to the published
totals of its day once, when both are there.  The rules are those of the clean shop
load.

What has arrived lies in Parquet files, not in the executors' memory, because a
line may be late by any time.  Each micro-batch adds files, and every ``MERGE``
of them are merged.  The totals are rewritten only in the buckets whose days a
micro-batch touches.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import net_value, r2
from tillroll.operators.cleaning import dedup_rows
from tillroll.plans.shop import annotate_customers, annotate_orders, annotate_products, kept_rows, line_value_rules
from tillroll.session import new_output_dir
from tillroll.sources.files import sink_parquet, stream_folder
from tillroll.sources.tables import read_table, table_path
from tillroll.streaming.versions import is_published, publish, read_version, touched_buckets

KEY = ["order_day", "region_code", "category"]
DAY = ["order_day"]
MERGE = 50  # micro-batches whose files are merged into one set
TOTALS = "order_day date, region_code string, category string, lines long, units long, net decimal(38,10)"


def _clean_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The distinct clean orders as they came, with their day."""
    kept = kept_rows(annotate_orders(orders, kept_rows(annotate_customers(customers))))
    return kept.select(*orders.columns, F.to_date("order_ts").alias("order_day"))


def _clean_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct clean lines as they came, with their category; their orders may be unknown."""
    known = kept_rows(annotate_products(products)).select(F.col("product_id").alias("_pid"), "category")
    sound = kept_rows(dedup_rows(lines).withColumn("_broken", line_value_rules())).where("order_id is not null")
    return sound.join(known, F.col("product_id") == F.col("_pid")).select(*lines.columns, "category")


def _sold(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The lines whose orders are among ``orders``."""
    net = net_value(F.col("quantity"), F.col("unit_price"), F.col("discount_percent"))
    known = orders.select(F.col("order_id").alias("_oid"), "order_day", "region_code")
    return lines.select("order_id", "category", "quantity", net.alias("net")).join(known, F.col("order_id") == F.col("_oid")).select(*KEY, "quantity", "net")


def clean_line_stream(orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """order_day, region_code, category, quantity and net of every clean line whose order is among ``orders``."""
    return _sold(_clean_lines(lines, products), _clean_orders(orders, customers))


def _keep_new(spark: SparkSession, folder: str, key: str, columns: list[str], arrived: DataFrame, epoch: int) -> DataFrame:
    """Add the rows that no earlier micro-batch brought; all rows so far, with ``_since``, the micro-batch of each.

    The files of ``epoch`` are written anew if it runs again.
    """
    schema = arrived.withColumn("_since", F.lit(epoch).cast("long")).schema

    def held(last: int) -> DataFrame:
        return spark.read.schema(schema).parquet(*[f"{folder}/epoch={e}" for e in range(last // MERGE * MERGE, last + 1)])

    new = arrived
    if epoch:
        earlier = held(epoch - 1)
        alike = earlier.join(arrived.select(key).distinct(), key, "left_semi").select(*[F.col(c).alias(f"_{c}") for c in columns])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns if c != key]
        new = arrived.join(alike, reduce(and_, same, F.col(key) == F.col(f"_{key}")), "left_anti")
    new = new.withColumn("_since", F.lit(epoch).cast("long"))
    if epoch and epoch % MERGE == 0:
        new = earlier.unionByName(new)
    sink_parquet(new, f"{folder}/epoch={epoch}")
    return held(epoch)


def add_arrivals(spark: SparkSession, table_dir: str, rows: DataFrame, customers: DataFrame, products: DataFrame, epoch: int) -> None:
    """Keep one micro-batch of orders and lines, and add the lines that it completes to the published totals."""
    if is_published(spark, table_dir, epoch):
        return
    orders, lines = (rows.where(F.col(c).isNotNull()).select(f"{c}.*") for c in ("order", "line"))
    orders = _keep_new(spark, f"{table_dir}/_arrived/orders", "order_id", orders.columns, _clean_orders(orders, customers), epoch)
    lines = _keep_new(spark, f"{table_dir}/_arrived/lines", "item_id", lines.columns, _clean_lines(lines, products), epoch)
    sold = _sold(lines.where(F.col("_since") == epoch), orders)
    if epoch:
        sold = sold.unionByName(_sold(lines.where(F.col("_since") < epoch), orders.where(F.col("_since") == epoch)))
    add_to_totals(spark, table_dir, sold, epoch)


def add_to_totals(spark: SparkSession, table_dir: str, sold: DataFrame, epoch: int) -> None:
    """Add one micro-batch of clean lines to the published totals, once however often it runs."""
    if is_published(spark, table_dir, epoch):
        return
    added = sold.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("net").cast("decimal(38,10)").alias("net")
    ).persist()
    if touched := touched_buckets(added, DAY):
        both = read_version(spark, table_dir, TOTALS, epoch, touched).unionByName(added)
        sums = [F.sum(c).cast(added.schema[c].dataType).alias(c) for c in ("lines", "units", "net")]
        publish(both.groupBy(*KEY).agg(*sums), table_dir, DAY, epoch)
    added.unpersist()


def current_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published totals, revenue rounded to cents."""
    return read_version(spark, table_dir, TOTALS).select(*KEY, "lines", "units", r2(F.col("net")).alias("revenue"))


def run_revenue_stream(
    spark: SparkSession, data_dir: str, table_dir: str, checkpoint: str, files_per_trigger: int | None = None, every: str | None = None
):
    """Bring the totals at ``table_dir`` up to date with the order and line files of ``data_dir``.

    Takes all files there are and returns; with ``every`` (such as ``"1 minute"``)
    the stream keeps running on that interval and the started query is returned.
    """

    def arriving(name: str) -> DataFrame:
        folder, glob = stream_folder(spark, table_path(data_dir, name))
        options = {"pathGlobFilter": glob, "maxFilesPerTrigger": files_per_trigger}
        reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
        return reader.options(**{k: v for k, v in options.items() if v}).parquet(folder)

    customers, products = (read_table(spark, data_dir, t) for t in ("shop_customers", "shop_products"))
    orders, lines = (arriving(t).select(F.struct("*").alias(c)) for t, c in (("shop_orders", "order"), ("order_lines", "line")))
    rows = orders.unionByName(lines, allowMissingColumns=True)
    writer = rows.writeStream.foreachBatch(
        lambda batch, epoch: add_arrivals(spark, table_dir, batch, customers, products, epoch)
    ).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def live_daily_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines, units and revenue per day, region and category, from streams of orders and order lines."""
    out = out_dir or new_output_dir(spark, "live-revenue")
    run_revenue_stream(spark, data_dir, f"{out}/totals", f"{out}/checkpoint")
    return current_totals(spark, f"{out}/totals")
