"""Customer master refresh: clean the master, apply change batches, audit each batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.upsert import apply_batches, batch_audit, dedup_by_key
from tillroll.session import new_output_dir
from tillroll.sources.tables import read_table

FIRST_BATCH_DAY = "2026-01-01"
DAYS_PER_BATCH = 14
MASTER_COLUMNS = ["customer_id", "name", "email", "city", "status", "updated_at"]


def clean_master(master: DataFrame) -> DataFrame:
    """One row per customer id, then rows without an email dropped."""
    one = dedup_by_key(master.select(*MASTER_COLUMNS), ["customer_id"], ["updated_at"])
    return one.filter(F.col("email").isNotNull())


def refresh(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply every change batch in batch order to the cleaned master (the batch always wins)."""
    return apply_batches(clean_master(master), updates.select(*MASTER_COLUMNS, "batch_id"), "customer_id", "batch_id")


def merge_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One audit row per change batch: rows updated, inserted, untouched and the size after.

    The rows are appended to the ``merge_audit`` table under ``out_dir``.
    """
    out = out_dir or new_output_dir(spark, "customer-audit")
    master = read_table(spark, data_dir, "customer_master")
    updates = read_table(spark, data_dir, "customer_updates").select(*MASTER_COLUMNS, "batch_id")
    audit = batch_audit(clean_master(master), updates, "customer_id", "batch_id")
    audit.write.mode("append").parquet(f"{out}/merge_audit")
    return audit


def customer_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the customer master with every change batch and publish it under ``out_dir``.

    The refreshed table is written to a new folder, never over its input; its
    keys are checked to be unique from the written files before the table is
    registered, and one audit row per batch is appended to ``merge_audit``.
    """
    out = out_dir or new_output_dir(spark, "customer-refresh")
    master = read_table(spark, data_dir, "customer_master")
    updates = read_table(spark, data_dir, "customer_updates")
    path = f"{out}/customers-{uuid.uuid4().hex[:12]}"
    refresh(master, updates).write.parquet(path)
    written = spark.read.parquet(path)
    repeated = written.groupBy("customer_id").count().filter(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"refreshed customer table at {path} has repeated keys")
    batch_audit(clean_master(master), updates.select(*MASTER_COLUMNS, "batch_id"), "customer_id", "batch_id").write.mode(
        "append"
    ).parquet(f"{out}/merge_audit")
    written.createOrReplaceTempView("customers_refreshed")
    return written


def master_versions(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every customer: the cleaned master row, then one per batch that holds the customer.

    A batch takes effect on its own day, whatever ``updated_at`` says.  A customer
    has at most one version more than there are batches, which bounds the window.
    """
    day = F.date_add(F.lit(FIRST_BATCH_DAY).cast("date"), ((F.col("batch_id") - 1) * DAYS_PER_BATCH).cast("int"))
    first = clean_master(master).withColumns({"batch_id": F.lit(None).cast("int"), "valid_from": F.col("updated_at")})
    changes = updates.select(*MASTER_COLUMNS, F.col("batch_id").cast("int")).distinct().withColumn("valid_from", day)
    in_order = Window.partitionBy("customer_id").orderBy(F.col("batch_id").asc_nulls_first())
    return first.unionByName(changes).select(
        "customer_id", F.row_number().over(in_order).alias("version"), "batch_id", *MASTER_COLUMNS[1:], "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"), F.lead(F.lit(1)).over(in_order).isNull().alias("is_current"),
    )


def customer_master_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the master's full history to a new folder and publish it once its versions are checked."""
    out = out_dir or new_output_dir(spark, "customer-history")
    path = f"{out}/history-{uuid.uuid4().hex[:12]}"
    master_versions(read_table(spark, data_dir, "customer_master"), read_table(spark, data_dir, "customer_updates")).write.parquet(path)
    written = spark.read.parquet(path)
    if not written.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).where("n <> 1").isEmpty():
        raise ValueError(f"customer history at {path} has customers without exactly one current version")
    written.createOrReplaceTempView("customer_history")
    return written
