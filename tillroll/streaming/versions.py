"""Tables that a stream updates: whole key ranges are rewritten, the rest keep their files.

Rows lie in buckets by a hash of their key.  A micro-batch writes new files only
for the buckets that it touches, in a folder of its own, and is published by one
small log entry that names them.  The current table is every bucket's newest
published files, so a crash before the log entry leaves the table as it was.  A
micro-batch that runs again starts from the same state; one that has been
published is known by its number and left alone.  A table therefore belongs to
one stream checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 64
LATEST = 2**62
_BUCKET = "_bucket"
_LOG_SCHEMA = "epoch long, bucket int"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """The bucket of a row's key."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _log(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(f"{table_dir}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG_SCHEMA)


def is_published(spark: SparkSession, table_dir: str, epoch: int | None = None) -> bool:
    """True once micro-batch ``epoch``, or any without one named, has been published."""
    log = _log(spark, table_dir)
    return not (log if epoch is None else log.where(F.col("epoch") == epoch)).isEmpty()


def bucket_folders(spark: SparkSession, table_dir: str, before: int = LATEST) -> dict[int, str]:
    """The folder of each bucket's files, as published before micro-batch ``before``."""
    newest = _log(spark, table_dir).where(F.col("epoch") < before).groupBy("bucket").agg(F.max("epoch").alias("epoch"))
    return {r.bucket: f"{table_dir}/epoch={r.epoch}/{_BUCKET}={r.bucket}" for r in newest.collect()}  # one row per bucket


def read_version(
    spark: SparkSession, table_dir: str, schema: StructType, before: int = LATEST, buckets: Sequence[int] | None = None
) -> DataFrame:
    """The table as published before micro-batch ``before``, or only some of its buckets."""
    folders = bucket_folders(spark, table_dir, before)
    paths = [path for bucket, path in sorted(folders.items()) if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def touched_buckets(rows: DataFrame, keys: Sequence[str], buckets: int = BUCKETS) -> list[int]:
    """The buckets that hold the keys of ``rows``."""
    return [r[0] for r in rows.select(bucket_of(keys, buckets)).distinct().collect()]


def publish(rows: DataFrame, table_dir: str, keys: Sequence[str], epoch: int, buckets: int = BUCKETS) -> None:
    """Write ``rows``, the whole new content of the buckets that they fall into, and make it current."""
    spark, folder = rows.sparkSession, f"{table_dir}/epoch={epoch}"
    placed = rows.withColumn(_BUCKET, bucket_of(keys, buckets)).hint("rebalance", _BUCKET)
    placed.write.mode("overwrite").partitionBy(_BUCKET).parquet(folder)
    written = spark.read.schema(f"{_BUCKET} int").parquet(folder).distinct()
    entry = written.select(F.lit(epoch).cast("long").alias("epoch"), F.col(_BUCKET).alias("bucket"))
    entry.coalesce(1).write.mode("append").parquet(f"{table_dir}/_commits")
