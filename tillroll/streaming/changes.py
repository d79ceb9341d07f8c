"""Customer changes applied from a stream as they arrive.

Change rows arrive on a file stream in any micro-batch split.  Each micro-batch
is merged into the customer table with ``foreachBatch``: a customer takes an
arriving row unless it already holds a row from a higher change batch, so late
rows from lower batches never overwrite newer ones and the order of arrival
does not matter.

The table is kept in buckets of customer ids (``tillroll.streaming.versions``).  A
micro-batch reads and rewrites only the buckets that its rows fall into; the
files of all others stay as they are.  The stream's checkpoint makes a restart
resume after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.plans.customers import MASTER_COLUMNS, clean_master
from tillroll.session import new_output_dir
from tillroll.sources.files import stream_folder
from tillroll.sources.tables import read_table, table_path
from tillroll.streaming.versions import is_published, publish, read_version, touched_buckets

BATCH = "batch_id"
KEY = ["customer_id"]
_SCHEMA = "customer_id long, name string, email string, city string, status string, updated_at date, batch_id int"
_COLUMNS = MASTER_COLUMNS + [BATCH]


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published customer table, without batch numbers."""
    return read_version(spark, table_dir, _SCHEMA).select(*MASTER_COLUMNS)


def start_table(spark: SparkSession, master: DataFrame, table_dir: str) -> None:
    """Publish the cleaned master (batch number 0), once."""
    if not is_published(spark, table_dir):
        publish(clean_master(master).withColumn(BATCH, F.lit(0)), table_dir, KEY, -1)


def merge_micro_batch(spark: SparkSession, table_dir: str, rows: DataFrame, epoch: int) -> None:
    """Merge one micro-batch of change rows into the buckets that it touches.

    Idempotent: the result depends only on the rows and on what was published
    before micro-batch ``epoch``.
    """
    if is_published(spark, table_dir, epoch):
        return
    rows = rows.select(*_COLUMNS).persist()
    if touched := touched_buckets(rows, KEY):
        both = read_version(spark, table_dir, _SCHEMA, epoch, touched).unionByName(rows)
        winner = F.max_by(F.struct(*_COLUMNS), F.struct(BATCH, *MASTER_COLUMNS))
        publish(both.groupBy(*KEY).agg(winner.alias("_row")).select("_row.*"), table_dir, KEY, epoch)
    rows.unpersist()


def run_change_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
    every: str | None = None,
):
    """Merge change files arriving under ``source`` into the table at ``table_dir``.

    By default every file available now is processed and the call returns; with
    ``every`` (such as ``"1 minute"``) the stream keeps running on that interval
    and the started query is returned.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: merge_micro_batch(spark, table_dir, df, epoch)).option(
        "checkpointLocation", checkpoint
    )
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def changes_stream_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the customer change rows into the cleaned master and return the final table."""
    out = out_dir or new_output_dir(spark, "customer-stream")
    table_dir = f"{out}/customers"
    start_table(spark, read_table(spark, data_dir, "customer_master"), table_dir)
    updates = read_table(spark, data_dir, "customer_updates")
    folder, glob = stream_folder(spark, table_path(data_dir, "customer_updates"))
    run_change_stream(spark, folder, updates.schema, table_dir, f"{out}/checkpoint", path_glob=glob)
    return current_table(spark, table_dir)
