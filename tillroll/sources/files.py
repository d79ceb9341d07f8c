"""File sources and sinks: CSV in its several dialects, Parquet, named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with types inferred from the data (exploration only: two passes)."""
    return spark.read.csv(path, header=True, inferSchema=True, quote='"', escape='"', multiLine=True)


def scan_csv_typed(
    spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8"
) -> DataFrame:
    """Header CSV with a declared schema; an empty field reads as NULL.

    Quoted fields may hold commas, doubled quotes and line breaks.  Multi-line
    records make a file unsplittable, so convert such input to Parquet early.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def scan_csv_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """All-text read of a quoted header CSV, for inputs cast later with try_cast."""
    return (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def sink_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    encoding: str = "UTF-8",
) -> str:
    """Overwrite a header CSV dataset; NULL is written as an empty field, white space is kept.

    A character that ``encoding`` lacks fails the job rather than become a question mark.

    ``single_file`` funnels the rows through one task, so use it for small
    results only; a large export stays one part file per task.
    """
    out = df.coalesce(1) if single_file else df
    if encoding.upper() != "UTF-8":
        text = [c for c, kind in df.dtypes if kind == "string"]
        out = out.withColumns({c: F.decode(F.encode(F.col(c), encoding), encoding) for c in text})
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def sink_parquet(df: DataFrame, path: str, partition_by=None) -> str:
    """Overwrite a Parquet dataset, optionally one folder per value of ``partition_by``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return path


def sink_table(df: DataFrame, name: str, mode: str = "overwrite", path: str | None = None) -> DataFrame:
    """Create, replace or append to a named table and return it read back by name."""
    writer = df.write.mode(mode).format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def sql_over_views(spark: SparkSession, tables: dict, sql: str, args: dict | None = None) -> DataFrame:
    """Expose frames under names and run a parameterised SQL query over them."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a file or folder in any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path``, in any file system that Spark reads, is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def stream_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """The folder that a stream reads for a dataset, and a pattern for its files: streams take no single files."""
    if is_folder(spark, path):
        return path, None
    folder, name = path.rsplit("/", 1)
    return folder, name


def _data_files(system, folder) -> list:
    """Status of every file below ``folder`` that Spark reads as data; hidden files and folders are left out."""
    files = []
    for entry in system.listStatus(folder):
        name = entry.getPath().getName()
        if name.startswith(".") or name.startswith("_") and "=" not in name:
            continue
        files += _data_files(system, entry.getPath()) if entry.isDirectory() else [entry]
    return files


def file_manifest(spark: SparkSession, path: str, suffix: str = ".parquet") -> DataFrame:
    """Name, size and modification time of each dataset in a folder, contents unread and empty files included.

    A dataset stored as a folder of part files, at any depth (``<name>.parquet/key=value/part-*``),
    counts as one entry named after the folder, with the parts' total size and latest time.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = root.getFileSystem(spark._jsc.hadoopConfiguration())
    rows = []
    for entry in system.listStatus(root):
        if not entry.getPath().getName().endswith(suffix):
            continue
        files = [entry]
        if entry.isDirectory():
            files = _data_files(system, entry.getPath())
        latest = max((f.getModificationTime() for f in files), default=entry.getModificationTime())
        rows.append((entry.getPath().getName(), sum(f.getLen() for f in files), latest))
    found = spark.createDataFrame(rows, "file_name string, size_bytes long, at long")
    return found.select("file_name", "size_bytes", F.timestamp_millis("at").alias("modified_at"))
