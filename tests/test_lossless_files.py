"""CSV text survives a round trip, and every file and part file counts."""

import tempfile
from pathlib import Path

import pytest
from helpers import FLAT_SCHEMA, flat_row, write_tables

from tillroll.plans import customers, exports, sales_customers
from tillroll.sources.files import file_manifest, scan_csv_inferred, scan_csv_typed, sink_csv
from tillroll.streaming.changes import changes_stream_merge


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_padded_blank_and_multi_line_text_round_trips(spark, encoding):
    # Made-up awkward texts.
    rows = [(1, " West "), (2, "   "), (3, "two\nlines, \"quoted\""), (4, "Zoë"), (5, None)]
    df = spark.createDataFrame(rows, "id int, name string")
    path = sink_csv(df, tempfile.mkdtemp(prefix="tillroll-csv-") + "/t", encoding=encoding)
    assert sorted(map(tuple, scan_csv_typed(spark, path, df.schema, encoding).collect())) == rows


def test_inferred_types_survive_line_breaks(spark):
    df = spark.createDataFrame([(1, "a\nb"), (2, "c")], "id int, name string")
    back = scan_csv_inferred(spark, sink_csv(df, tempfile.mkdtemp(prefix="tillroll-csv-") + "/t"))
    assert dict(back.dtypes) == {"id": "int", "name": "string"} and back.count() == 2


def test_characters_outside_the_encoding_fail(spark):
    df = spark.createDataFrame([("Łódź",)], "city string")
    with pytest.raises(Exception, match="MALFORMED_CHARACTER_CODING"):
        sink_csv(df, tempfile.mkdtemp(prefix="tillroll-csv-") + "/t", encoding="ISO-8859-1")


def test_zero_byte_file_is_reported_and_not_copied(spark):
    folder = write_tables(spark, {"flat_sales": ([flat_row(1)], FLAT_SCHEMA)})
    open(f"{folder}/customer_master.parquet", "w").close()
    assert {r.file_name for r in file_manifest(spark, folder).collect()} == {"flat_sales.parquet", "customer_master.parquet"}
    found = {r.file_name: r for r in exports.file_check_and_copy(spark, folder).collect()}
    assert found["customer_master.parquet"].is_empty and found["customer_master.parquet"].copied_rows == 0
    assert found["flat_sales.parquet"].matched


def test_files_in_partition_folders_count(spark):
    folder = write_tables(spark, {})
    rows = spark.range(20).selectExpr("id", "id % 2 as _half", "id % 3 as third")
    rows.write.partitionBy("_half", "third").parquet(f"{folder}/parts.parquet")
    found = file_manifest(spark, folder).where("file_name = 'parts.parquet'").first()
    assert found.size_bytes == sum(p.stat().st_size for p in Path(folder, "parts.parquet").rglob("part-*"))


def test_stream_reads_every_part_file(spark, sf0001):
    folder = write_tables(spark, {})
    spark.read.parquet(f"{sf0001}/customer_master.parquet").write.parquet(f"{folder}/customer_master.parquet")
    spark.read.parquet(f"{sf0001}/customer_updates.parquet").repartition(3).write.parquet(f"{folder}/customer_updates.parquet")
    expected = customers.customer_refresh(spark, folder)
    found = changes_stream_merge(spark, folder).select(*expected.columns)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


@pytest.mark.parametrize("missing", [0, 1, 2, 3])
def test_customers_ranked_with_null_totals(spark, missing):
    rows = [flat_row(i, customer_id=f"C{i}", sales=None if i < missing else 100.0 - i) for i in range(5)]
    found = sales_customers.top_ranked_customers(spark, write_tables(spark, {"flat_sales": (rows, FLAT_SCHEMA)})).collect()
    # NULL totals share rank 1; the next totals follow after them.
    expected = [1] * missing + [r for r in range(missing + 1, 6) if r <= 3]
    assert sorted(r.sales_rank for r in found) == expected
