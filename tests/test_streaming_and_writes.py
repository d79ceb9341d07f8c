"""Change stream restarts and replays; files and tables that the jobs must write."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tillroll.plans import catalog, customers, exports, shop, shop_reports
from tillroll.plans.customers import MASTER_COLUMNS, refresh
from tillroll.sources.tables import read_table
from tillroll.streaming import changes
from tillroll.streaming.versions import bucket_folders


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.select(*MASTER_COLUMNS).collect())


def test_stream_resumes_after_stop_and_matches_batch_refresh(spark, sf001):
    work = tempfile.mkdtemp(prefix="tillroll-stream-")
    updates = read_table(spark, sf001, "customer_updates")
    # Split the change rows into files that arrive out of batch order.
    source = f"{work}/incoming"
    parts = [F.col("customer_id") % 3 == k for k in (2, 0, 1)]
    table_dir, ckpt = f"{work}/customers", f"{work}/checkpoint"
    changes.start_table(spark, read_table(spark, sf001, "customer_master"), table_dir)
    updates.filter(parts[0]).repartition(2).write.parquet(f"{source}/a")
    os.makedirs(f"{source}/flat", exist_ok=True)
    for f in os.listdir(f"{source}/a"):
        if f.endswith(".parquet"):
            os.link(f"{source}/a/{f}", f"{source}/flat/a-{f}")
    changes.run_change_stream(spark, f"{source}/flat", updates.schema, table_dir, ckpt, max_files_per_trigger=1)
    # Stop, then more files arrive and the stream restarts from its checkpoint.
    for i, cond in enumerate(parts[1:]):
        updates.filter(cond).repartition(2).write.parquet(f"{source}/b{i}")
        for f in os.listdir(f"{source}/b{i}"):
            if f.endswith(".parquet"):
                os.link(f"{source}/b{i}/{f}", f"{source}/flat/b{i}-{f}")
    changes.run_change_stream(spark, f"{source}/flat", updates.schema, table_dir, ckpt, max_files_per_trigger=1)
    final = changes.current_table(spark, table_dir)
    want = refresh(read_table(spark, sf001, "customer_master"), updates)
    assert _sorted_rows(final) == _sorted_rows(want)


def test_replayed_micro_batch_leaves_the_same_table(spark, sf0001):
    work = tempfile.mkdtemp(prefix="tillroll-replay-")
    table_dir = f"{work}/customers"
    changes.start_table(spark, read_table(spark, sf0001, "customer_master"), table_dir)
    rows = read_table(spark, sf0001, "customer_updates")
    changes.merge_micro_batch(spark, table_dir, rows, 0)
    first = _sorted_rows(changes.current_table(spark, table_dir))
    assert first == _sorted_rows(refresh(read_table(spark, sf0001, "customer_master"), rows))
    changes.merge_micro_batch(spark, table_dir, rows, 0)
    assert _sorted_rows(changes.current_table(spark, table_dir)) == first
    # A crash after the files were written, but before they were published: the log has no entry for the micro-batch.
    shutil.copytree(f"{table_dir}/epoch=0", f"{table_dir}/epoch=1")
    changes.merge_micro_batch(spark, table_dir, rows, 1)
    assert _sorted_rows(changes.current_table(spark, table_dir)) == first


def test_micro_batch_rewrites_only_the_buckets_it_touches(spark, sf0001):
    table_dir = tempfile.mkdtemp(prefix="tillroll-buckets-")
    master = read_table(spark, sf0001, "customer_master")
    changes.start_table(spark, master, table_dir)
    before = bucket_folders(spark, table_dir)
    files = {b: sorted(os.listdir(path)) for b, path in before.items()}
    row = read_table(spark, sf0001, "customer_updates").limit(1)
    changes.merge_micro_batch(spark, table_dir, row, 0)
    after = bucket_folders(spark, table_dir)
    assert len(before) > 10 and sum(after[b] != before[b] for b in after) == 1
    assert all(sorted(os.listdir(path)) == files[b] for b, path in after.items() if path == before.get(b))
    assert _sorted_rows(changes.current_table(spark, table_dir)) == _sorted_rows(refresh(master, row))


def test_refresh_publishes_unique_keys_and_appends_audit(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tillroll-refresh-")
    result = customers.customer_refresh(spark, sf0001, out_dir=out)
    assert result.count() == result.select("customer_id").distinct().count()
    customers.customer_refresh(spark, sf0001, out_dir=f"{out}/again")
    assert _sorted_rows(spark.table("customers_refreshed")) == _sorted_rows(result)
    audit = spark.read.parquet(f"{out}/merge_audit")
    last = audit.orderBy(F.col("batch_id").desc()).first()
    assert last.total_after == result.count()


def test_clean_load_writes_tables_quarantine_and_email_list(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tillroll-load-")
    counts = {r.table_name: r for r in shop.shop_clean_load(spark, sf0001, out_dir=out).collect()}
    for name in ("customers", "products", "orders", "lines"):
        assert spark.read.parquet(f"{out}/{name}").count() == counts[name].kept_rows
        c = counts[name]
        assert c.raw_rows == c.repeated_rows + c.kept_rows + c.quarantined_rows
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.filter(F.size("rules") == 0).count() == 0
    assert quarantine.count() == sum(c.quarantined_rows for c in counts.values())
    assert spark.read.parquet(f"{out}/invalid_emails").count() == shop.invalid_emails(spark, sf0001).count()


def test_exports_write_their_files(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tillroll-export-")
    rows = exports.profitable_sales_export(spark, sf0001, out_dir=out)
    assert spark.read.parquet(f"{out}/parquet").count() == rows.count()
    assert any(d.startswith("category=") for d in os.listdir(f"{out}/parquet"))
    assert spark.read.option("header", True).csv(f"{out}/csv").count() == rows.count()
    cleaned = catalog.catalog_clean(spark, sf0001, out_dir=out)
    assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out}/catalog_csv").count() == cleaned.count()


def test_delete_cascade_and_rekey_write_new_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tillroll-maint-")
    outcome = shop_reports.order_delete_cascade(spark, sf0001, out_dir=out)
    orders = spark.read.parquet(f"{out}/orders")
    assert orders.filter(F.col("status") == "CANCELLED").count() == 0
    lines = spark.read.parquet(f"{out}/lines")
    assert lines.join(orders, "order_id", "left_anti").count() == 0
    blocked = outcome.filter(F.col("outcome") == "blocked").select(F.col("key_value").alias("product_id"))
    assert blocked.join(lines, "product_id", "left_semi").count() == blocked.count()
    rekey = shop_reports.customer_key_remap(spark, sf0001, out_dir=f"{out}/rekey")
    new_customers = spark.read.parquet(f"{out}/rekey/customers")
    new_orders = spark.read.parquet(f"{out}/rekey/orders")
    assert new_orders.join(new_customers, "customer_id", "left_anti").count() == 0
    assert rekey.filter(~F.col("customer_id").startswith("C")).count() == 0


def test_file_check_reports_empty_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tillroll-files-")
    read_table(spark, sf0001, "shop_products").coalesce(1).write.parquet(f"{folder}/shop_products.parquet")
    read_table(spark, sf0001, "shop_products").limit(0).coalesce(1).write.parquet(f"{folder}/empty_products.parquet")
    got = {
        r.file_name: r
        for r in exports.file_check_and_copy(spark, folder, target=f"{folder}-copy", tables=("shop_products", "empty_products")).collect()
    }
    assert got["shop_products.parquet"].matched and got["shop_products.parquet"].copied_rows == got["shop_products.parquet"].source_rows
    assert got["empty_products.parquet"].is_empty and not got["empty_products.parquet"].matched


def test_clean_load_rerun_writes_the_same_tables(spark, sf0001):
    first, second = tempfile.mkdtemp(prefix="tillroll-load-a-"), tempfile.mkdtemp(prefix="tillroll-load-b-")
    a = sorted(tuple(r) for r in shop.shop_clean_load(spark, sf0001, out_dir=first).collect())
    b = sorted(tuple(r) for r in shop.shop_clean_load(spark, sf0001, out_dir=second).collect())
    assert a == b
    for name in ("customers", "products", "orders", "lines", "quarantine", "invalid_emails"):
        x, y = spark.read.parquet(f"{first}/{name}"), spark.read.parquet(f"{second}/{name}")
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_merge_audit_appends_to_its_table(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tillroll-audit-")
    first = customers.merge_audit(spark, sf0001, out_dir=out).count()
    customers.merge_audit(spark, sf0001, out_dir=out)
    assert spark.read.parquet(f"{out}/merge_audit").count() == 2 * first
