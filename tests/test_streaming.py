"""Incremental silver: files landed in steps give the batch result, once."""

from __future__ import annotations

import uuid

from compare import normalize
from pyspark.sql import functions as F

from shopflow.plans import retail
from shopflow.sources.feeds import read_feed
from shopflow.streaming import incremental as INC


def land_in_steps(feed, landing, entity, column, steps=3):
    lo, hi = feed.agg(F.min(F.col(column).cast("double")), F.max(F.col(column).cast("double"))).first()
    width = (hi - lo) / steps
    step = F.least(F.floor((F.col(column).cast("double") - lo) / width), F.lit(steps - 1))
    for i in range(steps):
        feed.filter(step == i).write.mode("append").parquet(INC.landing_folder(landing, entity))
        yield i


def without_ingestion(rows):
    return normalize([tuple(v for k, v in r.asDict().items() if k != "ingestion_timestamp") for r in rows])


def test_orders_stream_equals_batch_and_resumes(spark, odd, scratch_dir):
    ns = f"stream_{uuid.uuid4().hex[:8]}"
    feed = spark.read.parquet(f"{odd}/shop_orders.parquet")
    runs = []
    for _ in land_in_steps(feed, scratch_dir, "orders", "landed_ts"):
        runs.append(INC.incremental_silver(spark, "orders", scratch_dir, namespace=ns))
    again = INC.incremental_silver(spark, "orders", scratch_dir, namespace=ns)
    assert sum(b["input_rows"] for b in again.batches) == 0
    final = again.target.collect()
    batch = retail.silver_orders(spark, odd, namespace=ns + "_batch").collect()
    assert without_ingestion(final) == without_ingestion(batch)
    per_batch = [b["metrics"] for run in runs for b in run.batches if b["input_rows"]]
    assert sum(m["rows"] for m in per_batch) == feed.count()
    total = retail.quality_orders(spark, odd).first().asDict()
    for rule, n in total.items():
        assert sum(m[rule] for m in per_batch) == n
    recorded = spark.read.parquet(INC.stream_locations(spark, "stream_rule_counts", ns)[0])
    by_rule = {r.rule_name: r.n for r in recorded.groupBy("rule_name").agg(F.sum("failed").alias("n")).collect()}
    assert by_rule == total
    assert recorded.select("batch_id").distinct().count() == len(per_batch)


def test_products_stream_drops_inactive(spark, odd, scratch_dir):
    ns = f"stream_{uuid.uuid4().hex[:8]}"
    feed = spark.read.parquet(f"{odd}/products.parquet")
    for _ in land_in_steps(feed, scratch_dir, "products", "id", steps=2):
        run = INC.incremental_silver(spark, "products", scratch_dir, namespace=ns)
    batch = retail.silver_products(spark, odd, namespace=ns + "_batch").collect()
    assert without_ingestion(run.target.collect()) == without_ingestion(batch)


def test_incremental_refresh_equals_batch_refresh(spark, sf001, scratch_dir):
    ns = f"stream_{uuid.uuid4().hex[:8]}"
    feeds = {
        "customers": ("customers", "id"),
        "products": ("products", "id"),
        "orders": ("shop_orders", "landed_ts"),
        "order_items": ("order_items", "landed_ts"),
    }
    steps = {e: land_in_steps(spark.read.parquet(f"{sf001}/{f}.parquet"), scratch_dir, e, c, 2)
             for e, (f, c) in feeds.items()}
    for _ in range(2):
        for gen in steps.values():
            next(gen)
        counts = INC.incremental_refresh_all(spark, scratch_dir, namespace=ns).collect()
    batch_counts = retail.refresh_all(spark, sf001, namespace=ns + "_batch").collect()
    assert sorted(counts) == sorted(batch_counts)
    for table in ("gold_customer_lifetime_value", "gold_product_performance",
                  "gold_daily_sales_summary", "gold_category_performance"):
        a = spark.table(f"{ns}.{table}").collect()
        b = spark.table(f"{ns}_batch.{table}").collect()
        assert normalize(a) == normalize(b), table


def test_run_before_anything_landed(spark, sf001, scratch_dir):
    ns = f"stream_{uuid.uuid4().hex[:8]}"
    empty = INC.incremental_silver(spark, "customers", scratch_dir, namespace=ns)
    assert empty.batches == [] and empty.target.count() == 0
    batch = retail.silver_customers(spark, sf001, namespace=ns + "_batch")
    assert empty.target.columns == batch.columns
    feed = spark.read.parquet(f"{sf001}/customers.parquet")
    feed.write.parquet(INC.landing_folder(scratch_dir, "customers"))
    run = INC.incremental_silver(spark, "customers", scratch_dir, namespace=ns)
    assert without_ingestion(run.target.collect()) == without_ingestion(batch.collect())


def test_every_table_has_a_name_while_a_feed_is_missing(spark, odd, scratch_dir):
    ns = "refresh_missing_feed"
    for entity in ("customers", "products", "orders"):
        read_feed(spark, odd, entity).write.parquet(INC.landing_folder(scratch_dir, entity))
    counts = {r.table_name: r.row_count for r in INC.incremental_refresh_all(spark, scratch_dir, namespace=ns).collect()}
    assert len(counts) == 12 and counts["silver_order_items"] == 0
    items = read_feed(spark, odd, "order_items")
    assert "effective_unit_price" in spark.table(f"{ns}.silver_order_items").columns
    items.write.parquet(INC.landing_folder(scratch_dir, "order_items"))
    counts = {r.table_name: r.row_count for r in INC.incremental_refresh_all(spark, scratch_dir, namespace=ns).collect()}
    assert counts["silver_order_items"] == items.count()
    for table, rows in counts.items():
        assert spark.table(f"{ns}.{table}").count() == rows
        assert spark.catalog.getTable(f"{ns}.{table}").description
