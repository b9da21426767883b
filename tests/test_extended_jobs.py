"""Audits, generated refreshes, companions in huge orders, reports over stored marts, and feeds that land at different times."""

from __future__ import annotations

import uuid
from collections import Counter
from itertools import permutations

import pytest
from compare import normalize
from pyspark.sql import functions as F

from shopflow.operators import activity, audit, baskets
from shopflow.plans import generate, retail
from shopflow.plans.layers import TABLES, store_layer_table
from shopflow.sources.schemas import FEEDS
from shopflow.sources.sinks import table_details
from shopflow.streaming import incremental, quality_ledger


@pytest.fixture(scope="module")
def refreshed(spark, odd):
    namespace = f"refreshed_{uuid.uuid4().hex[:8]}"
    counts = {r.table_name: r.row_count for r in retail.refresh_all(spark, odd, namespace=namespace).collect()}
    return namespace, counts


def test_compare_rows_counts_repeats_and_nulls(spark):
    rows = lambda *values: spark.createDataFrame([(v, None) for v in values], "a int, b string")
    found = audit.compare_rows(rows(1, 1, 2, None), rows(1, 2, 2, None, 3)).first()
    assert found.asDict() == {"stored_rows": 4, "expected_rows": 5, "missing_rows": 2, "unexpected_rows": 1, "matches": False}
    assert audit.compare_rows(rows(), rows()).first().matches


def test_audit_finds_one_changed_value(spark, odd, refreshed):
    namespace, counts = refreshed
    clean = retail.audit_tables(spark, odd, namespace=namespace).collect()
    assert {r.table_name: r.stored_rows for r in clean} == {r.table_name: r.expected_rows for r in clean} == counts
    assert all(r.matches for r in clean)
    assert retail.reconcile_daily_revenue(spark, stored=namespace).first().matches

    daily = spark.table(f"{namespace}.gold_daily_sales_summary")
    day = daily.agg(F.max("order_date")).first()[0]
    damaged = daily.withColumn("total_revenue", F.when(F.col("order_date") == day, F.col("total_revenue") + 1).otherwise(F.col("total_revenue")).cast("decimal(20,2)"))
    store_layer_table(damaged, "gold_daily_sales_summary", namespace)
    found = {r.table_name: (r.missing_rows, r.unexpected_rows) for r in retail.audit_tables(spark, odd, namespace=namespace).collect()}
    assert found == dict.fromkeys(TABLES, (0, 0)) | {"gold_daily_sales_summary": (1, 1)}
    assert not retail.reconcile_daily_revenue(spark, stored=namespace).first().matches
    spark.sql(f"DROP TABLE {namespace}.gold_daily_sales_summary")
    missing = {r.table_name: r.stored_rows for r in retail.audit_tables(spark, odd, namespace=namespace).collect()}
    assert missing["gold_daily_sales_summary"] == 0


def test_reports_read_stored_marts_alone(spark, odd, refreshed):
    namespace, _ = refreshed
    found = retail.report_top_products(spark, stored=namespace)
    assert normalize(found.collect()) == normalize(retail.report_top_products(spark, odd).collect())
    assert all("/gold_product_performance/" in file for file in found.inputFiles())


def test_companions_in_a_huge_order_equal_brute_force(spark):
    orders = {1: range(60), 2: [1, 2, 3], 3: [2, 3], 4: [7]}
    rows = [(order, product) for order, products in orders.items() for product in products]
    expected = Counter(pair for products in orders.values() for pair in permutations(products, 2))
    found = baskets.shared_orders(spark.createDataFrame(rows, "order_id long, product_id long"), block=7).collect()
    assert {(r.product_id, r.companion_id): r.shared_orders for r in found} == expected and len(found) == len(expected)


def test_daily_buyers_add_up(spark, odd):
    orders = retail.silver.silver_orders(spark.read.parquet(f"{odd}/shop_orders.parquet"), F.lit(None).cast("timestamp"))
    parts = [activity.daily_buyers(orders.where(f"id % 2 = {i}")) for i in (0, 1)]
    whole = activity.active_customers(activity.daily_buyers(orders)).collect()
    assert sorted(activity.active_customers(parts[0].union(parts[1]).distinct()).collect()) == sorted(whole)


def test_generated_refresh_has_no_orphans(spark, sf001, scratch_dir):
    sizes = {"customers": 300, "products": 400, "orders": 2000, "order_items": 5000}
    namespace = f"generated_{uuid.uuid4().hex[:8]}"
    found = {r.table_name: r for r in generate.refresh_generated_dataset(spark, sf001, scratch_dir, sizes, namespace=namespace, fmt="orc").collect()}
    assert {t: found[f"bronze_{t}"].row_count for t in sizes} == sizes and found["silver_orders"].row_count == 2000
    assert {t: r.orphan_rows for t, r in found.items()} == dict.fromkeys(TABLES) | {"bronze_orders": 0, "bronze_order_items": 0}
    assert found["silver_products"].row_count == found["gold_product_performance"].row_count < 400
    assert table_details(spark, f"{namespace}.silver_orders")["Provider"].lower() == "orc"
    orders = spark.table(f"{namespace}.bronze_orders")
    assert orders.where("shipped_ts < order_ts").isEmpty() and orders.where("shipped_ts IS NULL").count() < 600


def _land(spark, odd, landing, feed, condition="true"):
    name = FEEDS[feed][0]
    spark.read.parquet(f"{odd}/{name}.parquet").where(condition).write.mode("append").parquet(f"{landing}/{name}")


def test_published_tables_catch_up_with_late_feeds(spark, odd, scratch_dir):
    retail.refresh_all(spark, odd, namespace="publish_batch")
    schema = f"live_{uuid.uuid4().hex[:8]}"
    for step in ({"orders": "id % 2 = 0", "customers": "true"}, {"products": "true", "orders": "id % 2 = 1"}, {"order_items": "true"}):
        for feed, condition in step.items():
            _land(spark, odd, scratch_dir, feed, condition)
        listed = incremental.publish_incremental_tables(spark, scratch_dir, schema).collect()
        assert [r.table_name for r in listed] == list(TABLES) and all(r.comment and r.quality == r.table_name.split("_")[0] for r in listed)
    for table in TABLES:
        stored = spark.table(f"{schema}_dev.{table}")
        assert audit.compare_rows(stored, spark.table(f"publish_batch.{table}")).first().matches, table


def test_quality_ledger_adds_up_over_landings(spark, odd, scratch_dir):
    namespace = f"ledger_{uuid.uuid4().hex[:8]}"
    for condition in ("id % 3 = 0", "id % 3 > 0"):
        for feed in FEEDS:
            _land(spark, odd, scratch_dir, feed, condition)
        found = quality_ledger.update_quality_ledger(spark, scratch_dir, namespace)
    again = quality_ledger.update_quality_ledger(spark, scratch_dir, namespace)
    assert sorted(again.collect(), key=str) == sorted(found.collect(), key=str)
    totals = again.groupBy("table_name", "rule_name").agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
    assert sorted(totals.collect()) == sorted(retail.quality_report(spark, odd).drop("action").collect())
    days = spark.read.parquet(f"{odd}/shop_orders.parquet").select(F.to_date("landed_ts")).distinct().count()
    assert again.where("table_name = 'silver_orders'").count() == 7 * days
    assert again.where("table_name = 'silver_products'").select("landed_date").distinct().collect() == [(None,)]
