"""Marts kept current from landed files equal a full rebuild."""

from __future__ import annotations

import uuid

import pytest
from compare import normalize
from pyspark.sql import functions as F

from shopflow.plans import retail
from shopflow.plans.layers import TABLES
from shopflow.sources.schemas import FEEDS
from shopflow.streaming import marts
from shopflow.streaming.parts import Parts

MARTS = TABLES[8:]


@pytest.fixture(scope="module")
def rebuilt(spark, odd):
    retail.refresh_all(spark, odd, namespace="marts_rebuilt")
    return {table: normalize(spark.table(f"marts_rebuilt.{table}").collect()) for table in MARTS}


def _land(spark, odd, landing, entity, condition):
    name = FEEDS[entity][0]
    spark.read.parquet(f"{odd}/{name}.parquet").where(condition).write.mode("append").parquet(f"{landing}/{name}")


#: In which steps the feeds land. Lines come before their orders, sales before customers and products, or all at once.
SPLITS = {
    "late parents": [
        {"order_items": "id % 3 > 0", "orders": "order_status = 'pending'"},
        {"orders": "order_status <> 'pending' AND id % 2 = 0", "customers": "id % 5 = 0"},
        {"orders": "order_status <> 'pending' AND id % 2 = 1", "order_items": "id % 3 = 0", "products": "true", "customers": "id % 5 > 0"},
    ],
    "by time": [
        {"customers": "true", "products": "id % 2 = 0", "orders": "landed_ts < '2024-06-01'", "order_items": "landed_ts < '2024-06-01'"},
        {"products": "id % 2 = 1", "orders": "landed_ts >= '2024-06-01'", "order_items": "landed_ts >= '2024-06-01'"},
    ],
}


@pytest.mark.parametrize("split", SPLITS)
def test_marts_equal_a_full_rebuild(spark, odd, rebuilt, scratch_dir, split):
    namespace = f"marts_{uuid.uuid4().hex[:8]}"
    for step in SPLITS[split]:
        for entity, condition in step.items():
            _land(spark, odd, scratch_dir, entity, condition)
        totals = marts.update_gold_marts(spark, scratch_dir, namespace=namespace)
    for table in MARTS:
        assert normalize(spark.table(f"{namespace}.{table}").collect()) == rebuilt[table], table
    assert {r.table_name: r.row_count for r in totals.collect()} == {table: len(rows) for table, rows in rebuilt.items()}


def test_other_rows_stay_and_a_stopped_run_is_made_up_for(spark, odd, rebuilt, scratch_dir, monkeypatch):
    namespace = f"marts_{uuid.uuid4().hex[:8]}"
    for entity in FEEDS:
        _land(spark, odd, scratch_dir, entity, "id % 10 > 0")
    marts.update_gold_marts(spark, scratch_dir, namespace=namespace)
    places = {table: spark.table(f"{namespace}.{table}").inputFiles() for table in MARTS}
    marts.update_gold_marts(spark, scratch_dir, namespace=namespace)
    assert places == {table: spark.table(f"{namespace}.{table}").inputFiles() for table in MARTS}

    # a stored row is altered by hand: the run below leaves it alone, since nothing lands for its customer
    clv = spark.table(f"{namespace}.gold_customer_lifetime_value")
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet")
    late = orders.where("id % 10 = 0").select("customer_id")
    quiet = clv.where("id % 10 > 0 AND customer_id IS NOT NULL").join(late, "customer_id", "left_anti").agg(F.min("customer_id")).first()[0]
    altered = clv.withColumn("country", F.when(F.col("customer_id") == quiet, "XX").otherwise(F.col("country")))
    marts.store_layer_table(altered, "gold_customer_lifetime_value", namespace)

    _land(spark, odd, scratch_dir, "orders", "id % 10 = 0")
    with monkeypatch.context() as stopped:
        record = Parts.record
        stopped.setattr(Parts, "record", lambda self, entries: 1 / 0 if len(entries := list(entries)) > 1 else record(self, entries))
        with pytest.raises(ZeroDivisionError):
            marts.update_gold_marts(spark, scratch_dir, namespace=namespace)
    for entity in ("customers", "products", "order_items"):
        _land(spark, odd, scratch_dir, entity, "id % 10 = 0")
    marts.update_gold_marts(spark, scratch_dir, namespace=namespace)
    for table in MARTS[1:]:
        assert normalize(spark.table(f"{namespace}.{table}").collect()) == rebuilt[table], table
    found = spark.table(f"{namespace}.gold_customer_lifetime_value")
    assert found.where("country = 'XX'").select("customer_id").distinct().collect() == [(quiet,)]
    assert found.drop("country").exceptAll(spark.table("marts_rebuilt.gold_customer_lifetime_value").drop("country")).isEmpty()
