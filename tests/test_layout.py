"""Clustered writes keep every row and give files narrow key ranges."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopflow.operators import layout
from shopflow.plans import layers, retail
from shopflow.sources import sinks
from shopflow.sources.sinks import store_table


def file_ranges(spark, table, cols):
    files = spark.table(table).inputFiles()
    out = []
    for f in files:
        t = pq.read_table(f.replace("file://", ""), columns=list(cols))
        rng = {}
        for c in cols:
            col = t.column(c).drop_null()
            if len(col):
                rng[c] = (min(col.to_pylist()), max(col.to_pylist()))
        out.append(rng)
    return out


def test_zorder_keeps_rows_and_narrows_files(spark, sf01):
    stored = retail.zorder_silver_orders(spark, sf01, files=8)
    ranges = file_ranges(spark, "retail.silver_orders", ["order_id", "customer_id"])
    assert len(ranges) == 8
    whole = stored.agg(F.min("order_id"), F.max("order_id"), F.min("customer_id"), F.max("customer_id")).first()
    span_o = whole[1] - whole[0]
    span_c = whole[3] - whole[2]
    mean_o = sum(r["order_id"][1] - r["order_id"][0] for r in ranges) / len(ranges)
    mean_c = sum(r["customer_id"][1] - r["customer_id"][0] for r in ranges) / len(ranges)
    assert mean_o < 0.75 * span_o
    assert mean_c < 0.75 * span_c
    rows = stored.collect()
    plain = retail.silver_orders(spark, sf01, namespace="layout_plain").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, plain), key=str)


def test_single_column_layout_is_sorted_ranges(spark, sf01):
    df = spark.read.parquet(f"{sf01}/shop_orders.parquet")
    store_table(df, "orders_by_id", "layout_test", layout=["order_id"], files=4)
    ranges = sorted(r["order_id"] for r in file_ranges(spark, "layout_test.orders_by_id", ["order_id"]))
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_hot_value_is_spread_over_several_files(spark):
    # A third of the rows share one key value.
    df = spark.range(0, 30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v")
    )
    out = layout.cluster(df, ["k"], files=6)
    sizes = [n for n in out.rdd.glom().map(len).collect()]
    assert max(sizes) < 0.3 * 30_000
    assert out.count() == 30_000


def test_nulls_take_the_low_bucket(spark):
    df = spark.createDataFrame([(None, "a"), (5, "b"), (9, None), (1, "c")], "x int, s string")
    bounds = layout.quantile_bounds(df, ["x", "s"], bits=2)
    rows = layout.with_buckets(df, ["x", "s"], bounds).collect()
    nulls = [r for r in rows if r.x is None]
    assert nulls and nulls[0]["__bucket_0"] == 0
    assert [r for r in rows if r.s is None][0]["__bucket_1"] == 0
    assert max(r["__bucket_0"] for r in rows) <= 3


def test_zorder_key_interleaves_bits(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 1), (3, 3)], "a int, b int")
    keys = [r.k for r in df.select(layout.zorder_key([F.col("a"), F.col("b")], bits=2).alias("k")).collect()]
    assert keys == [0, 2, 1, 15]


def test_derived_columns_are_not_carried_through_clustering(spark, sf001, monkeypatch):
    clustered, whole = [], sinks.cluster
    monkeypatch.setattr(sinks, "cluster", lambda df, *rest: clustered.append(df.columns) or whole(df, *rest))
    stored = retail.silver_orders(spark, sf001, namespace="layout_derived")
    assert "order_size" in stored.columns and stored.where("order_size IS NOT NULL").count()
    assert clustered == [spark.read.parquet(f"{sf001}/shop_orders.parquet").columns]


def test_copied_tables_keep_rows_properties_and_narrow_files(spark):
    numbers = spark.range(4000).withColumn("word", F.concat(F.lit("word "), "id"))
    for table in layers.TABLES:
        store_table(numbers, table, "copied_dev", layout=("id",), files=4, properties={"rule.own.failed": "3"})
    for _ in range(2):  # again, over the first copies
        layers.copy_layer_tables(spark, "copied_dev", "copied_prod")
    by_place = lambda name: sorted(r["id"] for r in file_ranges(spark, name, ["id"]))
    for table in layers.TABLES:
        old, new = f"copied_dev.{table}", f"copied_prod.{table}"
        assert sorted(spark.table(new).collect()) == numbers.collect()
        assert by_place(new) == by_place(old) and len(by_place(new)) == 4
        assert not set(spark.table(new).inputFiles()) & set(spark.table(old).inputFiles())
        assert sinks.table_properties(spark, new)["rule.own.failed"] == "3"
        assert sinks.table_properties(spark, new)["quality"] == layers.layer_of(table)
        assert spark.catalog.getTable(new).description == layers.COMMENTS[table]
