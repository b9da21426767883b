"""Synthetic data: keys, grids, weights, NULL shares, identities, repeatability."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow.operators.integrity import amount_identity_check
from shopflow.plans import generate as G
from shopflow.sources import synthetic as S

N = 100_000


def shares(df, col):
    total = df.count()
    return {r[col]: r["n"] / total for r in df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).collect()}


def assert_weights(observed, values, weights, tol=0.01):
    total = sum(weights)
    for v, w in zip(values, weights):
        assert abs(observed.get(v, 0.0) - w / total) <= tol, (v, observed.get(v), w / total)


@pytest.fixture(scope="module")
def customers(spark):
    return S.generate_customers(spark, N, 8)


def test_customer_keys_and_columns(customers):
    row = customers.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("customer_id").alias("keys"),
        F.min("id").alias("lo"),
        F.max("id").alias("hi"),
        F.count_if(F.col("customer_id") != F.col("id") + 1_000_000).alias("bad_keys"),
        F.count_if(F.minute("account_created_ts") != 0).alias("off_hour"),
        F.min("account_created_ts").alias("first"),
        F.max("account_created_ts").alias("last"),
        F.count_if(F.col("email") != F.lower(F.concat_ws("", "first_name", F.lit("."), "last_name", F.lit("@example.com")))).alias("bad_email"),
    ).first()
    assert (row.n, row.keys, row.lo, row.hi, row.bad_keys) == (N, N, 0, N - 1, 0)
    assert row.off_hour == 0 and row.bad_email == 0
    assert row.first >= dt.datetime(2020, 1, 1) and row.last <= dt.datetime(2024, 12, 31, 23)
    assert customers.schema.simpleString() == (
        "struct<id:bigint,customer_id:bigint,first_name:string,last_name:string,email:string,"
        "country:string,account_created_ts:timestamp,loyalty_tier:string>"
    )


def test_customer_weights(customers):
    assert_weights(shares(customers, "country"), S.COUNTRIES, S.COUNTRY_WEIGHTS)
    assert_weights(shares(customers, "loyalty_tier"), S.LOYALTY_TIERS, S.LOYALTY_WEIGHTS)


def test_name_templates(customers):
    words = set(S.WORDS)
    for r in customers.select("first_name", "last_name").limit(200).collect():
        assert r.first_name and r.last_name
        for part in r.first_name.split(" "):
            assert part and any(part.startswith(w) for w in words)


def test_same_rows_at_any_partition_count(spark):
    a = S.generate_orders(spark, 5_000, 1_000, 1).collect()
    b = S.generate_orders(spark, 5_000, 1_000, 8).collect()
    assert sorted(a) == sorted(b)
    c = S.generate_order_items(spark, 5_000, 1_000, 100, 3).collect()
    d = S.generate_order_items(spark, 5_000, 1_000, 100, 7).collect()
    assert sorted(c) == sorted(d)
    e = S.generate_customers(spark, 3_000, 1, seed=7).collect()
    f = S.generate_customers(spark, 3_000, 5, seed=7).collect()
    assert sorted(e) == sorted(f)
    assert sorted(S.generate_customers(spark, 3_000, 5, seed=8).collect()) != sorted(f)


def test_products(spark):
    p = S.generate_products(spark, N, 4)
    row = p.agg(
        F.count_distinct("product_id").alias("keys"),
        F.count_if(F.col("product_sku") != F.format_string("SKU-%09d", "product_id")).alias("bad_sku"),
        F.min("unit_price").alias("pmin"),
        F.max("unit_price").alias("pmax"),
        F.min("stock_quantity").alias("smin"),
        F.max("stock_quantity").alias("smax"),
        F.avg("stock_quantity").alias("savg"),
    ).first()
    assert row.keys == N and row.bad_sku == 0
    assert 5 <= row.pmin <= row.pmax <= 2000
    assert 0 <= row.smin <= row.smax <= 1000 and abs(row.savg - 500) < 5
    assert_weights(shares(p, "category"), S.CATEGORIES, [1] * len(S.CATEGORIES))
    assert_weights(shares(p, "is_active"), S.ACTIVE_FLAGS, S.ACTIVE_WEIGHTS)
    assert p.groupBy("category").agg(F.count_distinct("unit_price").alias("n")).filter("n > 1").count() == 0


def test_orders(spark):
    requested = N
    o = S.generate_orders(spark, requested, 10_000, 8)
    n = o.count()
    assert abs(n / requested - 0.6) <= 0.01
    row = o.agg(
        F.count_if(F.col("shipped_ts") < F.col("order_ts")).alias("early"),
        F.count_if(F.second("order_ts") != 0).alias("off_minute"),
        F.min("customer_id").alias("cmin"),
        F.max("customer_id").alias("cmax"),
        F.count_distinct("order_id").alias("keys"),
        F.min("subtotal").alias("smin"),
        F.max("subtotal").alias("smax"),
        F.min("shipping_cost").alias("shmin"),
        F.max("shipping_cost").alias("shmax"),
        F.min("num_items").alias("imin"),
        F.max("num_items").alias("imax"),
    ).first()
    assert row.early == 0 and row.off_minute == 0 and row.keys == n
    assert 1_000_000 <= row.cmin and row.cmax <= 1_000_000 + 10_000 - 1
    assert 10 <= row.smin and row.smax <= 5000 and 0 <= row.shmin and row.shmax <= 50
    assert 1 <= row.imin and row.imax <= 10
    assert_weights(shares(o, "payment_method"), S.PAYMENT_METHODS, [1] * 5)
    # Status is drawn independently of the ship-time filter, so its shares keep their weights.
    assert_weights(shares(o, "order_status"), S.ORDER_STATUSES, S.STATUS_WEIGHTS)


def test_order_items_and_identities(spark):
    items = S.generate_order_items(spark, N, 50_000, 1_000, 8)
    orders = S.generate_orders(spark, 1_000, 100, 2)
    checks = {(r.table_name, r.identity): r for r in amount_identity_check(orders, items).collect()}
    for key, r in checks.items():
        assert r.failed_rows == 0, key
        assert r.checked_rows > 0
    row = items.agg(
        F.avg(F.col("discount_pct").isNull().cast("int")).alias("null_share"),
        F.min("discount_pct").alias("dmin"),
        F.max("discount_pct").alias("dmax"),
        F.min("quantity").alias("qmin"),
        F.max("quantity").alias("qmax"),
        F.min("order_id").alias("omin"),
        F.max("order_id").alias("omax"),
        F.min("product_id").alias("pmin"),
        F.max("product_id").alias("pmax"),
        F.count_if((F.col("discount_pct").isNull()) & (F.col("discount_amount") != 0)).alias("bad_zero"),
    ).first()
    assert abs(row.null_share - 0.7) <= 0.01 and row.bad_zero == 0
    assert 0 <= row.dmin and row.dmax <= 0.5
    assert 1 <= row.qmin and row.qmax <= 5
    assert 8_000_000 <= row.omin and row.omax <= 8_000_000 + 50_000 - 1
    assert 5_000_000 <= row.pmin and row.pmax <= 5_000_000 + 1_000 - 1


def test_dataset_job_writes_four_tables(spark, sf001, scratch_dir):
    out = {r.table_name: r for r in G.generate_retail_dataset(spark, sf001, scratch_dir).collect()}
    sizes = G.feed_sizes(spark, sf001)
    assert set(out) == {"customers", "products", "orders", "order_items"}
    assert out["customers"].row_count == sizes["customers"]
    assert out["order_items"].row_count == sizes["order_items"]
    assert (out["customers"].min_key, out["customers"].max_key) == (1_000_000, 1_000_000 + sizes["customers"] - 1)
    first = spark.read.parquet(f"{scratch_dir}/orders").collect()
    G.generate_retail_dataset(spark, sf001, scratch_dir).collect()
    assert sorted(spark.read.parquet(f"{scratch_dir}/orders").collect()) == sorted(first)
