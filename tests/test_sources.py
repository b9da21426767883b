"""Readers, views and sinks: literal tables, named views, environment sources,
overwrites that never append, table properties and clustered rewrites."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import normalize

from shopflow.operators.reports import describe_table, ordered_series
from shopflow.plans import retail
from shopflow.sources import feeds, schemas, sinks


def test_inline_table_keeps_its_schema(spark):
    # Three airports by two days, made up for the test.
    rows = [
        ("BLI", dt.date(2021, 4, 3), 52, 43),
        ("BLI", dt.date(2021, 4, 2), 50, 38),
        ("PDX", dt.date(2021, 4, 2), 64, 45),
        ("PDX", dt.date(2021, 4, 3), 61, 41),
        ("SEA", dt.date(2021, 4, 2), 57, 43),
        ("SEA", dt.date(2021, 4, 3), 54, 39),
    ]
    df = feeds.inline_table(spark, rows, schemas.AIRPORT_TEMPS)
    assert df.schema == schemas.AIRPORT_TEMPS
    assert all(not f.nullable for f in df.schema.fields)
    series = ordered_series(df, "AirportCode", "Date", "TempHighF").collect()
    assert [(r.AirportCode, r.Date.day) for r in series] == [
        ("BLI", 2), ("BLI", 3), ("PDX", 2), ("PDX", 3), ("SEA", 2), ("SEA", 3)]
    summary = {r.summary: r for r in describe_table(df).collect()}
    assert summary["count"].TempHighF == "6"
    assert summary["min"].AirportCode == "BLI" and summary["max"].AirportCode == "SEA"
    assert summary["mean"].AirportCode is None
    assert float(summary["mean"].TempLowF) == pytest.approx(249 / 6)
    assert "Date" not in describe_table(df).columns


def test_named_and_environment_views(spark, sf001):
    trips = feeds.read_feed(spark, sf001, "taxi_trips")
    view = feeds.named_view(trips, "trips_for_view_test")
    assert spark.table("trips_for_view_test").count() == trips.count() == view.count()
    assert feeds.environment_view(spark, "trips_for_view_test", "dev").count() == 10
    assert feeds.environment_view(spark, "trips_for_view_test", "dev", dev_rows=3).count() == 3
    prod = feeds.environment_view(spark, "trips_for_view_test", "prod").collect()
    assert normalize(prod) == normalize(trips.collect())
    with pytest.raises(ValueError):
        feeds.environment_view(spark, "trips_for_view_test", "staging")
    assert feeds.scan_table(spark, "trips_for_view_test").columns == trips.columns


def test_feed_paths(spark):
    assert feeds.feed_path("/x/", "orders") == "/x/shop_orders.parquet"
    assert feeds.feed_path("/x", "orders", layout=feeds.ENTITY_LAYOUT) == "/x/orders"


def test_overwrite_never_appends(spark, scratch_dir):
    df = spark.range(5)
    sinks.write_overwrite(df, f"{scratch_dir}/t")
    sinks.write_overwrite(df, f"{scratch_dir}/t")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 5


def test_stored_table_has_comment_and_quality(spark, sf001):
    stored = retail.bronze_products(spark, sf001)
    again = retail.bronze_products(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/products.parquet")
    assert again.count() == raw.count()
    assert stored.schema == raw.schema
    props = sinks.table_properties(spark, "retail.bronze_products")
    assert props["quality"] == "bronze"
    assert spark.catalog.getTable("retail.bronze_products").description


def test_rewrite_clustered_keeps_rows_and_properties(spark, sf001):
    before = retail.silver_customers(spark, sf001).collect()
    props = sinks.table_properties(spark, "retail.silver_customers")
    after = retail.rewrite_clustered(spark, "silver_customers", ["country", "customer_id"], files=3).collect()
    assert normalize(after) == normalize(before)
    kept = sinks.table_properties(spark, "retail.silver_customers")
    assert kept["quality"] == props["quality"] == "silver"
    assert kept["rule.valid_email.failed"] == props["rule.valid_email.failed"]


def test_a_failed_write_leaves_the_old_table(spark):
    sinks.store_table(spark.range(5), "replaced", "sink_test")
    broken = spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) AS id").selectExpr("cast(id AS bigint) AS id")
    with pytest.raises(Exception, match="stop"):
        sinks.store_table(broken, "replaced", "sink_test")
    assert spark.table("sink_test.replaced").count() == 5


def test_a_table_can_be_built_from_itself_and_change_its_columns(spark):
    before = sinks.store_table(spark.range(5), "grown", "sink_test", comment="numbers")
    more = sinks.store_table(before.union(spark.range(5, 7)), "grown", "sink_test")
    assert more.count() == 7 and before.count() == 5
    wider = sinks.store_table(more.selectExpr("id", "id * 2 AS twice"), "grown", "sink_test")
    assert wider.columns == ["id", "twice"] and wider.count() == 7
