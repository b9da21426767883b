"""Hand-worked rows at the thresholds, NULLs, zero divisors and orphans.

All rows are made up for the test; the expected values were worked out by
hand from the definitions of each column.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shopflow.functions.columns import as_of_literal, order_calendar
from shopflow.operators import gold, silver
from shopflow.sources import schemas

AS_OF = "2025-01-01 00:00:00"


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def frames(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    customers = spark.createDataFrame(
        [
            (1, 1, "ann", "lee", "a@x.example", "US", ts("2024-12-31 23:00:00"), "gold"),
            (2, 2, "bo", "kim", "no-at", "US", ts("2024-01-01 00:00:00"), "silver"),
            (3, 3, "cy", "ray", None, None, None, None),
            (4, 2, "bo", "kim", "a@b@c", "us", ts("2024-06-01 00:00:00"), "bronze"),
            (5, None, "dee", "fox", " x@y ", "FR", ts("2023-01-01 12:00:00"), "bronze"),
        ],
        schemas.CUSTOMERS,
    )
    products = spark.createDataFrame(
        [
            (1, 10, "SKU-10", "Books", "B", "n", D("19.99"), 0, "Y"),
            (2, 11, "SKU-11", "Books", "B", "n", D("20.00"), 9, "Y"),
            (3, 12, "SKU-12", "Toys", "B", "n", D("500.00"), 10, "Y"),
            (4, 13, "SKU-13", "Toys", "B", "n", None, None, "Y"),
            (5, 14, "SKU-14", "Toys", "B", "n", D("100.00"), 5, "N"),
            (6, 15, "SKU-15", "Toys", "B", "n", D("100.00"), 5, None),
            (7, 16, "SKU-16", "Toys", "B", "n", D("100.00"), 5, " Y"),
        ],
        schemas.PRODUCTS,
    )

    def order(i, oid, cid, ots, status, total, shipped):
        total = D(total)
        return (i, oid, cid, ts(ots), status, "paypal", 1, total, D("0.00"), D("0.00"), total, ts(shipped),
                ts("2024-12-31 00:00:00"))

    orders = spark.createDataFrame(
        [
            order(1, 100, 1, "2024-03-31 23:59:00", "delivered", "50.00", "2024-04-01 00:01:00"),
            order(2, 101, 1, "2024-04-01 10:00:00", "cancelled", "950.00", None),
            order(3, 102, 2, "2024-04-01 11:00:00", "shipped", "500.01", "2024-04-01 11:00:00"),
            order(4, 103, None, "2024-04-01 12:00:00", "returned", "49.99", "2024-03-31 12:00:00"),
        ],
        schemas.ORDERS,
    )

    def item(i, oid, pid, q, disc, final):
        return (i, i, oid, pid, q, D("10.00"), D(final) + D(disc), None, D(disc), D(final),
                ts("2024-12-31 00:00:00"))

    items = spark.createDataFrame(
        [
            item(1, 100, 10, 2, "0.99", "19.01"),
            item(2, 101, 10, 1, "0.00", "10.00"),
            item(3, 102, 12, 0, "0.00", "0.00"),
            item(4, 102, 14, 1, "0.00", "100.00"),
            item(5, 999, 11, 1, "0.00", "20.00"),
        ],
        schemas.ORDER_ITEMS,
    )
    t = as_of_literal(AS_OF)
    s = {
        "customers": silver.silver_customers(customers, t),
        "products": silver.silver_products(products, t),
        "orders": silver.silver_orders(orders, t),
        "order_items": silver.silver_order_items(items, t),
    }
    return s, t


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_customer_enrichment(frames):
    c = by(frames[0]["customers"], "id")
    assert (c[1].email_domain, c[1].account_age_days) == ("x.example", 1)
    assert (c[2].email_domain, c[2].account_age_days) == ("no-at", 366)
    assert (c[3].email_domain, c[3].account_age_days) == (None, None)
    assert c[4].email_domain == "b@c"
    assert c[5].email_domain == "y "
    assert c[1].ingestion_timestamp == dt.datetime(2025, 1, 1)


def test_product_buckets_and_drop(frames):
    p = by(frames[0]["products"], "product_id")
    assert set(p) == {10, 11, 12, 13}
    assert (p[10].price_category, p[10].stock_status) == ("budget", "out_of_stock")
    assert (p[11].price_category, p[11].stock_status) == ("mid-range", "low_stock")
    assert (p[12].price_category, p[12].stock_status) == ("luxury", "in_stock")
    assert (p[13].price_category, p[13].stock_status) == ("luxury", "in_stock")


def test_order_enrichment(frames):
    o = by(frames[0]["orders"], "order_id")
    assert (o[100].order_size, o[100].fulfillment_days, o[100].order_quarter) == ("medium", 1, "2024-01")
    assert (o[101].order_size, o[101].fulfillment_days, o[101].order_quarter) == ("xlarge", None, "2024-02")
    assert (o[102].order_size, o[102].fulfillment_days, o[102].order_quarter) == ("xlarge", 0, "2024-02")
    assert (o[103].order_size, o[103].fulfillment_days, o[103].order_quarter) == ("small", -1, "2024-02")
    assert (o[100].order_date, o[100].order_year, o[100].order_month) == ("2024-03-31", "2024", "2024-03")


def test_item_enrichment(frames):
    i = by(frames[0]["order_items"], "order_item_id")
    assert i[1].effective_unit_price == D("9.51")
    assert i[2].effective_unit_price == D("10.00")
    assert i[3].effective_unit_price is None
    assert i[1].has_discount is True and i[2].has_discount is False


def test_customer_lifetime_value(frames):
    s, t = frames
    clv = gold.gold_customer_lifetime_value(s["customers"], s["orders"], t)
    rows = by(clv, "id")
    assert len(rows) == 5
    one = rows[1]
    assert (one.total_orders, one.lifetime_value, one.avg_order_value) == (2, D("1000.00"), D("500.00"))
    assert (one.cancelled_orders, one.returned_orders, one.customer_tenure_days) == (1, 0, 1)
    assert one.customer_segment == "Medium Value"
    two = rows[2]
    assert (two.total_orders, two.lifetime_value, two.avg_order_value) == (1, D("500.01"), D("500.01"))
    assert (two.customer_tenure_days, two.customer_segment) == (0, "Medium Value")
    assert rows[4].total_orders == 1 and rows[4].customer_segment == "Medium Value"
    for key in (3, 5):
        r = rows[key]
        assert r.total_orders is None and r.lifetime_value is None and r.customer_segment is None


def test_product_performance(frames):
    s, t = frames
    perf = by(gold.gold_product_performance(s["products"], s["order_items"], s["orders"], t), "product_id")
    assert set(perf) == {10, 11, 12, 13}
    p10 = perf[10]
    assert (p10.total_units_sold, p10.total_revenue, p10.total_transactions) == (2, D("19.01"), 1)
    assert (p10.avg_selling_price, p10.total_discounts_given, p10.avg_discount_pct) == (D("9.51"), D("0.99"), D("4.95"))
    p12 = perf[12]
    assert (p12.total_units_sold, p12.total_revenue, p12.total_transactions) == (0, D("0.00"), 1)
    assert (p12.avg_selling_price, p12.total_discounts_given, p12.avg_discount_pct) == (None, D("0.00"), None)
    for key in (11, 13):
        assert perf[key].total_units_sold is None and perf[key].total_transactions is None


def test_repeated_completed_order_multiplies_items(spark, frames):
    s, t = frames
    doubled = s["orders"].unionByName(s["orders"].filter("order_id = 100"))
    perf = by(gold.gold_product_performance(s["products"], s["order_items"], doubled, t), "product_id")
    assert (perf[10].total_units_sold, perf[10].total_revenue, perf[10].total_transactions) == (4, D("38.02"), 2)
    lines = gold.completed_order_lines(s["order_items"], doubled)
    assert lines.filter("product_id = 10").count() == 2
    assert lines.columns == s["order_items"].columns


def test_daily_summary(frames):
    s, t = frames
    daily = gold.gold_daily_sales_summary(s["orders"], t).collect()
    assert [r.order_date for r in daily] == ["2024-03-31", "2024-04-01"]
    d1, d2 = daily
    assert (d1.total_orders, d1.delivered_orders, d1.total_revenue, d1.unique_customers, d1.cancellation_rate) == (
        1, 1, D("50.00"), 1, 0.0)
    assert (d2.total_orders, d2.cancelled_orders, d2.total_revenue, d2.avg_order_value) == (3, 1, D("1500.00"), D("500.00"))
    assert (d2.unique_customers, d2.cancellation_rate) == (2, 33.33)


def test_category_performance(frames):
    s, t = frames
    perf = gold.gold_product_performance(s["products"], s["order_items"], s["orders"], t)
    cats = gold.gold_category_performance(perf, t).collect()
    assert [r.category for r in cats] == ["Books", "Toys"]
    books, toys = cats
    assert (books.total_products, books.total_units_sold, books.total_revenue) == (2, 2, D("19.01"))
    assert (books.avg_revenue_per_product, books.total_stock_quantity) == (D("9.51"), 9)
    assert (books.out_of_stock_products, books.stock_availability_pct) == (1, 50.0)
    assert (toys.total_products, toys.total_units_sold, toys.total_revenue) == (2, 0, D("0.00"))
    assert (toys.avg_revenue_per_product, toys.total_stock_quantity) == (D("0.00"), 10)
    assert (toys.out_of_stock_products, toys.stock_availability_pct) == (0, 100.0)


def test_null_customer_keys_bypass_the_join(spark, frames):
    s, t = frames
    clv = gold.gold_customer_lifetime_value(s["customers"], s["orders"], t)
    plain = s["customers"].join(gold.customer_order_metrics(s["orders"]), "customer_id", "left")
    assert clv.drop("calculation_timestamp").columns == plain.columns
    assert sorted(map(tuple, clv.drop("calculation_timestamp").collect()), key=str) == sorted(
        map(tuple, plain.collect()), key=str)


def test_calendar_keys_follow_their_patterns(spark):
    times = spark.sql("SELECT explode(array(timestamp'1582-10-04 23:59:59', timestamp'1969-12-31 23:59:59.999', timestamp'2024-02-29 12:00:00', timestamp'+12345-05-06 00:00:00', null)) AS ts")
    patterns = {"order_date": "yyyy-MM-dd", "order_year": "yyyy", "order_month": "yyyy-MM", "order_quarter": "yyyy-QQ"}
    keys = order_calendar("ts")
    assert keys.keys() == patterns.keys()
    for row in times.select(*[F.struct(keys[name], F.date_format("ts", p)) for name, p in patterns.items()]).collect():
        assert all(found == expected for found, expected in row)
