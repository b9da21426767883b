"""Forecasts are better than a constant, and know nothing of what landed later."""

from __future__ import annotations

import numpy as np
from compare import duckdb_rows
from pyspark.sql import functions as F

from shopflow.operators.current_state import deduplicate_rows
from shopflow.operators.forecast import customer_spend_forecast, restock_plan
from shopflow.operators.silver import active_products

CUTOFF = "2024-10-01 00:00:00"


def _tables(spark, folder):
    return spark.read.parquet(f"{folder}/customers.parquet"), spark.read.parquet(f"{folder}/shop_orders.parquet")


def test_half_the_error_of_the_mean(spark, odd, sf001, sf01):
    for folder in (odd, sf001, sf01):
        customers, orders = _tables(spark, folder)
        found = customer_spend_forecast(customers, orders, F.lit(CUTOFF).cast("timestamp")).toPandas()
        actual = found.actual_spend.astype(float)
        assert (found.predicted_spend - actual).abs().mean() <= 0.45 * (actual.mean() - actual).abs().mean()
        assert len(found) == customers.select("customer_id").dropna().distinct().count() and (found.predicted_spend >= 0).all()


def test_later_landings_change_no_forecast(spark, odd):
    customers, orders = _tables(spark, odd)
    at = F.lit(CUTOFF).cast("timestamp")
    both = customer_spend_forecast(customers, orders, at).join(
        customer_spend_forecast(customers, orders.where(F.col("landed_ts") < at), at).withColumnRenamed("predicted_spend", "before"), "customer_id")
    assert both.where("abs(predicted_spend - before) > 1e-6 * before").isEmpty() and both.count() > 900


def test_without_orders_or_customers(spark, odd):
    customers, orders = _tables(spark, odd)
    at = F.lit(CUTOFF).cast("timestamp")
    assert customer_spend_forecast(customers, orders.limit(0), at).where("predicted_spend = 0 AND actual_spend = 0").count() > 900
    assert customer_spend_forecast(customers.limit(0), orders, at).count() == 0


def _plan(spark, folder, which="TRUE"):
    products, orders, lines = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("products", "shop_orders", "order_items"))
    return restock_plan(active_products(products), orders.where(which), deduplicate_rows(lines.where(which)), F.lit(CUTOFF).cast("timestamp"))


def test_sales_forecast_error(spark, odd, sf001, sf01):
    for folder in (odd, sf001, sf01):
        found = _plan(spark, folder).toPandas()
        error = (found.predicted_units - found.actual_units).abs().sum()
        assert error <= 0.4 * found.actual_units.sum() + 2 * len(found), (folder, error, found.actual_units.sum(), len(found))
        stock = found.stock_quantity.fillna(0).clip(lower=0)
        assert (found.restock_units == (np.ceil(found.predicted_units) - stock).clip(lower=0)).all()


def test_actual_sales_of_the_period(spark, sf001):
    sql = """
        WITH latest AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_ts DESC) AS n FROM shop_orders)
        SELECT p.product_id, coalesce(sum(s.quantity), 0)::BIGINT AS units
          FROM products p
          LEFT JOIN (SELECT i.product_id, i.quantity FROM (SELECT DISTINCT * FROM order_items) i JOIN latest o USING (order_id)
                      WHERE o.n = 1 AND o.order_status IN ('shipped', 'delivered')
                        AND o.order_ts >= TIMESTAMP '2024-10-01' AND o.order_ts < TIMESTAMP '2024-10-29') s USING (product_id)
         WHERE p.is_active = 'Y' GROUP BY p.product_id"""
    _, expected = duckdb_rows(sql, sf001)
    assert sorted(tuple(r) for r in _plan(spark, sf001).select("product_id", "actual_units").collect()) == sorted(map(tuple, expected))


def test_later_landings_change_no_sales_forecast(spark, odd):
    early = _plan(spark, odd, f"landed_ts < '{CUTOFF}'").withColumnRenamed("predicted_units", "before")
    both = _plan(spark, odd).join(early, "product_id")
    assert both.where("abs(predicted_units - before) > 1e-6 * before").isEmpty() and both.count() > 50
