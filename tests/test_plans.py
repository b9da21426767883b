"""Plan shape: no Python evaluation, no cartesian products, filters reach the scan,
sorted outputs are sorted."""

from __future__ import annotations

import pytest

from shopflow.plans import retail, samples

LAZY = [
    retail.customer_order_metrics,
    retail.completed_order_lines,
    retail.daily_unique_customers,
    retail.report_segment_summary,
    retail.report_top_products,
    retail.report_daily_trend,
    retail.report_category_ranking,
    retail.quality_report,
    retail.referential_integrity,
    retail.orphan_order_items,
    retail.amount_identity_check,
    retail.order_items_deduplicated,
    retail.reconcile_daily_revenue,
    retail.reconcile_category_revenue,
    retail.custom_metric_country_segment,
    retail.late_landing_summary,
    retail.customer_reregistrations,
    retail.category_monthly_revenue,
    retail.customer_cohort_activity,
    samples.taxi_trips_describe,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY, ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_status_filter_reaches_the_scan(spark, sf001):
    text = plan_text(retail.completed_order_lines(spark, sf001))
    assert "PushedFilters: [In(order_status" in text or "PushedFilters: [IsNotNull(order_status), In(order_status" in text


def test_fare_filter_reaches_the_scan(spark, sf001):
    from shopflow.operators.reports import filter_trips
    from shopflow.sources.feeds import read_feed

    text = plan_text(filter_trips(read_feed(spark, sf001, "taxi_trips")))
    assert "LessThan(fare_amount,30.0)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(retail.daily_unique_customers(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint,order_ts:timestamp>" in text


def test_sorted_outputs(spark, sf01):
    daily = [r.order_date for r in retail.gold_daily_sales_summary(spark, sf01).collect()]
    assert daily[0] is None and daily[1:] == sorted(daily[1:])
    cats = [r.total_revenue for r in retail.gold_category_performance(spark, sf01).collect()]
    present = [c for c in cats if c is not None]
    assert present == sorted(present, reverse=True) and cats[: len(present)] == present
    top = retail.report_top_products(spark, sf01).collect()
    keys = [(-(r.total_revenue or 0), r.product_id) for r in top]
    assert keys == sorted(keys) and len(top) == 20
    trend = [r.order_date for r in retail.report_daily_trend(spark, sf01).collect()]
    assert len(trend) == 30 and trend == sorted(trend, reverse=True)
    seg = [r.avg_ltv for r in retail.report_segment_summary(spark, sf01).collect()]
    assert seg[-1] is None and seg[:-1] == sorted(seg[:-1], reverse=True)
    series = [(r.AirportCode, r.Date) for r in samples.airport_temps_series(spark, sf01).collect()]
    assert series == sorted(series)


def test_dev_view_returns_ten_rows(spark, sf01):
    assert samples.taxi_view_dev(spark, sf01).count() == 10
    preview = retail.report_customer_preview(spark, sf01, order_by=["country"]).collect()
    assert len(preview) == 10


def test_repeated_orders_count_each_time_in_product_sales(spark):
    from shopflow.operators import gold

    items = spark.sql(
        "SELECT 1 AS order_id, 7 AS product_id, 1 AS order_item_id, 2 AS quantity, CAST(10 AS decimal(10,2)) AS final_amount, CAST(1 AS decimal(10,2)) AS discount_amount")
    orders = spark.createDataFrame([(1, "shipped"), (1, "delivered"), (1, "delivered"), (1, "pending")], "order_id int, order_status string")
    row = gold.product_sales_metrics(items, orders).first()
    assert (row.total_units_sold, row.total_revenue, row.total_transactions) == (6, 30, 3)
