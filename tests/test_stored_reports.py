"""Dashboard reports that are made from stored marts."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.plans import retail
from shopflow.sources.sinks import store_table


def test_reports_follow_the_stored_marts(spark, sf001):
    space = "report_case"
    listed = {r.report_name: r for r in retail.publish_reports(spark, sf001, namespace=space).collect()}
    assert len(listed) == 6 and listed["report_customer_preview"].row_count == 10
    assert listed["report_category_ranking"].source_table == "gold_category_performance"
    for name, job in (("report_segment_summary", retail.report_segment_summary), ("report_top_products", retail.report_top_products)):
        stored, fresh = spark.table(f"{space}.{name}"), job(spark, sf001)
        assert stored.count() == listed[name].row_count
        assert stored.exceptAll(fresh).isEmpty() and fresh.exceptAll(stored).isEmpty()

    for table in ("bronze_orders", "silver_orders", "silver_customers"):
        spark.sql(f"DROP TABLE {space}.{table}")
    mart = spark.table(f"{space}.gold_category_performance")
    store_table(mart.withColumn("category", F.upper("category")), "gold_category_performance", space)
    retail.store_reports(spark, space)
    ranked = spark.table(f"{space}.report_category_ranking")
    assert ranked.count() == mart.count() and ranked.where("category <> upper(category)").isEmpty()
