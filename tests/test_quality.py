"""Rule actions: warn counts, drop filters, fail aborts before any write."""

from __future__ import annotations

import pytest

from shopflow.operators import quality
from shopflow.plans import retail
from shopflow.sources.sinks import table_properties


def test_null_predicate_is_a_violation(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "x int")
    rule = quality.Rule("positive", "x > 0")
    assert quality.violation_counts(df, [rule]).first()["positive"] == 2
    assert quality.expect_drop(df, [rule]).count() == 1


def test_passed_plus_failed_is_the_input_count(spark, odd):
    report = retail.quality_report(spark, odd).collect()
    assert len(report) == 23
    counts = {
        "silver_customers": spark.read.parquet(f"{odd}/customers.parquet").count(),
        "silver_products": spark.read.parquet(f"{odd}/products.parquet").count(),
        "silver_orders": spark.read.parquet(f"{odd}/shop_orders.parquet").count(),
        "silver_order_items": spark.read.parquet(f"{odd}/order_items.parquet").count(),
    }
    for r in report:
        assert r.passed + r.failed == counts[r.table_name]
    assert {r.rule_name for r in report if r.action == "drop"} == {"active_products_only"}


def test_rules_not_broken_by_the_feeds(spark):
    # Made-up rows that break the rules the sample feeds never break.
    rows = spark.createDataFrame(
        [(None, None, None, None, None, None, None)],
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
        "line_total decimal(10,2), discount_amount decimal(10,2)",
    )
    counts = quality.violation_counts(rows, quality.ORDER_ITEM_RULES).first().asDict()
    assert set(counts.values()) == {1}


@pytest.mark.parametrize("entity", ["customers", "products", "orders", "order_items"])
def test_observed_counts_are_stored_as_properties(spark, odd, entity):
    # Single- and multi-column layouts both make extra passes before the write;
    # each input row must still be counted exactly once.
    getattr(retail, f"silver_{entity}")(spark, odd)
    props = table_properties(spark, f"retail.silver_{entity}")
    expected = getattr(retail, f"quality_{entity}")(spark, odd).first().asDict()
    for name, n in expected.items():
        assert int(props[f"rule.{name}.failed"]) == n, name
    feed = {"orders": "shop_orders"}.get(entity, entity)
    assert int(props["rule.input_rows"]) == spark.read.parquet(f"{odd}/{feed}.parquet").count()
    assert props["quality"] == "silver"


def test_fail_action_leaves_the_target_untouched(spark, sf001):
    before = spark.createDataFrame([(1,)], "x int")
    before.write.mode("overwrite").option("path", spark.conf.get("spark.sql.warehouse.dir") + "/guard/t") \
        .saveAsTable("retail.silver_orders_enforced")
    with pytest.raises(quality.QualityRuleViolation) as err:
        retail.expect_fail_orders(spark, sf001)
    assert "valid_customer_id" in str(err.value)
    assert err.value.counts["valid_customer_id"] > 0
    assert spark.table("retail.silver_orders_enforced").collect() == before.collect()


def test_fail_action_writes_when_clean(spark, sf001, scratch_dir):
    clean = spark.read.parquet(f"{sf001}/shop_orders.parquet").filter(
        "customer_id IS NOT NULL AND order_ts IS NOT NULL AND total_amount > 0 AND subtotal > 0 "
        "AND tax_amount >= 0 AND shipping_cost >= 0 AND (shipped_ts IS NULL OR shipped_ts >= order_ts)"
    )
    clean.write.parquet(f"{scratch_dir}/shop_orders.parquet")
    out = retail.expect_fail_orders(spark, scratch_dir)
    assert out.count() == clean.count()
    assert "order_size" in out.columns


def test_warn_rules_keep_every_row(spark, odd):
    raw = spark.read.parquet(f"{odd}/shop_orders.parquet")
    assert retail.silver_orders(spark, odd).count() == raw.count()
    assert retail.dropped_inactive_products(spark, odd).count() == retail.quality_products(spark, odd).first()[
        "active_products_only"]
    kept = retail.silver_products(spark, odd).select("product_id")
    dropped = retail.dropped_inactive_products(spark, odd).select("product_id")
    assert kept.join(dropped, "product_id").count() == 0
    assert kept.count() + dropped.count() == spark.read.parquet(f"{odd}/products.parquet").count()


def test_apply_rules_runs_every_action(spark):
    df = spark.createDataFrame([(1, "Y"), (2, "N"), (None, "Y"), (4, None)], "k int, flag string")
    rules = [
        quality.Rule("has_key", "k IS NOT NULL"),
        quality.Rule("active", "flag = 'Y'", quality.DROP),
    ]
    kept, obs = quality.apply_rules(df, rules, "t")
    rows = kept.collect()
    assert sorted((r.k is None, r.k) for r in rows) == [(False, 1), (True, None)]
    counts = obs.get
    assert (counts["rows"], counts["has_key"], counts["active"]) == (4, 1, 2)
    with pytest.raises(quality.QualityRuleViolation) as err:
        quality.apply_rules(df, [quality.Rule("has_key", "k IS NOT NULL", quality.FAIL)], "t")
    assert err.value.counts == {"has_key": 1}


def test_quarantine_splits_every_feed(spark, odd):
    found = retail.quarantine_invalid_rows(spark, odd, namespace="quarantine_case")
    named = {(r.table_name, r.rule_name): r["count"] for r in found.selectExpr("table_name", "explode(failed_rules) AS rule_name").groupBy("table_name", "rule_name").count().collect()}
    report = retail.quality_report(spark, odd).collect()
    assert {(r.table_name, r.rule_name): r.failed for r in report if r.failed} == named
    assert found.where("size(failed_rules) = 0 OR failed_rules <> array_sort(failed_rules)").isEmpty()
    for entity, feed in (("customers", "customers"), ("products", "products"), ("orders", "shop_orders"), ("order_items", "order_items")):
        clean, broken = spark.table(f"quarantine_case.clean_{entity}"), spark.table(f"quarantine_case.quarantine_{entity}")
        both = clean.unionByName(broken.drop("failed_rules"))
        raw = spark.read.parquet(f"{odd}/{feed}.parquet").select(both.columns)
        assert both.exceptAll(raw).isEmpty() and raw.exceptAll(both).isEmpty()
