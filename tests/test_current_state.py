"""Latest-version merge and exact de-duplication."""

from __future__ import annotations

from compare import normalize
from pyspark.sql import functions as F

from shopflow.operators import current_state
from shopflow.plans import retail


def brute_force_latest(rows):
    best = {}
    for r in rows:
        k = r["order_id"]
        if k not in best or r["landed_ts"] > best[k]["landed_ts"]:
            best[k] = r
    return list(best.values())


def test_latest_version_matches_brute_force(spark, odd):
    feed = spark.read.parquet(f"{odd}/shop_orders.parquet")
    got = current_state.latest_versions(feed, "order_id", "landed_ts").collect()
    assert normalize(got) == normalize(brute_force_latest(feed.collect()))


def test_merge_in_batches_equals_one_merge(spark, odd):
    namespace = "state_test"
    feed = spark.read.parquet(f"{odd}/shop_orders.parquet")
    bounds = feed.agg(F.percentile_approx(F.unix_micros("landed_ts"), [0.33, 0.66]).alias("b")).first().b
    parts = [
        feed.filter(F.unix_micros("landed_ts") <= bounds[0]),
        feed.filter((F.unix_micros("landed_ts") > bounds[0]) & (F.unix_micros("landed_ts") <= bounds[1])),
        feed.filter(F.unix_micros("landed_ts") > bounds[1]),
    ]
    for p in parts:
        retail.merge_orders_batch(spark, p, namespace, "split_merge")
    split = spark.table(f"{namespace}.split_merge").collect()
    whole = retail.merge_orders_batch(spark, feed, namespace, "one_merge").collect()
    assert normalize(split) == normalize(whole)
    assert len(whole) == feed.select("order_id").distinct().count()
    again = retail.merge_orders_batch(spark, parts[-1], namespace, "one_merge").collect()
    assert normalize(again) == normalize(whole)


def test_deduplicate_rows_keeps_distinct_rows(spark):
    df = spark.createDataFrame(
        [(1, None), (1, None), (1, 2), (2, 2), (2, 2)], "a int, b int"
    )
    got = current_state.deduplicate_rows(df).collect()
    assert normalize(got) == normalize([(1, None), (1, 2), (2, 2)])


def test_order_items_deduplicated_is_one_row_per_id(spark, odd):
    out = retail.order_items_deduplicated(spark, odd)
    assert out.count() == out.select("id").distinct().count()


def test_merging_a_second_folder_keeps_the_first(spark, odd, scratch_dir):
    feed = spark.read.parquet(f"{odd}/shop_orders.parquet")
    for part in (0, 1):
        feed.filter(F.pmod("order_id", F.lit(2)) == part).write.parquet(f"{scratch_dir}/{part}/shop_orders.parquet")
        retail.orders_current_state(spark, f"{scratch_dir}/{part}", "state_test", "two_folders")
    merged = spark.table("state_test.two_folders")
    assert merged.count() == feed.select("order_id").distinct().count()
    before = normalize(merged.collect())
    assert normalize(retail.orders_current_state(spark, f"{scratch_dir}/0", "state_test", "two_folders").collect()) == before


def test_a_row_without_version_is_the_oldest(spark):
    rows = spark.createDataFrame([(1, None, "a"), (2, None, "b"), (2, 5, "c")], "id int, version int, value string")
    assert normalize(current_state.latest_versions(rows, "id", "version").collect()) == normalize([(1, None, "a"), (2, 5, "c")])


def test_status_history_numbers_versions_and_drops_copies(spark):
    rows = [(1, 0, 5, "shipped"), (1, 0, 2, "pending"), (1, 0, 2, "pending"), (1, 0, 9, "shipped"), (2, 0, 1, "pending")]
    orders = spark.createDataFrame(rows, "order_id int, order_ts int, landed_ts int, order_status string")
    got = current_state.status_history(orders).select("order_id", "version", "landed_ts", "order_status", "previous_status").collect()
    assert normalize(got) == normalize([(1, 1, 2, "pending", None), (1, 2, 5, "shipped", "pending"), (1, 3, 9, "shipped", "shipped"), (2, 1, 1, "pending", None)])


def test_current_daily_sales_count_each_order_once(spark, odd):
    feed = spark.read.parquet(f"{odd}/shop_orders.parquet")
    row = retail.orders_current_state_gold(spark, odd).agg(
        F.sum("total_orders").alias("landed"), F.sum("current_total_orders").alias("current"), F.sum("added_orders").alias("added")).first()
    assert row.landed == feed.count() and row.current == feed.select("order_id").distinct().count()
    assert row.added == row.landed - row.current
