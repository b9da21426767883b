"""Training rows for purchase prediction: what was known of each customer at fixed times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def customer_monthly_features(customers: DataFrame, orders: DataFrame, snapshots: list[Column]) -> DataFrame:
    """Per distinct customer_id and snapshot: measures of the orders known then, and whether an order came in the month after.

    Of each order, a snapshot knows the version that landed last before it.
    So each version holds from its landing until the next one lands; it is
    matched to the snapshots in that time and never to what landed later.
    ``bought`` alone looks ahead, at the last version of each order. A busy
    customer's versions are summed up before they are shuffled. Rows equal in
    order_id and landed_ts are copies; NULL amounts add nothing.
    """
    values = F.struct("customer_id", "order_ts", "order_status", "total_amount")
    versions = orders.groupBy("order_id", "landed_ts").agg(F.min(values).alias("of"))
    replaced = F.lead("landed_ts").over(Window.partitionBy("order_id").orderBy("landed_ts"))
    versions = versions.select("landed_ts", "of.*", replaced.alias("replaced_ts")).where("customer_id IS NOT NULL AND order_ts IS NOT NULL")

    at = F.col("snapshot_ts")
    known = (F.col("order_ts") < at) & (F.col("landed_ts") < at) & (F.col("replaced_ts").isNull() | (F.col("replaced_ts") >= at))
    follows = F.col("replaced_ts").isNull() & (F.col("order_ts") >= at) & (F.col("order_ts") < at + F.make_ym_interval(F.lit(0), F.lit(1)))
    recent = known & (F.col("order_ts") >= at - F.make_dt_interval(F.lit(90)))
    seen = versions.withColumn("snapshot_ts", F.explode(F.array(*snapshots))).where(known | follows)
    measures = seen.groupBy("customer_id", "snapshot_ts").agg(
        F.count_if(known).alias("orders"),
        F.sum(F.when(known, F.col("total_amount"))).alias("spend"),
        F.count_if(known & (F.col("order_status") == "cancelled")).alias("cancelled_orders"),
        F.count_if(recent).alias("orders_90d"),
        F.sum(F.when(recent, F.col("total_amount"))).alias("spend_90d"),
        F.max(F.when(known, F.col("order_ts"))).alias("last_order_ts"),
        F.max(follows).alias("bought"),
    )
    grid = customers.where("customer_id IS NOT NULL").select("customer_id").distinct().withColumn("snapshot_ts", F.explode(F.array(*snapshots)))
    number = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    money = lambda name: F.coalesce(F.col(name).cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)")).alias(name)
    return grid.join(measures, ["customer_id", "snapshot_ts"], "left").select(
        "customer_id",
        "snapshot_ts",
        number("orders"),
        money("spend"),
        number("cancelled_orders"),
        number("orders_90d"),
        money("spend_90d"),
        F.datediff("snapshot_ts", "last_order_ts").alias("days_since_last_order"),
        F.coalesce("bought", F.lit(False)).alias("bought"),
    )
