"""Products that sell in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.gold import completed_orders

#: Products of one order that a task pairs with as many others; larger orders are cut into blocks.
BLOCK = 500


def order_products(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of the completed orders' lines whose product is in ``products``."""
    sold = items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    return sold.join(completed_orders(orders).select("order_id"), "order_id", "left_semi").join(products.select("product_id"), "product_id", "left_semi")


def shared_orders(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """(product_id, companion_id, shared_orders) of every ordered pair of products that share an order.

    The products of an order fall into blocks, and every two blocks meet under
    a key of their own, so that one huge order is spread over many tasks. Each
    pair is counted once, smaller product first, and then turned round.
    """
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sized = baskets.join(sizes, "order_id").withColumn("blocks", F.ceil(F.col("size") / block).cast("int"))
    sized = sized.withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = sized.select("order_id", F.col("own").alias("first"), others.alias("second"), "product_id")
    right = sized.select("order_id", others.alias("first"), F.col("own").alias("second"), F.col("product_id").alias("companion_id"))
    pairs = left.join(right, ["order_id", "first", "second"]).where("product_id < companion_id")
    counted = pairs.groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("shared_orders"))
    turned = counted.select(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "shared_orders")
    return counted.unionByName(turned)


def top_companions(baskets: DataFrame, n: int = 10) -> DataFrame:
    """Per product, the ``n`` others that share the most orders with it; ties go to the smaller companion_id.

    ``share`` is the part of the product's orders that also hold the companion.
    """
    best_first = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "companion_id")
    ranked = shared_orders(baskets).withColumn("companion_rank", F.row_number().over(best_first)).where(F.col("companion_rank") <= n)
    totals = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    return ranked.join(totals, "product_id").select(
        "product_id", "companion_rank", "companion_id", "shared_orders", "product_orders", (F.col("shared_orders") / F.col("product_orders")).alias("share")
    )
