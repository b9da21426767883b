"""Cross-table integrity checks: foreign keys, orphans and amount identities.

Foreign-key checks pre-aggregate the child side to one row per key before
the join, so a key held by a large share of the child rows shrinks to one
partial count per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The three foreign keys of the retail model: relation label, child feed,
#: child column, parent feed, parent column.
FOREIGN_KEYS: tuple[tuple[str, str, str, str, str], ...] = (
    ("shop_orders.customer_id->customers.customer_id", "orders", "customer_id", "customers", "customer_id"),
    ("order_items.order_id->shop_orders.order_id", "order_items", "order_id", "orders", "order_id"),
    ("order_items.product_id->products.product_id", "order_items", "product_id", "products", "product_id"),
)


def parent_keys(parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys of the parent; a repeated parent key counts once."""
    return parent.select(key).filter(F.col(key).isNotNull()).distinct()


def foreign_key_check(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                      relation: str) -> DataFrame:
    """One row: child rows with a non-null key, and those whose key has no parent."""
    per_key = (
        child.filter(F.col(child_key).isNotNull())
        .groupBy(F.col(child_key).alias("__key"))
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    parents = parent_keys(parent, parent_key).select(
        F.col(parent_key).alias("__key"), F.lit(True).alias("__has_parent")
    )
    joined = per_key.join(parents, "__key", "left")
    return joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("__has_parent").isNull(), F.col("__n"))), F.lit(0))
        .cast("bigint")
        .alias("orphan_rows"),
    ).select(F.lit(relation).alias("relation"), "child_rows", "orphan_rows")


def referential_integrity(feeds: dict[str, DataFrame]) -> DataFrame:
    """The three foreign-key checks, one row per relation."""
    out = None
    for relation, child, ck, parent, pk in FOREIGN_KEYS:
        row = foreign_key_check(feeds[child], ck, feeds[parent], pk, relation)
        out = row if out is None else out.unionByName(row)
    return out


def orphan_rows(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null key matches no parent row, every column kept."""
    keys = parent.select(F.col(parent_key).alias(child_key)).filter(F.col(child_key).isNotNull())
    return (
        child.filter(F.col(child_key).isNotNull())
        .join(keys, child_key, "left_anti")
        .select(*child.columns)
    )


# ---------------------------------------------------------------- amounts


def _identity_rows(df: DataFrame, table: str, identities: list[tuple[str, Column, Column]]) -> DataFrame:
    aggs = []
    for i, (_, checked, holds) in enumerate(identities):
        aggs.append(F.count_if(checked).alias(f"__c{i}"))
        aggs.append(F.count_if(checked & ~holds).alias(f"__f{i}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', __c{i}, __f{i}" for i, (name, _, _) in enumerate(identities))
    return wide.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(identities)}, {pairs}) AS (identity, checked_rows, failed_rows)",
    ).select(
        "table_name",
        "identity",
        F.col("checked_rows").cast("bigint").alias("checked_rows"),
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
    )


def amount_identity_check(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rows checked and rows breaking each stored-amount identity (5 rows)."""
    o = {c: F.col(c) for c in ("subtotal", "tax_amount", "shipping_cost", "total_amount")}
    order_ids = [
        (
            "tax_amount",
            o["subtotal"].isNotNull() & o["tax_amount"].isNotNull(),
            o["tax_amount"] == F.round(o["subtotal"] * F.lit(0.08).cast("decimal(3,2)"), 2),
        ),
        (
            "total_amount",
            o["subtotal"].isNotNull() & o["tax_amount"].isNotNull()
            & o["shipping_cost"].isNotNull() & o["total_amount"].isNotNull(),
            o["total_amount"] == o["subtotal"] + o["tax_amount"] + o["shipping_cost"],
        ),
    ]
    q, p, lt = F.col("quantity"), F.col("unit_price"), F.col("line_total")
    pct, disc, fin = F.col("discount_pct"), F.col("discount_amount"), F.col("final_amount")
    item_ids = [
        ("line_total", q.isNotNull() & p.isNotNull() & lt.isNotNull(), lt == q * p),
        (
            "discount_amount",
            lt.isNotNull() & disc.isNotNull(),
            disc == F.coalesce(F.round(lt * pct, 2), F.lit(0)),
        ),
        ("final_amount", lt.isNotNull() & disc.isNotNull() & fin.isNotNull(), fin == lt - disc),
    ]
    return _identity_rows(orders, "shop_orders", order_ids).unionByName(
        _identity_rows(items, "order_items", item_ids)
    )


# ---------------------------------------------------------------- feed health


def late_landing_summary(orders: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per UTC order day: landed rows, rows that landed late, and the longest delay.

    A row is late when it reached storage more than ``late_after_hours``
    after its order time. The longest delay tells how far back an
    incremental refresh has to reach to see every version of a day's orders.
    """
    delay_us = F.unix_micros("landed_ts") - F.unix_micros("order_ts")
    return orders.groupBy(F.date_format("order_ts", "yyyy-MM-dd").alias("order_date")).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(delay_us > F.lit(int(late_after_hours * 3_600_000_000))).alias("late_rows"),
        (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def customer_reregistrations(customers: DataFrame) -> DataFrame:
    """Account keys registered more than once, with how often and under which rows.

    The per-key counts are map-side combinable, so a key registered very
    many times costs one partial row per task.
    """
    per_key = customers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count_distinct("email").alias("distinct_emails"),
    )
    return per_key.filter(F.col("registrations") > 1)
