"""Silver layer: validated and enriched rows.

Each transform keeps the input columns unchanged and appends derived ones.
They are narrow (row-local) projections, so Spark runs them inside the scan
stage with no shuffle. Quality rules are applied by the jobs that store the
tables (see ``shopflow.plans.layers``); the transforms themselves only add
columns, except ``silver_products``, whose drop rule is part of its meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import columns as C
from shopflow.operators.quality import PRODUCT_RULES, expect_drop


def silver_customers(df: DataFrame, as_of: Column) -> DataFrame:
    """Customers plus ``email_domain``, ``account_age_days`` and ``ingestion_timestamp``."""
    return df.withColumns(
        {
            "email_domain": C.email_domain("email"),
            "account_age_days": C.account_age_days("account_created_ts", as_of),
            "ingestion_timestamp": as_of,
        }
    )


def enrich_products(df: DataFrame, as_of: Column) -> DataFrame:
    """Products plus ``price_category``, ``stock_status`` and ``ingestion_timestamp``."""
    return df.withColumns(
        {
            "price_category": C.price_category("unit_price"),
            "stock_status": C.stock_status("stock_quantity"),
            "ingestion_timestamp": as_of,
        }
    )


def active_products(df: DataFrame) -> DataFrame:
    """Rows whose ``is_active`` is exactly ``'Y'`` (case and spaces matter)."""
    return expect_drop(df, [r for r in PRODUCT_RULES if r.action == "drop"])


def inactive_products(df: DataFrame) -> DataFrame:
    """The complement of :func:`active_products`: rows the drop rule removes."""
    flag = F.col("is_active")
    return df.filter(flag.isNull() | (flag != "Y"))


def silver_products(df: DataFrame, as_of: Column) -> DataFrame:
    """Active products only, enriched."""
    return enrich_products(active_products(df), as_of)


def silver_orders(df: DataFrame, as_of: Column) -> DataFrame:
    """Orders plus calendar keys, ``fulfillment_days``, ``order_size`` and ``ingestion_timestamp``."""
    return df.withColumns(
        {
            **C.order_calendar("order_ts"),
            "fulfillment_days": C.fulfillment_days("order_ts", "shipped_ts"),
            "order_size": C.order_size("total_amount"),
            "ingestion_timestamp": as_of,
        }
    )


def silver_order_items(df: DataFrame, as_of: Column) -> DataFrame:
    """Order lines plus ``effective_unit_price``, ``has_discount`` and ``ingestion_timestamp``.

    Lines are not joined to products.
    """
    return df.withColumns(
        {
            "effective_unit_price": C.effective_unit_price("final_amount", "quantity"),
            "has_discount": C.has_discount("discount_amount"),
            "ingestion_timestamp": as_of,
        }
    )


SILVER_TRANSFORMS = {
    "customers": silver_customers,
    "products": silver_products,
    "orders": silver_orders,
    "order_items": silver_order_items,
}
