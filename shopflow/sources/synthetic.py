"""Synthetic retail tables generated on the cluster.

Each generator is ``spark.range`` plus column expressions from
:mod:`shopflow.functions.draws`: no shuffle, no driver-side rows, and the
same seed gives the same rows whatever the partition count. Tables agree
only through their key ranges: customer keys start at 1,000,000, product
keys at 5,000,000, order keys at 8,000,000 and order-line keys at 9,000,000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import email_address, line_amounts, order_amounts
from shopflow.functions.draws import Draws

CUSTOMER_KEY_START = 1_000_000
PRODUCT_KEY_START = 5_000_000
ORDER_KEY_START = 8_000_000
ORDER_ITEM_KEY_START = 9_000_000

DEFAULT_SEED = 42

# Lower-case words that fill the ``\w`` slots of name templates.
WORDS = (
    "lorem", "ipsum", "dolor", "sit", "amet", "consectetur", "adipiscing", "elit",
    "sed", "do", "eiusmod", "tempor", "incididunt", "ut", "labore", "et", "dolore",
    "magna", "aliqua", "enim", "ad", "minim", "veniam", "quis", "nostrud",
    "exercitation", "ullamco", "laboris", "nisi", "aliquip", "ex", "ea", "commodo",
    "consequat", "duis", "aute", "irure", "in", "reprehenderit", "voluptate",
    "velit", "esse", "cillum", "fugiat", "nulla", "pariatur", "excepteur", "sint",
    "occaecat", "cupidatat", "non", "proident", "sunt", "culpa", "qui", "officia",
    "deserunt", "mollit", "anim", "id", "est", "laborum",
)

# Countries and their relative weights.
COUNTRIES = ("US", "UK", "CA", "AU", "DE", "FR", "JP", "IN", "BR", "MX")
COUNTRY_WEIGHTS = (330, 67, 38, 26, 83, 67, 126, 1400, 214, 130)

# Loyalty tiers and their relative weights.
LOYALTY_TIERS = ("bronze", "silver", "gold", "platinum")
LOYALTY_WEIGHTS = (50, 30, 15, 5)

# Product categories, brands and the active flag with its weights.
CATEGORIES = ("Electronics", "Clothing", "Home & Garden", "Sports", "Books", "Toys", "Beauty", "Automotive")
BRANDS = ("BrandA", "BrandB", "BrandC", "BrandD", "BrandE", "Generic")
ACTIVE_FLAGS = ("Y", "N")
ACTIVE_WEIGHTS = (95, 5)

# Order statuses with their relative weights, and payment methods (uniform).
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled", "returned")
STATUS_WEIGHTS = (5, 10, 20, 55, 7, 3)
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "apple_pay", "google_pay")

FIRST_NAME_TEMPLATES = (r"\w \w", r"\w\w", r"\w\w\w")
LAST_NAME_TEMPLATES = (r"\w\w\w\w", r"\w\w\w\w\w", r"\w\w\w\w\w\w")
PRODUCT_NAME_TEMPLATES = (r"\w\w\w \w\w\w\w \w\w\w",)

HOUR = 3600
MINUTE = 60


ROWS_PER_PARTITION = 2_000_000


def _base(spark: SparkSession, rows: int, partitions: int | None) -> DataFrame:
    """Row ids ``0 .. rows-1``; ``partitions=None`` picks about two million rows
    per partition (at least 8). Rows do not depend on the choice."""
    if partitions is None:
        partitions = max(8, -(-int(rows) // ROWS_PER_PARTITION))
    return spark.range(0, int(rows), 1, int(partitions))


def generate_customers(spark: SparkSession, num_customers: int = 100_000, partitions: int | None = None,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Customers with template names, derived email, keyed country, sign-up hour and tier."""
    d = Draws(seed, "customers")
    customer_id = F.lit(CUSTOMER_KEY_START) + F.col("id")
    return (
        _base(spark, num_customers, partitions)
        .select(
            F.col("id"),
            customer_id.alias("customer_id"),
            d.template_text("first_name", FIRST_NAME_TEMPLATES, WORDS).alias("first_name"),
            d.template_text("last_name", LAST_NAME_TEMPLATES, WORDS).alias("last_name"),
            d.weighted_choice("country", COUNTRIES, COUNTRY_WEIGHTS, key=customer_id).alias("country"),
            d.timestamp("account_created_ts", "2020-01-01 00:00:00", "2024-12-31 23:00:00", HOUR)
            .alias("account_created_ts"),
            d.weighted_choice("loyalty_tier", LOYALTY_TIERS, LOYALTY_WEIGHTS).alias("loyalty_tier"),
        )
        .select(
            "id", "customer_id", "first_name", "last_name",
            email_address("first_name", "last_name").alias("email"),
            "country", "account_created_ts", "loyalty_tier",
        )
    )


def generate_products(spark: SparkSession, num_products: int = 10_000, partitions: int | None = None,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Catalog with SKU, category hashed from the product key and a price per category."""
    d = Draws(seed, "products")
    product_id = F.lit(PRODUCT_KEY_START) + F.col("id")
    with_category = _base(spark, num_products, partitions).select(
        F.col("id"),
        product_id.alias("product_id"),
        F.format_string("SKU-%09d", product_id).alias("product_sku"),
        d.choice("category", CATEGORIES, key=product_id).alias("category"),
        d.choice("brand", BRANDS).alias("brand"),
        d.template_text("product_name", PRODUCT_NAME_TEMPLATES, WORDS).alias("product_name"),
        d.normal_range("stock_quantity", 0, 1000, 1).cast("int").alias("stock_quantity"),
        d.weighted_choice("is_active", ACTIVE_FLAGS, ACTIVE_WEIGHTS).alias("is_active"),
    )
    price = d.normal_range("unit_price", 5.00, 2000.00, 0.01, key=F.col("category"))
    return with_category.select(
        "id", "product_id", "product_sku", "category", "brand", "product_name",
        F.round(price, 2).cast("decimal(10,2)").alias("unit_price"),
        "stock_quantity", "is_active",
    )


def generate_orders(spark: SparkSession, num_orders: int = 500_000, num_customers: int = 100_000,
                    partitions: int | None = None, seed: int = DEFAULT_SEED, keep_all: bool = False) -> DataFrame:
    """Orders with buyer, minute, weighted status, payment, amounts and ship time.

    Ship times are drawn independently of order times and rows whose ship
    time falls before the order are removed, so about 60% of the requested
    rows remain. With ``keep_all``, ship times are drawn from each order's
    time on instead, and every row stays, so that all keys in range exist.
    """
    d = Draws(seed, "orders")
    year_end = "2024-12-31 23:59:00"
    order_ts = d.timestamp("order_ts", "2024-01-01 00:00:00", year_end, MINUTE)
    shipped_ts = d.timestamp_after("shipped_ts", order_ts, year_end, MINUTE) if keep_all else d.timestamp("shipped_ts", "2024-01-02 00:00:00", year_end, MINUTE)
    drawn = _base(spark, num_orders, partitions).select(
        F.col("id"),
        (F.lit(ORDER_KEY_START) + F.col("id")).alias("order_id"),
        (F.lit(CUSTOMER_KEY_START) + d.index("customer_id", num_customers)).alias("customer_id"),
        order_ts.alias("order_ts"),
        d.weighted_choice("order_status", ORDER_STATUSES, STATUS_WEIGHTS).alias("order_status"),
        d.choice("payment_method", PAYMENT_METHODS).alias("payment_method"),
        d.normal_range("num_items", 1, 10, 1).cast("int").alias("num_items"),
        F.round(d.normal_range("subtotal", 10.00, 5000.00, 0.01), 2).cast("decimal(10,2)").alias("subtotal"),
        F.round(d.normal_range("shipping_cost", 0.00, 50.00, 0.01), 2).cast("decimal(10,2)").alias("shipping_cost"),
        d.null_mask("shipped_ts", 0.2, shipped_ts).alias("shipped_ts"),
    )
    amounts = order_amounts("subtotal", "shipping_cost")
    return drawn.select(
        "id", "order_id", "customer_id", "order_ts", "order_status", "payment_method", "num_items",
        "subtotal", amounts["tax_amount"].alias("tax_amount"), "shipping_cost",
        amounts["total_amount"].alias("total_amount"), "shipped_ts",
    ).filter(F.col("shipped_ts").isNull() | (F.col("shipped_ts") >= F.col("order_ts")))


def generate_order_items(spark: SparkSession, num_order_items: int = 1_000_000, num_orders: int = 500_000,
                         num_products: int = 10_000, partitions: int | None = None,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Order lines with order and product keys, quantity, price and optional discount."""
    d = Draws(seed, "order_items")
    drawn = _base(spark, num_order_items, partitions).select(
        F.col("id"),
        (F.lit(ORDER_ITEM_KEY_START) + F.col("id")).alias("order_item_id"),
        (F.lit(ORDER_KEY_START) + d.index("order_id", num_orders)).alias("order_id"),
        (F.lit(PRODUCT_KEY_START) + d.index("product_id", num_products)).alias("product_id"),
        d.normal_range("quantity", 1, 5, 1).cast("int").alias("quantity"),
        F.round(d.normal_range("unit_price", 5.00, 2000.00, 0.01), 2).cast("decimal(10,2)").alias("unit_price"),
        d.null_mask(
            "discount_pct", 0.7,
            F.round(d.uniform_grid("discount_pct", 0.00, 0.50, 0.01), 2).cast("decimal(5,2)"),
        ).alias("discount_pct"),
    )
    amounts = line_amounts("quantity", "unit_price", "discount_pct")
    return drawn.select(
        "id", "order_item_id", "order_id", "product_id", "quantity", "unit_price",
        amounts["line_total"].alias("line_total"), "discount_pct",
        amounts["discount_amount"].alias("discount_amount"),
        amounts["final_amount"].alias("final_amount"),
    )
