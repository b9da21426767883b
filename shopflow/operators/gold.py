"""Gold layer: business marts.

Shape of every mart: aggregate first, then join the (one row per key)
aggregate to the entity table. Aggregates are algebraic (count, sum, min,
max, count_if), so Spark combines them map-side before the shuffle and a hot
key (one account, one product) costs one partial row per task, not one task
holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import columns as C

COMPLETED_STATUSES = ("shipped", "delivered")


def left_join_keyed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` that keeps NULL keys out of the shuffle.

    Rows with a NULL key can never match, yet a hash shuffle sends all of
    them to one task. They bypass the join and come back with NULL right-hand
    columns; the output columns and rows are those of the plain left join.
    """
    right_cols = [c for c in right.columns if c != key]
    right_types = {f.name: f.dataType for f in right.schema.fields}
    joined = left.filter(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.filter(F.col(key).isNull()).select(
        key,
        *[c for c in left.columns if c != key],
        *[F.lit(None).cast(right_types[c]).alias(c) for c in right_cols],
    )
    return joined.unionByName(unmatched)


# ---------------------------------------------------------------- customers


def customer_order_sums(orders: DataFrame) -> DataFrame:
    """Counts, sums and first and last order time per non-null ``customer_id``, over every order row."""
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_amount").alias("lifetime_value"),
            F.min("order_ts").alias("first_order_date"),
            F.max("order_ts").alias("last_order_date"),
            F.count_if(F.col("order_status") == "returned").alias("returned_orders"),
            F.count_if(F.col("order_status") == "cancelled").alias("cancelled_orders"),
        )
    )


def customer_measures(sums: DataFrame) -> DataFrame:
    """The nine order measures from :func:`customer_order_sums`."""
    return sums.select(
        "customer_id",
        "total_orders",
        "lifetime_value",
        C.money_ratio("lifetime_value", "total_orders", "decimal(21,2)").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        "returned_orders",
        "cancelled_orders",
        F.datediff("last_order_date", "first_order_date").alias("customer_tenure_days"),
        C.customer_segment("lifetime_value").alias("customer_segment"),
    )


def customer_order_metrics(orders: DataFrame) -> DataFrame:
    """Nine order measures per non-null ``customer_id``, over every order row."""
    return customer_measures(customer_order_sums(orders))


def gold_customer_lifetime_value(customers: DataFrame, orders: DataFrame, as_of: Column) -> DataFrame:
    """Every silver customer row with its order measures and segment.

    Customers without orders (or with a NULL key) get NULL measures and a
    NULL segment; orders of unknown customers drop out in the join.
    """
    return left_join_keyed(customers, customer_order_metrics(orders), "customer_id").withColumn(
        "calculation_timestamp", as_of
    )


# ---------------------------------------------------------------- products


def completed_orders(orders: DataFrame, statuses: Sequence[str] = COMPLETED_STATUSES) -> DataFrame:
    """Orders whose status is exactly one of ``statuses`` (case-sensitive)."""
    return orders.filter(F.col("order_status").isin(*statuses))


def completed_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item row paired with each completed order row of its ``order_id``.

    An order present k times as completed yields k copies of its items;
    items of missing or incomplete orders drop. Only ``order_id`` comes from
    the order side.
    """
    keys = completed_orders(orders).select("order_id")
    return items.join(keys, "order_id", "inner").select(*items.columns)


def completed_order_multiplicity(orders: DataFrame) -> DataFrame:
    """Per ``order_id`` and status: how many completed order rows carry it (``k``).

    The status is part of the key so that a join on ``order_id`` shuffles this
    side anew; Spark splits an order with very many lines only then.
    """
    return completed_orders(orders).groupBy("order_id", "order_status").agg(F.count(F.lit(1)).alias("k")).drop("order_status")


def product_sales_sums(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units, revenue, lines and discounts per ``product_id`` over completed orders.

    Equal to aggregating :func:`completed_order_lines`, but each item is
    joined once to its order's multiplicity ``k`` and weighted by it, so a
    many-times repeated order adds at most a row per status to the join.
    """
    weighted = items.join(completed_order_multiplicity(orders), "order_id", "inner")
    k = F.col("k")
    return weighted.groupBy("product_id").agg(
        F.sum(F.col("quantity") * k).alias("total_units_sold"),
        F.sum(F.col("final_amount") * k).cast("decimal(20,2)").alias("total_revenue"),
        F.sum(F.when(F.col("order_item_id").isNotNull(), k)).alias("total_transactions"),
        F.sum(F.col("discount_amount") * k).cast("decimal(20,2)").alias("total_discounts_given"),
    )


def product_measures(sums: DataFrame) -> DataFrame:
    """The six sales measures from :func:`product_sales_sums`."""
    return sums.select(
        "product_id",
        F.col("total_units_sold").cast("bigint").alias("total_units_sold"),
        "total_revenue",
        F.coalesce(F.col("total_transactions"), F.lit(0)).cast("bigint").alias("total_transactions"),
        C.money_ratio("total_revenue", "total_units_sold", "decimal(21,2)").alias("avg_selling_price"),
        "total_discounts_given",
        C.money_ratio(
            F.col("total_discounts_given") * 100,
            F.col("total_revenue") + F.col("total_discounts_given"),
            "decimal(27,2)",
        ).alias("avg_discount_pct"),
    )


def product_sales_metrics(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Six sales measures per ``product_id`` over completed orders."""
    return product_measures(product_sales_sums(items, orders))


def gold_product_performance(
    products: DataFrame, items: DataFrame, orders: DataFrame, as_of: Column
) -> DataFrame:
    """Every silver product with its completed-order sales measures.

    Unsold products get NULL measures; sales of inactive or unknown products
    drop out in the join.
    """
    metrics = product_sales_metrics(items, orders)
    return left_join_keyed(products, metrics, "product_id").withColumn("calculation_timestamp", as_of)


def category_monthly_revenue(products: DataFrame, items: DataFrame, orders: DataFrame, as_of: Column) -> DataFrame:
    """Completed-order units and revenue per product category and order month.

    Lines are weighted by how many completed rows their order has in that
    month (as in :func:`product_sales_metrics`), summed per product and month
    before the join to the catalog, so only one row per product and month
    meets the product table. Summed over months, a category's revenue is its
    ``gold_category_performance`` revenue.
    """
    mult = completed_orders(orders).groupBy("order_id", "order_month").agg(F.count(F.lit(1)).alias("k"))
    k = F.col("k")
    per_product = (
        items.join(mult, "order_id", "inner")
        .groupBy("product_id", "order_month")
        .agg(
            F.sum(F.col("quantity") * k).alias("units"),
            F.sum(F.col("final_amount") * k).alias("revenue"),
        )
    )
    catalog = products.select("product_id", "category")
    return (
        per_product.join(catalog, "product_id", "inner")
        .groupBy("category", "order_month")
        .agg(
            F.sum("units").cast("bigint").alias("total_units_sold"),
            F.sum("revenue").cast("decimal(30,2)").alias("total_revenue"),
        )
        .withColumn("calculation_timestamp", as_of)
    )


def customer_cohort_activity(orders: DataFrame) -> DataFrame:
    """Buyers active per first-order month (cohort) and order month.

    A buyer's cohort is the UTC month of their first order row; they are
    active in every month in which they have an order row (any status).
    Rows with a NULL customer or order time are left out.

    Each buyer's set of active months is gathered with ``collect_set``, which
    combines map-side, so a heavy buyer's orders shrink to one small set per
    task before the single shuffle on ``customer_id``. A set holds at most
    one entry per calendar month in the data, however many orders the buyer
    has. The cohort is the set's minimum, so no join is needed.
    """
    per_buyer = (
        orders.filter(F.col("customer_id").isNotNull() & F.col("order_month").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set("order_month").alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("order_month"))
    )
    counts = per_buyer.groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("active_customers"))
    # Every buyer is active in their cohort month, so that cell is the cohort's
    # size. The counts hold one row per (cohort, month) pair, so this window
    # sees at most one row per calendar month.
    first_month = F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers"))
    size = F.max(first_month).over(Window.partitionBy("cohort_month"))

    def month_number(c: str) -> Column:
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    return counts.select(
        "cohort_month",
        "order_month",
        (month_number("order_month") - month_number("cohort_month")).alias("months_since_first"),
        size.alias("cohort_size"),
        "active_customers",
    )


# ---------------------------------------------------------------- daily


DAY_KEYS = ("order_date", "order_year", "order_month", "order_quarter")


def order_day_sums(orders: DataFrame, *more: Column) -> DataFrame:
    """Counts by status and sums of money per order day, which add up over parts of the orders, and ``more``."""
    return orders.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.count_if(F.col("order_status") == "cancelled").alias("cancelled_orders"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("subtotal").alias("total_subtotal"),
        F.sum("tax_amount").alias("total_tax"),
        F.sum("shipping_cost").alias("total_shipping"),
        *more,
    )


def gold_daily_sales_summary(orders: DataFrame, as_of: Column) -> DataFrame:
    """Ten measures per order day, ascending by date (NULL date first)."""
    return daily_measures(order_day_sums(orders, F.count_distinct("customer_id").alias("unique_customers")), as_of)


def daily_measures(sums: DataFrame, as_of: Column) -> DataFrame:
    """The daily mart from the sums and distinct buyers of each day."""
    return sums.select(
        *DAY_KEYS,
        "total_orders",
        "delivered_orders",
        "cancelled_orders",
        "total_revenue",
        "total_subtotal",
        "total_tax",
        "total_shipping",
        C.money_ratio("total_revenue", "total_orders", "decimal(21,2)").alias("avg_order_value"),
        "unique_customers",
        C.count_percentage("cancelled_orders", "total_orders").alias("cancellation_rate"),
        as_of.alias("calculation_timestamp"),
    ).orderBy(F.col("order_date").asc_nulls_first())


def daily_unique_customers(orders: DataFrame) -> DataFrame:
    """Exact count of distinct non-null buyers per order day (NULL day included)."""
    return orders.groupBy("order_date").agg(F.count_distinct("customer_id").alias("unique_customers"))


# ---------------------------------------------------------------- categories


def gold_category_performance(product_performance: DataFrame, as_of: Column) -> DataFrame:
    """Seven measures per category string, descending by revenue, NULL last."""
    cats = product_performance.groupBy("category").agg(
        F.count("product_id").alias("total_products"),
        F.sum("total_units_sold").alias("total_units_sold"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("stock_quantity").alias("total_stock_quantity"),
        F.count_if(F.col("stock_status") == "out_of_stock").alias("out_of_stock_products"),
    )
    return cats.select(
        "category",
        "total_products",
        F.col("total_units_sold").cast("bigint").alias("total_units_sold"),
        "total_revenue",
        C.money_ratio("total_revenue", "total_products", "decimal(31,2)").alias("avg_revenue_per_product"),
        F.col("total_stock_quantity").cast("bigint").alias("total_stock_quantity"),
        "out_of_stock_products",
        C.count_percentage(
            F.col("total_products") - F.col("out_of_stock_products"), "total_products"
        ).alias("stock_availability_pct"),
        as_of.alias("calculation_timestamp"),
    ).orderBy(F.col("total_revenue").desc_nulls_last())
