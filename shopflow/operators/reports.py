"""Reports over the marts, user-defined metric marts, summaries and previews.

Top-k reports sort and limit in one step, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge, so no task sorts the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import columns as C


def report_segment_summary(clv: DataFrame) -> DataFrame:
    """Customers, mean lifetime value and mean order count per value segment,
    highest mean value first (the NULL segment of non-buyers last)."""
    seg = clv.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("lifetime_value").alias("__ltv_sum"),
        F.count("lifetime_value").alias("__ltv_n"),
        F.sum("total_orders").alias("__orders_sum"),
        F.count("total_orders").alias("__orders_n"),
    )
    return seg.select(
        "customer_segment",
        "customer_count",
        C.money_ratio("__ltv_sum", "__ltv_n", "decimal(21,2)").alias("avg_ltv"),
        C.mean_rounded("__orders_sum", "__orders_n").alias("avg_orders"),
    ).orderBy(F.col("avg_ltv").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())


def latest_days(daily: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` rows with the greatest ``order_date``, newest first, NULL date last."""
    return daily.orderBy(F.col("order_date").desc_nulls_last()).limit(n)


def report_daily_trend(daily: DataFrame, n: int = 30) -> DataFrame:
    """Orders, revenue, average order and buyers of the ``n`` latest order days."""
    return latest_days(daily, n).select(
        "order_date", "total_orders", "total_revenue", "avg_order_value", "unique_customers"
    )


def report_recent_days(daily: DataFrame, n: int = 30) -> DataFrame:
    """Every mart column of the ``n`` latest order days."""
    return latest_days(daily, n)


def report_top_products(products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest revenue (NULL last), ties by ``product_id``."""
    return products.orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()
    ).limit(n)


def report_category_ranking(categories: DataFrame) -> DataFrame:
    """Categories by revenue, descending (NULL last), with units and availability."""
    return categories.select(
        "category", "total_revenue", "total_units_sold", "stock_availability_pct"
    ).orderBy(F.col("total_revenue").desc_nulls_last())


def preview_table(df: DataFrame, n: int = 10, order_by: Sequence[Column | str] | None = None,
                  tie_breaker: str | None = None) -> DataFrame:
    """The first ``n`` rows; any ``n`` rows unless ``order_by`` is given.

    With an ordering, ``tie_breaker`` (ascending) settles equal sort keys so
    the preview is repeatable.
    """
    if order_by:
        keys = list(order_by) + ([F.col(tie_breaker).asc()] if tie_breaker else [])
        return df.orderBy(*keys).limit(n)
    return df.limit(n)


def custom_metric(df: DataFrame, keys: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """A further mart from the caller's own grouping keys and aggregate columns."""
    return df.groupBy(*keys).agg(*measures)


def payment_month_metric(orders: DataFrame, as_of: Column) -> DataFrame:
    """Orders and revenue per payment method and order month."""
    return custom_metric(
        orders,
        ["payment_method", "order_month"],
        [F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").alias("total_revenue")],
    ).withColumn("calculation_timestamp", as_of)


def country_segment_metric(clv: DataFrame) -> DataFrame:
    """Customers and lifetime value per country and value segment."""
    return custom_metric(
        clv,
        ["country", "customer_segment"],
        [F.count(F.lit(1)).alias("customers"), F.sum("lifetime_value").alias("lifetime_value")],
    )


def describe_table(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, stddev (sample), min and max per column, as strings.

    Columns of types ``describe`` cannot summarize (dates, timestamps) are
    left out when ``cols`` is not given.
    """
    if cols is None:
        skip = ("date", "timestamp", "timestamp_ntz")
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() not in skip]
    return df.describe(*cols)


def ordered_series(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """One series per ``key`` ordered by ``time``: the rows behind a line chart."""
    return df.select(key, time, value).orderBy(F.col(key).asc(), F.col(time).asc())


def row_count_check(df: DataFrame, minimum: int = 5) -> DataFrame:
    """One row: the number of rows and whether it is above ``minimum``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", (F.col("row_count") > minimum).alias("passed")
    )


def filter_trips(df: DataFrame, max_fare: float = 30.0) -> DataFrame:
    """Trips with a fare below ``max_fare``; NULL fares drop, negative ones stay."""
    return df.filter(F.col("fare_amount") < F.lit(max_fare))


# ---------------------------------------------------------------- reconciliation


def _side_by_side(parts: Sequence[tuple[DataFrame, dict[str, Column]]]) -> DataFrame:
    """Aggregate several inputs into one row with a single pass over each.

    Each input contributes its own measure columns (NULL in the others); the
    inputs are unioned and summed once, so no join of the totals is needed.
    """
    names = list(dict.fromkeys(n for _, cols in parts for n in cols))
    stacked = None
    for df, cols in parts:
        types = {n: c for n, c in cols.items()}
        sel = df.select(
            *[types[n].alias(n) if n in types else F.lit(None).alias(n) for n in names]
        )
        stacked = sel if stacked is None else stacked.unionByName(sel, allowMissingColumns=False)
    return stacked.agg(*[F.sum(n).alias(n) for n in names])


def reconcile_daily_revenue(daily: DataFrame, orders: DataFrame) -> DataFrame:
    """Daily-mart totals next to the silver orders they were built from."""
    totals = _side_by_side(
        [
            (daily, {
                "mart_orders": F.col("total_orders").cast("bigint"),
                "mart_revenue": F.col("total_revenue").cast("decimal(20,2)"),
                "silver_orders": F.lit(None).cast("bigint"),
                "silver_revenue": F.lit(None).cast("decimal(20,2)"),
            }),
            (orders, {
                "mart_orders": F.lit(None).cast("bigint"),
                "mart_revenue": F.lit(None).cast("decimal(20,2)"),
                "silver_orders": F.lit(1).cast("bigint"),
                "silver_revenue": F.col("total_amount").cast("decimal(20,2)"),
            }),
        ]
    )
    return totals.select(
        F.col("mart_orders").cast("bigint").alias("mart_orders"),
        F.coalesce(F.col("silver_orders"), F.lit(0)).cast("bigint").alias("silver_orders"),
        F.col("mart_revenue").cast("decimal(30,2)").alias("mart_revenue"),
        F.col("silver_revenue").cast("decimal(30,2)").alias("silver_revenue"),
    ).withColumn(
        "matches",
        F.coalesce(F.col("mart_orders"), F.lit(0)).eqNullSafe(F.col("silver_orders"))
        & F.col("mart_revenue").eqNullSafe(F.col("silver_revenue")),
    )


def reconcile_category_revenue(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Category totals next to the product totals they roll up."""
    none_dec = F.lit(None).cast("decimal(30,2)")
    none_long = F.lit(None).cast("bigint")
    totals = _side_by_side(
        [
            (categories, {
                "category_revenue": F.col("total_revenue").cast("decimal(30,2)"),
                "product_revenue": none_dec,
                "category_units": F.col("total_units_sold").cast("bigint"),
                "product_units": none_long,
                "category_products": F.col("total_products").cast("bigint"),
                "product_rows": none_long,
            }),
            (products, {
                "category_revenue": none_dec,
                "product_revenue": F.col("total_revenue").cast("decimal(30,2)"),
                "category_units": none_long,
                "product_units": F.col("total_units_sold").cast("bigint"),
                "category_products": none_long,
                "product_rows": F.lit(1).cast("bigint"),
            }),
        ]
    )
    return totals.select(
        F.col("category_revenue").cast("decimal(38,2)").alias("category_revenue"),
        F.col("product_revenue").cast("decimal(38,2)").alias("product_revenue"),
        F.col("category_units").cast("bigint").alias("category_units"),
        F.col("product_units").cast("bigint").alias("product_units"),
        F.coalesce(F.col("category_products"), F.lit(0)).cast("bigint").alias("category_products"),
        F.coalesce(F.col("product_rows"), F.lit(0)).cast("bigint").alias("product_rows"),
    ).withColumn(
        "matches",
        F.col("category_revenue").eqNullSafe(F.col("product_revenue"))
        & F.col("category_units").eqNullSafe(F.col("product_units"))
        & (F.col("category_products") == F.col("product_rows")),
    )


def current_and_landed_sales(landed: DataFrame, current: DataFrame) -> DataFrame:
    """The daily mart over all landed rows (``landed``) next to the one over the latest version of each order.

    Keeps every row of ``landed``, that of the NULL day included. Days without
    current orders have 0 in the current counts and NULL in the other measures.
    """
    measures = ["total_orders", "delivered_orders", "cancelled_orders", "total_revenue", "total_subtotal", "total_tax",
                "total_shipping", "avg_order_value", "unique_customers", "cancellation_rate"]
    counts = {"total_orders", "delivered_orders", "cancelled_orders", "unique_customers"}
    now = current.select(F.col("order_date").alias("current_date_key"), *[F.col(m).alias(f"current_{m}") for m in measures])
    joined = landed.join(now, F.col("order_date").eqNullSafe(F.col("current_date_key")), "left")
    pairs = [c for m in measures for c in (F.col(m), (F.coalesce(f"current_{m}", F.lit(0)) if m in counts else F.col(f"current_{m}")).alias(f"current_{m}"))]
    added = F.coalesce("total_revenue", F.lit(0)) - F.coalesce("current_total_revenue", F.lit(0))
    return joined.select(
        "order_date",
        *pairs,
        (F.col("total_orders") - F.coalesce("current_total_orders", F.lit(0))).alias("added_orders"),
        added.cast("decimal(21,2)").alias("added_revenue"),
        "calculation_timestamp",
    )
