"""Distinct buyers over ranges of days, from one stored row per day and buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_buyers(orders: DataFrame) -> DataFrame:
    """Distinct (order_date, customer_id), rows without a customer included.

    Summaries of parts of the orders add up: their distinct union is the
    summary of all. They answer any range of days without the orders.
    """
    return orders.where("order_date IS NOT NULL").select("order_date", "customer_id").distinct()


def active_customers(buyers: DataFrame) -> DataFrame:
    """Exact distinct buyers per order day and over ranges of days that end with it.

    A buyer counts for a range from one of their days on until the range no
    longer reaches back to it, or until their next day takes over. So each
    stored row adds one where that time starts and takes one where it ends,
    and running totals over the calendar give all counts without a join.
    """
    day = F.col("day")
    next_day = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    ends = {
        "unique_customers": F.date_add(day, 1),
        "last_7_days": F.date_add(day, 7),
        "last_30_days": F.date_add(day, 30),
        "month_to_date": F.date_add(F.last_day(day), 1),
        "year_to_date": F.make_date(F.year(day) + 1, F.lit(1), F.lit(1)),
    }
    dated = buyers.select(F.to_date("order_date").alias("day"), "customer_id")
    visits = dated.where("customer_id IS NOT NULL").withColumn("next_day", next_day)

    def change(at, changed: dict):
        return F.struct(at.alias("day"), *[F.lit(changed.get(name, 0)).alias(name) for name in ends])

    changes = [change(day, dict.fromkeys(ends, 1))] + [change(F.least(end, "next_day"), {name: -1}) for name, end in ends.items()]
    by_day = visits.select(F.inline(F.array(*changes))).groupBy("day").agg(*[F.sum(name).alias(name) for name in ends])
    # one row per calendar day from here on
    days = dated.groupBy("day").agg(F.lit(True).alias("has_orders"))
    totals = by_day.join(days, "day", "full")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = [F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in ends]
    return totals.select("day", "has_orders", *counts).where("has_orders").select(F.date_format("day", "yyyy-MM-dd").alias("order_date"), *ends)
