"""Forecasts of customers' spend and of products' sales from what was known at a cutoff."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Amounts that forecasts are made from: all so far, scaled to the length of a period, and those of the last one and of its last third.
FEATURES = ("usual", "last_period", "last_third")


def _moved(at: Column, days: int) -> Column:
    return at + F.make_dt_interval(F.lit(days))


def _known_spend(orders: DataFrame, at: Column, days: int, since: Column) -> dict[str, Column]:
    """Features of a customer's orders as known at ``at``: later landings of earlier orders don't count."""
    known = (F.col("order_ts") < at) & (F.col("landed_ts") < at)
    spend = F.col("total_amount").cast("double")

    def over(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, spend)), F.lit(0.0))

    periods = F.greatest((F.unix_seconds(at) - F.unix_seconds(since)) / (86400 * days), F.lit(1.0))
    recent = lambda n: known & (F.col("order_ts") >= _moved(at, -n))
    return dict(zip(FEATURES, (over(known) / periods, over(recent(days)), over(recent(days // 3)) * 3)))


def customer_spend_forecast(customers: DataFrame, orders: DataFrame, cutoff: Column, days: int = 90) -> DataFrame:
    """Per distinct customer_id: forecast and actual spend in the ``days`` from ``cutoff`` on.

    A linear model learns from the period before the cutoff how spend follows
    from what was known at its start, and is applied to what is known at the
    cutoff. Errors weigh less for customers who spend more, so that a few
    large accounts don't rule. Order rows that land at or after the cutoff
    change nothing in a forecast. Customers without orders get 0.
    """
    landed = orders.where(F.col("landed_ts") < cutoff)
    first = landed.agg(F.min("order_ts")).first()[0]
    since = F.lit(first).cast("timestamp") if first else cutoff
    before = _moved(cutoff, -days)
    spent = lambda start, end: (F.col("order_ts") >= start) & (F.col("order_ts") < end)

    start_features = _known_spend(orders, before, days, since)
    label = F.sum(F.when(spent(before, cutoff) & (F.col("landed_ts") < cutoff), F.col("total_amount").cast("double")))
    examples = orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(*[c.alias(n) for n, c in start_features.items()], F.coalesce(label, F.lit(0.0)).alias("label"))
    weights = _fit(examples)

    now = _known_spend(orders, cutoff, days, since)
    actual = F.sum(F.when(spent(cutoff, _moved(cutoff, days)), F.col("total_amount")))
    known = orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(*[c.alias(n) for n, c in now.items()], actual.alias("actual_spend"))
    forecast = sum((F.col(name) * weight for name, weight in zip(FEATURES, weights)), F.lit(0.0))
    return customers.where("customer_id IS NOT NULL").select("customer_id").distinct().join(known, "customer_id", "left").select(
        "customer_id",
        F.greatest(F.coalesce(forecast, F.lit(0.0)), F.lit(0.0)).alias("predicted_spend"),
        F.coalesce("actual_spend", F.lit(0)).cast("decimal(20,2)").alias("actual_spend"),
    )


def _fit(examples: DataFrame) -> list[float]:
    """Weights of the features by weighted least squares, from sums that Spark adds up over all examples."""
    weight = 1 / (1 + F.abs("usual") + F.abs("last_period"))
    columns = [*FEATURES, "label"]
    sums = examples.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b) * weight), F.lit(0.0)) for a in FEATURES for b in columns]).first()
    table = np.array(sums, float).reshape(len(FEATURES), len(columns))
    # a trace of damping keeps features that always agree from taking extreme weights
    return np.linalg.solve(table[:, :-1] + np.eye(len(FEATURES)) * (1e-6 * np.trace(table[:, :-1]) + 1e-9), table[:, -1]).tolist()


def restock_plan(products: DataFrame, orders: DataFrame, lines: DataFrame, cutoff: Column, days: int = 28) -> DataFrame:
    """Per product: forecast and actual units sold in the ``days`` from ``cutoff`` on, and what its stock falls short of the forecast.

    Units count in shipped or delivered orders. The forecast learns, over all
    products, how a period's sales followed from those before it. It takes
    orders in the version that had landed before the cutoff, and lines that
    had; later rows only change the actual units. ``lines`` holds each line
    once. Products without sales get 0, and NULL or negative stock counts as 0.
    """
    before, end = _moved(cutoff, -days), _moved(cutoff, days)
    version = F.struct("order_ts", F.col("order_status").isin("shipped", "delivered").alias("sold"))
    known = F.when(F.col("landed_ts") < cutoff, F.col("landed_ts"))
    states = orders.groupBy("order_id").agg(F.max_by(version, "landed_ts").alias("now"), F.max_by(version, known).alias("then"), F.max(known).alias("known_ts"))
    sales = lines.where("product_id IS NOT NULL").select("order_id", "product_id", "quantity", "landed_ts").join(states, "order_id")

    landed = F.col("known_ts").isNotNull() & (F.col("landed_ts") < cutoff) & F.col("then.sold")
    first = orders.where(F.col("landed_ts") < cutoff).agg(F.min("order_ts")).first()[0]
    since = F.lit(first).cast("timestamp") if first else cutoff

    def units(state: str, start: Column, stop: Column, which: Column) -> Column:
        at = F.col(f"{state}.order_ts")
        return F.coalesce(F.sum(F.when(which & (at >= start) & (at < stop), F.col("quantity"))), F.lit(0))

    def features(at: Column, suffix: str) -> list[Column]:
        periods = F.greatest((F.unix_seconds(at) - F.unix_seconds(since)) / (86400 * days), F.lit(1.0))
        third = days // 3
        amounts = (units("then", since, at, landed) / periods, units("then", _moved(at, -days), at, landed), units("then", _moved(at, -third), at, landed) * (days / third))
        return [amount.cast("double").alias(name + suffix) for name, amount in zip(FEATURES, amounts)]

    label = units("then", before, cutoff, landed).cast("double").alias("label")
    actual = units("now", cutoff, end, F.col("now.sold")).alias("actual_units")
    # one row per product, used to learn from and to forecast
    history = sales.groupBy("product_id").agg(*features(before, ""), label, *features(cutoff, "_now"), actual).checkpoint()
    weights = _fit(history)
    forecast = sum((F.col(f"{name}_now") * weight for name, weight in zip(FEATURES, weights)), F.lit(0.0))
    predicted = F.greatest(F.coalesce(forecast, F.lit(0.0)), F.lit(0.0))
    in_stock = F.greatest(F.coalesce("stock_quantity", F.lit(0)), F.lit(0))
    return products.select("product_id", "stock_quantity").join(history, "product_id", "left").select(
        "product_id",
        predicted.alias("predicted_units"),
        F.coalesce("actual_units", F.lit(0)).cast("long").alias("actual_units"),
        "stock_quantity",
        F.greatest(F.ceil(predicted) - in_stock, F.lit(0)).cast("long").alias("restock_units"),
    )
