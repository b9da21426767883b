"""Gold marts kept current from newly landed rows.

A run adds up what the new rows contribute per customer, product and day, and
makes new mart rows for these keys alone; all other mart rows stay as stored.
Contributions are kept, so that the orders of earlier runs are not read again.
Sales need a line and its order, which may land in any order: new lines meet
all orders, and earlier lines meet the new orders.

Everything a run stores becomes valid with one record at its end. A run that
stops before that is repeated by the next one, which gives the same mart rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import as_of_literal
from shopflow.operators import gold, silver
from shopflow.plans.layers import ENTITIES, TABLES, store_layer_table
from shopflow.session import REPORTING_CUTOFF, use_utc
from shopflow.streaming.parts import Parts

MART_NAMESPACE = "retail_marts"

#: Stretches of order keys that a scan of earlier rows is narrowed down to.
KEY_RANGES = 32


def add_up(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Combine partial sums per key; first and last times are combined as such. Column types stay."""
    combine = {"first_order_date": F.min, "last_order_date": F.max}
    types = dict(sums.dtypes)
    return sums.groupBy(*keys).agg(*[combine.get(c, F.sum)(c).cast(types[c]).alias(c) for c in sums.columns if c not in keys])


def matching(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose value of the single column of ``keys`` is in it (``left_anti``: is not in it); NULL equals NULL."""
    column = keys.columns[0]
    keys = keys.select(F.col(column).alias("__key")).distinct()
    return rows.join(keys, F.col(column).eqNullSafe(F.col("__key")), how)


def near_keys(rows: DataFrame, others: DataFrame, column: str) -> DataFrame:
    """Rows whose key lies in one of at most ``KEY_RANGES`` + 1 stretches that hold all keys of ``others``.

    Orders land roughly by key, so the file statistics of earlier parts let
    the scan skip most of them.
    """
    low, high = others.agg(F.min(column), F.max(column)).first()
    if low is None:
        return rows.where("false")
    width = (high - low) // KEY_RANGES + 1
    stretches = others.where(F.col(column).isNotNull()).groupBy(F.floor((F.col(column) - low) / width)).agg(F.min(column), F.max(column)).collect()
    return rows.where(reduce(lambda a, b: a | b, [F.col(column).between(first, last) for _, first, last in stretches]))


def _new_sales(new: dict[str, DataFrame], orders: DataFrame, earlier_items: DataFrame) -> DataFrame:
    """Sales per product that the new lines and the new orders add: new lines with all orders, earlier lines with new orders."""
    of_lines = gold.product_sales_sums(new["order_items"], near_keys(orders, new["order_items"], "order_id"))
    completed = gold.completed_orders(new["orders"])
    of_orders = gold.product_sales_sums(near_keys(earlier_items, completed, "order_id"), completed)
    return add_up(of_lines.unionByName(of_orders), ["product_id"])


def _replace(spark: SparkSession, table: str, namespace: str, touched: DataFrame, rows: DataFrame) -> DataFrame:
    """Store ``rows`` in place of the mart rows with a ``touched`` key; the others are taken over as stored."""
    name = f"{namespace}.{table}"
    if spark.catalog.tableExists(name):
        rows = matching(spark.table(name), touched, "left_anti").unionByName(rows)
    return store_layer_table(rows, table, namespace)


def update_gold_marts(spark: SparkSession, landing_dir: str, as_of=REPORTING_CUTOFF, namespace: str = MART_NAMESPACE, fmt: str = "parquet") -> DataFrame:
    """Bring the four stored marts up to date with the files that newly landed under ``landing_dir``.

    After any number of runs with one ``as_of``, and however the feeds were
    split, every mart row equals that of a full rebuild. Feeds may be missing
    at first, and running again without new files changes nothing. Returns the
    totals of each mart (see :func:`mart_totals`).
    """
    use_utc(spark)
    t = as_of_literal(as_of)
    parts = Parts(spark, f"{namespace}.db/_mart_parts")
    schemas = {e: parts.take(e, landing_dir, lambda rows, e=e: silver.SILVER_TRANSFORMS[e](rows, t), fmt) for e in ENTITIES}
    done = {e: parts.last(f"applied {e}") for e in ENTITIES}
    if all(parts.last(e) == done[e] for e in ENTITIES) and all(spark.catalog.tableExists(f"{namespace}.{m}") for m in TABLES[8:]):
        return mart_totals(spark, namespace)
    new = {e: parts.read(e, schemas[e], after=done[e]) for e in ENTITIES}
    every = {e: parts.read(e, schemas[e]) for e in ENTITIES}
    earlier_items = parts.read("order_items", schemas["order_items"], until=done["order_items"])

    run = parts.last("customers sums") + 1
    made = {
        "customers sums": gold.customer_order_sums(new["orders"]),
        "days sums": gold.order_day_sums(new["orders"]),
        "days buyers": new["orders"].where("customer_id IS NOT NULL").select("order_date", "customer_id").distinct(),
        "products sums": _new_sales(new, every["orders"], earlier_items),
    }
    written = [(name, run, parts.write(df)) for name, df in made.items()]
    fresh = {name: spark.read.schema(made[name].schema).parquet(folder) for name, _, folder in written}
    total = {name: parts.read(name, df.schema).unionByName(fresh[name]) for name, df in made.items()}

    touched = new["customers"].select("customer_id").unionByName(fresh["customers sums"].select("customer_id"))
    sums = add_up(matching(total["customers sums"], touched), ["customer_id"])
    rows = gold.left_join_keyed(matching(every["customers"], touched), gold.customer_measures(sums), "customer_id")
    _replace(spark, "gold_customer_lifetime_value", namespace, touched, rows.withColumn("calculation_timestamp", t))

    touched = fresh["days sums"].select("order_date")
    buyers = matching(total["days buyers"], touched).groupBy("order_date").agg(F.count_distinct("customer_id").alias("unique_customers"))
    sums = add_up(matching(total["days sums"], touched), list(gold.DAY_KEYS)).withColumnRenamed("order_date", "day")
    days = sums.join(buyers, F.col("day").eqNullSafe(F.col("order_date")), "left").drop("order_date").withColumnRenamed("day", "order_date")
    _replace(spark, "gold_daily_sales_summary", namespace, touched, gold.daily_measures(days.fillna(0, ["unique_customers"]), t))

    touched = new["products"].select("product_id").unionByName(fresh["products sums"].select("product_id"))
    sums = add_up(matching(total["products sums"], touched), ["product_id"])
    rows = gold.left_join_keyed(matching(every["products"], touched), gold.product_measures(sums), "product_id")
    products = _replace(spark, "gold_product_performance", namespace, touched, rows.withColumn("calculation_timestamp", t))

    touched = matching(products, touched).select("category")
    _replace(spark, "gold_category_performance", namespace, touched, gold.gold_category_performance(matching(products, touched), t))
    parts.record(written + [(f"applied {e}", parts.last(e), "") for e in ENTITIES])
    return mart_totals(spark, namespace)


def mart_totals(spark: SparkSession, namespace: str = MART_NAMESPACE) -> DataFrame:
    """Per stored mart: its rows, and the sums over them of orders or units (``total_count``) and of money (``total_value``)."""
    out = None
    for table in TABLES[8:]:
        count = "total_orders" if table in ("gold_customer_lifetime_value", "gold_daily_sales_summary") else "total_units_sold"
        value = "lifetime_value" if table == "gold_customer_lifetime_value" else "total_revenue"
        part = spark.table(f"{namespace}.{table}").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(count).alias("total_count"), F.sum(value).cast("decimal(38,2)").alias("total_value")
        ).select(F.lit(table).alias("table_name"), "row_count", "total_count", "total_value")
        out = part if out is None else out.unionByName(part)
    return out
