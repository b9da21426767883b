"""The twelve bronze, silver and gold tables: how each is built and stored.

``build_*`` functions return unstored DataFrames; ``store_layer_table``
writes one with its comment, ``quality`` property and clustered layout, and
records the rule-violation counts observed during the write as table
properties (``rule.<name>.failed``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import gold, quality, silver
from shopflow.operators.layout import TABLE_LAYOUTS, bound_columns
from shopflow.sources.sinks import set_table_properties, store_table, table_details, table_properties

NAMESPACE = "retail"

ENTITIES = ("customers", "products", "orders", "order_items")

#: The twelve tables in build order.
TABLES = (
    "bronze_customers",
    "bronze_products",
    "bronze_orders",
    "bronze_order_items",
    "silver_customers",
    "silver_products",
    "silver_orders",
    "silver_order_items",
    "gold_customer_lifetime_value",
    "gold_product_performance",
    "gold_daily_sales_summary",
    "gold_category_performance",
)

COMMENTS = {
    "bronze_customers": "Customer registrations as landed, unchanged",
    "bronze_products": "Product catalog entries as landed, unchanged",
    "bronze_orders": "Order landings, unchanged: copies and later versions included",
    "bronze_order_items": "Order-line landings, unchanged: re-sent copies included",
    "silver_customers": "Customers with email domain and account age; four warn rules counted",
    "silver_products": "Active catalog entries with price band and stock status; four warn rules counted",
    "silver_orders": "Orders with calendar keys, fulfillment days and size band; seven warn rules counted",
    "silver_order_items": "Order lines with effective unit price and discount flag; seven warn rules counted",
    "gold_customer_lifetime_value": "Per customer: order measures, lifetime value and value segment",
    "gold_product_performance": "Per active product: sales measures over shipped or delivered orders",
    "gold_daily_sales_summary": "Per order day: orders by status, revenue, buyers and cancellation rate",
    "gold_category_performance": "Per category: products, sales, stock and availability",
}


def layer_of(table: str) -> str:
    """The layer (bronze, silver, gold) a table name belongs to."""
    return table.split("_", 1)[0]


def store_layer_table(
    df: DataFrame,
    table: str,
    namespace: str = NAMESPACE,
    *,
    derive: Callable[[DataFrame], DataFrame] | None = None,
    rules: tuple = (),
    files: int | None = None,
    bounds: dict[str, list[float]] | None = None,
    gather_bounds: tuple[Observation, tuple[str, ...]] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Store one of the twelve tables and return it read back.

    With ``rules``, every input row is counted against each rule during the
    write (after clustering, so each row is seen once), rows failing a drop
    rule are then removed, and the counts are stored as table properties
    ``rule.<name>.failed`` with ``rule.input_rows``.

    ``derive`` adds the table's own columns to the clustered rows. Clustering
    reads its input twice and shuffles it, so columns that it doesn't need are
    better added here than to ``df``.

    ``gather_bounds`` (an observation and columns) collects clustering bounds
    of those columns during this write, for a later table built from this
    one; ``bounds`` passes such bounds in, saving that table a pass.
    """
    obs = Observation() if rules else None

    def finish(out: DataFrame) -> DataFrame:
        if gather_bounds is not None:
            out = out.observe(gather_bounds[0], *bound_columns(out, gather_bounds[1]))
        if derive is not None:
            out = derive(out)
        if not rules:
            return out
        observed, _ = quality.expect_warn(out, rules, obs)
        drops = [r for r in rules if r.action == quality.DROP]
        return quality.expect_drop(observed, drops) if drops else observed

    stored = store_table(
        df,
        table,
        namespace,
        quality=layer_of(table),
        comment=COMMENTS[table],
        layout=TABLE_LAYOUTS[table],
        files=files,
        reuse_input=layer_of(table) == "gold",
        finish=finish,
        bounds=bounds,
        fmt=fmt,
    )
    if obs is not None:
        counts = obs.get
        props = {f"rule.{r.name}.failed": str(counts.get(r.name, 0)) for r in rules}
        props["rule.input_rows"] = str(counts.get("rows", 0))
        set_table_properties(df.sparkSession, f"{namespace}.{table}", props)
    return stored


def store_silver_table(entity: str, raw: DataFrame, as_of: Column, namespace: str = NAMESPACE, **options) -> DataFrame:
    """Store an entity's silver table from its raw rows, with its rules counted and its drop rule applied.

    ``options`` are those of :func:`store_layer_table`. Silver layouts use raw
    columns only, so the derived ones are added after clustering.
    """
    table = f"silver_{entity}"
    enrich = silver.enrich_products if entity == "products" else silver.SILVER_TRANSFORMS[entity]
    return store_layer_table(raw, table, namespace, derive=lambda rows: enrich(rows, as_of), rules=quality.RULES_BY_TABLE[table], **options)


def silver_frames(raw: dict[str, DataFrame], as_of: Column) -> dict[str, DataFrame]:
    """Unstored silver DataFrames of all four entities (no rule counting)."""
    return {e: silver.SILVER_TRANSFORMS[e](raw[e], as_of) for e in ENTITIES if e in raw}


def build_gold(table: str, s: dict[str, DataFrame], as_of: Column, product_performance: DataFrame | None = None) -> DataFrame:
    """One gold mart from silver DataFrames keyed by entity."""
    if table == "gold_customer_lifetime_value":
        return gold.gold_customer_lifetime_value(s["customers"], s["orders"], as_of)
    if table == "gold_product_performance":
        return gold.gold_product_performance(s["products"], s["order_items"], s["orders"], as_of)
    if table == "gold_daily_sales_summary":
        return gold.gold_daily_sales_summary(s["orders"], as_of)
    if table == "gold_category_performance":
        perf = product_performance
        if perf is None:
            perf = gold.gold_product_performance(s["products"], s["order_items"], s["orders"], as_of)
        return gold.gold_category_performance(perf, as_of)
    raise KeyError(table)


def read_layer(spark: SparkSession, table: str, namespace: str = NAMESPACE) -> DataFrame:
    """A stored table of the namespace."""
    return spark.table(f"{namespace}.{table}")


def copy_layer_tables(spark: SparkSession, source: str, target: str) -> None:
    """Store the twelve tables of namespace ``source`` in ``target`` too.

    The copies have files of their own, clustered like the originals, and the
    same comments and properties, rule counts included.
    """
    cost = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    # no task reads from two files then, so that each new file covers as narrow a range as the old one
    spark.conf.set(cost, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        for t in TABLES:
            props = {k: v for k, v in table_properties(spark, f"{source}.{t}").items() if not k.startswith("transient")}
            fmt = table_details(spark, f"{source}.{t}")["Provider"]
            store_table(read_layer(spark, t, source), t, target, quality=layer_of(t), comment=COMMENTS[t], properties=props, fmt=fmt)
    finally:
        spark.conf.set(cost, before)


def count_tables(spark: SparkSession, namespace: str = NAMESPACE, extra=None) -> DataFrame:
    """Stored rows of each of the twelve tables, beside its layer or the columns that ``extra`` gives for its name."""
    out = None
    for t in TABLES:
        cols = extra(t) if extra else [F.lit(t).alias("table_name"), F.lit(layer_of(t)).alias("layer")]
        part = read_layer(spark, t, namespace).agg(F.count(F.lit(1)).alias("row_count")).select(*cols, "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def list_published(spark: SparkSession, namespace: str) -> DataFrame:
    """The twelve tables of a namespace with their ``quality`` property, comment and row count."""
    meta = {t: table_properties(spark, f"{namespace}.{t}") for t in TABLES}
    comments = {t: spark.catalog.getTable(f"{namespace}.{t}").description for t in TABLES}

    def describe(t):
        return [
            F.lit(namespace).alias("namespace"),
            F.lit(t).alias("table_name"),
            F.lit(meta[t].get("quality")).alias("quality"),
            F.lit(comments[t]).cast("string").alias("comment"),
        ]

    return count_tables(spark, namespace, describe)


def environment_namespace(schema: str, environment: str) -> str:
    """``<schema>_<environment>``, for the environments dev and prod."""
    if environment not in ("dev", "prod"):
        raise ValueError(f"unknown environment {environment!r}; expected 'dev' or 'prod'")
    return f"{schema}_{environment}"
