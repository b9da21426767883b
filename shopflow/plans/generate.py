"""Synthetic-data jobs: table sizes default to the live feeds' key counts.

Each generator job reads the feed(s) only to count distinct keys (one
aggregation returning a number), generates the table on the cluster and,
when given a path, replaces whatever is stored there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import integrity
from shopflow.plans.layers import read_layer
from shopflow.plans.retail import refresh_all
from shopflow.session import REPORTING_CUTOFF, use_utc
from shopflow.sources import synthetic as S
from shopflow.sources.feeds import ENTITY_LAYOUT, read_feed
from shopflow.sources.sinks import warehouse_root, write_overwrite

_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_item_id",
}


def feed_sizes(spark: SparkSession, source_dir: str, entities=tuple(_KEYS)) -> dict[str, int]:
    """Distinct non-null primary keys per feed: the default generated sizes."""
    use_utc(spark)
    return {
        e: int(read_feed(spark, source_dir, e).agg(F.count_distinct(_KEYS[e])).first()[0])
        for e in entities
    }


def _finish(df: DataFrame, output_path: str | None, fmt: str) -> DataFrame:
    if output_path:
        write_overwrite(df, output_path, fmt)
        return df.sparkSession.read.format(fmt).load(output_path)
    return df


def generate_customers(spark: SparkSession, source_dir: str, num_customers: int | None = None,
                       partitions: int | None = None, seed: int = S.DEFAULT_SEED,
                       output_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Synthetic customers; ``num_customers`` defaults to the customer feed's key count."""
    n = num_customers if num_customers is not None else feed_sizes(spark, source_dir, ("customers",))["customers"]
    return _finish(S.generate_customers(spark, n, partitions, seed), output_path, fmt)


def generate_products(spark: SparkSession, source_dir: str, num_products: int | None = None,
                      partitions: int | None = None, seed: int = S.DEFAULT_SEED,
                      output_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Synthetic catalog; ``num_products`` defaults to the product feed's key count."""
    n = num_products if num_products is not None else feed_sizes(spark, source_dir, ("products",))["products"]
    return _finish(S.generate_products(spark, n, partitions, seed), output_path, fmt)


def generate_orders(spark: SparkSession, source_dir: str, num_orders: int | None = None,
                    num_customers: int | None = None, partitions: int | None = None, seed: int = S.DEFAULT_SEED,
                    output_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Synthetic orders; sizes default to the order and customer feeds' key counts."""
    need = [e for e, v in (("orders", num_orders), ("customers", num_customers)) if v is None]
    sizes = feed_sizes(spark, source_dir, need) if need else {}
    n = num_orders if num_orders is not None else sizes["orders"]
    c = num_customers if num_customers is not None else sizes["customers"]
    return _finish(S.generate_orders(spark, n, c, partitions, seed), output_path, fmt)


def generate_order_items(spark: SparkSession, source_dir: str, num_order_items: int | None = None,
                         num_orders: int | None = None, num_products: int | None = None,
                         partitions: int | None = None, seed: int = S.DEFAULT_SEED,
                         output_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Synthetic order lines; sizes default to the line, order and product feeds' key counts."""
    given = {"order_items": num_order_items, "orders": num_orders, "products": num_products}
    need = [e for e, v in given.items() if v is None]
    sizes = {**(feed_sizes(spark, source_dir, need) if need else {}), **{k: v for k, v in given.items() if v is not None}}
    return _finish(
        S.generate_order_items(spark, sizes["order_items"], sizes["orders"], sizes["products"], partitions, seed),
        output_path,
        fmt,
    )


def generate_retail_dataset(spark: SparkSession, source_dir: str, base_path: str | None = None,
                            sizes: dict[str, int] | None = None, seed: int = S.DEFAULT_SEED,
                            fmt: str = "parquet", keep_all_orders: bool = False) -> DataFrame:
    """Generate all four tables with shared key ranges under ``base_path``.

    With ``keep_all_orders``, no order is removed for its ship time, and every
    foreign key has its parent.

    Each table replaces ``<base_path>/<entity>``. Returns one row per table:
    ``table_name``, ``row_count``, ``min_key`` and ``max_key`` of what was
    written. ``base_path`` defaults to ``<warehouse>/synthetic_retail``.
    """
    base = (base_path or f"{warehouse_root(spark)}/synthetic_retail").rstrip("/")
    n = dict(sizes or {})
    missing = [e for e in _KEYS if e not in n]
    if missing:
        n.update(feed_sizes(spark, source_dir, missing))
    use_utc(spark)
    # Partitions follow the sizes (about two million rows each, at least 8).
    frames = {
        "customers": S.generate_customers(spark, n["customers"], None, seed),
        "products": S.generate_products(spark, n["products"], None, seed),
        "orders": S.generate_orders(spark, n["orders"], n["customers"], None, seed, keep_all_orders),
        "order_items": S.generate_order_items(spark, n["order_items"], n["orders"], n["products"], None, seed),
    }
    out = None
    for entity, df in frames.items():
        path = f"{base}/{entity}"
        write_overwrite(df, path, fmt)
        key = _KEYS[entity]
        part = spark.read.format(fmt).load(path).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
        ).select(F.lit(entity).alias("table_name"), "row_count", "min_key", "max_key")
        out = part if out is None else out.unionByName(part)
    return out


def refresh_generated_dataset(spark: SparkSession, source_dir: str, base_path: str | None = None, sizes: dict[str, int] | None = None,
                              seed: int = S.DEFAULT_SEED, as_of=REPORTING_CUTOFF, namespace: str = "retail_synthetic",
                              fmt: str = "parquet") -> DataFrame:
    """Generate a linked dataset and rebuild all twelve tables from it, both stored in ``fmt``.

    Every foreign key has its parent. Returns one row per table:
    ``table_name``, ``layer``, ``row_count`` and, for the tables that hold
    foreign keys, ``orphan_rows``: rows with a key that no stored parent has.
    """
    base = (base_path or f"{warehouse_root(spark)}/synthetic_retail_linked").rstrip("/")
    generate_retail_dataset(spark, source_dir, base, sizes, seed, fmt, keep_all_orders=True)
    tables = refresh_all(spark, base, as_of, namespace, fmt, ENTITY_LAYOUT, table_fmt=fmt)
    links = integrity.referential_integrity({e: read_layer(spark, f"bronze_{e}", namespace) for e in _KEYS})
    child = F.when(F.col("relation").startswith("shop_orders."), "bronze_orders").otherwise("bronze_order_items")
    orphans = links.groupBy(child.alias("table_name")).agg(F.sum("orphan_rows").alias("orphan_rows"))
    return tables.join(orphans, "table_name", "left").select("table_name", "layer", "row_count", "orphan_rows")
