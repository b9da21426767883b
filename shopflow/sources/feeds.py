"""Readers for raw feeds, catalog tables, named views and environment sources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopflow.sources.schemas import FEEDS, SAMPLES

#: Where a feed lives under its base folder. ``{name}`` is the feed's file
#: name (``shop_orders`` for orders), ``{entity}`` the entity name.
LANDING_LAYOUT = "{base}/{name}.{fmt}"
#: Layout written by the dataset generator: one folder per entity.
ENTITY_LAYOUT = "{base}/{entity}"


def feed_path(base: str, entity: str, fmt: str = "parquet", layout: str = LANDING_LAYOUT) -> str:
    """Path of an entity's feed under ``base``."""
    name, _ = FEEDS.get(entity) or SAMPLES[entity]
    return layout.format(base=base.rstrip("/"), name=name, entity=entity, fmt=fmt)


def read_feed(
    spark: SparkSession,
    base: str,
    entity: str,
    fmt: str = "parquet",
    layout: str = LANDING_LAYOUT,
) -> DataFrame:
    """Read one raw feed (customers, products, orders, order_items, or a
    sample table) with its declared schema."""
    _, schema = FEEDS.get(entity) or SAMPLES[entity]
    return spark.read.format(fmt).schema(schema).load(feed_path(base, entity, fmt, layout))


def read_feeds(
    spark: SparkSession,
    base: str,
    entities: Iterable[str] = tuple(FEEDS),
    fmt: str = "parquet",
    layout: str = LANDING_LAYOUT,
) -> dict[str, DataFrame]:
    """Read several feeds; returns entity -> DataFrame."""
    return {e: read_feed(spark, base, e, fmt, layout) for e in entities}


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of a catalog table."""
    return spark.read.table(name)


def inline_table(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """Literal rows under an explicit schema (for small lookup tables and tests)."""
    return spark.createDataFrame(rows, schema)


def named_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return the view read by name,
    so later steps depend on the name rather than the plan object."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def environment_view(spark: SparkSession, table: str, env: str, dev_rows: int = 10) -> DataFrame:
    """SQL source that returns every row in ``prod`` and any ``dev_rows`` rows in ``dev``.

    The table name is bound as an identifier parameter, never pasted into
    the query text.
    """
    if env == "prod":
        return spark.sql("SELECT * FROM IDENTIFIER(:t)", args={"t": table})
    if env == "dev":
        return spark.sql(
            "SELECT * FROM IDENTIFIER(:t) LIMIT :n", args={"t": table, "n": int(dev_rows)}
        )
    raise ValueError(f"unknown environment {env!r}; expected 'dev' or 'prod'")
