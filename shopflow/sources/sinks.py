"""Table sinks: overwrite by path, store catalog tables with properties, clustered.

Tables are stored under the session's warehouse folder
(``spark.sql.warehouse.dir``), one folder per namespace and table, and
registered in the catalog. Each version of a table gets a new folder in it, and
the catalog entry moves there once everything is written: a write that fails
leaves the old version in place. Folders of earlier versions are never deleted
here, so readers that still use them can finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shopflow.operators.layout import cluster


def warehouse_root(spark: SparkSession) -> str:
    """The shared warehouse folder of the session."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; streams and lineage cuts need it")
    return root.rstrip("/")


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_location(spark: SparkSession, namespace: str, name: str, root: str | None = None) -> str:
    """Folder that holds the versions of a stored table: ``<root>/<namespace>.db/<name>``."""
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{namespace}.db/{name}"


def ensure_namespace(spark: SparkSession, namespace: str, root: str | None = None) -> None:
    """Create the namespace (database) at its warehouse folder if it is missing."""
    location = f"{(root or warehouse_root(spark)).rstrip('/')}/{namespace}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(namespace)} LOCATION {_sql_string(location)}")


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace whatever is stored at ``path`` with ``df``; a rerun never appends."""
    df.write.format(fmt).mode("overwrite").save(path)


def set_table_properties(spark: SparkSession, table: str, properties: Mapping[str, str]) -> None:
    """Set table properties (a ``comment`` property becomes the table comment)."""
    if properties:
        pairs = ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {_ident(table)} SET TBLPROPERTIES ({pairs})")


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """A table's properties as a dict."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {_ident(table)}").collect()
    return {r["key"]: r["value"] for r in rows}


def table_details(spark: SparkSession, table: str) -> dict[str, str]:
    """What the catalog says about a table, such as its ``Provider`` and ``Location``."""
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(table)}").collect()}


def register_table(spark: SparkSession, table: str, location: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Make ``table`` name the files at ``location``, whatever it named before, and return it.

    The entry of a table that keeps its columns and format is moved in one step,
    so that its name never stops working, and keeps its properties.
    """
    schema = StructType([StructField(f.name, f.dataType) for f in schema])
    if spark.catalog.tableExists(table):
        same_columns = spark.table(_ident(table)).dtypes == [(f.name, f.dataType.simpleString()) for f in schema]
        if same_columns and table_details(spark, table).get("Provider", "").lower() == fmt.lower():
            spark.sql(f"ALTER TABLE {_ident(table)} SET LOCATION {_sql_string(location)}")
            spark.catalog.refreshTable(_ident(table))
            return spark.table(_ident(table))
        spark.sql(f"DROP TABLE {_ident(table)}")
    spark.catalog.createTable(_ident(table), path=location, source=fmt, schema=schema)
    return spark.table(_ident(table))


def store_table(
    df: DataFrame,
    name: str,
    namespace: str = "retail",
    *,
    quality: str | None = None,
    comment: str | None = None,
    layout: Sequence[str] = (),
    files: int | None = None,
    fmt: str = "parquet",
    root: str | None = None,
    properties: Mapping[str, str] | None = None,
    reuse_input: bool = False,
    finish=None,
    bounds: dict[str, list[float]] | None = None,
) -> DataFrame:
    """Replace table ``namespace.name`` with ``df`` and return it read back.

    ``layout`` clusters the rows on those columns (see
    :func:`shopflow.operators.layout.cluster`); ``quality`` and ``comment``
    become table properties. A rerun replaces the table rather than appending
    to it, and ``df`` may read the table that it replaces.

    Clustering reads its input more than once (bounds, range sampling, the
    write). ``reuse_input`` keeps the computed input on the executors (memory,
    spilling to disk) for those passes, which pays off when ``df`` is an
    expensive join or aggregate rather than a scan.

    ``finish`` is applied to the clustered rows just before the write, above
    the shuffle: metrics observed there see every row exactly once, whatever
    passes the clustering made below it.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace, root)
    fq = f"{namespace}.{name}"
    cached = reuse_input and bool(layout)
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if cached else df
    try:
        out = cluster(source, layout, files, bounds) if layout else source
        if finish is not None:
            out = finish(out)
        location = f"{table_location(spark, namespace, name, root)}/{uuid.uuid4().hex}"
        out.write.format(fmt).save(location)
    finally:
        if cached:
            source.unpersist()
    register_table(spark, fq, location, out.schema, fmt)
    props = dict(properties or {})
    if quality:
        props["quality"] = quality
    if comment:
        props["comment"] = comment
    set_table_properties(spark, fq, props)
    return spark.table(_ident(fq))
