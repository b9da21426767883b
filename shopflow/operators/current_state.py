"""Current-state tables from landing feeds: latest version per key, and exact
duplicate removal.

Both reductions are aggregations that Spark combines map-side: a key landed
many times, or a row re-sent many times, shrinks to one partial row per task
before the shuffle, so a hot key never gathers all its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` value.

    Rows that tie on ``(key, version)`` must be exact copies (as landed
    re-sends are), so which of them is kept does not matter. A row without a
    version is older than any row with one.
    """
    cols = df.columns
    order = F.struct(F.col(version).isNotNull(), F.col(version))
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("__row")
    )
    return latest.select(*[F.col("__row")[c].alias(c) for c in cols])


def merge_latest(target: DataFrame | None, batch: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``batch`` into ``target`` keeping the latest version of each key.

    The merge is associative and idempotent: applying a feed in any split
    into batches gives the same table, and reapplying a batch changes nothing.
    """
    rows = batch if target is None else target.unionByName(batch)
    return latest_versions(rows, key, version)


def status_history(orders: DataFrame) -> DataFrame:
    """Each landed version of each order, numbered by landing time, with the status before it.

    Rows equal in ``order_id`` and ``landed_ts`` are copies and count once;
    they are combined map-side, so the window sees versions only.
    """
    versions = orders.groupBy("order_id", "landed_ts").agg(F.min(F.struct("order_ts", "order_status")).alias("of"))
    by_landing = Window.partitionBy("order_id").orderBy("landed_ts")
    return versions.select(
        "order_id",
        F.row_number().over(by_landing).alias("version"),
        "of.order_ts",
        "landed_ts",
        "of.order_status",
        F.lag("of.order_status").over(by_landing).alias("previous_status"),
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL when comparing rows."""
    return df.distinct()
