"""Session settings the jobs rely on.

Calendar keys (order day, month, quarter) and day counts are defined in UTC,
and Spark renders timestamps in the session time zone, so every job pins the
session zone to UTC before it builds a plan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Default run time of the jobs: the close of the 2024 trading year covered by
#: the feeds. Audit timestamps and account ages are computed against it, which
#: keeps reruns repeatable; pass ``as_of=None`` to use the current time.
REPORTING_CUTOFF = "2025-01-01 00:00:00"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin ``spark.sql.session.timeZone`` to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
