"""Counts of all quality rules per landing day, kept current while files land."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import quality
from shopflow.plans.layers import ENTITIES
from shopflow.session import use_utc
from shopflow.streaming.parts import Parts

LEDGER_NAMESPACE = "retail_quality"


def outcomes_by_day(rows: DataFrame, entity: str) -> DataFrame:
    """Passed and failed rows per rule of a feed and UTC landing day; one NULL day for feeds without landing times."""
    table = f"silver_{entity}"
    if "landed_ts" in rows.columns:
        counted = quality.rule_outcomes(rows.withColumn("landed_date", F.to_date("landed_ts")), table, quality.RULES_BY_TABLE[table], ["landed_date"])
    else:
        counted = quality.rule_outcomes(rows, table, quality.RULES_BY_TABLE[table]).withColumn("landed_date", F.lit(None).cast("date"))
    return counted.select("table_name", "rule_name", "landed_date", "passed", "failed")


def update_quality_ledger(spark: SparkSession, landing_dir: str, namespace: str = LEDGER_NAMESPACE, fmt: str = "parquet") -> DataFrame:
    """Count the rules over newly landed files and return the totals so far.

    The counts of each micro-batch are stored under its number before the
    batch counts as done, so a stop at any point neither loses nor repeats any.
    """
    use_utc(spark)
    parts = Parts(spark, f"{namespace}.db/_rule_counts")
    counts = [parts.read(e, parts.take(e, landing_dir, lambda rows, e=e: outcomes_by_day(rows, e), fmt)) for e in ENTITIES]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", "rule_name", "landed_date").agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
