"""Row-by-row comparison of a table with the rows it should have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_rows(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """One row: how many rows both have, how many expected ones are missing, and how many stored ones are unexpected.

    Rows are compared in every column, NULL equal to NULL, and repeated rows
    count. Equal rows are combined before the shuffle, so a row that repeats
    very often doesn't end up in one task.
    """
    columns = expected.columns
    sides = stored.select(*columns, F.lit(1).alias("__stored"), F.lit(0).alias("__expected")).unionByName(
        expected.select(*columns, F.lit(0).alias("__stored"), F.lit(1).alias("__expected"))
    )
    counted = sides.groupBy(*columns).agg(F.sum("__stored").alias("__stored"), F.sum("__expected").alias("__expected"))
    more = F.col("__expected") - F.col("__stored")
    sums = {"stored_rows": F.col("__stored"), "expected_rows": F.col("__expected"), "missing_rows": F.greatest(more, F.lit(0)), "unexpected_rows": F.greatest(-more, F.lit(0))}
    found = counted.agg(*[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()])
    return found.withColumn("matches", F.expr("missing_rows + unexpected_rows = 0"))
