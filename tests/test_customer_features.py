"""Snapshots know what had landed before them, and nothing else."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from shopflow.operators.features import customer_monthly_features

SNAPSHOTS = ["2024-03-01", "2024-04-01"]
ORDERS = "order_id long, customer_id long, order_ts timestamp, landed_ts timestamp, order_status string, total_amount decimal(10,2)"


def _features(spark, rows):
    # rows made up for the test
    customers = spark.createDataFrame([(1,), (1,), (2,), (None,)], "customer_id long")
    found = customer_monthly_features(customers, spark.createDataFrame(rows, ORDERS), [F.lit(at).cast("timestamp") for at in SNAPSHOTS])
    return {(r.customer_id, r.snapshot_ts.month): tuple(r)[2:] for r in found.collect()}


def test_versions_hold_until_the_next_one_lands(spark):
    day = lambda month, d: datetime(2024, month, d)
    first = (10, 1, day(2, 10), day(2, 10), "pending", Decimal("5.00"))
    rows = [first, first, (10, 1, day(2, 10), day(3, 5), "cancelled", Decimal("7.00")), (11, 1, day(3, 20), day(4, 9), "shipped", None), (12, None, day(3, 2), day(3, 2), "shipped", Decimal("1.00"))]
    nothing = (0, Decimal("0.00"), 0, 0, Decimal("0.00"), None, False)
    assert _features(spark, rows) == {
        (1, 3): (1, Decimal("5.00"), 0, 1, Decimal("5.00"), 20, True),
        (1, 4): (1, Decimal("7.00"), 1, 1, Decimal("7.00"), 51, False),
        (2, 3): nothing,
        (2, 4): nothing,
    }


def test_without_orders(spark):
    assert len(_features(spark, [])) == 4
