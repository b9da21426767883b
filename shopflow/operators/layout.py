"""Clustered (Z-order) layouts, so per-file min/max statistics can skip data.

With one layout column the rows are range-partitioned and sorted on it.
With several, each column is mapped to an order-preserving 8-bit bucket,
the bucket bits are interleaved into one integer key (a Morton / Z-order
key), and the rows are range-partitioned and sorted on that key. Nearby
values of every layout column then land in the same few files.

Bucket bounds are approximate quantiles, computed in one distributed
aggregation whose result is a fixed-size array (255 bounds per column), so
what reaches the driver does not grow with the data. Rows are bucketed with
Spark ML's ``Bucketizer`` (a JVM binary search over the bounds). Strings are
ranked by their first seven UTF-8 bytes; NULL goes to bucket 0, the low end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BITS = 8
Z_KEY = "__zorder_key"


def ordinal(df: DataFrame, name: str) -> Column:
    """An order-preserving numeric image of a column, for quantiles and buckets."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        prefix = F.substring(F.encode(c, "UTF-8"), 1, 7)
        return F.conv(F.rpad(F.hex(prefix), 14, "0"), 16, 10).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.BooleanType):
        return c.cast("double")
    if isinstance(dtype, T.NumericType):
        return c.cast("double")
    raise TypeError(f"cannot cluster on column {name!r} of type {dtype.simpleString()}")


def bound_columns(df: DataFrame, cols: Sequence[str], bits: int = BUCKET_BITS) -> list[Column]:
    """Aggregate expressions giving ``2**bits - 1`` approximate quantiles per column.

    Usable in ``agg`` or in ``observe``, so the bounds of a later clustered
    write can be gathered while an earlier write reads the same columns.
    """
    n = 2**bits
    probs = [i / n for i in range(1, n)]
    return [F.percentile_approx(ordinal(df, c), probs, 4 * n).alias(f"__bounds_{c}") for c in cols]


def bounds_from(values: dict, cols: Sequence[str]) -> dict[str, list[float]]:
    """Sorted distinct bounds per column from the result of :func:`bound_columns`."""
    return {c: sorted({float(v) for v in (values.get(f"__bounds_{c}") or [])}) for c in cols}


def quantile_bounds(df: DataFrame, cols: Sequence[str], bits: int = BUCKET_BITS) -> dict[str, list[float]]:
    """Sorted distinct bucket bounds per column (at most ``2**bits - 1`` each)."""
    return bounds_from(df.agg(*bound_columns(df, cols, bits)).first().asDict(), cols)


def with_buckets(df: DataFrame, cols: Sequence[str], bounds: dict[str, list[float]],
                 prefix: str = "__bucket_") -> DataFrame:
    """``df`` plus one integer bucket column per layout column (``prefix + i``).

    The bucket is the number of bounds at or below the value; NULL maps to 0.
    """
    ords = [f"__ordinal_{i}" for i in range(len(cols))]
    outs = [f"{prefix}{i}" for i in range(len(cols))]
    staged = df.select(
        "*",
        *[F.coalesce(ordinal(df, c), F.lit(float("-inf"))).alias(o) for c, o in zip(cols, ords)],
    )
    bucketizer = Bucketizer(
        splitsArray=[[float("-inf")] + (bounds[c] or [0.0]) + [float("inf")] for c in cols],
        inputCols=ords,
        outputCols=[o + "_d" for o in outs],
        handleInvalid="keep",
    )
    done = bucketizer.transform(staged)
    return done.select(
        *df.columns, *[F.col(o + "_d").cast("int").alias(o) for o in outs]
    )


def zorder_key(buckets: Sequence[Column], bits: int = BUCKET_BITS) -> Column:
    """Interleave the bits of several bucket numbers, first column most significant."""
    n = len(buckets)
    key = F.lit(0).cast("long")
    for b in range(bits):
        for j, bk in enumerate(buckets):
            bit = F.shiftright(bk.cast("long"), b).bitwiseAND(F.lit(1))
            key = key + F.shiftleft(bit, b * n + (n - 1 - j))
    return key


def cluster(df: DataFrame, cols: Sequence[str], files: int | None = None,
            bounds: dict[str, list[float]] | None = None) -> DataFrame:
    """Rows of ``df``, unchanged, range-partitioned and sorted for data skipping.

    ``files`` fixes the number of output partitions; when ``None`` Spark's
    shuffle-partition setting and adaptive coalescing decide. A deterministic
    hash of the whole row is the range key's tie-breaker, so a value held by
    a large share of the rows is spread over several partitions instead of
    one, and a retried task sends every row where the first attempt did.
    Multi-column layouts take their bucket bounds from ``bounds`` when given
    (see :func:`bound_columns`), else from a pass over the layout columns.
    """
    cols = list(cols)
    if not cols:
        return df
    parts = [files] if files else []
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    if len(cols) == 1:
        return df.repartitionByRange(*parts, F.col(cols[0]), spread).sortWithinPartitions(cols[0])
    if bounds is None or any(c not in bounds for c in cols):
        bounds = quantile_bounds(df, cols)
    bucketed = with_buckets(df, cols, bounds)
    names = [f"__bucket_{i}" for i in range(len(cols))]
    keyed = bucketed.withColumn(Z_KEY, zorder_key([F.col(n) for n in names])).drop(*names)
    return (
        keyed.repartitionByRange(*parts, F.col(Z_KEY), spread)
        .sortWithinPartitions(Z_KEY, *cols)
        .drop(Z_KEY)
    )


#: Layout columns of each stored table of the retail model.
TABLE_LAYOUTS: dict[str, tuple[str, ...]] = {
    "bronze_customers": ("customer_id",),
    "bronze_products": ("product_id",),
    "bronze_orders": ("order_id",),
    "bronze_order_items": ("order_id",),
    "silver_customers": ("customer_id",),
    "silver_products": ("product_id", "category"),
    "silver_orders": ("order_id", "customer_id", "order_ts"),
    "silver_order_items": ("order_id", "product_id"),
    "gold_customer_lifetime_value": ("customer_id",),
    "gold_product_performance": ("product_id", "category"),
    "gold_daily_sales_summary": ("order_date",),
    "gold_category_performance": ("category",),
}
