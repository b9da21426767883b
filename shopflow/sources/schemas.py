"""Declared schemas of the raw feeds and sample tables.

Feeds are read with these schemas rather than inferred ones, so a file that
drifts fails at read time instead of silently changing a column's type.
Money is ``decimal(10,2)``; times are UTC ``timestamp`` values.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("id", LongType()),
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("account_created_ts", TimestampType()),
    ("loyalty_tier", StringType()),
)

PRODUCTS = _schema(
    ("id", LongType()),
    ("product_id", LongType()),
    ("product_sku", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("product_name", StringType()),
    ("unit_price", MONEY),
    ("stock_quantity", IntegerType()),
    ("is_active", StringType()),
)

ORDERS = _schema(
    ("id", LongType()),
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_ts", TimestampType()),
    ("order_status", StringType()),
    ("payment_method", StringType()),
    ("num_items", IntegerType()),
    ("subtotal", MONEY),
    ("tax_amount", MONEY),
    ("shipping_cost", MONEY),
    ("total_amount", MONEY),
    ("shipped_ts", TimestampType()),
    ("landed_ts", TimestampType()),
)

ORDER_ITEMS = _schema(
    ("id", LongType()),
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("line_total", MONEY),
    ("discount_pct", DecimalType(5, 2)),
    ("discount_amount", MONEY),
    ("final_amount", MONEY),
    ("landed_ts", TimestampType()),
)

TAXI_TRIPS = _schema(
    ("tpep_pickup_datetime", TimestampType()),
    ("tpep_dropoff_datetime", TimestampType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("pickup_zip", IntegerType()),
    ("dropoff_zip", IntegerType()),
)

AIRPORT_TEMPS = StructType(
    [
        StructField("AirportCode", StringType(), False),
        StructField("Date", DateType(), False),
        StructField("TempHighF", IntegerType(), False),
        StructField("TempLowF", IntegerType(), False),
    ]
)

#: Entity name -> (file name of the raw feed, declared schema).
FEEDS: dict[str, tuple[str, StructType]] = {
    "customers": ("customers", CUSTOMERS),
    "products": ("products", PRODUCTS),
    "orders": ("shop_orders", ORDERS),
    "order_items": ("order_items", ORDER_ITEMS),
}

SAMPLES: dict[str, tuple[str, StructType]] = {
    "taxi_trips": ("taxi_trips", TAXI_TRIPS),
    "airport_temps": ("airport_temps", AIRPORT_TEMPS),
}
