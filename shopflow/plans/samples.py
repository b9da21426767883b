"""Sample jobs over the taxi-trip and airport-temperature tables.

The sample tables are exposed to SQL by name (``taxi_trips``,
``airport_temps``) as temporary views over their files, so catalog-style
reads (``spark.read.table``, ``IDENTIFIER(:t)``) work the same way as for
stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import reports
from shopflow.session import use_utc
from shopflow.sources.feeds import environment_view, named_view, read_feed, scan_table
from shopflow.sources.sinks import store_table

SAMPLE_NAMESPACE = "samples"


def register_sample(spark: SparkSession, source_dir: str, table: str) -> str:
    """Expose a sample table's file as a view named ``table``; returns the name."""
    use_utc(spark)
    read_feed(spark, source_dir, table).createOrReplaceTempView(table)
    return table


def taxi_trips_scan(spark: SparkSession, source_dir: str, table: str = "taxi_trips") -> DataFrame:
    """Every row and column of the trips table."""
    return scan_table(spark, register_sample(spark, source_dir, table))


def taxi_filtered_trips(spark: SparkSession, source_dir: str, max_fare: float = 30.0,
                        namespace: str = SAMPLE_NAMESPACE) -> DataFrame:
    """Trips below ``max_fare``, read through the named view ``taxi_raw`` and
    stored as ``filtered_taxis``."""
    trips = read_feed(spark, source_dir, "taxi_trips")
    use_utc(spark)
    raw = named_view(trips, "taxi_raw")
    return store_table(reports.filter_trips(raw, max_fare), "filtered_taxis", namespace,
                       comment="Taxi trips with a fare below the limit")


def taxi_view_dev(spark: SparkSession, source_dir: str, table: str = "taxi_trips", dev_rows: int = 10) -> DataFrame:
    """Development source: any ``dev_rows`` trips."""
    return environment_view(spark, register_sample(spark, source_dir, table), "dev", dev_rows)


def taxi_view_prod(spark: SparkSession, source_dir: str, table: str = "taxi_trips") -> DataFrame:
    """Production source: every trip."""
    return environment_view(spark, register_sample(spark, source_dir, table), "prod")


def taxi_row_count_check(spark: SparkSession, source_dir: str, minimum: int = 5) -> DataFrame:
    """One row: the trip count and whether it is above ``minimum``."""
    return reports.row_count_check(taxi_trips_scan(spark, source_dir), minimum)


def taxi_trips_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of trip distance and fare."""
    return reports.describe_table(taxi_trips_scan(spark, source_dir), ["trip_distance", "fare_amount"])


def airport_temps_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of the code and both temperatures (dates skipped)."""
    temps = scan_table(spark, register_sample(spark, source_dir, "airport_temps"))
    return reports.describe_table(temps)


def airport_temps_series(spark: SparkSession, source_dir: str, key: str = "AirportCode",
                         time: str = "Date", value: str = "TempHighF") -> DataFrame:
    """The daily high per airport, ordered by airport then day."""
    temps = scan_table(spark, register_sample(spark, source_dir, "airport_temps"))
    return reports.ordered_series(temps, key, time, value)
