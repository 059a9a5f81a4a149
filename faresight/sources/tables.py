"""Named tables stored as Parquet below one folder: ``{base}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feeds, lookups and stored responses this library reads by name.
TRIP_TABLES = (
    "yellow_tripdata",
    "green_tripdata",
    "fhv_tripdata",
    "trips_raw",
    "taxi_zones",
    "payment_type_lookup",
    "payment_lookup",
    "book_responses",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(base, name))
