"""Star schema: staging, combined and cleaned trips, dimensions, fact and mart.

::

    raw green  -> stage_green  -+
                                 +-> union_trips -> clean_trips -> trip_fact -+-> monthly_zone_revenue
    raw yellow -> stage_yellow -+        payments -^        zones -^          +-> vendor_dimension
    raw for-hire -> stage_fhv

Every function maps DataFrames to a DataFrame and does no I/O; the jobs in
:mod:`faresight.plans.jobs` decide what to store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.functions.expressions import (
    duration_minutes,
    fill_default,
    month_start,
    ntz_literal,
    safe_int,
    strict_cast,
    surrogate_key,
    vendor_name,
)
from faresight.operators.dedup import keep_first
from faresight.operators.lookups import left_lookup, role_lookup

DEC = T.DecimalType(18, 3)

# Charge columns carried from the feeds into the fact, in fact order.
AMOUNTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

# Development sample window of the staging models (off by default).
DEV_SAMPLE = (dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1))


def _dev_sample(df: DataFrame, ts: str, enabled: bool, window=DEV_SAMPLE) -> DataFrame:
    if not enabled:
        return df
    lo, hi = window
    return df.where((F.col(ts) >= ntz_literal(lo)) & (F.col(ts) < ntz_literal(hi)))


def _resolve(df: DataFrame | list[str], name: str) -> str:
    """The column whose name equals ``name`` ignoring case."""
    for c in df if isinstance(df, list) else df.columns:
        if c.lower() == name.lower():
            return c
    raise KeyError(name)


def _column_of(df: DataFrame):
    """Column lookup for ``df`` that ignores the case of names."""
    names = df.columns

    def column(name: str):
        return F.col(_resolve(names, name))

    return column


def _strict_of(df: DataFrame):
    """Strict cast of a named column of ``df``, specialised to its input type."""
    types = dict(df.dtypes)
    names = list(types)

    def cast(name: str, data_type: T.DataType, what: str):
        actual = _resolve(names, name)
        return strict_cast(F.col(actual), data_type, what, types[actual])

    return cast


def stage_yellow(raw: DataFrame, dev_sample: bool = False) -> DataFrame:
    """17 typed columns from the yellow feed; rows without a vendor are dropped.

    Every cast is strict: a value that does not convert fails the job.
    """
    c = _column_of(raw)
    sc = _strict_of(raw)
    staged = raw.where(c("VendorID").isNotNull())
    staged = _dev_sample(staged, _resolve(raw, "tpep_pickup_datetime"), dev_sample)
    i = T.IntegerType()
    return staged.select(
        sc("VendorID", i, "vendor_id").alias("vendor_id"),
        sc("RatecodeID", i, "rate_code_id").alias("rate_code_id"),
        sc("PULocationID", i, "pickup_location_id").alias("pickup_location_id"),
        sc("DOLocationID", i, "dropoff_location_id").alias("dropoff_location_id"),
        c("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        c("tpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        c("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        sc("passenger_count", i, "passenger_count").alias("passenger_count"),
        sc("trip_distance", DEC, "trip_distance").alias("trip_distance"),
        *[sc(a, DEC, a).alias(a) for a in AMOUNTS],
        sc("payment_type", i, "payment_type").alias("payment_type"),
    )


def stage_green(raw: DataFrame, dev_sample: bool = False) -> DataFrame:
    """18 typed columns from the green feed, with ``trip_type``.

    Rate code, trip type and payment type use safe casts (NULL instead of
    failing); the other casts are strict.
    """
    c = _column_of(raw)
    sc = _strict_of(raw)
    types = {k.lower(): v for k, v in raw.dtypes}
    staged = raw.where(c("VendorID").isNotNull())
    staged = _dev_sample(staged, _resolve(raw, "lpep_pickup_datetime"), dev_sample)
    i = T.IntegerType()
    return staged.select(
        sc("VendorID", i, "vendor_id").alias("vendor_id"),
        safe_int(c("RatecodeID"), types["ratecodeid"]).alias("rate_code_id"),
        sc("PULocationID", i, "pickup_location_id").alias("pickup_location_id"),
        sc("DOLocationID", i, "dropoff_location_id").alias("dropoff_location_id"),
        c("lpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        c("lpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        c("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        sc("passenger_count", i, "passenger_count").alias("passenger_count"),
        sc("trip_distance", DEC, "trip_distance").alias("trip_distance"),
        safe_int(c("trip_type"), types["trip_type"]).alias("trip_type"),
        *[sc(a, DEC, a).alias(a) for a in AMOUNTS],
        safe_int(c("payment_type"), types["payment_type"]).alias("payment_type"),
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """7 columns of the for-hire feed; rows without a dispatching base are dropped.

    Source names are matched ignoring case; text is passed through as given.
    """
    c = _column_of(raw)
    return raw.where(c("dispatching_base_num").isNotNull()).select(
        c("dispatching_base_num").alias("dispatching_base_num"),
        _strict_of(raw)("PUlocationID", T.IntegerType(), "pickup_location_id").alias("pickup_location_id"),
        _strict_of(raw)("DOlocationID", T.IntegerType(), "dropoff_location_id").alias("dropoff_location_id"),
        c("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        c("dropOff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        c("SR_Flag").alias("sr_flag"),
        c("Affiliated_base_number").alias("affiliated_base_number"),
    )


UNION_COLUMNS = (
    "vendor_id",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *AMOUNTS,
    "payment_type",
    "service_type",
)


def union_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips in 19 columns, labelled by service.

    A multiset union: duplicates are kept. Yellow trips get ``trip_type`` 1.
    """
    g = green.withColumn("service_type", F.lit("Green"))
    y = yellow.withColumn("trip_type", F.lit(1).cast("int")).withColumn("service_type", F.lit("Yellow"))
    return g.select(*UNION_COLUMNS).unionByName(y.select(*UNION_COLUMNS))


TRIP_KEY = ("vendor_id", "pickup_datetime", "pickup_location_id", "service_type")


def kept_trips(trips: DataFrame) -> DataFrame:
    """One row per trip key: the one with the earliest drop-off."""
    return keep_first(trips, TRIP_KEY, [("dropoff_datetime", "asc")])


def clean_trips(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Add ``trip_id`` and the payment label, then keep one row per trip key.

    The key is (vendor, pickup time, pickup zone, service), NULLs equal.
    The survivor has the earliest drop-off (NULL last), then the smallest
    remaining columns in schema order, NULLs last. Then a NULL payment code
    becomes 0; an unknown code keeps its value and is labelled ``Unknown``.
    """
    deduped = kept_trips(trips).withColumn("payment_type", fill_default("payment_type", 0))
    labelled = left_lookup(
        deduped,
        payment_types,
        F.col("payment_type").cast("bigint"),
        "payment_type",
        {"description": "payment_type_description"},
    ).withColumn("payment_type_description", fill_default("payment_type_description", "Unknown"))
    return labelled.select(
        surrogate_key([F.col(k) for k in TRIP_KEY]).alias("trip_id"),
        *UNION_COLUMNS,
        "payment_type_description",
    )


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup keyed by ``location_id``; texts such as ``NA`` stay text."""
    return zones.select(
        F.col(_resolve(zones, "locationid")).cast("int").alias("location_id"),
        F.col(_resolve(zones, "borough")).alias("borough"),
        F.col(_resolve(zones, "zone")).alias("zone"),
        F.col(_resolve(zones, "service_zone")).alias("service_zone"),
    )


FACT_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", DEC),
        T.StructField("trip_type", T.IntegerType()),
        *[T.StructField(a, DEC) for a in AMOUNTS],
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("payment_type_description", T.StringType()),
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("pickup_zone", T.StringType()),
        T.StructField("dropoff_borough", T.StringType()),
        T.StructField("dropoff_zone", T.StringType()),
        T.StructField("trip_duration_minutes", T.LongType()),
    ]
)


def trip_fact(clean: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Cleaned trips with pickup and drop-off zone names and duration in minutes.

    Unmatched or NULL zone ids give NULL names; every trip is kept.
    Negative fares and durations are kept.
    """
    joined = role_lookup(
        clean,
        zones_dim,
        "location_id",
        {
            "pickup": ("pickup_location_id", {"borough": "pickup_borough", "zone": "pickup_zone"}),
            "dropoff": ("dropoff_location_id", {"borough": "dropoff_borough", "zone": "dropoff_zone"}),
        },
    )
    out = joined.withColumn("trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime"))
    return out.select(*FACT_SCHEMA.fieldNames())


def vendor_dimension(fact: DataFrame) -> DataFrame:
    """Vendors that occur in the fact, with their names (NULL for unknown codes)."""
    return (
        fact.select("vendor_id")
        .where(F.col("vendor_id").isNotNull())
        .distinct()
        .select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))
    )


UNKNOWN_ZONE = "Unknown Zone"

MART_COLUMNS = (
    "pickup_zone",
    "revenue_month",
    "service_type",
    "revenue_monthly_fare",
    "revenue_monthly_extra",
    "revenue_monthly_mta_tax",
    "revenue_monthly_tip_amount",
    "revenue_monthly_tolls_amount",
    "revenue_monthly_improvement_surcharge",
    "revenue_monthly_total_amount",
    "total_monthly_trips",
    "avg_monthly_passenger_count",
    "avg_monthly_trip_distance",
)


def mean(c: str):
    """Mean over non-NULL values as double; NULL when there are none."""
    return F.try_divide(F.sum(F.col(c)).cast("double"), F.count(F.col(c)))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone name, month and service: charge sums, trips, means.

    The zone is coalesced to ``Unknown Zone`` before grouping, so ids that
    share a name form one group. Sums are exact decimals.
    """
    keyed = fact.select(
        fill_default("pickup_zone", UNKNOWN_ZONE).alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
        *AMOUNTS,
        "passenger_count",
        "trip_distance",
    )
    names = {
        "fare_amount": "revenue_monthly_fare",
        "extra": "revenue_monthly_extra",
        "mta_tax": "revenue_monthly_mta_tax",
        "tip_amount": "revenue_monthly_tip_amount",
        "tolls_amount": "revenue_monthly_tolls_amount",
        "improvement_surcharge": "revenue_monthly_improvement_surcharge",
        "total_amount": "revenue_monthly_total_amount",
    }
    return (
        keyed.groupBy("pickup_zone", "revenue_month", "service_type")
        .agg(
            *[F.sum(a).alias(n) for a, n in names.items()],
            F.count(F.lit(1)).alias("total_monthly_trips"),
            mean("passenger_count").alias("avg_monthly_passenger_count"),
            mean("trip_distance").alias("avg_monthly_trip_distance"),
        )
        .select(*MART_COLUMNS)
    )
