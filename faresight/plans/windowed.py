"""Windowed pipeline: raw table -> staged trips -> daily payment report.

A run covers a half-open window ``[start, end)`` on pickup time. Staging
and the report are stored partitioned by date, and each run rewrites only
the partitions of its window, so rerunning a window (for example after the
raw table received the same month twice) replaces rather than adds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.functions.expressions import audit_timestamp, calendar_date, duration_seconds, ntz_literal, safe_int
from faresight.operators.dedup import keep_first
from faresight.operators.lookups import left_lookup, role_lookup
from faresight.quality import checks as qc
from faresight.session import job_dir
from faresight.sinks.tables import rewrite_dates, rewrite_window, window_dates
from faresight.sources.tables import read_table

STAGING_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
    "taxi_type",
    "payment_type_name",
)
STAGING_KEY = ("pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount")


def unify_fleet_columns(raw: DataFrame) -> DataFrame:
    """One pickup and one drop-off column from the fleets' ``tpep_`` / ``lpep_`` pairs."""
    have = set(raw.columns)

    def first_present(*names):
        cols = [F.col(n) for n in names if n in have]
        return F.coalesce(*cols) if len(cols) > 1 else (cols[0] if cols else F.lit(None).cast("timestamp_ntz"))

    return raw.withColumn("pickup_datetime", first_present("tpep_pickup_datetime", "lpep_pickup_datetime")).withColumn(
        "dropoff_datetime", first_present("tpep_dropoff_datetime", "lpep_dropoff_datetime")
    )


def in_window(col: str, start: dt.datetime, end: dt.datetime):
    return (F.col(col) >= ntz_literal(start)) & (F.col(col) < ntz_literal(end))


def picked_up_in(raw: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Raw rows picked up in ``[start, end)``, filtered on the stored columns so that the scan can skip."""
    first, *others = [c for c in ("tpep_pickup_datetime", "lpep_pickup_datetime") if c in raw.columns]
    inside = in_window(first, start, end)
    for other in others:
        inside = inside | (F.col(first).isNull() & in_window(other, start, end))
    return raw.where(inside)


def windowed_trips(raw: DataFrame, payments: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Trips picked up in ``[start, end)`` with a payment name, one per trip.

    A trip is (both times, both zones, fare) with NULLs equal; the fleet is
    not part of it. The survivor has the smallest fleet name, then the
    smallest payment name, NULLs last. NULL, NaN or unknown codes give a
    NULL name.
    """
    trips = unify_fleet_columns(picked_up_in(raw, start, end))
    named = left_lookup(
        trips.select(
            "pickup_datetime",
            "dropoff_datetime",
            F.col("pulocationid").cast("int").alias("pickup_location_id"),
            F.col("dolocationid").cast("int").alias("dropoff_location_id"),
            F.col("fare_amount").cast("double").alias("fare_amount"),
            "taxi_type",
            "payment_type",
        ),
        payments,
        F.col("payment_type").cast("double"),
        "payment_type_id",
        {"payment_type_name": "payment_type_name"},
    ).select(*STAGING_COLUMNS)
    return keep_first(named, STAGING_KEY, [("taxi_type", "asc"), ("payment_type_name", "asc")], tie_break=[])


def daily_payment_report(staged: DataFrame) -> DataFrame:
    """Per pickup date, fleet and payment name: trips, total and mean fare."""
    return (
        staged.groupBy(
            calendar_date("pickup_datetime").alias("trip_date"),
            "taxi_type",
            F.col("payment_type_name").alias("payment_type"),
        )
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("fare_amount").alias("total_fare"),
            F.avg("fare_amount").alias("avg_fare"),
        )
    )


def stage_window(
    raw: DataFrame, payments: DataFrame, table: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Rewrite ``[start, end)`` of the stored staging table; return the window's rows.

    Checks: pickup time not NULL in the rewritten dates (other dates were
    checked when they were written) and the table not empty; a failure
    raises.
    """
    staged = windowed_trips(raw, payments, start, end)
    stored = rewrite_window(staged, table, "pickup_datetime", "pickup_date", start, end)
    rewritten = stored.where(F.col("pickup_date").isin(window_dates(start, end)))
    qc.raise_on_failures(
        qc.run_checks(
            [
                qc.Check("staging_trips", "not_null", "pickup_datetime", qc.not_null(rewritten, "pickup_datetime")),
                qc.Check("staging_trips", "not_empty", None, qc.not_empty(stored.limit(1))),
            ]
        )
    )
    return stored.where(in_window("pickup_datetime", start, end)).select(*STAGING_COLUMNS)


REPORT_SCHEMA = (
    T.StructType().add("trip_date", "date").add("taxi_type", "string").add("payment_type", "string")
    .add("trip_count", "long").add("total_fare", "double").add("avg_fare", "double"))


def report_window(staged_window: DataFrame, table: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Replace the window's dates of the stored report; return those report rows.

    ``start`` and ``end`` must be midnights. Check: trip counts not negative.
    """
    if start.time() != dt.time() or end.time() != dt.time():
        raise ValueError("report windows start and end at midnight")
    dates = window_dates(start, end)
    report = daily_payment_report(staged_window)
    stored = rewrite_dates(report, table, "trip_date", dates)
    rewritten = stored.where(F.col("trip_date").isin(dates))
    qc.raise_on_failures(
        qc.run_checks([qc.Check("trips_report", "non_negative", "trip_count", qc.sign(rewritten, "trip_count"))])
    )
    return stored.where(F.col("trip_date").isin(dates)).select(*REPORT_SCHEMA.fieldNames())


# ------------------------------------------------------------ strict staging

# Payment names that the strict staging accepts.
PLAUSIBLE_PAYMENTS = ("flex_fare", "credit_card", "cash")
MAX_TRIP_SECONDS = 28_800

VALIDATED_KEY = (
    "pickup_time",
    "dropoff_time",
    "pickup_location_id",
    "dropoff_location_id",
    "taxi_type",
    "trip_distance",
    "passenger_count",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
)
VALIDATED_COLUMNS = (
    "pickup_time",
    "dropoff_time",
    "pickup_location_id",
    "dropoff_location_id",
    "taxi_type",
    "trip_distance",
    "passenger_count",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
    "trip_duration_seconds",
    "payment_type",
    "payment_description",
    "extracted_at",
    "updated_at",
)


def month_bounds(start: dt.datetime, end: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """From the first instant of ``start``'s month to the first of the month after ``end``'s."""
    lo = dt.datetime(start.year, start.month, 1)
    hi = dt.datetime(end.year + (end.month == 12), end.month % 12 + 1, 1)
    return lo, hi


def validated_trips(
    raw: DataFrame,
    zones: DataFrame,
    payments: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Strict staging for the whole months the window touches.

    Keeps trips with both times, both zones and a fleet, lasting between 0
    and 8 hours (exclusive), with non-negative total and distance, paid by
    flex fare, card or cash; adds zone names and duration; keeps the newest
    extraction of each trip.
    """
    lo, hi = month_bounds(start, end)
    trips = unify_fleet_columns(picked_up_in(raw, lo, hi))
    shaped = trips.select(
        F.col("pickup_datetime").alias("pickup_time"),
        F.col("dropoff_datetime").alias("dropoff_time"),
        F.col("pulocationid").cast("int").alias("pickup_location_id"),
        F.col("dolocationid").cast("int").alias("dropoff_location_id"),
        "taxi_type",
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("passenger_count").cast("double").alias("passenger_count"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
        safe_int(F.col("payment_type")).alias("payment_type"),
        F.col("payment_type").cast("double").alias("payment_code"),
        "extracted_at",
        duration_seconds("pickup_datetime", "dropoff_datetime").alias("trip_duration_seconds"),
    )
    paid = left_lookup(
        shaped, payments, F.col("payment_code"), "payment_type_id", {"payment_type_name": "payment_description"}
    ).drop("payment_code")
    plausible = paid.where(
        F.col("pickup_time").isNotNull()
        & F.col("dropoff_time").isNotNull()
        & F.col("pickup_location_id").isNotNull()
        & F.col("dropoff_location_id").isNotNull()
        & F.col("taxi_type").isNotNull()
        & (F.col("trip_duration_seconds") > 0)
        & (F.col("trip_duration_seconds") < MAX_TRIP_SECONDS)
        & (F.col("total_amount") >= 0)
        & (F.col("trip_distance") >= 0)
        & F.col("payment_description").isin(list(PLAUSIBLE_PAYMENTS))
    )
    newest = keep_first(plausible, VALIDATED_KEY, [("extracted_at", "desc")])
    named = role_lookup(
        newest,
        zones.select(F.col("locationid").cast("int").alias("locationid"), "borough", "zone"),
        "locationid",
        {
            "pickup": ("pickup_location_id", {"borough": "pickup_borough", "zone": "pickup_zone"}),
            "dropoff": ("dropoff_location_id", {"borough": "dropoff_borough", "zone": "dropoff_zone"}),
        },
    )
    return named.withColumn("updated_at", audit_timestamp(now)).select(*VALIDATED_COLUMNS)


# ------------------------------------------------------------ runnable jobs
# Each keeps its tables below ``root``, where later runs meet them; without it, a run gets a folder of its own.

DEFAULT_WINDOW = (dt.datetime(2019, 1, 1), dt.datetime(2019, 4, 1))
DEFAULT_RUN_TIME = dt.datetime(2021, 1, 1)


def windowed_staging(
    spark: SparkSession,
    base: str,
    start: dt.datetime = DEFAULT_WINDOW[0],
    end: dt.datetime = DEFAULT_WINDOW[1],
    root: str | None = None,
) -> DataFrame:
    """Stage the raw table's trips of ``[start, end)`` into a date-partitioned table."""
    root = root or job_dir(spark, "windowed_staging")
    return stage_window(
        read_table(spark, base, "trips_raw"), read_table(spark, base, "payment_lookup"), f"{root}/staging_trips", start, end
    )


def daily_payment_report_job(
    spark: SparkSession,
    base: str,
    start: dt.datetime = DEFAULT_WINDOW[0],
    end: dt.datetime = DEFAULT_WINDOW[1],
    root: str | None = None,
) -> DataFrame:
    """Stage the window, then rewrite its dates in the stored daily payment report."""
    root = root or job_dir(spark, "daily_payment_report")
    staged = stage_window(
        read_table(spark, base, "trips_raw"), read_table(spark, base, "payment_lookup"), f"{root}/staging_trips", start, end
    )
    return report_window(staged, f"{root}/trips_report", start, end)


def validated_trips_job(
    spark: SparkSession,
    base: str,
    start: dt.datetime = dt.datetime(2019, 1, 15),
    end: dt.datetime = dt.datetime(2019, 3, 10),
    now: dt.datetime = DEFAULT_RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Strictly staged trips of the months the window touches, rewritten in a stored table."""
    lo, hi = month_bounds(start, end)
    rows = validated_trips(
        read_table(spark, base, "trips_raw"),
        read_table(spark, base, "taxi_zones"),
        read_table(spark, base, "payment_lookup"),
        start,
        end,
        now,
    )
    table = f"{root or job_dir(spark, 'validated_trips')}/validated_trips"
    stored = rewrite_window(rows, table, "pickup_time", "pickup_date", lo, hi)
    return stored.where(in_window("pickup_time", lo, hi)).select(*VALIDATED_COLUMNS)


_RAW_TIMES_SQL = """
WITH r AS (
  SELECT *, COALESCE(tpep_pickup_datetime, lpep_pickup_datetime) AS pickup_datetime,
            COALESCE(tpep_dropoff_datetime, lpep_dropoff_datetime) AS dropoff_datetime
  FROM trips_raw
)
"""

WINDOWED_STAGING_SQL = _RAW_TIMES_SQL + """
, w AS (
  SELECT r.pickup_datetime, r.dropoff_datetime, CAST(r.pulocationid AS INTEGER) AS pickup_location_id,
         CAST(r.dolocationid AS INTEGER) AS dropoff_location_id, r.fare_amount, r.taxi_type, p.payment_type_name
  FROM r LEFT JOIN payment_lookup p ON r.payment_type = p.payment_type_id
  WHERE r.pickup_datetime >= TIMESTAMP '2019-01-01' AND r.pickup_datetime < TIMESTAMP '2019-04-01'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id,
                                            dropoff_location_id, fare_amount
                               ORDER BY taxi_type NULLS LAST, payment_type_name NULLS LAST) AS rn
  FROM w
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

DAILY_PAYMENT_REPORT_SQL = """
WITH s AS (""" + WINDOWED_STAGING_SQL + """)
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name AS payment_type,
       COUNT(*) AS trip_count, SUM(fare_amount) AS total_fare, AVG(fare_amount) AS avg_fare
FROM s GROUP BY 1, 2, 3
"""

VALIDATED_TRIPS_SQL = _RAW_TIMES_SQL + """
, v AS (
  SELECT r.pickup_datetime AS pickup_time, r.dropoff_datetime AS dropoff_time,
         CAST(r.pulocationid AS INTEGER) AS pickup_location_id, CAST(r.dolocationid AS INTEGER) AS dropoff_location_id,
         r.taxi_type, r.trip_distance, r.passenger_count, r.fare_amount, r.tip_amount, r.total_amount,
         (epoch_us(r.dropoff_datetime) - epoch_us(r.pickup_datetime)) / 1e6 AS trip_duration_seconds,
         CAST(r.payment_type AS INTEGER) AS payment_type, p.payment_type_name AS payment_description, r.extracted_at
  FROM r JOIN payment_lookup p ON r.payment_type = p.payment_type_id
  WHERE r.pickup_datetime >= TIMESTAMP '2019-01-01' AND r.pickup_datetime < TIMESTAMP '2019-04-01'
    AND r.dropoff_datetime IS NOT NULL AND r.pulocationid IS NOT NULL AND r.dolocationid IS NOT NULL
    AND r.taxi_type IS NOT NULL AND r.total_amount >= 0 AND r.trip_distance >= 0
    AND p.payment_type_name IN ('flex_fare', 'credit_card', 'cash')
), f AS (
  SELECT * FROM v WHERE trip_duration_seconds > 0 AND trip_duration_seconds < 28800
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_time, dropoff_time, pickup_location_id, dropoff_location_id,
                                            taxi_type, trip_distance, passenger_count, fare_amount, tip_amount,
                                            total_amount, payment_type
                               ORDER BY extracted_at DESC NULLS LAST) AS rn
  FROM f
)
SELECT k.pickup_time, k.dropoff_time, k.pickup_location_id, k.dropoff_location_id, k.taxi_type, k.trip_distance,
       k.passenger_count, k.fare_amount, k.tip_amount, k.total_amount, pz.borough AS pickup_borough,
       pz.zone AS pickup_zone, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, k.trip_duration_seconds,
       k.payment_type, k.payment_description, k.extracted_at, TIMESTAMP '2021-01-01 00:00:00' AS updated_at
FROM ranked k LEFT JOIN taxi_zones pz ON k.pickup_location_id = pz.locationid
              LEFT JOIN taxi_zones dz ON k.dropoff_location_id = dz.locationid
WHERE rn = 1
"""
