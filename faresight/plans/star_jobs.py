"""Runnable star-schema jobs: each takes a session and the folder of the raw tables.

Jobs that the model declares as stored write below the session's shared
folder (``spark.checkpoint.dir``) and return the stored table read back.
"""

from __future__ import annotations

import hashlib
import inspect
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions import expressions
from faresight.operators import dedup, lookups
from faresight.plans import star_schema as ss
from faresight.quality import checks as qc
from faresight.session import job_dir
from faresight.sinks.tables import publish_view, replace_table
from faresight.sinks.materialized import materialized
from faresight.sources.tables import read_table, table_path


def staged_yellow(spark: SparkSession, base: str) -> DataFrame:
    return ss.stage_yellow(read_table(spark, base, "yellow_tripdata"))


def staged_green(spark: SparkSession, base: str) -> DataFrame:
    return ss.stage_green(read_table(spark, base, "green_tripdata"))


def staged_fhv(spark: SparkSession, base: str) -> DataFrame:
    return ss.stage_fhv(read_table(spark, base, "fhv_tripdata"))


def unioned_trips(spark: SparkSession, base: str) -> DataFrame:
    return ss.union_trips(staged_green(spark, base), staged_yellow(spark, base))


def cleaned_trips(spark: SparkSession, base: str) -> DataFrame:
    return ss.clean_trips(unioned_trips(spark, base), read_table(spark, base, "payment_type_lookup"))


def zones_dim(spark: SparkSession, base: str) -> DataFrame:
    return ss.zone_dimension(read_table(spark, base, "taxi_zones"))


def built_fact(spark: SparkSession, base: str) -> DataFrame:
    """The trip fact as a plan from the raw feeds, checked against its contract."""
    return qc.enforce_contract(ss.trip_fact(cleaned_trips(spark, base), zones_dim(spark, base)), ss.FACT_SCHEMA)


@lru_cache
def model_version() -> str:
    """Digest of the code that defines the fact and the mart."""
    sources = "".join(inspect.getsource(m) for m in (ss, expressions, dedup, lookups))
    return hashlib.sha256(sources.encode()).hexdigest()[:10]


FACT_INPUTS = ("yellow_tripdata", "green_tripdata", "payment_type_lookup", "taxi_zones")


def fact(spark: SparkSession, base: str) -> DataFrame:
    """The trip fact for reports: stored once per state of the raw feeds, then read."""
    inputs = [table_path(base, t) for t in FACT_INPUTS]
    stored = materialized(spark, "fct_trips", inputs, lambda: built_fact(spark, base), model_version())
    return stored.select(*ss.FACT_SCHEMA.fieldNames())


def mart(spark: SparkSession, base: str) -> DataFrame:
    """The monthly mart for reports, stored once per state of the raw feeds."""
    inputs = [table_path(base, t) for t in FACT_INPUTS]
    return materialized(
        spark, "fct_monthly_zone_revenue", inputs, lambda: ss.monthly_zone_revenue(fact(spark, base)), model_version()
    ).select(*ss.MART_COLUMNS)


def stage_yellow_trips(spark: SparkSession, base: str) -> DataFrame:
    """Staged yellow trips, published as the view ``stage_yellow_trips``."""
    return publish_view(staged_yellow(spark, base), "stage_yellow_trips")


def stage_green_trips(spark: SparkSession, base: str) -> DataFrame:
    """Staged green trips, published as the view ``stage_green_trips``."""
    return publish_view(staged_green(spark, base), "stage_green_trips")


def stage_fhv_trips(spark: SparkSession, base: str) -> DataFrame:
    """Staged for-hire trips, published as the view ``stage_fhv_trips``."""
    return publish_view(staged_fhv(spark, base), "stage_fhv_trips")


def union_trips(spark: SparkSession, base: str) -> DataFrame:
    return unioned_trips(spark, base)


def clean_trips(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned trips, stored as a table and read back."""
    return replace_table(cleaned_trips(spark, base), f"{job_dir(spark, 'clean_trips')}/clean_trips")


def zone_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Zone dimension, stored; fails when ``location_id`` is NULL or repeated."""
    stored = replace_table(zones_dim(spark, base), f"{job_dir(spark, 'zone_dimension')}/dim_zones")
    report = qc.run_checks(
        [
            qc.Check("dim_zones", "unique", "location_id", qc.unique(stored, "location_id")),
            qc.not_null_counts("dim_zones", stored, ("location_id",)),
        ]
    )
    qc.raise_on_failures(report)
    return stored


def fact_checks(fact_df: DataFrame, zones: DataFrame) -> list:
    """The fact's declared checks: three passes over the fact in one job.

    Row-level rules (not-NULL keys, accepted services) share one scan, both
    zone foreign keys share another, and uniqueness of ``trip_id`` is a
    grouped count.
    """
    rows = [("not_null", c, F.col(c).isNull()) for c in ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")]
    rows.append(qc.accepted_rule("service_type", ["Green", "Yellow"]))
    fk = qc.relationships_by_role(
        fact_df, {"pickup_location_id": "pickup_location_id", "dropoff_location_id": "dropoff_location_id"}, zones, "location_id"
    )
    return [
        qc.Check("fct_trips", "unique", "trip_id", qc.unique(fact_df, "trip_id")),
        qc.RowCounts("fct_trips", fact_df, rows),
        *[
            qc.Check("fct_trips", "relationships", col, fk.where(F.col("role") == col), F.sum("failures"))
            for col in ("pickup_location_id", "dropoff_location_id")
        ],
    ]


def trip_fact_build(spark: SparkSession, base: str) -> DataFrame:
    """Full build of the trip fact: contract enforced, stored, checks reported.

    The check report is stored beside the fact (``fct_trips_checks``).
    """
    root = job_dir(spark, "trip_fact_build")
    stored = replace_table(built_fact(spark, base), f"{root}/fct_trips")
    replace_table(qc.run_checks(fact_checks(stored, zones_dim(spark, base))), f"{root}/fct_trips_checks")
    return stored


def vendor_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Vendors in the fact with names, stored; fails on NULL or repeated ids."""
    stored = replace_table(ss.vendor_dimension(fact(spark, base)), f"{job_dir(spark, 'vendor_dimension')}/dim_vendors")
    qc.raise_on_failures(
        qc.run_checks(
            [
                qc.Check("dim_vendors", "unique", "vendor_id", qc.unique(stored, "vendor_id")),
                qc.Check("dim_vendors", "not_null", "vendor_id", qc.not_null(stored, "vendor_id")),
            ]
        )
    )
    return stored


def mart_checks(mart_df: DataFrame) -> list[qc.Check]:
    return [
        qc.Check(
            "fct_monthly_zone_revenue",
            "unique_combination",
            "pickup_zone,revenue_month,service_type",
            qc.unique(mart_df, ["pickup_zone", "revenue_month", "service_type"]),
        ),
        qc.not_null_counts(
            "fct_monthly_zone_revenue",
            mart_df,
            ("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount", "total_monthly_trips"),
        ),
        qc.Check(
            "fct_monthly_zone_revenue",
            "accepted_values",
            "service_type",
            qc.accepted_values(mart_df, "service_type", ["Green", "Yellow"]),
            F.sum("failures"),
        ),
    ]


def monthly_zone_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The monthly revenue mart, stored; fails when its grain repeats or a key is NULL."""
    stored = replace_table(
        ss.monthly_zone_revenue(built_fact(spark, base)), f"{job_dir(spark, 'monthly_zone_revenue')}/fct_monthly_zone_revenue"
    )
    qc.raise_on_failures(qc.run_checks(mart_checks(stored)[:2]))
    return stored


# DuckDB SQL stating the expected result of the star-schema chain, over views named
# like the raw tables. Used by the tests to check the jobs above.
_DEC = "DECIMAL(18,3)"
_AMOUNT_LIST = ", ".join(f"CAST({a} AS {_DEC}) AS {a}" for a in ss.AMOUNTS)

STAR_SCHEMA_CTES_SQL = f"""
WITH stg_green AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id,
         TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id,
         CAST(PULocationID AS INTEGER) AS pickup_location_id,
         CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         lpep_pickup_datetime AS pickup_datetime,
         lpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag,
         CAST(passenger_count AS INTEGER) AS passenger_count,
         CAST(trip_distance AS {_DEC}) AS trip_distance,
         TRY_CAST(trip_type AS INTEGER) AS trip_type,
         {_AMOUNT_LIST},
         TRY_CAST(payment_type AS INTEGER) AS payment_type,
         'Green' AS service_type
  FROM green_tripdata WHERE VendorID IS NOT NULL
), stg_yellow AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id,
         CAST(RatecodeID AS INTEGER) AS rate_code_id,
         CAST(PULocationID AS INTEGER) AS pickup_location_id,
         CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag,
         CAST(passenger_count AS INTEGER) AS passenger_count,
         CAST(trip_distance AS {_DEC}) AS trip_distance,
         CAST(1 AS INTEGER) AS trip_type,
         {_AMOUNT_LIST},
         CAST(payment_type AS INTEGER) AS payment_type,
         'Yellow' AS service_type
  FROM yellow_tripdata WHERE VendorID IS NOT NULL
), unioned AS (
  SELECT * FROM stg_green UNION ALL SELECT * FROM stg_yellow
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
      ORDER BY dropoff_datetime NULLS LAST, rate_code_id NULLS LAST, dropoff_location_id NULLS LAST,
               store_and_fwd_flag NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST,
               trip_type NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST,
               tip_amount NULLS LAST, tolls_amount NULLS LAST, improvement_surcharge NULLS LAST,
               total_amount NULLS LAST, payment_type NULLS LAST) AS rn
  FROM unioned
), clean AS (
  SELECT md5(concat_ws('|',
           COALESCE(length(CAST(r.vendor_id AS VARCHAR)) || ':' || CAST(r.vendor_id AS VARCHAR), '~'),
           COALESCE(length(CAST(r.pickup_datetime AS VARCHAR)) || ':' || CAST(r.pickup_datetime AS VARCHAR), '~'),
           COALESCE(length(CAST(r.pickup_location_id AS VARCHAR)) || ':' || CAST(r.pickup_location_id AS VARCHAR), '~'),
           COALESCE(length(r.service_type) || ':' || r.service_type, '~'))) AS trip_id,
         r.* EXCLUDE (rn) REPLACE (COALESCE(r.payment_type, 0) AS payment_type),
         COALESCE(p.description, 'Unknown') AS payment_type_description
  FROM ranked r LEFT JOIN payment_type_lookup p ON COALESCE(r.payment_type, 0) = p.payment_type
  WHERE rn = 1
), fact AS (
  SELECT c.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
         dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
         CAST(date_diff('minute', c.pickup_datetime, c.dropoff_datetime) AS BIGINT) AS trip_duration_minutes
  FROM clean c
  LEFT JOIN taxi_zones pz ON c.pickup_location_id = pz.locationid
  LEFT JOIN taxi_zones dz ON c.dropoff_location_id = dz.locationid
), mart AS (
  SELECT COALESCE(pickup_zone, 'Unknown Zone') AS pickup_zone,
         CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
         service_type,
         SUM(fare_amount) AS revenue_monthly_fare,
         SUM(extra) AS revenue_monthly_extra,
         SUM(mta_tax) AS revenue_monthly_mta_tax,
         SUM(tip_amount) AS revenue_monthly_tip_amount,
         SUM(tolls_amount) AS revenue_monthly_tolls_amount,
         SUM(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
         SUM(total_amount) AS revenue_monthly_total_amount,
         COUNT(*) AS total_monthly_trips,
         SUM(passenger_count)::DOUBLE / COUNT(passenger_count) AS avg_monthly_passenger_count,
         SUM(trip_distance)::DOUBLE / COUNT(trip_distance) AS avg_monthly_trip_distance
  FROM fact GROUP BY 1, 2, 3
)
"""

CLEAN_TRIPS_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM clean"
TRIP_FACT_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM fact"
MONTHLY_ZONE_REVENUE_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM mart"
UNION_TRIPS_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM unioned"
VENDOR_DIMENSION_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM fact WHERE vendor_id IS NOT NULL
"""
ZONE_DIMENSION_SQL = """
SELECT CAST(locationid AS INTEGER) AS location_id, borough, zone, service_zone FROM taxi_zones
"""
STAGE_FHV_TRIPS_SQL = """
SELECT dispatching_base_num, CAST(PUlocationID AS INTEGER) AS pickup_location_id,
       CAST(DOlocationID AS INTEGER) AS dropoff_location_id, pickup_datetime,
       dropOff_datetime AS dropoff_datetime, SR_Flag AS sr_flag,
       Affiliated_base_number AS affiliated_base_number
FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL
"""
STAGE_YELLOW_TRIPS_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * EXCLUDE (trip_type, service_type) FROM stg_yellow"
STAGE_GREEN_TRIPS_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * EXCLUDE (service_type) FROM stg_green"
