"""Declared data tests of the star schema, each returning its offending rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.plans import star_jobs as sj
from faresight.plans.star_schema import FACT_SCHEMA, trip_fact
from faresight.quality import checks as qc

FACT = sj.STAR_SCHEMA_CTES_SQL


def staging_not_null_check(spark: SparkSession, base: str) -> DataFrame:
    """NULL vendor ids and pickup times in both staged feeds; always four rows."""
    parts = []
    for model, frame in (("stage_yellow_trips", sj.staged_yellow(spark, base)), ("stage_green_trips", sj.staged_green(spark, base))):
        counts = frame.agg(
            F.count_if(F.col("vendor_id").isNull()).alias("vendor_id"),
            F.count_if(F.col("pickup_datetime").isNull()).alias("pickup_datetime"),
        )
        for col in ("vendor_id", "pickup_datetime"):
            parts.append(
                counts.select(
                    F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.col(col).cast("bigint").alias("failures")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


STAGING_NOT_NULL_CHECK_SQL = FACT + """
, c AS (
  SELECT 'stage_yellow_trips' AS model, 'vendor_id' AS column_name, COUNT(*) FILTER (WHERE vendor_id IS NULL) AS failures FROM stg_yellow
  UNION ALL SELECT 'stage_yellow_trips', 'pickup_datetime', COUNT(*) FILTER (WHERE pickup_datetime IS NULL) FROM stg_yellow
  UNION ALL SELECT 'stage_green_trips', 'vendor_id', COUNT(*) FILTER (WHERE vendor_id IS NULL) FROM stg_green
  UNION ALL SELECT 'stage_green_trips', 'pickup_datetime', COUNT(*) FILTER (WHERE pickup_datetime IS NULL) FROM stg_green
)
SELECT model, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM c
"""


def trip_id_unique_check(spark: SparkSession, base: str) -> DataFrame:
    """Trip ids that occur in more than one fact row; empty on a correct fact."""
    return qc.unique(sj.fact(spark, base), "trip_id")


TRIP_ID_UNIQUE_CHECK_SQL = FACT + """
SELECT trip_id, COUNT(*) AS occurrences FROM fact WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING COUNT(*) > 1
"""


def service_type_accepted_check(spark: SparkSession, base: str) -> DataFrame:
    """Service types of the cleaned trips outside Green / Yellow, with row counts."""
    return qc.accepted_values(sj.cleaned_trips(spark, base), "service_type", ["Green", "Yellow"])


SERVICE_TYPE_ACCEPTED_CHECK_SQL = FACT + """
SELECT service_type, COUNT(*) AS failures FROM clean
WHERE service_type IS NOT NULL AND service_type NOT IN ('Green', 'Yellow') GROUP BY service_type
"""


def zone_relationship_check(spark: SparkSession, base: str) -> DataFrame:
    """Fact location ids (pickup and drop-off) with no zone dimension row, with row counts.

    Both roles are checked from one scan of the fact: the two id columns are
    unpivoted, counted per (role, id), and anti-joined with the zone keys.
    """
    fact = sj.fact(spark, base)
    zones = sj.zones_dim(spark, base)
    failing = qc.relationships_by_role(
        fact, {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"}, zones, "location_id"
    )
    return failing.select("role", F.col("value").cast("int").alias("location_id"), "failures")


ZONE_RELATIONSHIP_CHECK_SQL = FACT + """
SELECT 'pickup' AS role, pickup_location_id AS location_id, COUNT(*) AS failures FROM fact
WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY 2
UNION ALL
SELECT 'dropoff', dropoff_location_id, COUNT(*) FROM fact
WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY 2
"""


def mart_grain_check(spark: SparkSession, base: str) -> DataFrame:
    """Repeated (pickup zone, month, service) combinations in the mart; empty when correct."""
    return qc.unique(sj.mart(spark, base), ["pickup_zone", "revenue_month", "service_type"])


MART_GRAIN_CHECK_SQL = FACT + """
SELECT pickup_zone, revenue_month, service_type, COUNT(*) AS occurrences FROM mart
GROUP BY ALL HAVING COUNT(*) > 1
"""


def fact_contract_check(spark: SparkSession, base: str) -> DataFrame:
    """Differences between the built fact's schema and its 26-column contract.

    Only the plan's schema is inspected; no data is read. Any row means the
    fact would not be written.
    """
    built = trip_fact(sj.cleaned_trips(spark, base), sj.zones_dim(spark, base))
    rows = qc.contract(built.schema, FACT_SCHEMA)
    return spark.createDataFrame(rows, qc.CONTRACT_SCHEMA)
