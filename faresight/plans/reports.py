"""Analytical reports over the raw feeds, the trip fact and the monthly mart.

Each function takes a session and the folder of the raw tables plus its
parameters, and returns a DataFrame. DuckDB SQL stating the expected result of
each report follows its function and is used by the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.functions.expressions import calendar_date, fill_default, month_start, ntz_literal, vendor_name
from faresight.operators.lookups import inner_lookup, role_lookup
from faresight.operators.topk import rows_at_max, top_k
from faresight.plans import star_jobs as sj
from faresight.plans.star_schema import mean
from faresight.quality import checks as qc
from faresight.sources.tables import read_table

FACT = sj.STAR_SCHEMA_CTES_SQL


# ---------------------------------------------------------------- raw feeds


def short_trip_count(
    spark: SparkSession,
    base: str,
    start: dt.datetime = dt.datetime(2019, 11, 1),
    end: dt.datetime = dt.datetime(2019, 12, 1),
    max_miles: float = 1.0,
) -> DataFrame:
    """Green trips picked up in ``[start, end)`` of at most ``max_miles``."""
    green = read_table(spark, base, "green_tripdata")
    t = F.col("lpep_pickup_datetime")
    return green.where((t >= ntz_literal(start)) & (t < ntz_literal(end)) & (F.col("trip_distance") <= max_miles)).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


SHORT_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS trip_count FROM green_tripdata
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-11-01' AND lpep_pickup_datetime < TIMESTAMP '2019-12-01'
  AND trip_distance <= 1.0
"""


def longest_trip(spark: SparkSession, base: str, cap: float = 100.0) -> DataFrame:
    """Whole green rows at the greatest distance strictly below ``cap``; ties all kept."""
    green = read_table(spark, base, "green_tripdata")
    return rows_at_max(green, "trip_distance", F.col("trip_distance") < cap)


LONGEST_TRIP_SQL = """
SELECT * FROM green_tripdata
WHERE trip_distance = (SELECT MAX(trip_distance) FROM green_tripdata WHERE trip_distance < 100)
"""


def top_pickup_zone_day(spark: SparkSession, base: str, day: dt.date = dt.date(2019, 11, 18)) -> DataFrame:
    """Zone name whose green pickups on ``day`` earned the most; ties to the smaller name."""
    green = read_table(spark, base, "green_tripdata")
    lo = dt.datetime.combine(day, dt.time())
    t = F.col("lpep_pickup_datetime")
    day_trips = green.where((t >= ntz_literal(lo)) & (t < ntz_literal(lo + dt.timedelta(days=1))))
    named = inner_lookup(day_trips, read_table(spark, base, "taxi_zones"), "PULocationID", "locationid", {"zone": "zone"})
    totals = named.groupBy("zone").agg(F.sum("total_amount").alias("total_earned"))
    return top_k(totals, [F.col("total_earned").desc_nulls_last(), F.col("zone").asc()], 1)


TOP_PICKUP_ZONE_DAY_SQL = """
SELECT z.zone, SUM(g.total_amount) AS total_earned
FROM green_tripdata g JOIN taxi_zones z ON g.PULocationID = z.locationid
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2019-11-18' AND g.lpep_pickup_datetime < TIMESTAMP '2019-11-19'
GROUP BY z.zone ORDER BY total_earned DESC NULLS LAST, z.zone LIMIT 1
"""


def top_tip_dropoff_zone(
    spark: SparkSession,
    base: str,
    zone: str = "Hollow Landing",
    start: dt.datetime = dt.datetime(2019, 11, 1),
    end: dt.datetime = dt.datetime(2019, 12, 1),
) -> DataFrame:
    """Drop-off zone and amount of the largest single tip from pickup zone ``zone``."""
    green = read_table(spark, base, "green_tripdata")
    zones = read_table(spark, base, "taxi_zones")
    t = F.col("lpep_pickup_datetime")
    trips = green.where((t >= ntz_literal(start)) & (t < ntz_literal(end)) & F.col("tip_amount").isNotNull())
    from_zone = inner_lookup(
        trips, zones.where(F.col("zone") == zone), "PULocationID", "locationid", {"zone": "pickup_zone"}
    )
    to_zone = inner_lookup(from_zone, zones, "DOLocationID", "locationid", {"zone": "dropoff_zone"})
    return top_k(
        to_zone.select("dropoff_zone", "tip_amount"),
        [F.col("tip_amount").desc(), F.col("dropoff_zone").asc()],
        1,
    )


TOP_TIP_DROPOFF_ZONE_SQL = """
SELECT dz.zone AS dropoff_zone, g.tip_amount
FROM green_tripdata g
JOIN taxi_zones pz ON g.PULocationID = pz.locationid
JOIN taxi_zones dz ON g.DOLocationID = dz.locationid
WHERE pz.zone = 'Hollow Landing' AND g.tip_amount IS NOT NULL
  AND g.lpep_pickup_datetime >= TIMESTAMP '2019-11-01' AND g.lpep_pickup_datetime < TIMESTAMP '2019-12-01'
ORDER BY g.tip_amount DESC, dz.zone LIMIT 1
"""


def source_file_row_count(spark: SparkSession, base: str, filename: str = "yellow_tripdata_2019-03.csv") -> DataFrame:
    """Yellow rows loaded from one named source file (exact name match)."""
    yellow = read_table(spark, base, "yellow_tripdata")
    return yellow.where(F.col("filename") == filename).agg(F.count(F.lit(1)).alias("row_count"))


SOURCE_FILE_ROW_COUNT_SQL = """
SELECT COUNT(*) AS row_count FROM yellow_tripdata WHERE filename = 'yellow_tripdata_2019-03.csv'
"""


def zero_fare_count(spark: SparkSession, base: str) -> DataFrame:
    """Yellow trips with a fare of exactly zero (negative zero included)."""
    yellow = read_table(spark, base, "yellow_tripdata")
    return yellow.where(F.col("fare_amount") == 0.0).agg(F.count(F.lit(1)).alias("trip_count"))


ZERO_FARE_COUNT_SQL = "SELECT COUNT(*) AS trip_count FROM yellow_tripdata WHERE fare_amount = 0"


def distinct_pickup_locations(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct non-NULL yellow pickup locations."""
    yellow = read_table(spark, base, "yellow_tripdata")
    return yellow.agg(F.count_distinct("PULocationID").alias("locations"))


DISTINCT_PICKUP_LOCATIONS_SQL = "SELECT COUNT(DISTINCT PULocationID) AS locations FROM yellow_tripdata"


def preview_rows(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """A handful of yellow rows for inspection; no sort, so only the first files are read."""
    return read_table(spark, base, "yellow_tripdata").limit(n)


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the raw tables and of the staged for-hire trips and the mart.

    Bare counts of stored tables read only Parquet footers, no data column.
    """
    parts = [
        read_table(spark, base, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in ("yellow_tripdata", "green_tripdata", "fhv_tripdata", "trips_raw")
    ]
    parts.append(
        sj.staged_fhv(spark, base).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("stage_fhv_trips").alias("table_name"), "row_count"
        )
    )
    parts.append(
        sj.mart(spark, base).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("monthly_zone_revenue").alias("table_name"), "row_count"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = FACT + """
SELECT 'yellow_tripdata' AS table_name, (SELECT COUNT(*) FROM yellow_tripdata) AS row_count
UNION ALL SELECT 'green_tripdata', (SELECT COUNT(*) FROM green_tripdata)
UNION ALL SELECT 'fhv_tripdata', (SELECT COUNT(*) FROM fhv_tripdata)
UNION ALL SELECT 'trips_raw', (SELECT COUNT(*) FROM trips_raw)
UNION ALL SELECT 'stage_fhv_trips', (SELECT COUNT(*) FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL)
UNION ALL SELECT 'monthly_zone_revenue', (SELECT COUNT(*) FROM mart)
"""


def source_freshness_check(
    spark: SparkSession, base: str, now: dt.datetime = dt.datetime(2021, 1, 2)
) -> DataFrame:
    """Age in hours of each feed's newest pickup, rated pass (<=24h), warn (<=48h) or error."""
    return qc.freshness(
        {
            "green_tripdata": (read_table(spark, base, "green_tripdata"), "lpep_pickup_datetime"),
            "yellow_tripdata": (read_table(spark, base, "yellow_tripdata"), "tpep_pickup_datetime"),
        },
        now,
    )


SOURCE_FRESHNESS_CHECK_SQL = """
WITH m AS (
  SELECT 'green_tripdata' AS source, MAX(lpep_pickup_datetime) AS max_pickup FROM green_tripdata
  UNION ALL SELECT 'yellow_tripdata', MAX(tpep_pickup_datetime) FROM yellow_tripdata
), a AS (
  SELECT source, max_pickup,
         epoch_us(TIMESTAMP '2021-01-02 00:00:00') / 3600000000.0 - epoch_us(max_pickup) / 3600000000.0 AS age_hours
  FROM m
)
SELECT source, max_pickup, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass'
            WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM a
"""


def _feeds(spark: SparkSession, base: str) -> DataFrame:
    """Yellow and green raw rows with a common pickup column, labelled by feed."""
    y = read_table(spark, base, "yellow_tripdata").select(
        F.lit("yellow").alias("feed"),
        "filename",
        "VendorID",
        F.col("tpep_pickup_datetime").alias("pickup"),
        "PULocationID",
    )
    g = read_table(spark, base, "green_tripdata").select(
        F.lit("green").alias("feed"),
        "filename",
        "VendorID",
        F.col("lpep_pickup_datetime").alias("pickup"),
        "PULocationID",
    )
    return y.unionByName(g)


def duplicate_trip_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and file: rows, surplus exact duplicates and surplus rows on the trip key.

    Counted as two-level aggregations (distinct groups, then per file), each
    with a map-side partial aggregate, so repeated rows collapse before the
    shuffle.
    """
    frames = []
    for feed in ("yellow", "green"):
        raw = read_table(spark, base, f"{feed}_tripdata")
        pickup = "tpep_pickup_datetime" if feed == "yellow" else "lpep_pickup_datetime"
        exact = (
            raw.groupBy(*raw.columns)
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("filename")
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        )
        keyed = (
            raw.groupBy("filename", "VendorID", pickup, "PULocationID")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("filename")
            .agg(F.count(F.lit(1)).alias("distinct_keys"))
        )
        frames.append(
            exact.join(keyed, "filename", "inner").select(
                F.lit(feed).alias("feed"),
                "filename",
                F.col("row_count").cast("bigint").alias("row_count"),
                (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("exact_duplicate_rows"),
                (F.col("row_count") - F.col("distinct_keys")).cast("bigint").alias("key_duplicate_rows"),
            )
        )
    return frames[0].unionByName(frames[1])


DUPLICATE_TRIP_AUDIT_SQL = """
WITH y AS (
  SELECT 'yellow' AS feed, filename, COUNT(*) AS row_count,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM yellow_tripdata i WHERE i.filename = o.filename)) AS exact_duplicate_rows,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime, PULocationID
                                           FROM yellow_tripdata i WHERE i.filename = o.filename)) AS key_duplicate_rows
  FROM yellow_tripdata o GROUP BY filename
), g AS (
  SELECT 'green' AS feed, filename, COUNT(*) AS row_count,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM green_tripdata i WHERE i.filename = o.filename)) AS exact_duplicate_rows,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT VendorID, lpep_pickup_datetime, PULocationID
                                           FROM green_tripdata i WHERE i.filename = o.filename)) AS key_duplicate_rows
  FROM green_tripdata o GROUP BY filename
)
SELECT * FROM y UNION ALL SELECT * FROM g
"""


def late_row_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and file: rows whose pickup lies before or after the file's month."""
    feeds = _feeds(spark, base)
    ym = F.regexp_extract("filename", r"(\d{4}-\d{2})", 1)
    first = F.to_timestamp_ntz(F.concat(ym, F.lit("-01 00:00:00")))
    keyed = feeds.select("feed", "filename", "pickup", first.alias("month_start"))
    return keyed.groupBy("feed", "filename").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("pickup") < F.col("month_start")).alias("rows_before_month"),
        F.count_if(F.col("pickup") >= F.timestamp_add("MONTH", F.lit(1), F.col("month_start"))).alias(
            "rows_after_month"
        ),
    )


LATE_ROW_AUDIT_SQL = """
WITH f AS (
  SELECT 'yellow' AS feed, filename, tpep_pickup_datetime AS pickup FROM yellow_tripdata
  UNION ALL SELECT 'green', filename, lpep_pickup_datetime FROM green_tripdata
), m AS (
  SELECT *, CAST(regexp_extract(filename, '(\\d{4}-\\d{2})', 1) || '-01' AS TIMESTAMP) AS ms FROM f
)
SELECT feed, filename, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE pickup < ms) AS rows_before_month,
       COUNT(*) FILTER (WHERE pickup >= ms + INTERVAL 1 MONTH) AS rows_after_month
FROM m GROUP BY feed, filename
"""


def daily_fleet_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Daily trips and revenue per fleet from the raw feeds, duplicates counted."""
    y = read_table(spark, base, "yellow_tripdata").select(
        F.lit("yellow").alias("fleet"), F.col("tpep_pickup_datetime").alias("pickup"), F.col("total_amount").cast("double").alias("amount")
    )
    g = read_table(spark, base, "green_tripdata").select(
        F.lit("green").alias("fleet"), F.col("lpep_pickup_datetime").alias("pickup"), F.col("total_amount").cast("double").alias("amount")
    )
    h = read_table(spark, base, "fhv_tripdata").select(
        F.lit("fhv").alias("fleet"), F.col("pickup_datetime").alias("pickup"), F.lit(None).cast("double").alias("amount")
    )
    rows = y.unionByName(g).unionByName(h).where(F.col("pickup").isNotNull())
    return rows.groupBy(calendar_date("pickup").alias("trip_date"), "fleet").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("amount").alias("revenue")
    )


DAILY_FLEET_KPIS_SQL = """
WITH r AS (
  SELECT 'yellow' AS fleet, tpep_pickup_datetime AS pickup, total_amount AS amount FROM yellow_tripdata
  UNION ALL SELECT 'green', lpep_pickup_datetime, total_amount FROM green_tripdata
  UNION ALL SELECT 'fhv', pickup_datetime, NULL FROM fhv_tripdata
)
SELECT CAST(pickup AS DATE) AS trip_date, fleet, COUNT(*) AS trips, SUM(amount) AS revenue
FROM r WHERE pickup IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- for-hire


def _base_key(c: str):
    """Base licence trimmed of surrounding white space and upper-cased."""
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def fhv_base_monthly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per normalised base and month: trips, shared rides, trips with a zone, distinct zones."""
    fhv = sj.staged_fhv(spark, base)
    keyed = fhv.select(
        _base_key("dispatching_base_num").alias("base"),
        month_start("pickup_datetime").alias("month"),
        "sr_flag",
        "pickup_location_id",
    )
    return keyed.groupBy("base", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("sr_flag") == 1).alias("shared_rides"),
        F.count("pickup_location_id").alias("trips_with_zone"),
        F.count_distinct("pickup_location_id").alias("distinct_pickup_zones"),
    )


FHV_BASE_MONTHLY_ACTIVITY_SQL = """
SELECT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS base,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       COUNT(*) AS trips, COUNT(*) FILTER (WHERE SR_Flag = 1) AS shared_rides,
       COUNT(PUlocationID) AS trips_with_zone, COUNT(DISTINCT PUlocationID) AS distinct_pickup_zones
FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL GROUP BY 1, 2
"""


def fhv_affiliation_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Per normalised base: trips, missing and differing affiliated bases, and their share."""
    fhv = sj.staged_fhv(spark, base)
    keyed = fhv.select(
        _base_key("dispatching_base_num").alias("base"), _base_key("affiliated_base_number").alias("affiliated")
    )
    agg = keyed.groupBy("base").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("affiliated").isNull()).alias("missing_affiliation"),
        F.count_if(F.col("affiliated").isNotNull() & (F.col("affiliated") != F.col("base"))).alias("mismatched"),
    )
    return agg.withColumn("mismatch_share", F.col("mismatched").cast("double") / F.col("trips"))


FHV_AFFILIATION_MISMATCH_SQL = """
WITH k AS (
  SELECT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS base,
         upper(regexp_replace(Affiliated_base_number, '^\\s+|\\s+$', '', 'g')) AS affiliated
  FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL
)
SELECT base, COUNT(*) AS trips, COUNT(*) FILTER (WHERE affiliated IS NULL) AS missing_affiliation,
       COUNT(*) FILTER (WHERE affiliated IS NOT NULL AND affiliated <> base) AS mismatched,
       (COUNT(*) FILTER (WHERE affiliated IS NOT NULL AND affiliated <> base))::DOUBLE / COUNT(*) AS mismatch_share
FROM k GROUP BY base
"""


# ---------------------------------------------------------------- fact-based


def zone_pair_monthly_flows(spark: SparkSession, base: str) -> DataFrame:
    """Origin-destination matrix per month and service: trips, revenue, mean distance."""
    fact = sj.fact(spark, base)
    return fact.groupBy(
        month_start("pickup_datetime").alias("revenue_month"), "service_type", "pickup_location_id", "dropoff_location_id"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        mean("trip_distance").alias("avg_trip_distance"),
    )


ZONE_PAIR_MONTHLY_FLOWS_SQL = FACT + """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       pickup_location_id, dropoff_location_id, COUNT(*) AS trips, SUM(total_amount) AS total_amount,
       SUM(trip_distance)::DOUBLE / COUNT(trip_distance) AS avg_trip_distance
FROM fact GROUP BY 1, 2, 3, 4
"""


def hourly_zone_demand(spark: SparkSession, base: str) -> DataFrame:
    """Trips and mean fare per pickup zone, weekday (1 = Monday) and hour of day."""
    fact = sj.fact(spark, base)
    return fact.groupBy(
        "pickup_location_id",
        (F.weekday("pickup_datetime") + 1).alias("day_of_week"),
        F.hour("pickup_datetime").alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("trips"), mean("fare_amount").alias("avg_fare"))


HOURLY_ZONE_DEMAND_SQL = FACT + """
SELECT pickup_location_id, CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, COUNT(*) AS trips,
       SUM(fare_amount)::DOUBLE / COUNT(fare_amount) AS avg_fare
FROM fact GROUP BY 1, 2, 3
"""


def fare_per_mile_by_zone_month(spark: SparkSession, base: str) -> DataFrame:
    """Fare per mile per pickup zone name, month and service over positive fares and distances."""
    fact = sj.fact(spark, base).where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0))
    return fact.groupBy(
        fill_default("pickup_zone", "Unknown Zone").alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        F.count(F.lit(1)).alias("qualifying_trips"),
        (F.sum("fare_amount").cast("double") / F.sum("trip_distance").cast("double")).alias("fare_per_mile"),
    )


FARE_PER_MILE_BY_ZONE_MONTH_SQL = FACT + """
SELECT COALESCE(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       COUNT(*) AS qualifying_trips, SUM(fare_amount)::DOUBLE / SUM(trip_distance)::DOUBLE AS fare_per_mile
FROM fact WHERE fare_amount > 0 AND trip_distance > 0 GROUP BY 1, 2, 3
"""


def tip_rate_by_payment_month(spark: SparkSession, base: str) -> DataFrame:
    """Share of fare paid as tips per month, service and payment description."""
    fact = sj.fact(spark, base).where(F.col("fare_amount") > 0)
    return fact.groupBy(
        month_start("pickup_datetime").alias("revenue_month"), "service_type", "payment_type_description"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        (F.sum("tip_amount").cast("double") / F.sum("fare_amount").cast("double")).alias("tip_rate"),
    )


TIP_RATE_BY_PAYMENT_MONTH_SQL = FACT + """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       payment_type_description, COUNT(*) AS trips, COUNT(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       SUM(tip_amount)::DOUBLE / SUM(fare_amount)::DOUBLE AS tip_rate
FROM fact WHERE fare_amount > 0 GROUP BY 1, 2, 3
"""


def airport_trip_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Monthly airport trips and exact revenue by direction and service."""
    fact = sj.fact(spark, base)
    zones = sj.zones_dim(spark, base)
    tagged = role_lookup(
        fact,
        zones,
        "location_id",
        {
            "pu": ("pickup_location_id", {"service_zone": "pickup_service_zone"}),
            "do": ("dropoff_location_id", {"service_zone": "dropoff_service_zone"}),
        },
    )
    direction = F.when(F.col("pickup_service_zone") == "Airport", "from_airport").when(
        F.col("dropoff_service_zone") == "Airport", "to_airport"
    )
    return (
        tagged.select(
            month_start("pickup_datetime").alias("revenue_month"), "service_type", direction.alias("direction"), "total_amount"
        )
        .where(F.col("direction").isNotNull())
        .groupBy("revenue_month", "service_type", "direction")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))
    )


AIRPORT_TRIP_REVENUE_SQL = FACT + """
, tagged AS (
  SELECT f.*, CASE WHEN pz.service_zone = 'Airport' THEN 'from_airport'
                   WHEN dz.service_zone = 'Airport' THEN 'to_airport' END AS direction
  FROM fact f LEFT JOIN taxi_zones pz ON f.pickup_location_id = pz.locationid
              LEFT JOIN taxi_zones dz ON f.dropoff_location_id = dz.locationid
)
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type, direction,
       COUNT(*) AS trips, SUM(total_amount) AS total_amount
FROM tagged WHERE direction IS NOT NULL GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- mart-based


def top_revenue_zones_year(
    spark: SparkSession, base: str, service: str = "Green", year: int = 2019, k: int = 5
) -> DataFrame:
    """The ``k`` pickup zones with the most revenue for a service and year, from the mart."""
    mart = sj.mart(spark, base)
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    scoped = mart.where(
        (F.col("service_type") == service) & (F.col("revenue_month") >= F.lit(lo)) & (F.col("revenue_month") < F.lit(hi))
    )
    totals = scoped.groupBy("pickup_zone").agg(F.sum("revenue_monthly_total_amount").alias("revenue"))
    return top_k(totals, [F.col("revenue").desc_nulls_last(), F.col("pickup_zone").asc()], k)


TOP_REVENUE_ZONES_YEAR_SQL = FACT + """
SELECT pickup_zone, SUM(revenue_monthly_total_amount) AS revenue FROM mart
WHERE service_type = 'Green' AND revenue_month >= DATE '2019-01-01' AND revenue_month < DATE '2020-01-01'
GROUP BY pickup_zone ORDER BY revenue DESC NULLS LAST, pickup_zone LIMIT 5
"""


def monthly_trip_total(
    spark: SparkSession, base: str, service: str = "Green", year: int = 2019, month: int = 10
) -> DataFrame:
    """Sum of the mart's trip counts for one service and month; NULL when there are none."""
    mart = sj.mart(spark, base)
    return mart.where(
        (F.col("service_type") == service) & (F.col("revenue_month") == F.lit(dt.date(year, month, 1)))
    ).agg(F.sum("total_monthly_trips").cast("bigint").alias("trips"))


MONTHLY_TRIP_TOTAL_SQL = FACT + """
SELECT CAST(SUM(total_monthly_trips) AS BIGINT) AS trips FROM mart
WHERE service_type = 'Green' AND revenue_month = DATE '2019-10-01'
"""


def zone_revenue_rank_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Rank of each zone's monthly revenue within its month and service (ties share a rank).

    A window per (month, service) holds one row per zone name, so its size
    is bounded by the zone list, not by the trip volume.
    """
    mart = sj.mart(spark, base)
    w = Window.partitionBy("revenue_month", "service_type").orderBy(F.col("revenue_monthly_total_amount").desc_nulls_last())
    return mart.select(
        "pickup_zone",
        "revenue_month",
        "service_type",
        F.col("revenue_monthly_total_amount").alias("revenue"),
        F.rank().over(w).cast("int").alias("zone_rank"),
    )


ZONE_REVENUE_RANK_MONTHLY_SQL = FACT + """
SELECT pickup_zone, revenue_month, service_type, revenue_monthly_total_amount AS revenue,
       CAST(rank() OVER (PARTITION BY revenue_month, service_type
                         ORDER BY revenue_monthly_total_amount DESC NULLS LAST) AS INTEGER) AS zone_rank
FROM mart
"""


def month_over_month_zone_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Each mart row's revenue beside the same zone and service's previous calendar month."""
    mart = sj.mart(spark, base)
    w = Window.partitionBy("pickup_zone", "service_type").orderBy("revenue_month")
    prev_month = F.lag("revenue_month").over(w)
    prev_rev = F.lag("revenue_monthly_total_amount").over(w)
    out = mart.select(
        "pickup_zone",
        "revenue_month",
        "service_type",
        F.col("revenue_monthly_total_amount").alias("revenue"),
        F.when(prev_month == F.add_months("revenue_month", -1), prev_rev).alias("previous_revenue"),
    )
    return out.withColumn("change", F.col("revenue") - F.col("previous_revenue"))


MONTH_OVER_MONTH_ZONE_REVENUE_SQL = FACT + """
SELECT a.pickup_zone, a.revenue_month, a.service_type, a.revenue_monthly_total_amount AS revenue,
       b.revenue_monthly_total_amount AS previous_revenue,
       a.revenue_monthly_total_amount - b.revenue_monthly_total_amount AS change
FROM mart a LEFT JOIN mart b
  ON a.pickup_zone IS NOT DISTINCT FROM b.pickup_zone AND a.service_type = b.service_type
 AND b.revenue_month = CAST(a.revenue_month - INTERVAL 1 MONTH AS DATE)
"""


def running_revenue_ytd(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date revenue and trips per pickup zone and service, month by month."""
    mart = sj.mart(spark, base)
    w = (
        Window.partitionBy("pickup_zone", "service_type", F.year("revenue_month"))
        .orderBy("revenue_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return mart.select(
        "pickup_zone",
        "revenue_month",
        "service_type",
        F.sum("revenue_monthly_total_amount").over(w).alias("ytd_revenue"),
        F.sum("total_monthly_trips").over(w).cast("bigint").alias("ytd_trips"),
    )


RUNNING_REVENUE_YTD_SQL = FACT + """
SELECT pickup_zone, revenue_month, service_type,
       SUM(revenue_monthly_total_amount) OVER w AS ytd_revenue,
       CAST(SUM(total_monthly_trips) OVER w AS BIGINT) AS ytd_trips
FROM mart
WINDOW w AS (PARTITION BY pickup_zone, service_type, year(revenue_month) ORDER BY revenue_month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# ---------------------------------------------------------------- approximate


def approx_trip_duration_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 trip minutes per service and month.

    ``percentile_approx`` keeps a bounded-size summary per group that merges
    map-side, so no group's rows are gathered in one place; rank error is at
    most ``trips / accuracy``.
    """
    fact = sj.fact(spark, base).where(F.col("trip_duration_minutes").isNotNull())
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9, 0.99], accuracy)
    agg = fact.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q")
    )
    return agg.select(
        "service_type",
        "revenue_month",
        "trips",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def _raw_times(raw: DataFrame) -> DataFrame:
    return raw.withColumn("pickup_datetime", F.coalesce("tpep_pickup_datetime", "lpep_pickup_datetime")).withColumn(
        "dropoff_datetime", F.coalesce("tpep_dropoff_datetime", "lpep_dropoff_datetime")
    )


def _hashable(c: str, dtype: str):
    """Value prepared for hashing: NaN made canonical and -0.0 folded into 0.0."""
    col = F.col(c)
    if dtype in ("double", "float"):
        return F.when(F.isnan(col), F.lit(float("nan"))).otherwise(col + F.lit(0.0))
    return col


def approx_distinct_trips_daily(spark: SparkSession, base: str, log2_buckets: int = 14) -> DataFrame:
    """Rows and estimated distinct trips per pickup date of the raw table, ignoring re-extractions.

    One HyperLogLog sketch per date, merged map-side, takes a hash of each trip's key, so only
    sketches are shuffled. With 2^14 buckets the relative error is about 1 %, and small dates
    are exact. NULL fields compare equal; NaN and -0.0 are made canonical.
    """
    raw = _raw_times(read_table(spark, base, "trips_raw")).where(F.col("pickup_datetime").isNotNull())
    dtypes, fields = dict(raw.dtypes), []
    for c in ("pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid", "fare_amount", "taxi_type"):
        fields += [F.col(c).isNull(), _hashable(c, dtypes[c])]
    sketch = F.hll_sketch_agg(F.xxhash64(*fields), log2_buckets)
    return raw.groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.hll_sketch_estimate(sketch).cast("double").alias("distinct_trips_estimate"))


def approx_top_zone_pairs(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (pickup, drop-off) zone pairs of the yellow trips.

    Pair counts are exact: a grouped count whose map-side partial aggregate
    leaves at most one row per pair and task (the pair space is bounded by
    the zone list squared), followed by a bounded top-k.
    """
    yellow = read_table(spark, base, "yellow_tripdata")
    counts = yellow.groupBy(
        F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id")
    ).agg(F.count(F.lit(1)).alias("trips_estimate"))
    return top_k(
        counts,
        [F.col("trips_estimate").desc(), F.col("pickup_location_id").asc_nulls_last(), F.col("dropoff_location_id").asc_nulls_last()],
        k,
    )


# ---------------------------------------------------------------- vendor and plausibility


def vendor_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Trips, exact revenue and mean fare per month, service and vendor (with its name)."""
    return sj.fact(spark, base).groupBy(
        month_start("pickup_datetime").alias("revenue_month"), "service_type", "vendor_id", vendor_name("vendor_id").alias("vendor_name")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        mean("fare_amount").alias("avg_fare"),
    )


VENDOR_MONTHLY_REVENUE_SQL = FACT + """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type, vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name,
       COUNT(*) AS trips, SUM(total_amount) AS total_amount, SUM(fare_amount)::DOUBLE / COUNT(fare_amount) AS avg_fare
FROM fact GROUP BY 1, 2, 3, 4
"""


def implausible_trip_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per month and service: trips, and how many break each plausibility rule.

    Rules: duration not positive or of eight hours and more, negative total,
    distance negative or of 100 miles and more, zero fare.
    """
    fact = sj.fact(spark, base)
    minutes = F.col("trip_duration_minutes")
    return fact.groupBy(month_start("pickup_datetime").alias("revenue_month"), "service_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(minutes <= 0).alias("non_positive_duration"),
        F.count_if(minutes >= 480).alias("over_eight_hours"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count_if((F.col("trip_distance") < 0) | (F.col("trip_distance") >= 100)).alias("implausible_distance"),
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare"),
    )


IMPLAUSIBLE_TRIP_AUDIT_SQL = FACT + """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE trip_duration_minutes <= 0) AS non_positive_duration,
       COUNT(*) FILTER (WHERE trip_duration_minutes >= 480) AS over_eight_hours,
       COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total,
       COUNT(*) FILTER (WHERE trip_distance < 0 OR trip_distance >= 100) AS implausible_distance,
       COUNT(*) FILTER (WHERE fare_amount = 0) AS zero_fare
FROM fact GROUP BY 1, 2
"""
