"""How busy the fleets are, and which trips come too late for a monthly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.functions.expressions import month_start
from faresight.plans import star_jobs as sj
from faresight.sources.tables import read_table


def trips_under_way(fact: DataFrame, longest_hours: int = 8) -> DataFrame:
    """The most trips under way at one moment of each date, per service, and the first such moment.

    Trips are cut at midnight. Every part adds one at its start and takes one away at its end; changes
    are added up per moment before the shuffle, so a date has at most as many rows as seconds,
    and a running sum over them gives the trips under way. A trip that ends as another starts
    doesn't overlap it. Trips that last no time or ``longest_hours`` and more are left out.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    lasted = F.timestamp_diff("MICROSECOND", start, end)
    trips = fact.where((lasted > 0) & (lasted < longest_hours * 3_600_000_000))
    midnight = F.to_date(end).cast("timestamp_ntz")
    overnight = F.to_date(start) < F.to_date(end)
    part = lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    parts = F.when(overnight, F.array(part(start, midnight), part(midnight, end))).otherwise(F.array(part(start, end)))
    parts = trips.select("service_type", F.explode(parts).alias("part")).where("part.start < part.end")
    change = lambda at, by: F.struct(F.col(f"part.{at}").alias("moment"), F.lit(by).cast("bigint").alias("change"))
    changes = parts.select(
        F.to_date("part.start").alias("trip_date"), "service_type", F.explode(F.array(change("start", 1), change("end", -1))).alias("c"))
    moments = changes.groupBy("trip_date", "service_type", F.col("c.moment").alias("moment")).agg(F.sum("c.change").alias("change"))
    so_far = Window.partitionBy("trip_date", "service_type").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("fewer", -F.sum("change").over(so_far))
    return running.groupBy("trip_date", "service_type").agg(F.min(F.struct("fewer", "moment")).alias("peak")).select(
        "trip_date", "service_type", (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.moment").alias("peak_at"))


def peak_trips_under_way(spark: SparkSession, base: str) -> DataFrame:
    """Daily peak of trips under way, per service."""
    return trips_under_way(sj.fact(spark, base))


PEAK_TRIPS_UNDER_WAY_SQL = sj.STAR_SCHEMA_CTES_SQL + """, t AS (
  SELECT service_type, pickup_datetime AS p, dropoff_datetime AS d FROM fact
  WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime < pickup_datetime + INTERVAL 8 HOUR
), days AS (
  SELECT DISTINCT service_type, unnest([CAST(p AS DATE), CAST(d - INTERVAL 1 MICROSECOND AS DATE)]) AS trip_date FROM t
), moments AS (
  SELECT service_type, trip_date, trip_date::TIMESTAMP AS m FROM days
  UNION SELECT service_type, CAST(p AS DATE), p FROM t
), levels AS (
  SELECT m.service_type, m.trip_date, m.m, COUNT(*) AS n FROM moments m
  JOIN t ON t.service_type = m.service_type AND t.p <= m.m AND t.d > m.m GROUP BY ALL
)
SELECT trip_date, service_type, MAX(n) AS peak_trips, arg_min(m, (-n, m)) AS peak_at FROM levels GROUP BY 1, 2
"""


def zone_pair_daily_flows(spark: SparkSession, base: str) -> DataFrame:
    """Trips per date, service, pickup and drop-off zone, next to the pair's trips over all dates and services.

    The totals are added up from the daily counts, so the trips are shuffled once.
    """
    daily = sj.fact(spark, base).groupBy(
        F.to_date("pickup_datetime").alias("trip_date"), "service_type", "pickup_location_id", "dropoff_location_id").agg(
        F.count("*").alias("trips"))
    pair = Window.partitionBy("pickup_location_id", "dropoff_location_id")
    return daily.withColumn("pair_trips", F.sum("trips").over(pair))


ZONE_PAIR_DAILY_FLOWS_SQL = sj.STAR_SCHEMA_CTES_SQL + """
SELECT CAST(pickup_datetime AS DATE) AS trip_date, service_type, pickup_location_id, dropoff_location_id, COUNT(*) AS trips,
       (SELECT COUNT(*) FROM fact g WHERE g.pickup_location_id IS NOT DISTINCT FROM f.pickup_location_id
          AND g.dropoff_location_id IS NOT DISTINCT FROM f.dropoff_location_id) AS pair_trips
FROM fact f GROUP BY 1, 2, 3, 4
"""


def late_trips_by_run(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Trips that a strict high-water mark skips in each monthly run, and how far back a run must look.

    A trip is a distinct (vendor, pickup time, pickup zone, service); it belongs to the earliest month
    whose file brings it. A run's mark is the latest pickup of all earlier runs: a running maximum
    over one row per run. ``lookback_days`` is the smallest number of days that recovers all of them.
    """
    feeds = [
        raw.where("VendorID IS NOT NULL").select(
            "VendorID", F.col(pickup).alias("picked_up"), "PULocationID", F.lit(service).alias("service"),
            F.to_date(F.regexp_extract("filename", r"(\d{4}-\d{2})", 1), "yyyy-MM").alias("run_month"))
        for raw, pickup, service in ((yellow, "tpep_pickup_datetime", "Yellow"), (green, "lpep_pickup_datetime", "Green"))]
    trips = feeds[0].unionByName(feeds[1]).groupBy("VendorID", "picked_up", "PULocationID", "service").agg(
        F.min("run_month").alias("run_month"))
    counts = trips.groupBy("run_month", "picked_up").count()
    earlier = Window.orderBy("run_month").rowsBetween(Window.unboundedPreceding, -1)
    marks = counts.groupBy("run_month").agg(F.max("picked_up").alias("newest")).select(
        F.col("run_month").alias("run"), F.max("newest").over(earlier).alias("high_water_mark"))
    late = counts.join(marks, (F.col("run_month") == F.col("run")) & (F.col("picked_up") <= F.col("high_water_mark")))
    behind = F.timestamp_diff("MICROSECOND", F.min("picked_up"), F.col("high_water_mark"))
    return late.groupBy("run_month", month_start("picked_up").alias("pickup_month"), "high_water_mark").agg(
        F.sum("count").alias("skipped_trips"), (F.floor(behind / 86_400_000_000) + 1).cast("bigint").alias("lookback_days"))


def fact_late_row_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Late trips that each monthly run of the fact skips."""
    return late_trips_by_run(read_table(spark, base, "yellow_tripdata"), read_table(spark, base, "green_tripdata"))


FACT_LATE_ROW_RECOVERY_SQL = """
WITH r AS (
  SELECT VendorID AS v, tpep_pickup_datetime AS p, PULocationID AS z, 'Yellow' AS s, filename FROM yellow_tripdata
  UNION ALL SELECT VendorID, lpep_pickup_datetime, PULocationID, 'Green', filename FROM green_tripdata
), t AS (
  SELECT v, p, z, s, MIN(strptime(regexp_extract(filename, '(\\d{4}-\\d{2})', 1), '%Y-%m')::DATE) AS run_month
  FROM r WHERE v IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT t.*, (SELECT MAX(e.newest) FROM (SELECT run_month, MAX(p) AS newest FROM t GROUP BY 1) e WHERE e.run_month < t.run_month) AS mark
  FROM t
)
SELECT run_month, date_trunc('month', p)::DATE AS pickup_month, mark AS high_water_mark, COUNT(*) AS skipped_trips,
       CAST(floor(epoch_us(mark - MIN(p)) / 86400000000) + 1 AS BIGINT) AS lookback_days
FROM marked WHERE p <= mark GROUP BY 1, 2, 3
"""
