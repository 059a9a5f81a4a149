"""Corrected files, reconciliation, compaction, peaks and late trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from faresight.plans import corrections as co
from faresight.plans import fleet_use as fu
from faresight.plans import star_jobs as sj
from faresight.plans import star_schema as ss
from faresight.sinks.tables import keep_latest_load, replace_table
from faresight.sources.tables import read_table

from .compare import assert_same, rows_of_spark


def test_daily_peaks_and_late_trips_equal_sql(spark, sf001, duck):
    assert_same(fu.peak_trips_under_way(spark, sf001), duck, fu.PEAK_TRIPS_UNDER_WAY_SQL)
    assert_same(fu.zone_pair_daily_flows(spark, sf001), duck, fu.ZONE_PAIR_DAILY_FLOWS_SQL)
    assert_same(fu.fact_late_row_recovery(spark, sf001), duck, fu.FACT_LATE_ROW_RECOVERY_SQL)


def test_peaks_at_midnight_and_at_handovers(spark):
    """Made-up trips: one ends as the next starts, one runs over midnight, one ends at midnight exactly."""
    at = lambda d, h, m=0: dt.datetime(2019, 5, d, h, m)
    trips = [(at(1, 10), at(1, 11)), (at(1, 11), at(1, 12)), (at(1, 23), at(2, 1)), (at(1, 23, 30), at(2, 0)), (at(3, 1), at(3, 9)), (at(3, 2), at(3, 2))]
    frame = spark.createDataFrame([("Green", a, b) for a, b in trips], "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {r.trip_date.day: (r.peak_trips, r.peak_at) for r in fu.trips_under_way(frame).collect()}
    assert found == {1: (2, at(1, 23, 30)), 2: (1, at(2, 0))}


def test_a_corrected_file_leaves_fact_and_mart_as_if_built_anew(spark, tiny, scratch):
    yellow, green, payments, zones = (
        read_table(spark, tiny, t) for t in ("yellow_tripdata", "green_tripdata", "payment_type_lookup", "taxi_zones"))
    name = "yellow_tripdata_2019-03.csv"
    of_file = F.col("filename") == name
    # The earlier version was a day late, so its trips lie in other places and hide no duplicates of their own.
    earlier = yellow.where(of_file).withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime") + F.expr("INTERVAL 1 DAY"))
    co.store_star(scratch, yellow.where(~of_file).unionByName(earlier), green, payments, zones)
    before = spark.read.parquet(f"{scratch}/fct_monthly_zone_revenue").select(*ss.MART_COLUMNS).toPandas()
    changes = co.correct_file(scratch, co.YELLOW, name, yellow.where(of_file), payments, zones)
    fact = spark.read.parquet(f"{scratch}/fct_trips").select(*ss.FACT_SCHEMA.fieldNames())
    assert rows_of_spark(fact) == rows_of_spark(sj.built_fact(spark, tiny))
    mart = spark.read.parquet(f"{scratch}/fct_monthly_zone_revenue").select(*ss.MART_COLUMNS)
    assert rows_of_spark(mart) == rows_of_spark(ss.monthly_zone_revenue(sj.built_fact(spark, tiny)))
    moved = sum(r.new_trips - r.old_trips for r in changes.collect())
    assert moved == mart.agg(F.sum("total_monthly_trips")).first()[0] - before["total_monthly_trips"].sum()
    assert co.correct_file(scratch, co.YELLOW, name, yellow.where(of_file), payments, zones).isEmpty()
    assert rows_of_spark(spark.read.parquet(f"{scratch}/fct_trips").select(*fact.columns)) == rows_of_spark(sj.built_fact(spark, tiny))


def test_every_raw_row_has_one_reason(spark, tiny):
    yellow, green = (read_table(spark, tiny, t) for t in ("yellow_tripdata", "green_tripdata"))
    mart = sj.mart(spark, tiny).where("service_type = 'Yellow'")
    rows = co.revenue_reconciliation(mart, yellow, green).collect()
    for r in rows:
        for what in ("trips", "revenue"):
            assert r[f"raw_{what}"] == sum(r[f"{step}_{what}"] for step in ("no_vendor", "duplicate", "mart", "pending"))
        assert r.pending_trips == 0 if r.service_type == "Yellow" else r.mart_trips == 0
    assert sum(r.raw_trips for r in rows) == yellow.count() + green.count()


def test_only_the_latest_of_equal_loads_stays(spark, scratch):
    """NULL, NaN and negative zero; repeats in one load; a row that a later load corrected."""
    nan = float("nan")
    rows = [(1, None, 1), (1, None, 2), (1, None, 2), (2, nan, 1), (2, nan, 3), (3, 0.0, 1), (3, -0.0, 2), (4, 5.0, 1), (4, 5.5, 2), (5, 1.0, 1)]
    replace_table(spark.createDataFrame(rows, "k int, x double, loaded int"), f"{scratch}/raw")
    for _ in range(2):
        kept = keep_latest_load(spark, f"{scratch}/raw", "loaded")
        assert sorted((r.k, str(r.x), r.loaded) for r in kept.collect()) == [
            (1, "None", 2), (1, "None", 2), (2, "nan", 3), (3, "-0.0", 2), (4, "5.0", 1), (4, "5.5", 2), (5, "1.0", 1)]
