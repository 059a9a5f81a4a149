"""Windowed staging, report, strict staging and table layouts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faresight.plans import table_jobs as tj
from faresight.plans import windowed as wd
from faresight.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (wd.windowed_staging, wd.WINDOWED_STAGING_SQL),
        (wd.daily_payment_report_job, wd.DAILY_PAYMENT_REPORT_SQL),
        (wd.validated_trips_job, wd.VALIDATED_TRIPS_SQL),
        (tj.active_vendors_range, tj.ACTIVE_VENDORS_RANGE_SQL),
        (tj.partition_cluster_rewrite, tj.PARTITION_CLUSTER_REWRITE_SQL),
        (tj.period_export, tj.PERIOD_EXPORT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_duckdb_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_window_rewrite_keeps_other_half_and_empties(spark, sf001, scratch):
    raw = read_table(spark, sf001, "trips_raw")
    pays = read_table(spark, sf001, "payment_lookup")
    table = f"{scratch}/staging"
    day = dt.datetime(2019, 3, 5)
    full = wd.stage_window(raw, pays, table, day, day + dt.timedelta(days=1))
    n_full = full.count()
    # replace the morning only: afternoon rows survive
    n_morning = wd.stage_window(raw, pays, table, day, day + dt.timedelta(hours=12)).count()
    stored = spark.read.parquet(table)
    assert stored.count() == n_full
    # an empty batch for the morning empties it and keeps the afternoon
    empty = raw.limit(0)
    wd.rewrite_window(
        wd.windowed_trips(empty, pays, day, day + dt.timedelta(hours=12)), table, "pickup_datetime", "pickup_date",
        day, day + dt.timedelta(hours=12),
    )
    assert 0 < n_morning < n_full
    assert spark.read.parquet(table).count() == n_full - n_morning


def test_rerun_of_window_is_idempotent(spark, sf001, scratch):
    raw = read_table(spark, sf001, "trips_raw")
    pays = read_table(spark, sf001, "payment_lookup")
    start, end = dt.datetime(2019, 2, 1), dt.datetime(2019, 3, 1)
    first = wd.stage_window(raw, pays, f"{scratch}/s", start, end)
    rows = sorted(map(tuple, first.collect()), key=str)
    again = wd.stage_window(raw.unionByName(raw), pays, f"{scratch}/s", start, end)
    assert sorted(map(tuple, again.collect()), key=str) == rows


def test_partitioned_range_reads_only_its_partitions(spark, sf001, scratch):
    stored = tj.partition_cluster_write(
        read_table(spark, sf001, "yellow_tripdata"), f"{scratch}/p", "tpep_dropoff_datetime", "dropoff_date", "VendorID"
    )
    q = tj.active_vendors(stored, dt.datetime(2019, 3, 1), dt.datetime(2019, 3, 15), "dropoff_date")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan
    plain = tj.active_vendors(read_table(spark, sf001, "yellow_tripdata"), dt.datetime(2019, 3, 1), dt.datetime(2019, 3, 15))
    assert sorted(r[0] or -1 for r in q.collect()) == sorted(r[0] or -1 for r in plain.collect())


def test_period_rerun_leaves_other_periods(spark, sf001, scratch):
    yellow = read_table(spark, sf001, "yellow_tripdata")
    root = f"{scratch}/exp"
    a = tj.export_period(yellow.where(tj.file_period() == "2019-03"), root, "2019-03").count()
    b = tj.export_period(yellow.where(tj.file_period() == "2019-04"), root, "2019-04").count()
    again = tj.export_period(yellow.where(tj.file_period() == "2019-03"), root, "2019-03").count()
    assert again == a
    assert spark.read.parquet(root).where(F.col("month") == "2019-04").count() == b
