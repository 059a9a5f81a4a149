"""Star-schema refresh, quality report and incremental fact maintenance."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faresight.plans import refresh as rf
from faresight.plans import star_jobs as sj
from faresight.quality.checks import DataTestFailure
from tests.compare import assert_same


def test_refresh_returns_mart_and_reports_every_test(spark, sf001, duck, scratch):
    with pytest.raises(DataTestFailure):
        rf.star_schema_refresh(spark, sf001, f"{scratch}/strict")
    mart, report = rf.star_schema_refresh(spark, sf001, f"{scratch}/lenient", fail_on_error=False)
    assert_same(mart, duck, sj.MONTHLY_ZONE_REVENUE_SQL)
    rows = {(r.table_name, r.check, r.column_name): r for r in report.collect()}
    assert len(rows) == 33
    failing = {k for k, r in rows.items() if r.status == "fail"}
    # the zone lookup lacks some ids the trips use, so only the foreign keys fail
    assert failing == {
        ("fct_trips", "relationships", "pickup_location_id"),
        ("fct_trips", "relationships", "dropoff_location_id"),
    }


def test_quality_report_covers_all_declared_checks(spark, sf001):
    report = rf.quality_report(spark, sf001).collect()
    assert len(report) == 39
    assert {r.status for r in report} <= {"pass", "fail"}


def _fact(spark, sf001, before=None):
    fact = sj.fact(spark, sf001)
    if before is not None:
        fact = fact.where(F.col("pickup_datetime") < F.lit(before).cast("timestamp_ntz"))
    return fact


def test_incremental_equals_full_build_and_is_rerunnable(spark, sf001, duck, scratch):
    target = f"{scratch}/fct"
    first = _fact(spark, sf001, "2020-01-01 00:00:00")
    rf.incremental_fact(first, target)
    out = rf.incremental_fact(_fact(spark, sf001), target)
    assert_same(out, duck, sj.TRIP_FACT_SQL + " WHERE pickup_datetime IS NOT NULL")
    n = out.count()
    again = rf.incremental_fact(_fact(spark, sf001), target)
    assert again.count() == n


def test_high_water_mark_is_strict_and_upsert_replaces(spark, scratch):
    schema = "trip_id string, pickup_datetime timestamp_ntz, fare int"
    t = dt.datetime(2024, 1, 1, 12)
    target = f"{scratch}/hw"
    rf.incremental_fact(spark.createDataFrame([("a", t, 1)], schema), target)
    batch = spark.createDataFrame(
        [("b", t - dt.timedelta(hours=1), 2), ("c", t, 3), ("d", t + dt.timedelta(hours=1), 4)], schema
    )
    out = {r.trip_id: r.fare for r in rf.incremental_fact(batch, target).collect()}
    assert out == {"a": 1, "d": 4}
    changed = spark.createDataFrame([("d", t + dt.timedelta(hours=2), 5)], schema).withColumn("note", F.lit("x"))
    rows = rf.incremental_fact(changed, target, look_back=dt.timedelta(hours=2)).collect()
    got = {r.trip_id: (r.fare, r.note) for r in rows}
    # the look-back moves the mark to 11:00, so the changed row replaces "d" and brings a new column
    assert got == {"a": (1, None), "d": (5, "x")}
