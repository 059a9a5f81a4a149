"""Physical-plan properties: pruning, pushdown, broadcast lookups, map-side
reduction before shuffles, and no Python evaluation in the models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from faresight.plans import reports as rp
from faresight.plans import star_jobs as sj
from faresight.plans import windowed as wd
from faresight.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reads_only_its_column(spark, sf001):
    plan = plan_of(rp.distinct_pickup_locations(spark, sf001))
    assert "ReadSchema: struct<PULocationID:bigint>" in plan


def test_bare_count_reads_no_data_column(spark, sf001):
    df = read_table(spark, sf001, "yellow_tripdata").agg(F.count(F.lit(1)))
    assert "ReadSchema: struct<>" in plan_of(df)


def test_time_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(rp.short_trip_count(spark, sf001))
    pushed = plan.split("PushedFilters: [")[1]
    assert pushed.startswith("IsNotNull(lpep_pickup_datetime), IsNotNull(trip_distance), GreaterThanOrEqual(lpep_pick")


def test_lookups_are_broadcast_and_no_python_runs(spark, sf001):
    plan = plan_of(sj.built_fact(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_dedup_reduces_rows_before_the_shuffle(spark, sf001):
    plan = sj.cleaned_trips(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # a group limit runs on the map side, before the exchange on the trip key
    below_exchange = plan.split("Exchange hashpartitioning(vendor_id")[1]
    assert "WindowGroupLimit" in below_exchange


def test_windowed_staging_prunes_to_its_columns(spark, sf001):
    raw = read_table(spark, sf001, "trips_raw")
    staged = wd.windowed_trips(raw, read_table(spark, sf001, "payment_lookup"), dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1))
    plan = plan_of(staged)
    assert "extracted_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
