"""The star-schema jobs against independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from faresight.plans import star_jobs as sj
from faresight.plans.star_schema import FACT_SCHEMA, MART_COLUMNS
from tests.compare import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (sj.stage_yellow_trips, sj.STAGE_YELLOW_TRIPS_SQL),
        (sj.stage_green_trips, sj.STAGE_GREEN_TRIPS_SQL),
        (sj.stage_fhv_trips, sj.STAGE_FHV_TRIPS_SQL),
        (sj.union_trips, sj.UNION_TRIPS_SQL),
        (sj.clean_trips, sj.CLEAN_TRIPS_SQL),
        (sj.zone_dimension, sj.ZONE_DIMENSION_SQL),
        (sj.trip_fact_build, sj.TRIP_FACT_SQL),
        (sj.vendor_dimension, sj.VENDOR_DIMENSION_SQL),
        (sj.monthly_zone_revenue, sj.MONTHLY_ZONE_REVENUE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_job_matches_duckdb_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_fact_schema_is_the_contract(spark, sf001):
    got = [(f.name, f.dataType) for f in sj.fact(spark, sf001).schema.fields]
    assert got == [(f.name, f.dataType) for f in FACT_SCHEMA.fields]


def test_mart_trip_counts_add_up_to_fact_rows(spark, sf001):
    fact = sj.fact(spark, sf001)
    mart = sj.mart(spark, sf001)
    assert mart.columns == list(MART_COLUMNS)
    assert mart.agg({"total_monthly_trips": "sum"}).first()[0] == fact.count()


def test_dedup_ignores_partitioning(spark, sf001):
    a = sj.cleaned_trips(spark, sf001)
    b = sj.cleaned_trips(spark, sf001)
    shuffled = b.repartition(7, "trip_distance")
    assert a.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(a).count() == 0
