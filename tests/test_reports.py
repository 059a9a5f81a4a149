"""Reports and checks against independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from faresight.plans import check_jobs as cj
from faresight.plans import reports as rp
from tests.compare import assert_same

CASES = [
    (rp.short_trip_count, rp.SHORT_TRIP_COUNT_SQL),
    (rp.longest_trip, rp.LONGEST_TRIP_SQL),
    (rp.top_pickup_zone_day, rp.TOP_PICKUP_ZONE_DAY_SQL),
    (rp.top_tip_dropoff_zone, rp.TOP_TIP_DROPOFF_ZONE_SQL),
    (rp.source_file_row_count, rp.SOURCE_FILE_ROW_COUNT_SQL),
    (rp.zero_fare_count, rp.ZERO_FARE_COUNT_SQL),
    (rp.distinct_pickup_locations, rp.DISTINCT_PICKUP_LOCATIONS_SQL),
    (rp.table_row_counts, rp.TABLE_ROW_COUNTS_SQL),
    (rp.source_freshness_check, rp.SOURCE_FRESHNESS_CHECK_SQL),
    (rp.duplicate_trip_audit, rp.DUPLICATE_TRIP_AUDIT_SQL),
    (rp.late_row_audit, rp.LATE_ROW_AUDIT_SQL),
    (rp.daily_fleet_kpis, rp.DAILY_FLEET_KPIS_SQL),
    (rp.fhv_base_monthly_activity, rp.FHV_BASE_MONTHLY_ACTIVITY_SQL),
    (rp.fhv_affiliation_mismatch, rp.FHV_AFFILIATION_MISMATCH_SQL),
    (rp.zone_pair_monthly_flows, rp.ZONE_PAIR_MONTHLY_FLOWS_SQL),
    (rp.hourly_zone_demand, rp.HOURLY_ZONE_DEMAND_SQL),
    (rp.fare_per_mile_by_zone_month, rp.FARE_PER_MILE_BY_ZONE_MONTH_SQL),
    (rp.tip_rate_by_payment_month, rp.TIP_RATE_BY_PAYMENT_MONTH_SQL),
    (rp.airport_trip_revenue, rp.AIRPORT_TRIP_REVENUE_SQL),
    (rp.top_revenue_zones_year, rp.TOP_REVENUE_ZONES_YEAR_SQL),
    (rp.monthly_trip_total, rp.MONTHLY_TRIP_TOTAL_SQL),
    (rp.zone_revenue_rank_monthly, rp.ZONE_REVENUE_RANK_MONTHLY_SQL),
    (rp.month_over_month_zone_revenue, rp.MONTH_OVER_MONTH_ZONE_REVENUE_SQL),
    (rp.running_revenue_ytd, rp.RUNNING_REVENUE_YTD_SQL),
    (rp.vendor_monthly_revenue, rp.VENDOR_MONTHLY_REVENUE_SQL),
    (rp.implausible_trip_audit, rp.IMPLAUSIBLE_TRIP_AUDIT_SQL),
    (cj.staging_not_null_check, cj.STAGING_NOT_NULL_CHECK_SQL),
    (cj.trip_id_unique_check, cj.TRIP_ID_UNIQUE_CHECK_SQL),
    (cj.service_type_accepted_check, cj.SERVICE_TYPE_ACCEPTED_CHECK_SQL),
    (cj.zone_relationship_check, cj.ZONE_RELATIONSHIP_CHECK_SQL),
    (cj.mart_grain_check, cj.MART_GRAIN_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_duckdb_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_fact_contract_holds(spark, sf001):
    assert cj.fact_contract_check(spark, sf001).count() == 0


def test_preview_rows_are_table_rows(spark, sf001):
    out = rp.preview_rows(spark, sf001, n=50)
    assert out.count() == 50
    src = rp.read_table(spark, sf001, "yellow_tripdata")
    assert out.exceptAll(src).count() == 0


def test_top_zone_pairs_match_exact_counts(spark, sf001, duck):
    got = rp.approx_top_zone_pairs(spark, sf001).collect()
    exact = duck.execute(
        "SELECT PULocationID, DOLocationID, COUNT(*) c FROM yellow_tripdata GROUP BY 1, 2 ORDER BY c DESC, 1, 2 LIMIT 20"
    ).fetchall()
    assert [(r[0], r[1], r[2]) for r in got] == exact


def test_distinct_trip_estimates_within_five_percent(spark, sf001, duck):
    got = {r.trip_date: (r.raw_rows, r.distinct_trips_estimate) for r in rp.approx_distinct_trips_daily(spark, sf001).collect()}
    exact = duck.execute(
        """
        WITH r AS (SELECT COALESCE(tpep_pickup_datetime, lpep_pickup_datetime) p,
                          COALESCE(tpep_dropoff_datetime, lpep_dropoff_datetime) d, * FROM trips_raw)
        SELECT CAST(p AS DATE), COUNT(*), COUNT(DISTINCT (p, d, pulocationid, dolocationid, fare_amount, taxi_type))
        FROM r WHERE p IS NOT NULL GROUP BY 1
        """
    ).fetchall()
    assert len(got) == len(exact)
    for day, rows, distinct in exact:
        assert got[day][0] == rows
        assert abs(got[day][1] - distinct) <= 0.05 * distinct


def test_duration_quantiles_within_rank_tolerance(spark, sf001):
    import math

    fact = rp.sj.fact(spark, sf001)
    out = rp.approx_trip_duration_quantiles(spark, sf001).collect()
    durations = {}
    for r in fact.where("trip_duration_minutes IS NOT NULL").selectExpr(
        "service_type", "trunc(to_date(pickup_datetime), 'month') AS m", "trip_duration_minutes AS d"
    ).collect():
        durations.setdefault((r.service_type, r.m), []).append(r.d)
    for r in out:
        values = sorted(durations[(r.service_type, r.revenue_month)])
        n = len(values)
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks), (q, v, n)
