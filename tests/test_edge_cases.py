"""Hand-made edge cases for the semantic decisions of the models.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from faresight.functions.expressions import duration_minutes, safe_int, strict_cast, surrogate_key
from faresight.operators.topk import rows_at_max
from faresight.plans import star_schema as ss
from faresight.plans import table_jobs as tj
from faresight.plans import windowed as wd
from faresight.quality import checks as qc

T0 = dt.datetime(2019, 5, 1, 10, 0, 0)


def _union_row(vendor, pickup, dropoff, zone=1, payment=1, service="Yellow", fare="10.000"):
    return (vendor, 1, zone, 2, pickup, dropoff, "N", 1, Decimal("1.000"), 1, Decimal(fare), Decimal("0.000"),
            Decimal("0.500"), Decimal("0.000"), Decimal("0.000"), Decimal("0.300"), Decimal(fare), payment, service)


UNION_SCHEMA = (
    "vendor_id int, rate_code_id int, pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, store_and_fwd_flag string, passenger_count int, trip_distance decimal(18,3), "
    "trip_type int, fare_amount decimal(18,3), extra decimal(18,3), mta_tax decimal(18,3), tip_amount decimal(18,3), "
    "tolls_amount decimal(18,3), improvement_surcharge decimal(18,3), total_amount decimal(18,3), payment_type int, "
    "service_type string"
)


@pytest.fixture
def payment_types(spark):
    return spark.createDataFrame(
        [(0, "Unknown"), (1, "Credit card"), (2, "Cash"), (3, "No charge"), (4, "Dispute"), (5, "Unknown"), (6, "Voided trip")],
        "payment_type bigint, description string",
    )


def test_earliest_dropoff_wins_and_null_is_last(spark, payment_types):
    rows = [
        _union_row(1, T0, T0 + dt.timedelta(minutes=20)),
        _union_row(1, T0, T0 + dt.timedelta(minutes=10)),
        _union_row(1, T0, None),
    ]
    out = ss.clean_trips(spark.createDataFrame(rows, UNION_SCHEMA), payment_types).collect()
    assert [r.dropoff_datetime for r in out] == [T0 + dt.timedelta(minutes=10)]


def test_same_trip_in_both_fleets_stays_twice_in_clean_trips(spark, payment_types):
    rows = [_union_row(1, T0, T0, service="Yellow"), _union_row(1, T0, T0, service="Green")]
    out = ss.clean_trips(spark.createDataFrame(rows, UNION_SCHEMA), payment_types)
    assert out.count() == 2 and out.select("trip_id").distinct().count() == 2


def test_payment_codes_default_to_unknown(spark, payment_types):
    rows = [_union_row(1, T0, T0, payment=None), _union_row(2, T0, T0, payment=0), _union_row(4, T0, T0, payment=9)]
    out = sorted((r.payment_type, r.payment_type_description) for r in ss.clean_trips(spark.createDataFrame(rows, UNION_SCHEMA), payment_types).collect())
    assert out == [(0, "Unknown"), (0, "Unknown"), (9, "Unknown")]


def test_minute_boundaries_are_counted(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 1, 1, 10, 0, 50), dt.datetime(2019, 1, 1, 10, 1, 10))], "a timestamp_ntz, b timestamp_ntz"
    )
    r = df.select(duration_minutes("a", "b").alias("f"), duration_minutes("b", "a").alias("r")).first()
    assert (r.f, r.r) == (1, -1)


def test_safe_and_strict_code_casts(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("1.7",), ("x",), (None,)], "c string")
    assert [r[0] for r in df.select(safe_int("c")).collect()] == [1, 1, None, None, None]
    from pyspark.sql import types as T

    ok = spark.createDataFrame([("1",), ("1.0",)], "c string").select(strict_cast("c", T.IntegerType()))
    assert [r[0] for r in ok.collect()] == [1, 1]
    for bad in ("1.7", "x"):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "c string").select(strict_cast("c", T.IntegerType())).collect()


def test_vendor_names_and_dropped_null_vendor(spark):
    fact = spark.createDataFrame([(None,), (4,), (5,), (1,)], "vendor_id int")
    assert sorted(ss.vendor_dimension(fact).collect(), key=lambda r: r[0]) == [
        (1, "Creative Mobile Technologies"),
        (4, "Unknown/Other"),
        (5, None),
    ]


def test_mart_groups_by_coalesced_zone_name(spark):
    base = {c: None for c in ss.FACT_SCHEMA.fieldNames()}
    rows = []
    for zone in (None, "Unknown Zone", "Twin", "Twin", "NA"):
        r = dict(base, pickup_zone=zone, pickup_datetime=T0, service_type="Yellow", total_amount=Decimal("1.000"))
        rows.append(tuple(r[c] for c in ss.FACT_SCHEMA.fieldNames()))
    mart = ss.monthly_zone_revenue(spark.createDataFrame(rows, ss.FACT_SCHEMA))
    got = {r.pickup_zone: r.total_monthly_trips for r in mart.collect()}
    assert got == {"Unknown Zone": 2, "Twin": 2, "NA": 1}


def test_keys_with_nulls_in_different_places_differ(spark):
    df = spark.createDataFrame([(1, None), (None, 1)], "a int, b int")
    keys = [r[0] for r in df.select(surrogate_key(["a", "b"])).collect()]
    assert keys[0] != keys[1]


def test_half_open_and_closed_range_ends(spark):
    end = dt.datetime(2019, 3, 15)
    df = spark.createDataFrame([(end,), (end + dt.timedelta(seconds=1),)], "tpep_dropoff_datetime timestamp_ntz")
    assert df.where(wd.in_window("tpep_dropoff_datetime", dt.datetime(2019, 3, 1), end)).count() == 0
    closed = tj.closed_range(df, "tpep_dropoff_datetime", dt.datetime(2019, 3, 1), end)
    assert [r[0] for r in closed.collect()] == [end]


def test_plausible_durations(spark):
    zones = spark.createDataFrame([(1, "B", "Z")], "locationid int, borough string, zone string")
    pays = spark.createDataFrame([(1, "credit_card")], "payment_type_id bigint, payment_type_name string")
    rows = [
        (T0, T0 + dt.timedelta(seconds=s), 1, 1, "yellow", 1.0, 1.0, 5.0, 0.0, 5.0, 1.0, T0)
        for s in (0, 1, 28_799, 28_800)
    ]
    raw = spark.createDataFrame(
        rows,
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pulocationid int, dolocationid int, "
        "taxi_type string, trip_distance double, passenger_count double, fare_amount double, tip_amount double, "
        "total_amount double, payment_type double, extracted_at timestamp_ntz",
    )
    out = wd.validated_trips(raw, zones, pays, T0, T0, now=T0)
    assert sorted(r.trip_duration_seconds for r in out.collect()) == [1.0, 28_799.0]


def test_freshness_bands(spark):
    now = dt.datetime(2024, 1, 10)
    sources = {}
    for hours in (24, 25, 48, 49):
        df = spark.createDataFrame([(now - dt.timedelta(hours=hours),)], "t timestamp_ntz")
        sources[f"s{hours}"] = (df, "t")
    sources["empty"] = (spark.createDataFrame([], "t timestamp_ntz"), "t")
    got = {r.source: r.status for r in qc.freshness(sources, now).collect()}
    assert got == {"s24": "pass", "s25": "warn", "s48": "warn", "s49": "error", "empty": "error"}


def test_longest_trip_keeps_ties(spark):
    df = spark.createDataFrame([(99.9,), (99.9,), (100.0,)], "trip_distance double")
    out = rows_at_max(df, "trip_distance", F.col("trip_distance") < 100)
    assert [r[0] for r in out.collect()] == [99.9, 99.9]


def test_contract_reports_missing_extra_and_type(spark):
    from pyspark.sql import types as T

    expected = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    actual = T.StructType([T.StructField("a", T.LongType()), T.StructField("c", T.StringType())])
    assert sorted(qc.contract(actual, expected), key=lambda r: r[0]) == [
        ("a", "int", "bigint", "type"),
        ("b", "string", None, "missing"),
        ("c", None, "string", "extra"),
    ]
    with pytest.raises(qc.ContractViolation):
        qc.enforce_contract(spark.createDataFrame([], actual), expected)


def test_window_rewrite_rejects_rows_outside_the_window(spark, scratch):
    from faresight.sinks.tables import rewrite_dates, rewrite_window

    start, end = dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 2)
    rows = spark.createDataFrame([(dt.datetime(2019, 1, 2, 0, 0, 0), 1)], "t timestamp_ntz, v int")
    with pytest.raises(Exception):
        rewrite_window(rows, f"{scratch}/w", "t", "d", start, end)
    dated = spark.createDataFrame([(dt.date(2019, 1, 3), 1)], "d date, v int")
    with pytest.raises(Exception):
        rewrite_dates(dated, f"{scratch}/r", "d", [dt.date(2019, 1, 1)])


def test_one_scan_checks_count_each_rule(spark):
    df = spark.createDataFrame(
        [(1, "Green", 5), (None, "green", 7), (3, None, 99), (4, "Yellow", None)],
        "vendor_id int, service_type string, pickup_location_id int",
    )
    rows = [
        ("not_null", "vendor_id", F.col("vendor_id").isNull()),
        qc.accepted_rule("service_type", ["Green", "Yellow"]),
    ]
    zones = spark.createDataFrame([(5,), (7,)], "location_id int")
    report = qc.run_checks(
        [
            qc.RowCounts("t", df, rows),
            qc.Check(
                "t", "relationships", "pickup_location_id",
                qc.relationships_by_role(df, {"pickup": "pickup_location_id"}, zones, "location_id"),
                F.sum("failures"),
            ),
        ]
    )
    got = {(r.check, r.column_name): (r.failures, r.status) for r in report.collect()}
    assert got == {
        ("not_null", "vendor_id"): (1, "fail"),
        ("accepted_values", "service_type"): (1, "fail"),
        ("relationships", "pickup_location_id"): (1, "fail"),
    }
