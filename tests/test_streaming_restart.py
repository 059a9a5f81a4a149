"""Streaming jobs resume from their checkpoint without loss or duplication."""

from __future__ import annotations

import datetime as dt

from faresight.streaming import raw_trips as rt

SCHEMA = (
    "vendorid int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, pulocationid int, dolocationid int, "
    "taxi_type string, trip_distance double, passenger_count double, fare_amount double, tip_amount double, "
    "total_amount double, payment_type double, extracted_at timestamp_ntz"
)


def _rows(day: int, extracted: dt.datetime, n: int):
    # Trip rows made up for the test, one extraction run per call.
    t = dt.datetime(2019, 1, day, 10)
    return [
        (1, t + dt.timedelta(minutes=i), t + dt.timedelta(minutes=i + 5), None, None, i % 3, 7, "yellow",
         1.0, 1.0, 5.0, 0.0, 5.0, float("nan") if i == 0 else 1.0, extracted)
        for i in range(n)
    ]


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_append_resumes_exactly_once(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    first = _rows(1, dt.datetime(2019, 2, 1), 5)
    _land(spark, landing, first)
    schema = spark.read.parquet(landing).schema
    assert rt.append_stream(rt.raw_trip_stream(spark, landing, schema), table, ckpt).count() == 5
    # the same month extracted again later arrives as a new file; the earlier file is not re-read
    _land(spark, landing, _rows(1, dt.datetime(2019, 3, 1), 5))
    out = rt.append_stream(rt.raw_trip_stream(spark, landing, schema), table, ckpt)
    assert out.count() == 10


def test_dedup_state_survives_restart(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, landing, _rows(2, dt.datetime(2019, 2, 1), 4))
    schema = spark.read.parquet(landing).schema
    rt.trip_dedup(rt.raw_trip_stream(spark, landing, schema), table, ckpt)
    _land(spark, landing, _rows(2, dt.datetime(2019, 3, 1), 4))
    out = rt.trip_dedup(rt.raw_trip_stream(spark, landing, schema), table, ckpt).collect()
    assert len(out) == 4
    assert {r.copies for r in out} == {2}
    assert {r.first_extracted_at for r in out} == {dt.datetime(2019, 2, 1)}


def test_late_rows_update_their_hour(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, landing, _rows(3, dt.datetime(2019, 2, 1), 3))
    schema = spark.read.parquet(landing).schema
    first = {(r.window_start, r.pickup_location_id): r.trips for r in rt.hourly_zone_counts(rt.raw_trip_stream(spark, landing, schema), table, ckpt).collect()}
    # the same hour arrives again in an extraction weeks later
    _land(spark, landing, _rows(3, dt.datetime(2019, 3, 15), 3))
    second = {(r.window_start, r.pickup_location_id): r.trips for r in rt.hourly_zone_counts(rt.raw_trip_stream(spark, landing, schema), table, ckpt).collect()}
    assert set(first) == set(second)
    assert all(second[k] == 2 * first[k] for k in first)
