"""Stored tables over several runs: nothing is lost, kept too long or cast down. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faresight.functions.expressions import duration_minutes, duration_seconds
from faresight.plans import star_schema as ss
from faresight.plans.book_jobs import book_catalog_load
from faresight.plans.table_jobs import export_period
from faresight.sinks.tables import append_table, fold_partitions, replace_table, rewrite_window
from faresight.streaming.sessions import fold_batch

DAY = dt.datetime(2019, 1, 5, 10)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_append_keeps_new_columns_and_fractions(spark, scratch):
    table = f"{scratch}/t"
    append_table(spark.createDataFrame([(1, "a")], "n bigint, old string"), table)
    append_table(spark.createDataFrame([(1.7, 5)], "n double, new int"), table)
    out = append_table(spark.createDataFrame([(3, "b")], "n int, old string"), table)
    assert rows_of(out.select("n", "old", "new")) == [(1.0, "a", None), (1.7, None, 5), (3.0, "b", None)]


def test_durations_ignore_the_hour_that_clocks_skip(spark):
    """In New York, the tests' time zone, 02:00 to 03:00 does not exist on this day."""
    times = spark.createDataFrame([(dt.datetime(2019, 3, 10, 1, 50), dt.datetime(2019, 3, 10, 2, 10, 0, 500_000)),
                                   (dt.datetime(2019, 3, 10, 2, 52), dt.datetime(2019, 3, 10, 3, 2))], "a timestamp_ntz, b timestamp_ntz")
    found = times.select(duration_minutes("a", "b"), duration_seconds("a", "b"), duration_minutes("b", "a"))
    assert rows_of(found) == [(10, 600.0, -10), (20, 1200.5, -20)]


def test_replacement_removes_old_partitions_under_dynamic_overwrite(spark, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for day in ("2019-01-01", "2019-01-02"):
            out = replace_table(spark.createDataFrame([(1, day)], "n int, day string"), f"{scratch}/t", ["day"])
        assert [str(r.day) for r in out.collect()] == ["2019-01-02"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_runs_without_rows_clear_what_they_cover(spark, scratch):
    some = spark.createDataFrame([(1, DAY)], "n int, at timestamp_ntz")
    window = dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1)
    assert rewrite_window(some.where("false"), f"{scratch}/t", "at", "day", *window).count() == 0
    assert rewrite_window(some, f"{scratch}/t", "at", "day", *window).count() == 1
    assert rewrite_window(some.where("false"), f"{scratch}/t", "at", "day", *window).count() == 0
    export_period(some, f"{scratch}/p", "2019-02")
    assert export_period(some, f"{scratch}/p", "2019-01").count() == 1
    assert export_period(some.where("false"), f"{scratch}/p", "2019-01").count() == 0
    assert spark.read.parquet(f"{scratch}/p").count() == 1


def test_survivor_is_chosen_before_the_payment_default(spark):
    trip = dict.fromkeys(ss.UNION_COLUMNS)
    schema = ss.FACT_SCHEMA
    trips = spark.createDataFrame(
        [tuple((trip | {"vendor_id": 1, "payment_type": p}).values()) for p in (None, 2)],
        type(schema)([schema[c] for c in ss.UNION_COLUMNS]))
    payments = spark.createDataFrame([(0, "Unknown"), (2, "Cash")], "payment_type bigint, description string")
    assert [r.payment_type_description for r in ss.clean_trips(trips, payments).collect()] == ["Cash"]


def test_replay_finishes_a_half_written_batch(spark, scratch):
    """One bucket still holds what the batch before left; the replay redoes it and leaves the others."""
    schema = "dispatching_base_num string, pickup_datetime timestamp_ntz"
    table, half = f"{scratch}/sessions", f"{scratch}/half"
    batches = [spark.createDataFrame([(f"B{i}", DAY + dt.timedelta(minutes=m)) for i in range(6)], schema) for m in (0, 10)]
    fold_batch(batches[0], 0, table)
    stored = spark.read.parquet(table)
    before = spark.createDataFrame(stored.collect(), stored.schema)
    fold_batch(batches[1], 1, table)
    after = spark.createDataFrame(spark.read.parquet(table).collect(), before.schema)
    mixed = after.where("base != 'B3'").union(before.where("base = 'B3'"))
    mixed.write.partitionBy("bucket").parquet(half)
    fold_batch(batches[1], 1, half)
    assert rows_of(spark.read.parquet(half).select("base", "trips")) == [(f"B{i}", 2) for i in range(6)]


def test_replayed_batch_counts_once_in_finished_partitions(spark, scratch):
    """The second batch reached only one of its two days before it was replayed."""
    schema, table = "day date, trips bigint", f"{scratch}/trips"
    count = lambda rows: rows.groupBy("day").agg(F.sum("trips").alias("trips"))
    first, second = dt.date(2019, 1, 1), dt.date(2019, 1, 2)
    batch = spark.createDataFrame([(first, 1), (second, 1), (second, 1), (None, 1)], schema)
    assert set(fold_partitions(batch, 0, table, "day", count)) == {first, second, None}
    fold_partitions(batch.where(F.col("day") == first), 1, table, "day", count)
    fold_partitions(batch, 1, table, "day", count)
    assert rows_of(spark.read.parquet(table).select("day", "trips")) == sorted([(first, 2), (second, 4), (None, 2)], key=str)


def test_window_rewrite_refuses_unknown_columns(spark, scratch):
    some, window = spark.createDataFrame([(1, DAY)], "n int, at timestamp_ntz"), (dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1))
    rewrite_window(some, f"{scratch}/t", "at", "day", *window)
    with pytest.raises(ValueError, match="extra"):
        rewrite_window(some.withColumn("extra", F.lit(1)), f"{scratch}/t", "at", "day", *window)


def test_catalog_replaces_that_of_the_last_run(spark, scratch):
    """Made-up answers of a book service."""
    schema = "request_id bigint, requested_at timestamp_ntz, http_status int, bibkeys string, body string"
    for title in ("Old", "New"):
        body = '{"ISBN:1": {"title": "%s", "authors": [{"name": "A"}]}}' % title
        spark.createDataFrame([(1, DAY, 200, "ISBN:1", body)], schema).write.mode("overwrite").parquet(f"{scratch}/book_responses.parquet")
        book_catalog_load(spark, scratch, f"{scratch}/catalog")
    assert [r.title for r in spark.read.parquet(f"{scratch}/catalog/book_catalog").collect()] == ["New"]
    assert spark.read.parquet(f"{scratch}/catalog/book_catalog__authors").count() == 1
