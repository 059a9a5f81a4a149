"""Runs stopped in the middle of a change to a stored table, and values that must survive wider types. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from faresight.sinks import tables


class Stopped(Exception):
    """The run ends here."""


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def stop_at(monkeypatch, step):
    """End the run just before one of the steps of a swap."""

    def stop(*_, **__):
        raise Stopped(step)

    if step == "partition deleted":
        monkeypatch.setattr(tables, "_put_in_place", stop)
    else:
        monkeypatch.setattr(tables, step, stop)


STEPS = ["_write_note", "_put_in_place", "partition deleted", "remove_own_path"]


@pytest.mark.parametrize("step", STEPS)
def test_a_stopped_upsert_loses_and_doubles_nothing(spark, scratch, monkeypatch, step):
    table, day = f"{scratch}/trips", "2019-01-0"
    frame = lambda rows: spark.createDataFrame([(k, v, dt.date.fromisoformat(day + str(d))) for k, v, d in rows], "k int, v string, d date")
    first = [(k, "old", k % 3 + 1) for k in range(11)]
    tables.upsert(frame(first), table, ["k"], "d")
    batch = frame([(0, "new", 1), (20, "new", 1)])
    with monkeypatch.context() as patch:
        stop_at(patch, step)
        with pytest.raises(Stopped):
            tables.upsert(batch, table, ["k"], "d")
    if step == "partition deleted":  # as an overwrite does before it moves new files in
        tables.remove_own_path(spark, f"{table}/d={day}1")
    old = {(k, v) for k, v, _ in first}
    new = old - {(0, "old")} | {(0, "new"), (20, "new")}
    found = rows_of(tables.read_stored(spark, table, batch.schema).select("k", "v"))
    assert found == sorted(old if step == "_write_note" else new)
    assert rows_of(tables.upsert(batch, table, ["k"], "d").select("k", "v")) == sorted(new)


@pytest.mark.parametrize("step", STEPS[:2] + STEPS[3:])
def test_a_stopped_rewrite_of_a_whole_table(spark, scratch, monkeypatch, step):
    """The batch has wider numbers, so the stored rows are written anew before it is appended."""
    table = f"{scratch}/raw"
    tables.append_table(spark.createDataFrame([(1,), (2,)], "n int"), table)
    batch = spark.createDataFrame([(3_000_000_000,)], "n bigint")
    with monkeypatch.context() as patch:
        stop_at(patch, step)
        with pytest.raises(Stopped):
            tables.append_table(batch, table)
    if step == "_put_in_place":
        for part in spark.read.parquet(table).inputFiles():
            tables.remove_own_path(spark, part)
    assert rows_of(tables.append_table(batch, table)) == [(1,), (2,), (3_000_000_000,)]


def test_a_window_without_new_rows_is_emptied_after_a_stop(spark, scratch, monkeypatch):
    table, at = f"{scratch}/staging", lambda d: dt.datetime(2019, 1, d, 10)
    rows = spark.createDataFrame([(at(1),), (at(2),)], "t timestamp_ntz")
    tables.rewrite_window(rows, table, "t", "d", dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 3))
    with monkeypatch.context() as patch:
        stop_at(patch, "_put_in_place")
        with pytest.raises(Stopped):
            tables.rewrite_window(rows.limit(0), table, "t", "d", dt.datetime(2019, 1, 2), dt.datetime(2019, 1, 3))
    assert rows_of(tables.read_stored(spark, table, rows.schema).select("t")) == [(at(1),)]
