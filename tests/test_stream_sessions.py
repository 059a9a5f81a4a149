"""Sessions kept current from pickups that arrive out of order."""

from __future__ import annotations

import datetime as dt
from faresight.streaming.sessions import merge_sessions

SCHEMA = "dispatching_base_num string, pickup_datetime timestamp_ntz"
T = dt.datetime(2019, 1, 1, 10)


def _m(minutes: float) -> dt.datetime:
    return T + dt.timedelta(minutes=minutes)


def test_merge_joins_intervals_at_most_thirty_minutes_apart(spark):
    iv = spark.createDataFrame(
        [("A", _m(0), _m(10), 2), ("A", _m(40), _m(50), 1), ("A", _m(80.01), _m(90), 1)],
        "base string, session_start timestamp_ntz, session_end timestamp_ntz, trips bigint",
    )
    got = sorted(tuple(r) for r in merge_sessions(iv).collect())
    assert got == [("A", _m(0), _m(50), 3), ("A", _m(80.01), _m(90), 1)]
