"""Scalar column expressions.

Every function returns a :class:`pyspark.sql.Column` built from built-in
functions, so it stays inside whole-stage code generation and never runs
Python per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Vendor codes of the trip records and their published names.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
_INTEGRAL_NAMES = ("tinyint", "smallint", "int", "bigint")
_INT_RANGE = {
    T.ByteType: (-(2**7), 2**7 - 1),
    T.ShortType: (-(2**15), 2**15 - 1),
    T.IntegerType: (-(2**31), 2**31 - 1),
    T.LongType: (-(2**63), 2**63 - 1),
}


def _fail(src: Column, what: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot cast {what}: "), src.cast("string")))


def strict_cast(
    c: str | Column, data_type: T.DataType, what: str = "value", source_type: str | None = None
) -> Column:
    """Cast that fails the job on any value that does not convert.

    Independent of ``spark.sql.ansi.enabled``: a non-NULL input that does
    not convert raises an error naming ``what``. Integer targets accept
    whole numbers in any form (``7``, ``7.0``, ``'7.0'``) and reject
    fractions, NaN and values out of range. ``source_type`` (the input's
    simple type name) selects a cheaper check where the input type allows:
    a range test for integers, a magnitude test for doubles to decimals.
    """
    src = _col(c)
    if isinstance(data_type, _INTEGRAL) and source_type in _INTEGRAL_NAMES:
        lo, hi = _INT_RANGE[type(data_type)]
        return F.when(src.isNull() | src.between(lo, hi), src.cast(data_type)).otherwise(_fail(src, what))
    if isinstance(data_type, T.DecimalType) and source_type in ("double", "float", *_INTEGRAL_NAMES):
        limit = 10.0 ** (data_type.precision - data_type.scale)
        return F.when(src.isNull() | (F.abs(src) < limit), src.cast(data_type)).otherwise(_fail(src, what))
    if isinstance(data_type, _INTEGRAL):
        as_double = src.try_cast("double")
        whole = as_double.isNotNull() & ~F.isnan(as_double) & (as_double == F.floor(as_double))
        converted = F.coalesce(
            F.when(as_double.isNull() | whole, src.try_cast(data_type)),
            F.when(whole, as_double.try_cast(data_type)),
        )
    else:
        converted = src.try_cast(data_type)
    return F.when(src.isNotNull() & converted.isNull(), _fail(src, what)).otherwise(converted)


def safe_int(c: str | Column, source_type: str | None = None) -> Column:
    """Code cast that turns anything but a whole number in int range into NULL.

    Accepts integers, whole doubles and whole-number text such as ``'1.0'``;
    fractional values, NaN, infinities and non-numeric text become NULL.
    For integer inputs (``source_type``) only the range is checked.
    """
    src = _col(c)
    if source_type in _INTEGRAL_NAMES:
        return F.when(src.between(_INT_MIN, _INT_MAX), src.cast("int"))
    as_double = src.try_cast("double")
    ok = (
        as_double.isNotNull()
        & ~F.isnan(as_double)
        & (as_double == F.floor(as_double))
        & (as_double >= F.lit(_INT_MIN))
        & (as_double <= F.lit(_INT_MAX))
    )
    return F.when(ok, as_double.cast("int"))


def null_safe_key(cols: Iterable[str | Column]) -> Column:
    """Injective text encoding of several values; NULL differs from every value.

    Each value is written as ``<length>:<text>``, a NULL as ``~``, and the
    parts are joined by ``|``. Two keys give the same text exactly when
    their values are equal.
    """
    parts = []
    for c in cols:
        s = _col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit("~")))
    return F.concat_ws("|", *parts)


def surrogate_key(cols: Iterable[str | Column]) -> Column:
    """Stable text key (MD5 hex) of the given values, NULL-aware."""
    return F.md5(null_safe_key(cols))


def ntz_literal(value: _dt.datetime | _dt.date | str) -> Column:
    """Wall-clock timestamp literal; parsed from text so no time zone applies."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def _whole_minutes(ts: str | Column) -> Column:
    """Minutes from 1970-01-01 to a wall-clock time, seconds left out."""
    t = _col(ts).cast("timestamp_ntz")
    days = F.datediff(F.to_date(t), F.lit(_dt.date(1970, 1, 1))).cast("bigint")
    return days * 1440 + F.hour(t) * 60 + F.minute(t)


def wall_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 to a wall-clock time.

    Spark's ``timestamp_diff`` would go through the session time zone, where an hour may be
    missing or occur twice; here no time zone takes part.
    """
    seconds = F.date_part(F.lit("SECOND"), _col(ts).cast("timestamp_ntz"))
    return _whole_minutes(ts) * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Signed count of minute boundaries crossed between two wall-clock times.

    10:00:50 to 10:01:10 is 1, the reverse is -1. NULL when either time is
    NULL.
    """
    return _whole_minutes(end) - _whole_minutes(start)


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Elapsed seconds between two wall-clock times, fractional."""
    return (wall_micros(end) - wall_micros(start)) / F.lit(1_000_000.0)


def vendor_name(c: str | Column, names: Mapping[int, str] = VENDOR_NAMES) -> Column:
    """Vendor name for a code; any code outside ``names`` gives NULL."""
    src = _col(c)
    out = None
    for code, name in names.items():
        out = F.when(src == F.lit(code), F.lit(name)) if out is None else out.when(src == F.lit(code), F.lit(name))
    return out


def fill_default(c: str | Column, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def calendar_date(ts: str | Column) -> Column:
    return F.to_date(_col(ts))


def coalesce_columns(df_columns: Iterable[str], alternatives: Iterable[str]) -> Column:
    """First non-NULL of the alternative columns that exist in a frame."""
    present = [a for a in alternatives if a in set(df_columns)]
    if not present:
        return F.lit(None)
    return F.coalesce(*[F.col(a) for a in present]) if len(present) > 1 else F.col(present[0])


def audit_timestamp(now: _dt.datetime | None = None) -> Column:
    """Processing time; a fixed value when given, so runs are reproducible."""
    if now is None:
        return F.localtimestamp()
    return ntz_literal(now)
