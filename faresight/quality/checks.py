"""Data-quality checks.

Row-level checks return the offending rows (or offending keys with their
counts) and pass when nothing is returned. :func:`run_checks` evaluates a
list of checks in one Spark job and reports ``(table_name, check, column_name,
failures, status)`` per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.functions.expressions import ntz_literal, wall_micros


class DataTestFailure(RuntimeError):
    """Raised after all checks have been reported when at least one failed."""


def not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Non-NULL key values that occur more than once, with occurrences.

    For a single column NULLs are ignored; for a combination they compare
    equal, as grouping does.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    src = df.where(F.col(cols[0]).isNotNull()) if len(cols) == 1 else df
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Values outside ``values`` (exact comparison) with their row counts; NULL passes."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def relationships(df: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL values of ``col`` missing from ``parent.field``, with row counts.

    Values are counted first (map-side partial aggregation), so the
    anti-join sees one row per distinct value rather than every trip.
    """
    counted = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("failures"))
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return counted.join(keys, counted[col] == keys["__parent_key"], "left_anti")


def relationships_by_role(df: DataFrame, roles: dict[str, str], parent: DataFrame, field: str) -> DataFrame:
    """Foreign-key failures of several columns in one scan: (role, value, failures).

    ``roles`` maps a role name to a column of ``df``. The columns are
    unpivoted into (role, value) pairs, counted per pair (partial
    aggregation on the map side), and the distinct values are anti-joined
    with the parent keys once.
    """
    pairs = ", ".join(f"'{role}', `{col}`" for role, col in roles.items())
    unpivoted = df.selectExpr(f"stack({len(roles)}, {pairs}) AS (role, value)").where(F.col("value").isNotNull())
    counted = unpivoted.groupBy("role", "value").agg(F.count(F.lit(1)).alias("failures"))
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return counted.join(keys, counted["value"] == keys["__parent_key"], "left_anti")


def sign(df: DataFrame, col: str, allow_zero: bool = True) -> DataFrame:
    """Rows below zero (``non_negative``) or at or below zero (``positive``)."""
    return df.where(F.col(col) < 0) if allow_zero else df.where(F.col(col) <= 0)


def not_empty(df: DataFrame) -> DataFrame:
    """One row when the table is empty, none otherwise."""
    return df.agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") == 0)


def freshness(
    sources: dict[str, tuple[DataFrame, str]],
    now: dt.datetime,
    warn_after: dt.timedelta = dt.timedelta(hours=24),
    error_after: dt.timedelta = dt.timedelta(hours=48),
) -> DataFrame:
    """Age of each source's newest timestamp and a pass / warn / error rating.

    ``sources`` maps a source name to (frame, time column). A source with no
    timestamp rates as an error. Each source costs one ``max`` aggregate.
    """
    parts = []
    for name, (df, col) in sources.items():
        parts.append(df.agg(F.max(F.col(col)).cast("timestamp_ntz").alias("max_pickup")).select(
            F.lit(name).alias("source"), "max_pickup"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (wall_micros(ntz_literal(now)) - wall_micros("max_pickup")) / F.lit(3_600_000_000.0)
    warn_h = warn_after.total_seconds() / 3600
    error_h = error_after.total_seconds() / 3600
    return out.withColumn("age_hours", age).withColumn(
        "status",
        F.when(F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") <= warn_h, "pass")
        .when(F.col("age_hours") <= error_h, "warn")
        .otherwise("error"),
    ).select("source", "max_pickup", "age_hours", "status")


def contract(actual: T.StructType, expected: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """Differences between two schemas: (column, expected, actual, problem).

    Names compare exactly, order is ignored; ``problem`` is ``missing``,
    ``extra`` or ``type``. Only the schemas are compared, so no data is read.
    """
    have = {f.name: f.dataType.simpleString() for f in actual.fields}
    want = {f.name: f.dataType.simpleString() for f in expected.fields}
    out = []
    for name, t in want.items():
        if name not in have:
            out.append((name, t, None, "missing"))
        elif have[name] != t:
            out.append((name, t, have[name], "type"))
    for name, t in have.items():
        if name not in want:
            out.append((name, None, t, "extra"))
    return out


CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)


class ContractViolation(RuntimeError):
    """The frame's schema differs from the declared contract; nothing is written."""


def enforce_contract(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Return ``df`` unchanged when its schema matches, else raise before any write."""
    problems = contract(df.schema, expected)
    if problems:
        raise ContractViolation(f"schema does not match its contract: {problems}")
    return df


@dataclass
class Check:
    """A named check: the frame of offending rows and how to count failures."""

    table_name: str
    check: str
    column_name: str | None
    offending: DataFrame
    failures: Column | None = None
    severity: str = "error"

    def count_frame(self) -> DataFrame:
        measure = self.failures if self.failures is not None else F.count(F.lit(1))
        return self.offending.agg(measure.cast("bigint").alias("failures")).select(
            F.lit(self.table_name).alias("table_name"),
            F.lit(self.check).alias("check"),
            F.lit(self.column_name).cast("string").alias("column_name"),
            F.coalesce(F.col("failures"), F.lit(0).cast("bigint")).alias("failures"),
            F.lit(self.severity).alias("severity"),
        )


@dataclass
class RowCounts:
    """Row-level checks of one table counted together in a single scan.

    ``rules`` lists (check name, column, predicate that marks a failing row).
    """

    table_name: str
    frame: DataFrame
    rules: Sequence[tuple[str, str, Column]]
    severity: str = "error"

    def count_frame(self) -> DataFrame:
        counts = self.frame.agg(*[F.count_if(pred).alias(f"c{i}") for i, (_, _, pred) in enumerate(self.rules)])
        triples = ", ".join(f"'{check}', '{col}', c{i}" for i, (check, col, _) in enumerate(self.rules))
        stacked = counts.selectExpr(f"stack({len(self.rules)}, {triples}) AS (check, column_name, failures)")
        return stacked.select(
            F.lit(self.table_name).alias("table_name"),
            F.col("check").cast("string"),
            F.col("column_name").cast("string"),
            F.col("failures").cast("bigint"),
            F.lit(self.severity).alias("severity"),
        )


def not_null_counts(table_name: str, frame: DataFrame, columns: Sequence[str], severity: str = "error") -> RowCounts:
    """Not-NULL checks of several columns of one table, counted in one scan."""
    return RowCounts(table_name, frame, [("not_null", c, F.col(c).isNull()) for c in columns], severity)


def accepted_rule(col: str, values: Sequence) -> tuple[str, str, Column]:
    """Row rule for ``accepted_values``: a non-NULL value outside ``values`` fails."""
    return ("accepted_values", col, F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def run_checks(checks: Sequence[Check | RowCounts]) -> DataFrame:
    """One report row per check: failures and ``pass`` / ``fail`` / ``warn``.

    All checks are evaluated by one Spark job; row-level checks of a table
    given as :class:`RowCounts` share a single scan of it.
    """
    frames = [c.count_frame() for c in checks]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn(
        "status",
        F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail"),
    )


def raise_on_failures(report: DataFrame) -> None:
    failed = report.where(F.col("status") == "fail").collect()
    if failed:
        names = ", ".join(f"{r.table_name}.{r.check}({r.column_name})={r.failures}" for r in failed)
        raise DataTestFailure(f"data tests failed: {names}")
