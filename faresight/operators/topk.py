"""Top-k and arg-max selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as a bounded per-task heap.

    Spark turns ``orderBy(...).limit(k)`` into ``TakeOrderedAndProject``:
    each task keeps only its best ``k`` rows, so no full sort happens.
    """
    return df.orderBy(*order).limit(k)


def rows_at_max(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """Every row (ties and duplicates included) at the maximum of ``col``.

    The maximum is a one-value aggregate; the second scan filters on it, so
    the predicate reaches the Parquet reader and skips row groups.
    """
    scoped = df if where is None else df.where(where)
    mark = scoped.agg(F.max(col)).first()[0]
    if mark is None:
        return scoped.limit(0)
    return scoped.where(F.col(col) == F.lit(mark))
