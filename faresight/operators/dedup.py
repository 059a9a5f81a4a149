"""Keep one row per key, chosen by an explicit total order.

Written as ``row_number() over (partition by key order by ...) = 1``. Spark
plans this with a partial ``WindowGroupLimit`` on the map side: each task
keeps at most one row per key before the shuffle, so a key holding a large
share of the rows reaches the exchange as one row per task rather than as
all of its rows. The order is total over all columns, so the survivor does
not depend on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the first under ``order``, then ``tie_break``.

    ``order`` lists (column, "asc" | "desc"); NULLs always sort last.
    ``tie_break`` defaults to every non-key column in schema order
    (ascending, NULLs last), which makes the survivor unique up to
    identical rows. NULL keys are equal to each other.
    """
    if tie_break is None:
        used = set(keys) | {c for c, _ in order}
        tie_break = [c for c in df.columns if c not in used]
    sort = [
        F.col(c).desc_nulls_last() if direction == "desc" else F.col(c).asc_nulls_last()
        for c, direction in list(order) + [(t, "asc") for t in tie_break]
    ]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
