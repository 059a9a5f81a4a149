"""Joins against small lookup tables.

Spark broadcasts a lookup whose size is below its threshold, from the file
sizes when it plans or from what a stage wrote when it runs; a larger one is
joined by a shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_lookup(df: DataFrame, dim: DataFrame, left_key: Column, dim_key: str, take: Mapping[str, str]) -> DataFrame:
    """Left join that adds ``take`` columns (dim name -> output name).

    A NULL or unmatched key gives NULL columns; every input row is kept
    exactly once provided ``dim_key`` is unique in ``dim``.
    """
    side = dim.select(F.col(dim_key).alias("__lk"), *[F.col(k).alias(v) for k, v in take.items()])
    return df.join(side, left_key == side["__lk"], "left").drop("__lk")


def role_lookup(
    df: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: Mapping[str, tuple[str, Mapping[str, str]]],
) -> DataFrame:
    """Join one dimension in several roles, e.g. pickup and drop-off zone.

    ``roles`` maps a role name to (fact key column, {dim column: output}).
    """
    out = df
    for role, (fact_key, take) in roles.items():
        alias = f"__{role}"
        side = dim.select(
            F.col(dim_key).alias(f"{alias}_key"), *[F.col(k).alias(v) for k, v in take.items()]
        )
        out = out.join(side, out[fact_key] == side[f"{alias}_key"], "left").drop(f"{alias}_key")
    return out


def inner_lookup(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, take: Mapping[str, str]) -> DataFrame:
    """Inner join to a lookup: rows without a match drop out."""
    side = dim.select(F.col(dim_key).alias("__ik"), *[F.col(k).alias(v) for k, v in take.items()])
    return df.join(side, df[left_key] == side["__ik"], "inner").drop("__ik")


def semi_lookup(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``."""
    return df.join(keys, list(on), "left_semi")
