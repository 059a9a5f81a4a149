"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.frames import WorkTables


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it: the larger ones, or the others."""
    both = edges.union(edges.select("b", "a")) if large else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = both.join(least, "a")
    moved = linked.where("b > a") if large else linked.select(F.col("a"), F.explode(F.array("a", "b")).alias("b"), "least")
    return moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def components(edges: DataFrame, work: WorkTables) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``(a, b)``.

    Alternates large-star and small-star steps until each node hangs on the smallest node of
    its component. Every step keeps at most as many edges as there were, and a node with very
    many neighbours is reduced to its minimum before the shuffle. The result is one of ``work``'s tables.
    """
    edges = work.store(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        edges = work.store(_star(_star(edges, large=True), large=False))
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
