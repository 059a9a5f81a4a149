"""Interleave the documents of many sources to target weights by proportional-fair scheduling.

Documents of a source form blocks. If all sources ran at once, each at the speed of its
weight, block ``i`` of a source would begin and end at certain times; it may run from the slot
of its begin on and is due by that of its end. Earliest deadline first then keeps every source
within one block of its target share at any time, however long the run. When a source is used
up, the others go on by their weights. Sources of equal size and weight have equal times and
are planned together.
"""

from __future__ import annotations

from array import array
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from faresight.llm.frames import free_name, map_batches, number_rows
from faresight.sources.tables import read_table

#: Times this close to a whole slot count as that slot.
CLOSE = 1e-6


class Schedule:
    """The slots of all blocks, for kinds of sources given by their rows, weight and number of members."""

    def __init__(self, rows, weight, members, block_rows: int):
        self.rows, self.members = np.asarray(rows, np.int64), np.asarray(members, np.int64)
        self.weight, self.block_rows = np.asarray(weight, float), block_rows
        self.blocks = -(-self.rows // block_rows)
        self.first = np.cumsum(self.blocks * self.members) - self.blocks * self.members
        # Each source has had ``turns`` times its weight at ``times``; between these points no source is used up.
        used_up = self.blocks / self.weight
        order = np.argsort(used_up)
        speed = np.cumsum((self.weight * self.members)[order][::-1])[::-1]
        self.turns = np.concatenate([[0.0], used_up[order]])
        self.times = np.concatenate([[0.0], np.cumsum(np.diff(self.turns) * speed)])
        self.run_first, self.run_slot, self.run_row = self.plan()

    def window(self, kind: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slots from which on and before which blocks run."""
        begin, end = (np.interp((block + n) / self.weight[kind], self.turns, self.times) for n in (0, 1))
        return np.floor(begin + CLOSE).astype(np.int64), np.ceil(end - CLOSE).astype(np.int64)

    def rows_in(self, kind: np.ndarray, block: np.ndarray) -> np.ndarray:
        return np.minimum(self.block_rows, self.rows[kind] - block * self.block_rows)

    def plan(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of members that follow each other: the first one's block, slot and row in the mix."""
        kind = np.repeat(np.arange(len(self.rows)), self.blocks)
        block = np.arange(len(kind)) - np.repeat(np.cumsum(self.blocks) - self.blocks, self.blocks)
        release, due = self.window(kind, block)
        order = np.argsort(release, kind="stable")
        coming, release, due, members = array("q", order), array("q", release[order]), array("q", due), array("q", self.members[kind])
        ready, of, member, slot, now, at = [], array("q"), array("q"), array("q"), 0, 0
        while ready or at < len(coming):
            while at < len(coming) and release[at] <= now:
                heappush(ready, (due[coming[at]], coming[at], 0))
                at += 1
            end, k, done = ready[0]
            n = members[k] - done if at == len(coming) else min(members[k] - done, release[at] - now)
            of.append(k), member.append(done), slot.append(now)
            now += n
            if done + n == members[k]:
                heappop(ready)
            else:
                heapreplace(ready, (end, k, done + n))
        of, member, slot = (np.array(x, np.int64) for x in (of, member, slot))
        kind, block = kind[of], block[of]
        rows = np.diff(slot, append=now) * self.rows_in(kind, block)
        first = self.first[kind] + block * self.members[kind] + member
        order = np.argsort(first)
        return first[order], slot[order], (np.cumsum(rows) - rows)[order]

    def place(self, kind: np.ndarray, member: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, ...]:
        """Slot, release and deadline of the block of each row of a source, and the row's position."""
        block = row // self.block_rows
        number = self.first[kind] + block * self.members[kind] + member
        run = np.searchsorted(self.run_first, number, side="right") - 1
        ahead = number - self.run_first[run]
        position = self.run_row[run] + ahead * self.rows_in(kind, block) + row % self.block_rows
        return self.run_slot[run] + ahead, *self.window(kind, block), position


def weighted_sources(documents: DataFrame, key: str, weights: dict | None, power: float = 0.5) -> DataFrame:
    """``source``, ``rows`` and ``weight`` of every source.

    Without ``weights``, they grow with a power of the size, so small sources count for more
    than their size. A weight of zero lets a source wait for all others.
    """
    sizes = documents.groupBy(F.col(key).alias("source")).agg(F.count("*").alias("rows"))
    if not weights:
        return sizes.withColumn("weight", F.pow("rows", F.lit(power)))
    least = (max(weights.values()) or 1) * 1e-9
    given = [(s, float(max(w, least))) for s, w in weights.items()]
    named = documents.sparkSession.createDataFrame(given, "name string, weight double")
    return sizes.join(named, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "rows", F.coalesce("weight", F.lit(min(w for _, w in given))).alias("weight"))


def mix(documents: DataFrame, weights: dict | None = None, block_rows: int = 64) -> DataFrame:
    """``documents`` with ``slot``, ``release`` and ``deadline`` of their block and their ``position``.

    Every row appears once; ordering by ``position`` gives the mixed corpus. ``weights`` names
    the target weight of every source (a missing one counts as the smallest given); without
    it, they follow the square root of the sizes. Documents without a source are a source of
    their own. The new columns get an underscore where a name is taken. Only how many
    sources there are of each size and weight reaches the driver, which plans one entry for each of their blocks.
    """
    spark = documents.sparkSession
    key, number, kind, member, of_source = (
        free_name(documents, n) for n in ("source_key", "number", "kind", "member", "of_source"))
    keyed = documents.withColumn(key, F.col("source").cast("string"))
    sources = weighted_sources(keyed, key, weights)
    kinds = [(r["rows"], r["weight"], r["count"]) for r in sources.groupBy("rows", "weight").count().collect()]
    kinds.sort()
    schedule = spark.sparkContext.broadcast(Schedule(*(np.array(kinds).reshape(-1, 3).T), block_rows))
    numbers = spark.createDataFrame([(*x[:2], k) for k, x in enumerate(kinds)], f"rows long, weight double, {kind} long")
    members = number_rows(sources.join(numbers, ["rows", "weight"]), kind, member).select(F.col("source").alias(of_source), kind, member)
    placed = number_rows(keyed, key, number).join(members, F.col(key).eqNullSafe(F.col(of_source)))
    columns, names = documents.columns, [free_name(documents, n) for n in ("slot", "release", "deadline", "position")]

    def run(batch: pa.RecordBatch) -> dict:
        found = schedule.value.place(*(batch.column(c).to_numpy() for c in (kind, member, number)))
        return {c: batch.column(c) for c in columns} | dict(zip(names, found))

    return map_batches(
        placed.select(*columns, kind, member, number), run,
        StructType([*documents.schema, *(StructField(n, LongType()) for n in names)]))


def in_mixed_order(documents: DataFrame, **options) -> DataFrame:
    """The documents with their own columns only, stored order being the mixed order."""
    mixed = mix(documents, **options)
    position = mixed.columns[-1]
    return mixed.orderBy(position).select(*documents.columns)


def mixing_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document stands in a corpus mixed from its sources."""
    return mix(read_table(spark, sf_dir, "documents").select("doc_id", "source"))
