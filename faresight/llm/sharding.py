"""Place documents into shards by descending a tree of regions, racks and shards.

At each level, every child draws a number from the document's id and the child's name,
scaled by the child's weight, and the smallest draw wins. A child's draws depend on nothing
else, so when weights change, documents move only into or out of the subtrees that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.frames import number_rows
from faresight.sources.tables import read_table

#: A tree is a shard's number, or a dictionary from a child's name to its tree. Shards weigh 1.
Tree = int | dict


def build_tree(shards: int, planned: int = 24, racks: int = 3, shards_of_rack: int = 4) -> Tree:
    """Regions of ``racks`` racks each, filled in order with the ``planned`` shards; all later ones come by ``grow``."""
    if shards > planned:
        return grow(build_tree(shards - 1, planned, racks, shards_of_rack), shards - 1)
    tree: dict = {}
    for shard in range(shards):
        rack = shard // shards_of_rack
        tree.setdefault(f"region {rack // racks}", {}).setdefault(f"rack {rack}", {})[f"shard {shard}"] = shard
    return tree


def grow(tree: dict, shard: int) -> dict:
    """``tree`` with one more shard, in a region of its own.

    No weight inside the old regions changes, so documents move only into the new shard.
    """
    return tree | {f"region of shard {shard}": {f"rack of shard {shard}": {f"shard {shard}": shard}}}


def weight(tree: Tree) -> int:
    return 1 if isinstance(tree, int) else sum(map(weight, tree.values()))


def choose_shard(key: Column, tree: Tree) -> Column:
    """The shard of ``key``: a weighted draw among the children at each level."""
    if isinstance(tree, int):
        return F.lit(tree)
    children = list(tree.items())
    if len(children) == 1:
        return choose_shard(key, children[0][1])
    draws = []
    for i, (name, child) in enumerate(children):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / weight(child)).alias("draw"), F.lit(i).alias("child")))
    won = F.least(*draws)["child"]
    found = choose_shard(key, children[-1][1])
    for i, (_, child) in reversed(list(enumerate(children[:-1]))):
        found = F.when(won == i, choose_shard(key, child)).otherwise(found)
    return found


def place_documents(documents: DataFrame, shards: int = 24, planned: int = 24) -> DataFrame:
    """Shard, slot in the shard, and the shard after growth by one, for every document.

    ``planned`` is the number of shards that the tree was first laid out for. With the same plan, one
    more shard takes documents only into itself. The id alone decides, so repeated ids share a shard; a null id counts as an id of its own.
    A null text has size 8, as an empty one. Slots count from 0 without gaps.
    """
    planned, key = min(planned, shards), F.col("doc_id").cast("long")
    octets = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    placed = documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(octets) + 8).cast("long").alias("size"),
        F.crc32(octets).alias("text_crc32"),
        F.lit("key").alias("law"),
        choose_shard(key, build_tree(shards, planned)).alias("shard"),
        choose_shard(key, build_tree(shards + 1, planned)).alias("grown_shard"),
    )
    return number_rows(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into 24 shards."""
    return place_documents(read_table(spark, sf_dir, "documents"))
