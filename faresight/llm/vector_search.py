"""Nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is put into a leaf. A query visits
leaves best bin first: a priority queue holds the branches seen so far, nearest centre on
top. How many leaves to visit is calibrated on sample queries, widening the visits until the
wanted recall is reached. Spark then joins queries and vectors by leaf and compares exactly.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.llm.frames import WorkTables, map_batches
from faresight.sources.tables import read_table

#: Most vectors, and about the most queries, that one comparison holds in memory.
BLOCK_ROWS = 50_000


class Node(NamedTuple):
    """An inner node: the centres of its children and their places; a negative place is a leaf."""

    centres: np.ndarray
    children: list[int]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, first by their largest component so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def k_means(vectors: np.ndarray, k: int, seed: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centres and each vector's centre."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        own = (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        centres = np.array([vectors[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(k)])
    return centres, (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


class Tree:
    """A k-means tree over unit vectors; ``nodes[0]`` is the root."""

    def __init__(self, sample: np.ndarray, leaf_size: int, branches: int = 8):
        self.nodes: list[Node | None] = []
        self.leaves = 0
        self.root = self._split(sample, max(4, leaf_size), branches)

    def _split(self, vectors: np.ndarray, leaf_size: int, branches: int) -> int:
        if len(vectors) > leaf_size:
            centres, own = k_means(vectors, min(branches, len(vectors) // 2), len(self.nodes))
            used = np.unique(own)
            if len(used) > 1:
                place = len(self.nodes)
                self.nodes.append(None)
                children = [self._split(vectors[own == i], leaf_size, branches) for i in used]
                self.nodes[place] = Node(centres[used], children)
                return place
        self.leaves += 1
        return -self.leaves

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf (from 0) of each vector: the nearest centre at every level."""
        at = np.full(len(vectors), self.root)
        while (inner := np.unique(at[at >= 0])).size:
            for place in inner:
                mine, node = np.flatnonzero(at == place), self.nodes[place]
                near = vectors[mine] @ node.centres.T - (node.centres**2).sum(axis=1) / 2
                at[mine] = np.array(node.children)[near.argmax(axis=1)]
        return -at - 1

    def visit(self, vector: np.ndarray):
        """Leaves in best-bin-first order."""
        queue = [(0.0, self.root)]
        while queue:
            _, place = heapq.heappop(queue)
            if place < 0:
                yield -place - 1
                continue
            node = self.nodes[place]
            for far, child in zip(((node.centres - vector) ** 2).sum(axis=1).tolist(), node.children):
                heapq.heappush(queue, (far, child))


def calibrate(tree: Tree, sample: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """The fewest visits with which sample queries find that share of their ``k`` nearest in the sample."""
    leaf, queries = tree.leaf_of(sample), min(queries, len(sample))
    if len(sample) < 2:
        return 1
    near = sample[:queries] @ sample.T
    near[np.arange(queries), np.arange(queries)] = -2
    best = np.argsort(-near, axis=1)[:, : min(k, len(sample) - 1)]
    needed = np.zeros(tree.leaves + 1)
    for i in range(queries):
        turn = np.zeros(tree.leaves, int)
        for n, place in enumerate(tree.visit(sample[i]), 1):
            turn[place] = n
        np.add.at(needed, turn[leaf[best[i]]], 1)
    return int(np.searchsorted(needed.cumsum() / needed.sum(), recall)) or 1


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared, each once.

    Left out are null vectors, vectors with null or non-finite components, zero vectors, and
    vectors whose length differs from that of most.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.where(
        "vec_id IS NOT NULL AND embedding IS NOT NULL").where(
        F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def nearest(
    vectors: DataFrame, is_query, k: int = 5, recall: float = 0.97, most_sampled: int = 20_000, leaf_rows: int | None = None
) -> DataFrame:
    """The ``k`` nearest other vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on ``id``. Equal scores go to the smaller id. Equal vectors are
    one entry that keeps its ``k + 1`` smallest ids, which is all that a result can name, so
    copies cost nothing. Different vectors under one id stand for themselves: each can be found, and
    each asks its own question. A leaf holds up to ``leaf_rows`` vectors, by default four times the
    root of their number, so that the leaves to visit grow more slowly than the table. The sample
    holds at most ``most_sampled`` vectors.

    Leaves lie side by side in the order of the tree and are cut into blocks of about
    ``BLOCK_ROWS`` vectors. A query comes to a block once, with the leaves that it visits there.
    """
    spark = vectors.sparkSession
    work, lasting = (WorkTables(spark, f"vector-search-{n}") for n in ("work", "result"))
    rows = work.store(usable(vectors))
    first_ids = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    entries = work.store(
        rows.withColumn("n", first_ids).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")).withColumn("entry", F.monotonically_increasing_id()))
    total = entries.count()
    leaf_rows = leaf_rows or max(50, int(4 * total**0.5))
    by_vector = F.xxhash64("vector")
    sample = entries.orderBy(by_vector, "vector").limit(most_sampled).select("vector").toArrow()["vector"]
    sample = unit(_matrix(sample.combine_chunks())) if total else np.zeros((0, 1))
    tree = Tree(sample, max(10, leaf_rows * len(sample) // max(1, total)))
    visits, tree_sent = calibrate(tree, sample, k, recall), spark.sparkContext.broadcast(tree)

    def to_leaf(batch: pa.RecordBatch) -> dict:
        leaf = tree_sent.value.leaf_of(unit(_matrix(batch.column("vector"))))
        return {c: batch.column(c) for c in ("entry", "vector", "first")} | {"leaf": leaf}

    placed = work.store(map_batches(
        entries.select("entry", "vector", F.col("ids")[0].alias("first")), to_leaf,
        "entry long, vector array<double>, first long, leaf long"))
    sizes = np.zeros(tree.leaves, np.int64)
    for r in placed.groupBy("leaf").count().collect():  # one row for each leaf of the bounded tree
        sizes[r["leaf"]] = r["count"]
    starts = np.concatenate([[0], sizes.cumsum()])

    def to_visit(batch: pa.RecordBatch) -> dict:
        owner, blocks, leaves = [], [], []
        for i, vector in enumerate(unit(_matrix(batch.column("vector")))):
            seen, here = 0, {}
            for n, leaf in enumerate(tree_sent.value.visit(vector)):
                if n >= visits and seen > 2 * k:
                    break
                if sizes[leaf]:
                    seen += sizes[leaf]
                    for block in range(starts[leaf] // BLOCK_ROWS, (starts[leaf + 1] - 1) // BLOCK_ROWS + 1):
                        here.setdefault(block, []).append(leaf)
            owner += [i] * len(here)
            blocks += here
            leaves += here.values()
        owner = pa.array(owner, pa.int64())
        return {"query": batch.column("query").take(owner), "vector": batch.column("vector").take(owner),
                "block": pa.array(blocks, pa.int64()), "leaves": pa.array(leaves, pa.list_(pa.int64()))}

    asked = work.store(rows.where(is_query).select(F.col("id").alias("query_id"), "vector").distinct().join(
        entries.select("vector", F.col("entry").alias("query")), "vector").select("query_id", "query"))
    queries = entries.join(asked.select(F.col("query").alias("entry")).distinct(), "entry").select(
        F.col("entry").alias("query"), "vector")
    visited = work.store(map_batches(queries, to_visit, "query long, vector array<double>, block long, leaves array<long>"))
    # Queries meet a block in turns of bounded size; only a block with many visitors is copied for more turns.
    turns = np.ones(starts[-1] // BLOCK_ROWS + 1, np.int64)
    for r in visited.groupBy("block").count().collect():  # one row for each block
        turns[r["block"]] = -(-r["count"] // BLOCK_ROWS)
    turns_of = lambda block: F.element_at(F.lit(turns.tolist()), (block + 1).cast("int"))
    visited = visited.withColumn("turn", F.pmod(F.xxhash64("query"), turns_of(F.col("block"))))
    of_leaf = lambda values: F.element_at(F.lit(values.tolist()), (F.col("leaf") + 1).cast("int"))
    place = of_leaf(starts[:-1]) + F.pmod(F.xxhash64("entry"), of_leaf(np.maximum(1, sizes)))
    blocked = placed.withColumn("block", F.floor(place / BLOCK_ROWS)).withColumn(
        "turn", F.explode(F.sequence(F.lit(0).cast("long"), turns_of(F.col("block")) - 1)))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        """The ``k + 1`` best entries of a block for every query that comes to it."""
        found = {"query": [], "entry": [], "first": [], "score": []}
        if left.num_rows and right.num_rows:
            of, own = (unit(_matrix(t["vector"].combine_chunks())) for t in (left, right))
            ids, entry, first = left["query"].to_numpy(), right["entry"].to_numpy(), right["first"].to_numpy()
            leaves = left["leaves"].combine_chunks()
            guests, visited_leaf = np.repeat(np.arange(len(of)), np.diff(leaves.offsets)), leaves.flatten().to_numpy()
            best = [(np.empty(0), np.empty(0, np.int64))] * len(of)
            for leaf in np.unique(visited_leaf):
                here = np.flatnonzero(right["leaf"].to_numpy() == leaf)
                callers = guests[visited_leaf == leaf]
                for at in range(0, len(callers) if len(here) else 0, 512):
                    some = callers[at : at + 512]
                    for i, row in zip(some, of[some] @ own[here].T):
                        edge = -np.partition(-row, min(k, len(row) - 1))[min(k, len(row) - 1)]
                        near = np.flatnonzero(row >= edge)
                        scores, rows_ = np.concatenate([best[i][0], row[near]]), np.concatenate([best[i][1], here[near]])
                        order = np.lexsort((first[rows_], -scores))[: k + 1]
                        best[i] = scores[order], rows_[order]
            for query, (scores, rows_) in zip(ids, best):
                found["query"] += [query] * len(rows_)
                found["entry"] += entry[rows_].tolist()
                found["first"] += first[rows_].tolist()
                found["score"] += scores.tolist()
        return pa.table({c: pa.array(v, pa.float64() if c == "score" else pa.int64()) for c, v in found.items()})

    hits = visited.groupBy("block", "turn").cogroup(blocked.groupBy("block", "turn")).applyInArrow(
        compare, "query long, entry long, first long, score double")
    # Every entry has an id, so the best k + 1 entries hold the k nearest rows; only theirs are looked up.
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first"))
    hits = hits.withColumn("n", ranked).where(F.col("n") <= k + 1).drop("n", "first")
    found = asked.join(hits, "query").join(entries.select("entry", "ids"), "entry").select(
        "query_id", "query", "entry", "score", F.explode("ids").alias("vec_id"))
    found = found.where((F.col("entry") != F.col("query")) | (F.col("vec_id") != F.col("query_id")))
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    result = lasting.store(found.select("query_id", "rank", "vec_id", "score"))
    work.drop()
    return result


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("id") % 50 == 0)
