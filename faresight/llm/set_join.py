"""Exact Jaccard self-join of documents on word n-grams by partition-and-enumerate signatures.

Two sets that overlap enough differ in few elements. Sets are grouped into bands of nearly
equal size; in a band, the largest possible difference is known. The feature domain is cut
into so many partitions that at least one of them holds at most one of the differences, and
each partition into three parts, of which two must then agree entirely. So every pair that
qualifies shares a signature: the content of two parts of one partition. Pairs that share
one are compared exactly.

Documents with equal sets are one node, so copies cost nothing. Nodes that share a signature
are first compared with the one among them that shares most; what is linked then needs no
further comparison. The other pairs must also pass a bound from small parity sketches.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from faresight.llm.components import components
from faresight.llm.frames import WorkTables, free_name, map_batches
from faresight.sources.tables import read_table

#: Odd 64-bit multipliers that mix hashes; ``MIX`` also weighs a word by its place in an n-gram.
MIX, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * SPREAD
    return x ^ (x >> np.uint64(32))


class Shingles(dict):
    """Hashed word n-grams of texts; remembers the hashes of words of usual length."""

    def __init__(self, words: int, most_words: int = 200_000):
        super().__init__()
        self.n, self.most_words = words, most_words

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 50:
            if len(self) >= self.most_words:
                self.clear()
            self[word] = found
        return found

    def of(self, text: str | None) -> np.ndarray:
        """The distinct n-grams of a text, sorted; a shorter text is one n-gram, an empty one has none."""
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        n = min(self.n, len(words))
        rolled = np.full(len(words) - n + 1, n, np.uint64)
        for i in range(n):
            rolled *= MIX
            rolled += hashes[i : len(words) - n + 1 + i]
        rolled = mixed(rolled)
        rolled.sort()
        first = np.ones(len(rolled), bool)
        np.not_equal(rolled[1:], rolled[:-1], out=first[1:])
        return rolled[first]


def set_key(grams: np.ndarray) -> int | None:
    """One 64-bit number for a whole set, none for the empty set."""
    if not len(grams):
        return None
    return int(mixed(mixed(grams + MIX).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


class Signatures:
    """Signatures that any two sets share whose overlap is at least ``percent`` of their union."""

    def __init__(self, percent: int, largest: int = 1 << 31):
        self.percent, self.starts, self.names = percent, [1], {}
        while self.starts[-1] < largest:
            self.starts.append(self.starts[-1] * 100 // percent + 1)

    def scheme(self, band: int) -> tuple[int, int]:
        """Partitions, and parts of each of which two must agree, for sets of a band and the next."""
        smaller = self.starts[band + 1] - 1
        differ = smaller * (100 - self.percent) // self.percent
        if differ < 4:
            return 1, differ + 2
        return differ // 2 + 1 + differ // 32, 3

    def name(self, band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both parts of every choice of two, and a number for each choice in each partition."""
        if band not in self.names:
            partitions, parts = self.scheme(band)
            one, other = np.array(list(combinations(range(parts), 2))).T
            of = np.arange(partitions, dtype=np.uint64) * np.uint64(64) + np.uint64(band << 40)
            self.names[band] = one, other, mixed(of + np.arange(len(one), dtype=np.uint64)[:, None])
        return self.names[band]

    def of(self, grams: np.ndarray) -> np.ndarray:
        """The signatures of one set. A set also carries those of the band below its own."""
        band = bisect_right(self.starts, len(grams)) - 1
        return np.concatenate([self.within(grams, b) for b in range(max(0, band - 1), band + 1)])

    def within(self, grams: np.ndarray, band: int) -> np.ndarray:
        (partitions, parts), (one, other, name) = self.scheme(band), self.name(band)
        place = mixed(grams ^ np.uint64(band + 1))
        high = place >> np.uint64(32)
        cell = (high % np.uint64(partitions * parts)).astype(np.int64)
        low = np.bincount(cell, place & np.uint64(0xFFFFFFFF), partitions * parts).astype(np.uint64)
        high = np.bincount(cell, high, partitions * parts).astype(np.uint64)
        content = mixed(low * MIX + high).reshape(partitions, parts).T
        # A part is void when nothing fell into it, as every sum of hashes is above zero.
        filled = (low + high > 0).reshape(partitions, parts).T
        found = mixed(mixed(name + content[one]) + content[other])
        holds = filled[one] | filled[other]
        # Spare partitions agree too, so a set with fewer void ones than that is found without them.
        spare = partitions - (smaller_half := (self.starts[band + 1] - 1) * (100 - self.percent) // self.percent // 2) - 1
        if smaller_half and np.count_nonzero(~holds.all(axis=0)) <= spare:
            return found[holds]
        return found.ravel()


def describe(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node`` (equal for equal sets, null for empty ones)."""
    shingles = Shingles(words)

    def run(batch: pa.RecordBatch) -> dict:
        sets = [shingles.of(t) for t in batch.column("text").to_pylist()]
        return {
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "node": pa.array([set_key(s) for s in sets], pa.int64()),
        }

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, run, "doc_id long, n_shingles long, node long")


def signature_rows(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``signature`` and ``node``; copies within a batch are written once."""
    shingles, signatures = Shingles(words), Signatures(percent)

    def run(batch: pa.RecordBatch) -> dict:
        found = {}
        for text in batch.column("text").to_pylist():
            grams = shingles.of(text)
            if len(grams) and (node := set_key(grams)) not in found:
                found[node] = signatures.of(grams).view(np.int64)
        if not found:
            return {"signature": pa.array([], pa.int64()), "node": pa.array([], pa.int64())}
        sizes = [len(s) for s in found.values()]
        return {"signature": np.concatenate(list(found.values())), "node": np.repeat(np.array(list(found), np.int64), sizes)}

    return map_batches(documents.select(F.col("text").cast("string")), run, "signature long, node long")


class Members:
    """A fixed-size bitmap of nodes: says yes to all that were added, and to few others."""

    def __init__(self, nodes: DataFrame, bits: int = 23):
        slots = nodes.select(F.shiftrightunsigned("node", 64 - bits).cast("int").alias("slot")).distinct()
        self.bits, flags = bits, np.zeros(1 << bits, bool)
        for batch in slots.toArrow().to_batches():
            flags[batch.column("slot").to_numpy()] = True
        self.packed = np.packbits(flags)

    def __contains__(self, node: int) -> bool:
        slot = (node & 0xFFFFFFFFFFFFFFFF) >> (64 - self.bits)
        return bool(self.packed[slot >> 3] >> (7 - (slot & 7)) & 1)


def sketch(grams: np.ndarray) -> np.ndarray:
    """512 parity bits. Two sets differ in at least as many elements as their sketches in bits."""
    counts = np.bincount((mixed(grams + SPREAD) >> np.uint64(55)).astype(np.int64), minlength=512)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def may_qualify(left: str, right: str, percent: int) -> Column:
    """False for pairs whose sizes or sketches rule out the overlap; columns are structs of both."""
    n, m = F.col(f"{left}.size"), F.col(f"{right}.size")
    bits = sum(F.bit_count(F.col(f"{left}.sketch")[i].bitwiseXOR(F.col(f"{right}.sketch")[i])) for i in range(8))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * bits <= (100 - percent) * (n + m))


def node_sets(documents: DataFrame, wanted: Members, words: int) -> DataFrame:
    """``node``, ``grams`` (its packed n-grams), ``size`` and ``sketch`` of the wanted nodes, each once."""
    shingles = Shingles(words)
    wanted = documents.sparkSession.sparkContext.broadcast(wanted)

    def run(batch: pa.RecordBatch) -> dict:
        found = {}
        for text in batch.column("text").to_pylist():
            grams = shingles.of(text)
            if len(grams) and (node := set_key(grams)) not in found and node in wanted.value:
                found[node] = grams
        return {
            "node": pa.array(list(found), pa.int64()),
            "grams": pa.array([g.tobytes() for g in found.values()], pa.binary()),
            "size": pa.array([len(g) for g in found.values()], pa.int64()),
            "sketch": pa.array([sketch(g) for g in found.values()], pa.list_(pa.int64())),
        }

    texts = documents.select(F.col("text").cast("string"))
    rows = map_batches(texts, run, "node long, grams binary, size long, sketch array<long>")
    return rows.groupBy("node").agg(*(F.first(c).alias(c) for c in ("grams", "size", "sketch")))


def qualifying(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose sets overlap enough."""

    def run(batch: pa.RecordBatch) -> dict:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):  # read in place, as copies of a batch are large
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                keep.append(False)
                continue
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        keep = pa.array(keep, pa.bool_())
        return {"a": batch.column("a").filter(keep), "b": batch.column("b").filter(keep)}

    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b")
    return map_batches(joined.select("a", "b", "x", "y"), run, "a long, b long")


def linked_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by overlaps of at least ``percent`` of the union.

    Returns ``doc_id``, ``n_shingles``, ``node`` (equal for equal sets), ``component`` (the
    group's own key, its smallest node) and ``component_id``, the smallest ``doc_id`` of the
    group, which groups share where ids are missing or repeated. A text without words (or null) has no set and is its
    own group; repeated rows fall into one group; other columns play no part.
    """
    work, lasting = (WorkTables(documents.sparkSession, f"set-join-{n}") for n in ("work", "result"))
    described = lasting.store(describe(documents, words))
    by_signature = Window.partitionBy("signature")
    shared = work.store(
        signature_rows(documents, words, percent)
        .withColumn("differ", F.min("node").over(by_signature) != F.max("node").over(by_signature))
        .withColumn("met", F.count("*").over(by_signature))
        .where("differ").select("signature", "node", "met"))
    sets = work.store(node_sets(documents, Members(shared.select("node")), words))
    # A few comparisons for each node, with the best connected nodes that it meets most often.
    # The original of many edited copies is such a node, even where the copies don't qualify among each other.
    centre = F.max(F.struct("total", "node")).over(by_signature)
    met = shared.join(shared.groupBy("node").agg(F.sum("met").alias("total")), "node").select(
        "node", centre.alias("centre"))
    often = Window.partitionBy("node").orderBy(F.desc("count"), F.desc("centre"))
    closest = (
        met.where("node != centre.node").groupBy("node", "centre").count()
        .withColumn("n", F.row_number().over(often)).where("n <= 3")
        .select(F.col("node").alias("a"), F.col("centre.node").alias("b")))
    links = work.store(qualifying(closest, sets, percent))
    # Then every pair that shares a signature, isn't connected yet, and may qualify.
    so_far = components(links, work)
    facts = sets.select("node", F.struct("node", "size", "sketch").alias("facts"))
    placed = shared.join(so_far, "node", "left").select(
        "signature", "node", F.coalesce("component", "node").alias("component"))
    open_ = work.store(
        placed.withColumn("differ", F.min("component").over(by_signature) != F.max("component").over(by_signature))
        .where("differ").drop("differ").distinct().join(facts, "node").drop("node"))
    left, right = (open_.select("signature", F.col("component").alias(f"of_{n}"), F.col("facts").alias(n)) for n in "ab")
    rest = left.join(right, (left["signature"] == right["signature"]) & (F.col("of_a") < F.col("of_b")) & may_qualify("a", "b", percent))
    rest = rest.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    found = lasting.store(components(links.union(qualifying(rest, sets, percent)), work))
    work.drop()
    least = described.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least")).join(found, "node", "left")
    least = least.withColumn("component", F.coalesce("component", "node"))
    ids = least.groupBy("component").agg(F.min("least").alias("component_id")).join(least, "component").select(
        F.col("node").alias("of"), "component", "component_id")
    return described.join(ids, F.col("node") == F.col("of"), "left").select(
        "doc_id", "n_shingles", "node", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each linked group, with all its columns: the one with the smallest id.

    Of several rows with that id, one stays. Documents without words are no copies of each
    other and all stay.
    """
    groups = linked_groups(documents, words, percent)
    node, of, of_id, number = (free_name(documents, n) for n in ("node", "of_node", "of_node_id", "copy"))
    columns, shingles = documents.columns, Shingles(words)

    def add_node(batch: pa.RecordBatch) -> dict:
        found = pa.array([set_key(shingles.of(t)) for t in batch.column("text").to_pylist()], pa.int64())
        return {c: batch.column(c) for c in columns} | {node: found}

    keyed = map_batches(documents, add_node, StructType([*documents.schema, StructField(node, LongType())]))
    chosen = groups.where("node IS NOT NULL").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("kept"))
    chosen = chosen.select(F.col("kept.doc_id").alias(of_id), F.col("kept.node").alias(of))
    same = (F.col(node) == F.col(of)) & F.col("doc_id").cast("long").eqNullSafe(F.col(of_id))
    first = F.row_number().over(Window.partitionBy(of, of_id).orderBy(node))
    kept = keyed.where(F.col(node).isNotNull()).join(chosen, same).withColumn(number, first).where(F.col(number) == 1)
    return kept.select(*documents.columns).union(keyed.where(F.col(node).isNull()).select(*documents.columns))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return linked_groups(read_table(spark, sf_dir, "documents"), words=4, percent=85).drop("node", "component")
