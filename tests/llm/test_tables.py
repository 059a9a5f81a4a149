"""Set join, mixing, sharding, vector search and token files on small invented rows."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from faresight.llm import set_join, sharding, source_mixing, token_files, vector_search
from faresight.llm.components import components
from faresight.llm.frames import WorkTables


def grams(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def brute_force_groups(texts, n, percent):
    sets, parent = [grams(t, n) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                one, other = sorted((root(i), root(j)))
                parent[other] = one
    return [root(i) for i in range(len(texts))]


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80), (2, 50)])
def test_set_join_equals_brute_force(spark, n, percent):
    """Chains of edited copies of every length, exact copies, and unrelated texts that share a passage."""
    rng = random.Random(n)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(500))
    shared, texts = [word() for _ in range(40)], [None, "", " \n", "one", "One", "one two"]
    for length in (5, 7, 9, 12, 20, 33, 60, 120, 400):
        for _ in range(4):
            words = [word() for _ in range(length)]
            for _ in range(9):
                texts.append(" ".join(words))
                for _ in range(rng.randrange(1 + length // 25 + 1)):
                    words[rng.randrange(len(words))] = word()
    texts += [" ".join(shared + [word() for _ in range(30)]) for _ in range(40)] + ["same old text here now"] * 30
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    found = {r.doc_id: r for r in set_join.linked_groups(table, n, percent).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == [len(grams(t, n)) for t in texts]
    expected = brute_force_groups(texts, n, percent)
    assert [found[i].component_id for i in range(len(texts))] == expected
    kept = set_join.one_of_each_group(table, n, percent)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_repeated_ids_keep_one_row(spark):
    table = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "x y"), (2, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.text or "") for r in set_join.one_of_each_group(table).collect())
    assert rows == [(0, "x y"), (1, "a b c d e f"), (2, "")]


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [(None, "a b c d e f"), (None, "g h i j k l"), (None, "g h i j k l"), (3, "m n o p q r"), (3, "s t u v w x")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted(r.text for r in set_join.one_of_each_group(table).collect()) == sorted({t for _, t in texts})


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    work = WorkTables(spark, "test")
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long"), work).collect()}
    assert all(found.get(i, 0) == 0 for i in range(61)) and all(found.get(100 + i, 100) == 100 for i in range(50))
    work.drop()


def test_mixing_stays_within_a_block_of_its_targets(spark):
    weights = {"a": 5, "b": 3, "c": 2}
    sizes = {"a": 700, "b": 433, "c": 20, None: 9}
    rows = [(i, s, 1) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, source string, position int")
    found = source_mixing.mix(table, weights, block_rows=4).orderBy("position_").collect()
    assert [r.position_ for r in found] == list(range(len(rows)))
    assert {r.doc_id for r in found} == set(range(len(rows)))
    assert all(r.release <= r.slot < r.deadline for r in found)
    schedule = source_mixing.Schedule([100] * 3, list(weights.values()), [1] * 3, block_rows=1)
    slots = {s: schedule.place(np.full(100, k), np.zeros(100, int), np.arange(100))[0] for k, s in enumerate(weights)}
    assert sorted(np.concatenate(list(slots.values()))) == list(range(300))
    for now in range(1, 190):
        for s, w in weights.items():
            assert abs((slots[s] < now).sum() - now * w / 10) < 1.02
    ordered = source_mixing.in_mixed_order(table, weights=weights, block_rows=4)
    assert ordered.columns == table.columns and [r.doc_id for r in ordered.collect()] == [r.doc_id for r in found]
    assert source_mixing.mix(table.where("false")).count() == 0


@pytest.mark.parametrize("rows, weights, members", [
    ([95_000, 10_000], [95_000**0.5, 100], [1, 19]), ([60_000, 300], [0.5, 0.5 / 249], [1, 249]),
    ([9000, 7000, 500, 30, 1], [2**0.5, 1, 0.3, 0.01, 1e-4], [1, 2, 3, 400, 5000])])
def test_uneven_weights_hold_over_long_runs(rows, weights, members):
    schedule = source_mixing.Schedule(rows, weights, members, block_rows=1)
    total, slots = np.dot(rows, members), []
    until = int(schedule.times[1])
    for k, n in enumerate(members):
        for member in range(n):
            slot, release, due, position = schedule.place(np.full(rows[k], k), np.full(rows[k], member), np.arange(rows[k]))
            assert (release <= slot).all() and (slot < due).all() and (slot == position).all()
            slots.append(slot)
            if member < 5:
                now = np.arange(until)
                assert np.abs(np.searchsorted(slot, now) - now * weights[k] / np.dot(weights, members)).max() < 1.0001
    assert (np.sort(np.concatenate(slots)) == np.arange(total)).all()


def test_mixing_takes_any_number_of_sources(spark):
    rows = [(i, f"site{i % 1500}" if i % 3 else "big") for i in range(6000)]
    found = source_mixing.mix(spark.createDataFrame(rows, "doc_id long, source string"), block_rows=2).collect()
    assert sorted(r.position for r in found) == sorted(r.doc_id for r in found) == list(range(6000))
    assert all(r.release <= r.slot < r.deadline for r in found)


def test_sharding_moves_rows_only_into_the_new_shard(spark):
    table = spark.createDataFrame([(i if i else None, f"é{i}" if i % 7 else None, 3) for i in range(6000)], "doc_id long, text string, shard int")
    found = sharding.place_documents(table).collect()
    assert all(r.shard == r.grown_shard or r.grown_shard == 24 for r in found)
    assert 150 < sum(r.grown_shard == 24 for r in found) < 340
    sizes, slots = Counter(r.shard for r in found), defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(24)) and max(sizes.values()) < 1.4 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.doc_id: r["size"] for r in found}[8] == 8 + 3
    assert sharding.place_documents(table.where("false")).count() == 0


def test_neighbours_equal_brute_force_on_clusters_and_copies(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 12))
    vectors = centres[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 12))
    vectors[500:1500] = vectors[500]  # a third are copies
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5050, [0.0] * 12, 0), (5100, [float("nan")] * 12, 0), (5150, [None] * 12, 0), (5200, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = defaultdict(dict)
    for r in vector_search.nearest(table, F.col("id") % 50 == 0).collect():
        found[r.query_id][r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 3000, 50)) and all(set(x) == {1, 2, 3, 4, 5} for x in found.values())
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q, own in found.items():
        near = units @ units[q]
        near[q] = -9
        best = np.lexsort((np.arange(3000), -near.round(12)))[:5]
        hits += len(set(best.tolist()) & {v for v, _ in own.values()})
        assert all(abs(s - near[v]) < 1e-12 for v, s in own.values())
    assert hits >= 0.9 * 5 * len(found)
    assert sorted(v for v, _ in found[600].values()) == [500, 501, 502, 503, 504]


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_vectors_return_all_candidates(spark, n):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(n)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("id") % 50 == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(0, i, i) for i in range(1, n)]


def test_token_counts_across_blocks(spark, scratch):
    """Made-up files of ids in which 9 ends a document; one is cut off in the middle."""
    rng = np.random.default_rng(7)
    files = {"a.bin": [3, 3, 9, 9, 1] + [5] * 40 + [9], "b.bin": rng.integers(0, 12, 500).tolist(), "c.bin": [], "d.bin": [4] * 30}
    for name, ids in files.items():
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(np.array(ids, "<u2").tobytes())
    found = {(r.file, r.document): (r.start, r.n_tokens, r.closed) for r in token_files.count_tokens(spark, scratch, 9, block_tokens=8).collect()}
    expected = {}
    for name, ids in files.items():
        start, document = 0, 0
        for i, token in enumerate([*ids, 9]):
            if token == 9 and (i < len(ids) or i > start):
                expected[name, document] = (start, i - start, i < len(ids))
                start, document = i + 1, document + 1
    assert found == expected


@pytest.mark.parametrize("shards, planned", [(24, 24), (25, 24), (26, 24), (9, 9), (10, 9)])
def test_the_shards_after_growth_are_those_of_a_larger_table(spark, shards, planned):
    documents = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    now = {r.doc_id: r for r in sharding.place_documents(documents, shards, planned).collect()}
    larger = {r.doc_id: r.shard for r in sharding.place_documents(documents, shards + 1, planned).collect()}
    assert all(r.grown_shard == larger[i] and larger[i] in (r.shard, shards) for i, r in now.items())
    assert set(larger.values()) == set(range(shards + 1))


def test_token_files_of_one_name_in_two_folders(spark, scratch):
    for name, ids in {"a": [5, 9], "b": [6, 7, 9, 8]}.items():
        (Path(scratch) / name).mkdir()
        (Path(scratch) / name / "part 1").write_bytes(np.array(ids, "<u2").tobytes())
    found = token_files.count_tokens(spark, scratch, 9, block_tokens=2).collect()
    assert {(r.file, r.document, r.n_tokens, r.closed) for r in found} == {
        ("a/part 1", 0, 1, True), ("b/part 1", 0, 2, True), ("b/part 1", 1, 1, False)}


def test_different_vectors_under_one_id_stand_for_themselves(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (1, [0.0, 1.0]), (2, [0.9, 0.5]), (0, [0.0, 2.0])]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") == 0).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == sorted([(1, 1), (2, 2), (3, 0), (4, 1), (1, 1), (2, 2), (3, 1), (4, 0)])


def test_columns_named_like_the_work_columns_stay(spark):
    taken = ("of_source", "of_node_id", "of_node", "source_key", "node", "component", "position")
    table = spark.createDataFrame([(i, f"text {i} of its own", "web") for i in range(4)], "doc_id long, text string, source string")
    table = table.withColumns({c: F.lit(c) for c in taken})
    for found in (set_join.one_of_each_group(table), source_mixing.mix(table)):
        assert found.columns[: len(table.columns)] == table.columns
        assert [tuple(r[c] for c in taken) for r in found.select(*taken).collect()] == [taken] * 4
