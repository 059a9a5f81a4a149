"""Document quality by co-training of two views.

One classifier sees the text (shapes of its words), the other the page's metadata (source,
language, length, line layout). Each starts from the labelled documents and, over several
rounds, teaches the other those of all unlabelled documents that it is surest about. Both margins are
then calibrated together on labelled documents kept aside, and every document is scored.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.llm.frames import WorkTables, map_batches
from faresight.llm.linear import SLOTS, fit_logistic, probability
from faresight.sources.tables import read_table

GOOD_FROM = 0.5
VIEWS = ("content", "metadata")
KINDS = str.maketrans({c: "A" if c.isupper() else "a" if c.isalpha() else "0" for c in map(chr, range(0x250)) if c.isalnum()})
RUNS = re.compile(r"(.)\1+")


def slot(feature: str) -> int:
    return xxhash.xxh3_64_intdigest(feature) % SLOTS


def shapes_of(word: str, longest: int = 24, piece: int = 3) -> list[str]:
    """A word with letters, capitals and digits made alike and runs cut to two: ``The***`` is ``Aaa**``.

    A long shape, as of code or of languages without spaces, would hardly occur again. It gives all its
    pieces instead, marked with a blank.
    """
    found = RUNS.sub(r"\1\1", word.translate(KINDS))
    return [found] if len(found) <= longest else [" " + found[i : i + piece] for i in range(0, len(found), piece)]


def content_features(text: str | None) -> list[int]:
    """The shapes in a text, each with how often it occurs among ten."""
    words = (text or "").split()
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    shapes: dict[str, int] = {}
    for word, n in counts.items():
        for found in shapes_of(word):
            shapes[found] = shapes.get(found, 0) + n
    total = sum(shapes.values())
    share = lambda n: min(4, int(math.log2(1 + 10 * n / total)))
    kinds = {slot(f"shape {s} {share(n)}") for s, n in shapes.items()}
    kinds.add(slot(f"distinct {int(10 * len(counts) / len(words)) if words else -1}"))
    return sorted(kinds)


def metadata_features(source: str | None, lang: str | None, text: str | None) -> list[int]:
    """Source, language, and classes of length, lines and line length."""
    text = text or ""
    lines = text.count("\n") + 1
    scale = lambda n: int(2 * math.log2(1 + n))
    return [slot(f"{name} {value}") for name, value in (
        ("source", source), ("lang", lang), ("length", scale(len(text))), ("lines", scale(lines)),
        ("line length", scale(len(text) / lines)), ("layout", (scale(lines), scale(len(text) / lines))))]


def view_table(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``quality`` (null without a label) and the packed features of both views, stored."""
    marks = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        F.col("doc_id").cast("long").alias("marked")).agg(F.max(F.col("quality").cast("int")).alias("quality"))

    def run(batch: pa.RecordBatch) -> dict:
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("source", "lang", "text"))))
        pack = lambda found: pa.array([np.array(f, np.int32).tobytes() for f in found], pa.binary())
        return {"doc_id": batch.column("doc_id"), "content": pack(content_features(text) for *_, text in rows),
                "metadata": pack(metadata_features(*r) for r in rows)}

    rows = documents.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("source", "lang", "text")))
    views = map_batches(rows, run, "doc_id long, content binary, metadata binary")
    return WorkTables(documents.sparkSession, "cotraining").store(
        views.join(marks, F.col("doc_id") == F.col("marked"), "left").drop("marked")
        .withColumn("row", F.monotonically_increasing_id()))


def unpack(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.int32) for x in column]


def margins_of(models: list, views: list) -> np.ndarray:
    """The margin of every document in each view, by view."""
    return np.array([[w[f].sum() + b for f in view] for view, (w, b) in zip(views, models)], float)


def surest(views: DataFrame, models: list, taught: list[set], most: int) -> DataFrame:
    """Of all unlabelled documents, the ``most`` of each class that each view is surest about.

    ``taught`` holds the rows that each view has already learned from the other.
    """
    models = views.sparkSession.sparkContext.broadcast(models)

    def run(batch: pa.RecordBatch) -> dict:
        margins = margins_of(models.value, [unpack(batch.column(v)) for v in VIEWS])
        rows, found = batch.column("row").to_numpy(), []
        for teacher, margin in enumerate(margins):
            at = np.flatnonzero(np.abs(margin) > math.log(0.97 / 0.03))
            at = at[[r not in taught[1 - teacher] for r in rows[at].tolist()]] if len(at) else at
            found.append((np.full(len(at), teacher), at, margin[at]))
        teacher, at, margin = (np.concatenate(x) for x in zip(*found))
        return {"teacher": teacher, "margin": margin} | {c: batch.column(c).take(pa.array(at)) for c in ("row", *VIEWS)}

    free = views.where("quality IS NULL").select("row", *VIEWS)
    sure = map_batches(free, run, "teacher long, margin double, row long, content binary, metadata binary")
    order = Window.partitionBy("teacher", F.col("margin") > 0).orderBy(F.desc(F.abs("margin")), F.xxhash64("row"), "row")
    return sure.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def fit(views: DataFrame, most_labelled: int = 6000, most_taught: int = 300, rounds: int = 4):
    """Both views' weights and how to combine their margins; ``None`` without two classes to learn from.

    Learns from a bounded sample of labelled documents, chosen by hash, and in each round from the
    ``most_taught`` of each class that the other view is surest about among all unlabelled ones.
    """
    rows = views.where("quality IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "row").limit(most_labelled).toArrow()
    quality = np.array(rows.column("quality").to_pylist(), int)
    if not {0, 1} <= set(quality.tolist()):
        return None
    labelled = [unpack(rows.column(v)) for v in VIEWS]
    aside = np.zeros(len(quality), bool)
    for known in (0, 1):
        aside[np.flatnonzero(quality == known)[::3]] = True
    learned = [[view[i] for i in np.flatnonzero(~aside)] for view in labelled]
    target, taught = [quality[~aside].tolist() for _ in VIEWS], [set() for _ in VIEWS]
    for turn in range(rounds + 1):
        models = [fit_logistic(x, np.array(y, float), np.ones(len(y)), shrink=1e-4) for x, y in zip(learned, target)]
        if turn == rounds:
            break
        found = surest(views, models, taught, most_taught).orderBy("teacher", "row").collect()
        for r in found:
            pupil = 1 - r["teacher"]
            learned[pupil].append(np.frombuffer(r[VIEWS[pupil]], np.int32))
            target[pupil].append(int(r["margin"] > 0))
            taught[pupil].add(r["row"])
        if not found:
            break
    return models, combine(margins_of(models, labelled).T[aside], quality[aside])


def combine(margins: np.ndarray, good: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """Weights of the two margins and an intercept, by logistic regression held near the plain mean."""
    x, start = np.column_stack([np.clip(margins, -20, 20), np.ones(len(margins))]), np.array([0.5, 0.5, 0.0])
    w, step = start.copy(), 4 / (np.linalg.norm(x, 2) ** 2 + 4)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= step * (x.T @ (p - good) + (w - start))
    return w


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the calibrated ``score`` (1 is good), both views' margins, and ``kept``.

    A null text counts as empty and a null source or language as a value of its own. Without
    labels of both classes every score is one half and every document is kept.
    """
    views = view_table(documents, labels)
    model = fit(views)
    names = ("score", "content_margin", "metadata_margin")

    def run(batch: pa.RecordBatch) -> dict:
        if model is None:
            found = np.tile([[0.5], [0.0], [0.0]], batch.num_rows)
        else:
            both = margins_of(model[0], [unpack(batch.column(v)) for v in VIEWS])
            found = [[probability(m) for m in model[1][:2] @ np.clip(both, -20, 20) + model[1][2]], *both]
        return {"doc_id": batch.column("doc_id")} | dict(zip(names, found))

    scored = map_batches(views.select("doc_id", *VIEWS), run, "doc_id long, score double, content_margin double, metadata_margin double")
    return scored.withColumn("kept", F.col("score") >= GOOD_FROM)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality from its text and its metadata."""
    return score_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
