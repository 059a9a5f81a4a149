"""Toxicity scores by weak supervision.

Many voters look at each document: a list of insults, patterns of abusive writing, and word
beginnings that mark toxic documents among the labelled ones. A generative model estimates from
their votes on all documents, labelled or not, how often each fires on toxic and on clean ones
and how far voters repeat each other. It gives every document a posterior. A linear classifier
on word features learns these posteriors, so it also knows words that no voter covers, and
scores every document.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.frames import WorkTables, filter_batches, map_batches
from faresight.llm.linear import SLOTS, WordScores, fit_logistic, probability
from faresight.sources.tables import read_table

#: Common English insults; each is a voter of its own.
INSULTS = (
    "idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "pathetic", "disgusting", "worthless",
    "imbecile", "dumb", "garbage", "filth", "vermin", "pig", "coward", "freak",
)
#: Patterns of abusive writing; each is a voter of its own.
PATTERNS = tuple(map(re.compile, (
    r"[!?]{3}",  # repeated marks
    r"[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}",  # shouting
    r"[*][a-z]",  # letters hidden by stars
    r"[Yy]ou(?:'re| are|r)? (?:an? |such an? |all )?(?:" + "|".join(INSULTS) + ")",  # insults to the reader
    r"[SsGgDdHh](?:hut up|et lost|o to hell|rop dead|ate you)\b",  # commands and hate
)))
TOXIC_FROM = 0.7
LIMIT_MARGIN = math.log(TOXIC_FROM / (1 - TOXIC_FROM))
WORD = re.compile(r"[^\W\d_]+")
#: Thai to Tibetan, Khmer, and the Chinese and Japanese scripts, which put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u0fff\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
LONGEST_WORD = 40


def slot(feature: str) -> int:
    return xxhash.xxh3_64_intdigest(feature) % SLOTS


def word_features(word: str) -> list[int]:
    """Slots of a word and of its beginnings of three to six letters.

    In a script without spaces, and in a run of letters too long for a word, a word can begin
    at any letter. Such a run gives all its pieces, so each part of it counts.
    """
    unspaced = not word.isascii() and UNSPACED.search(word)
    if not unspaced and len(word) <= LONGEST_WORD:
        return [slot("=" + word), *(slot("^" + word[:n]) for n in range(3, 7) if len(word) >= n)]
    sizes = range(2, 5) if unspaced else range(5, 7)
    pieces = {word[i : i + n] for n in sizes for i in range(len(word) - n + 1)}
    return [slot("=" + word), *sorted(slot("^" + piece) for piece in pieces)]


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def matched_patterns(text: str | None) -> list[int]:
    """The patterns found in a text, numbered after the slots of word features."""
    return [SLOTS + i for i, pattern in enumerate(PATTERNS) if pattern.search(text or "")]


def _pack(values: list[int]) -> bytes:
    return np.array(values, np.int32).tobytes()


def labelled_ids(labels: DataFrame) -> DataFrame:
    """``labelled`` and ``toxic``, one row for each labelled document."""
    return labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        F.col("doc_id").cast("long").alias("labelled")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))


def features_of(documents: DataFrame, chosen: DataFrame) -> list[tuple[np.ndarray, int | None]]:
    """Features and label of the chosen documents (``labelled``, ``toxic``), a bounded number, in the order of ids.

    Of several texts with one id, one is taken.
    """

    def run(batch: pa.RecordBatch) -> dict:
        found = [
            _pack([f for w in distinct_words(t) for f in word_features(w)] + matched_patterns(t))
            for t in batch.column("text").to_pylist()]
        return {"labelled": batch.column("labelled"), "toxic": batch.column("toxic"), "features": pa.array(found, pa.binary())}

    rows = documents.select(F.col("doc_id").cast("long").alias("labelled"), F.col("text").cast("string"))
    rows = rows.join(F.broadcast(chosen), "labelled").select("labelled", "toxic", "text")
    found = map_batches(rows, run, "labelled long, toxic int, features binary").groupBy("labelled", "toxic").agg(
        F.min("features").alias("features"))
    table = sorted(found.toArrow().to_pylist(), key=lambda r: r["labelled"])
    return [(np.frombuffer(r["features"], np.int32), r["toxic"]) for r in table]


def training_rows(documents: DataFrame, marks: DataFrame, most_toxic: int, most_clean: int) -> list:
    """A bounded sample of labelled documents, chosen by hash: features, label and weight."""
    totals = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    draw = lambda toxic, most: marks.where(F.col("toxic") == toxic).orderBy(F.xxhash64("labelled"), "labelled").limit(most)
    kept = {0: min(most_clean, totals.get(0, 0)), 1: min(most_toxic, totals.get(1, 0))}
    sample = features_of(documents, draw(1, most_toxic).union(draw(0, most_clean)))
    return [(features, toxic, totals[toxic] / kept[toxic]) for features, toxic in sample]


def choose_voters(rows: list, most: int = 400) -> np.ndarray:
    """The insults, the patterns, and the features found in toxic documents and hardly in clean ones.

    A group of voters of which one fires whenever the others do becomes a single voter, the one that
    fires most, such as a word's beginnings of several lengths.
    """
    counts, seen = np.zeros((2, SLOTS + len(PATTERNS))), np.zeros(SLOTS + len(PATTERNS), np.int64)
    for features, toxic, weight in rows:
        features = np.unique(features)
        counts[toxic, features] += weight
        seen[features] += toxic
    share = counts / np.maximum(1, [[sum(r[2] for r in rows if r[1] == k)] for k in (0, 1)])
    marked = np.flatnonzero((seen >= 3) & (share[1] > 50 * (share[0] + 1e-5)))
    marked = marked[np.argsort(-share[1, marked], kind="stable")][:most]
    fixed = [slot("=" + w) for w in INSULTS] + [SLOTS + i for i in range(len(PATTERNS))]
    voters = np.unique(np.concatenate([marked, fixed]).astype(np.int64))
    votes = votes_of(rows, voters)
    order = np.argsort(-votes.sum(axis=0), kind="stable")
    order = order[votes.any(axis=0)[order]]
    votes = votes[:, order]
    implied = (votes.T @ votes) / votes.sum(axis=0) >= 0.9  # row fires when column does
    silent = np.setdiff1d(fixed, voters[order])  # they may fire on documents without a label
    return np.concatenate([voters[order][~np.triu(implied, 1).any(axis=0)], silent]).astype(np.int64)


def votes_of(rows: list, voters: np.ndarray) -> np.ndarray:
    return np.array([np.isin(voters, features) for features, *_ in rows], float).reshape(len(rows), len(voters))


class Ballots(dict):
    """The numbers of the voters that fire on a text; remembers them for words of usual length."""

    def __init__(self, voters: np.ndarray, most_words: int = 200_000):
        super().__init__()
        self.number, self.most_words = {v: i for i, v in enumerate(voters.tolist())}, most_words

    def __missing__(self, word: str) -> list[int]:
        found = [self.number[f] for f in word_features(word) if f in self.number]
        if len(word) <= 50:
            if len(self) >= self.most_words:
                self.clear()
            self[word] = found
        return found

    def of(self, text: str | None) -> list[int]:
        fired = {v for word in distinct_words(text) for v in self[word]}
        return sorted(fired.union(self.number[p] for p in matched_patterns(text) if p in self.number))


def cast_votes(documents: DataFrame, voters: np.ndarray) -> DataFrame:
    """``doc_id`` and ``votes``, the voters that fire on each whole text."""
    ballots = Ballots(voters)

    def run(batch: pa.RecordBatch) -> dict:
        found = [ballots.of(t) for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "votes": pa.array(found, pa.list_(pa.int32()))}

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, run, "doc_id long, votes array<int>")


class LabelModel:
    """How likely a document is toxic, from which voters fired on it and from its label, if it has one.

    ``fired`` holds for toxic and for clean documents how often each voter fired on them, and last
    their number. ``say`` is the weight of each voter. A voter that doesn't fire abstains, as most know
    one language only. A label is one more voter, of fixed accuracy,
    that keeps the two classes in place.
    """

    FOR_TOXIC, FOR_CLEAN = math.log(0.99 / 0.001), math.log(0.01 / 0.999)

    def __init__(self, fired: np.ndarray, say: np.ndarray):
        rates = np.clip((fired[:, :-1] + [[0.05], [1e-4]]) / (fired[:, -1:] + 1), 1e-5, 1 - 1e-5)
        toxic, clean = fired[:, -1]
        prior = np.clip((toxic + 1) / (toxic + clean + 20), 1e-4, 0.5)
        self.effect = np.log(rates[0] / rates[1]) * say
        self.base = float(np.log(prior / (1 - prior)))

    def belief(self) -> F.Column:
        """The posterior of a row with ``votes`` and ``toxic`` (null without a label)."""
        effect = F.lit([float(e) for e in self.effect])
        label = F.when(F.col("toxic") == 1, self.FOR_TOXIC).when(F.col("toxic") == 0, self.FOR_CLEAN).otherwise(0.0)
        votes = F.aggregate("votes", F.lit(0.0), lambda total, v: total + effect[v])
        return 1 / (1 + F.exp(-(votes + label + self.base)))

    def posteriors(self, votes: np.ndarray, toxic: np.ndarray | None = None) -> np.ndarray:
        """The same for a matrix of votes."""
        margin = self.base + votes @ self.effect
        if toxic is not None:
            margin = margin + np.where(toxic == 1, self.FOR_TOXIC, self.FOR_CLEAN)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fired_on(ballots: DataFrame, belief: F.Column, voters: int) -> np.ndarray:
    """How often each voter fired on toxic and on clean documents, and last the number of these."""
    voter = F.explode(F.concat("votes", F.array(F.lit(voters))))
    sums = ballots.withColumn("belief", belief).select(voter.alias("voter"), "belief").groupBy("voter").agg(
        F.sum("belief").alias("toxic"), F.sum(1 - F.col("belief")).alias("clean"))
    fired = np.zeros((2, voters + 1))
    for r in sums.collect():  # a row for each voter
        fired[:, r["voter"]] = r["toxic"], r["clean"]
    return fired


def independence(votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The say of each voter: one over the root of its summed correlations with the others.

    Only what the two classes don't explain counts as correlation.
    """
    rest = votes.copy()
    for known in (0, 1):
        if (of := toxic == known).any():
            rest[of] -= np.average(votes[of], axis=0, weights=weight[of])
    rest *= np.sqrt(weight)[:, None]
    spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
    together = (rest.T @ rest) / np.outer(spread, spread)
    return 1 / np.sqrt(np.where(together > 0.2, together, 0).sum(axis=0).clip(1))


def fit_label_model(ballots: DataFrame, say: np.ndarray, rounds: int = 2) -> LabelModel:
    """Expectation-maximisation over all ballots, begun with the labelled ones."""
    model = LabelModel(fired_on(ballots.where("toxic IS NOT NULL"), F.col("toxic").cast("double"), len(say)), say)
    for _ in range(rounds):
        model = LabelModel(fired_on(ballots, model.belief(), len(say)), say)
    return model


def unlabelled_rows(documents: DataFrame, ballots: DataFrame, model: LabelModel, voters: np.ndarray, most: int) -> list:
    """About ``most`` unlabelled documents, chosen by hash, of those likely toxic and of the others.

    Only documents on which a voter fired and whose posterior is clear are taken.
    Features, posterior and weight of each; a document's weight is the number that it stands for.
    """
    likely = F.col("belief") >= 0.5
    free = ballots.where("toxic IS NULL AND doc_id IS NOT NULL AND size(votes) > 0").withColumn("belief", model.belief())
    free = free.where(F.abs(F.col("belief") - 0.5) > 0.45)
    totals = {r["likely"]: r["count"] for r in free.groupBy(likely.alias("likely")).count().collect()}
    if not totals:
        return []
    share = {k: min(1.0, most / totals.get(k, 1)) for k in (True, False)}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = free.where(draw < F.when(likely, share[True]).otherwise(share[False])).select(
        F.col("doc_id").alias("labelled"), F.lit(None).cast("int").alias("toxic")).distinct()
    found = [features for features, _ in features_of(documents, chosen)]
    beliefs = model.posteriors(votes_of([(f,) for f in found], voters))
    return [(f, float(b), 1 / share[bool(b >= 0.5)]) for f, b in zip(found, beliefs)]


def fit(
    documents: DataFrame, labels: DataFrame, most_toxic: int = 2000, most_clean: int = 4000, most_unlabelled: int = 2000
) -> tuple[np.ndarray, float]:
    """Weights and intercept of the classifier.

    The voters are chosen on at most ``most_toxic`` and ``most_clean`` labelled documents. The label
    model learns from the votes on all documents but the held-out third. The classifier learns the
    posteriors of the labelled sample and of about ``most_unlabelled`` others of each class; the toxic
    documents of both have equal weight as a whole. Without any labelled document, the score of every text is one low constant.
    """
    marks = labelled_ids(labels)
    known = training_rows(documents, marks, most_toxic, most_clean)
    if not known:
        return np.zeros(SLOTS, np.float32), -3.0
    voters = choose_voters(known)
    votes, toxic, weight = votes_of(known, voters), np.array([r[1] for r in known]), np.array([r[2] for r in known])
    work, free = WorkTables(documents.sparkSession, "toxicity"), documents.where(~held_out())
    ballots = work.store(cast_votes(free, voters).join(marks, F.col("doc_id") == F.col("labelled"), "left").drop("labelled"))
    model = fit_label_model(ballots, independence(votes, toxic, weight))
    others = unlabelled_rows(free, ballots, model, voters, most_unlabelled)
    work.drop()
    even = weight[toxic == 1].sum() / max(1.0, sum(b * w for _, b, w in others))
    rows = [(f[f < SLOTS], None, w) for f, _, w in known] + [(f[f < SLOTS], None, w * even) for f, _, w in others]
    target = np.concatenate([model.posteriors(votes, toxic), [r[1] for r in others]])
    weight, everyone = np.array([r[2] for r in rows]), np.arange(len(rows))
    weights, intercept = _fit_classifier(rows, target, weight, everyone)
    aside = np.full(len(known), -np.inf)
    for fold in range(3):
        part_weights, part_intercept = _fit_classifier(rows, target, weight, everyone[everyone % 3 != fold])
        for i in range(fold, len(known), 3):
            aside[i] = part_weights[rows[i][0]].sum() + part_intercept
    return weights, intercept + LIMIT_MARGIN - best_cut(aside[target[: len(known)] < 0.5])


def _fit_classifier(rows: list, target: np.ndarray, weight: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, float]:
    rows, target, weight = [rows[i] for i in use], target[use], weight[use]
    telling = telling_features(rows, target)
    return fit_logistic([f[telling[f]] for f, _, _ in rows], target, weight, shrink=1e-6, rounds=500)


def best_cut(clean: np.ndarray, wrong: float = 0.001) -> float:
    """The margin from which a document counts as toxic.

    Of the margins of clean documents that their classifier had not seen, a share of ``wrong``
    may lie above it. It stays between the margins of the probabilities 0.2 and ``TOXIC_FROM``.
    """
    cut = np.quantile(clean, 1 - wrong, method="lower") if len(clean) else LIMIT_MARGIN
    return float(np.clip(cut, math.log(0.2 / 0.8), LIMIT_MARGIN))


def telling_features(rows: list, target: np.ndarray, times: float = 3.0) -> np.ndarray:
    """Flags the features that are ``times`` as common in toxic documents as in clean ones."""
    counts, seen = np.full((2, SLOTS), 1e-9), np.zeros(SLOTS, np.int64)
    for (features, _, weight), toxic in zip(rows, target):
        features = np.unique(features)
        counts[0, features] += weight * (1 - toxic)
        counts[1, features] += weight * toxic
        seen[features] += 1
    total = sum(w * t for (_, _, w), t in zip(rows, target)), sum(w * (1 - t) for (_, _, w), t in zip(rows, target))
    return (seen >= 3) & (counts[1] * total[1] > times * counts[0] * total[0])


def scorer(model: tuple[np.ndarray, float]):
    """A function from texts to scores between 0 and 1."""
    words = WordScores(word_features, model[0])
    return lambda texts: [probability(sum(map(words.__getitem__, distinct_words(t))) + model[1]) for t in texts]


def held_out() -> F.Column:
    """The third of all documents, by checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every whole text.

    Null and empty texts get the score of a text without any known word. Repeated rows get
    equal scores.
    """
    score = scorer(fit(documents, labels.where(~held_out())))

    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "score": pa.array(score(batch.column("text").to_pylist()), pa.float64())}

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def keep_clean(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """The documents whose score stays below the limit, with all their columns."""
    score = scorer(model)
    return filter_batches(documents, lambda batch: [s < TOXIC_FROM for s in score(batch.column("text").to_pylist())])


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    return score_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
