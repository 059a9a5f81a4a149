"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each document is measured (symbols, repeated lines, repeated word windows, capitals,
exclamation marks, word length). For each language and rule, cutoffs are tried from
lenient to strict on documents labelled good. A cutoff stands while the exact binomial
test shows, at the corrected level, that it rejects at most its share of good documents;
the first that fails ends the sequence, so no further correction for the number of
cutoffs is due. Among the cutoffs that stand, the one that separates labelled bad from
good documents best is used.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.frames import WorkTables, filter_batches, map_batches
from faresight.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Cutoffs of each rule from lenient to strict; a document above the cutoff is rejected.
RULES = {
    "symbols_per_word": [3.0, 2.0, 1.5, 1.0, 0.75, 0.5, 0.35, 0.25, 0.15, 0.1],
    "exclamations_per_word": [3.0, 2.0, 1.5, 1.0, 0.75, 0.5, 0.35, 0.25, 0.15, 0.1],
    "repeated_lines": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    "repeated_words": [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1],
    "capitals": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "word_length": [40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 13.0],
}

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_exclamations long, n_capitals long"
)


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``MEASURES`` for one text; a null text has none."""
    if not text:
        return (0,) * 8
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    octets = np.frombuffer(raw, np.uint8)
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        text.count("!"),
        int(np.count_nonzero((octets >= 65) & (octets <= 90))),
    )


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    repeated = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= repeated
    return int(covered.sum())


def _ratios(counts) -> dict:
    """Value of each rule from the counts, as columns or numpy arrays alike."""
    words, chars, symbols, dup_lines, repeats, lines, exclamations, capitals = counts
    return {
        "symbols_per_word": symbols / words,
        "exclamations_per_word": exclamations / words,
        "repeated_lines": dup_lines / lines,
        "repeated_words": repeats / words,
        "capitals": capitals / chars,
        "word_length": chars / words,
    }


def _values() -> dict:
    """Value of each rule as a column; null where a document has no words or lines."""
    whole = {"n_words", "word_chars", "n_lines"}
    names = [f.split()[0] for f in MEASURES.split(", ")]
    return _ratios([F.nullif(F.col(n), F.lit(0)) if n in whole else F.col(n) for n in names])


def measure_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the counts of every whole text."""
    names = [f.split()[0] for f in MEASURES.split(", ")]

    def counts(batch: pa.RecordBatch) -> dict:
        found = np.array([measure(t) for t in batch.column("text").to_pylist()], np.int64)
        return {"doc_id": batch.column("doc_id"), "lang": batch.column("lang")} | dict(zip(names, found.T))

    rows = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    return map_batches(rows, counts, f"doc_id long, lang string, {MEASURES}")


def at_most(rejected: int, total: int, limit: float) -> float:
    """Probability of ``rejected`` or fewer among ``total`` when the true share is ``limit``.

    At or below a level, the exact (Clopper-Pearson) upper bound of the share is at most ``limit``.
    """
    log_p, log_q = math.log(limit), math.log1p(-limit)
    if rejected >= total * limit:
        return 1.0
    choose = lambda k: math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
    return min(1.0, sum(math.exp(choose(k) + k * log_p + (total - k) * log_q) for k in range(rejected + 1)))


def base_failed(words, repeats):
    return (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)


def fit_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.1) -> dict:
    """Cutoffs by language: ``{lang: {rule: cutoff}}``.

    With probability ``1 - error``, in no language do the rules together reject more than
    ``risk`` of the good documents that pass the base rule. A language with too few labelled
    documents to show that gets no cutoffs. Spark counts the labelled documents by how many
    cutoffs they exceed; only those counts, a few for each language, reach the driver.
    """
    share = risk / len(RULES)
    least = math.ceil(math.log(error / len(RULES)) / math.log1p(-share))
    marks = labels.where(F.col("quality").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        F.max(F.col("quality").cast("int")).alias("good"))
    joined = measured.where(~base_failed(F.col("n_words"), F.col("n_repeat_words"))).join(
        marks, F.col("doc_id") == F.col("labelled"))
    values = _values()
    level = [
        F.struct(F.lit(rule).alias("rule"), sum((values[rule] > c).cast("int") for c in cutoffs).alias("level"))
        for rule, cutoffs in RULES.items()
    ]
    counts = joined.select("lang", "good", F.explode(F.array(*level)).alias("x")).groupBy("lang", "good", "x.rule", "x.level").count()
    enough = joined.where("good = 1").groupBy(F.col("lang").alias("stratum")).count().where(F.col("count") >= least)
    found = defaultdict(lambda: np.zeros(2, np.int64))
    for r in counts.join(enough.drop("count"), F.col("lang").eqNullSafe(F.col("stratum"))).collect():
        for i in range(r["level"] + 1):
            found[r["lang"], r["rule"], i][int(r["good"] == 1)] += r["count"]
    strata = {key[0] for key in found}
    chosen: dict = {}
    for lang in strata:
        chosen[lang] = {}
        for rule, cutoffs in RULES.items():
            total, best = found[lang, rule, 0][1], 0
            for i, cutoff in enumerate(cutoffs, 1):
                bad, good = found[lang, rule, len(cutoffs) + 1 - i]
                if at_most(int(good), int(total), share) > error / (len(RULES) * len(strata)):
                    break
                if bad - 5 * good > best:
                    best, chosen[lang][rule] = bad - 5 * good, cutoff
    return chosen


def verdicts(measured: DataFrame, cutoffs: dict) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    values = _values()
    rejected = F.lit(False)
    for lang, rules in cutoffs.items():
        for rule, cutoff in rules.items():
            rejected = rejected | (F.col("lang").eqNullSafe(F.lit(lang)) & F.coalesce(values[rule] > cutoff, F.lit(False)))
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)


def keep_good(documents: DataFrame, cutoffs: dict) -> DataFrame:
    """The documents that pass, with all their columns; a null or short text does not pass."""

    def keep(batch: pa.RecordBatch) -> list[bool]:
        out = []
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            counts = measure(text)
            if base_failed(counts[0], counts[4]):
                out.append(False)
                continue
            values = _ratios(counts)
            out.append(not any(values[rule] > c for rule, c in cutoffs.get(lang, {}).items()))
        return out

    return filter_batches(documents, keep)


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document, with cutoffs fitted on ``labels``.

    Null and empty texts count no words and fail the base rule; repeated rows are judged
    one by one; without labels, only the base rule rejects.
    """
    measured = WorkTables(documents.sparkSession, "quality").store(measure_documents(documents))
    return verdicts(measured, fit_cutoffs(measured, labels))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document and say whether the risk-controlled rules keep it."""
    return score_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
