"""Group spelling variants: words that differ in one letter, each led to its most frequent neighbour.

Near words are found with an index of grams of variable length. A dictionary says which grams are
so frequent that they are extended by the next letter; all others end there. A word splits into
one gram for each place where one can start, and an edit can only change the grams that cover
its place. So two near words share all grams but a few, and it's enough to look up a word's rarest
grams, one more than an edit can change. What meets there is compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.frames import WorkTables, map_batches

#: A run of Latin letters after A-Z are in lower case.
RUN = re.compile("[a-zÀ-ÿ]+")

#: Marks before and after a word, so that its ends are in grams as well.
START, END = "^", "$"


class GramDictionary(NamedTuple):
    """Grams that more than ``most`` places of the vocabulary begin with, and in how many."""

    frequent: dict[str, int]
    longest: int

    def split(self, word: str) -> list[tuple[int, str]]:
        """The gram that starts at each place: the shortest one that isn't frequent, or else the longest possible."""
        text, found = f"{START}{word}{END}", []
        for place in range(len(text) - 1):
            end = place + 2
            while end < len(text) and end - place < self.longest and text[place:end] in self.frequent:
                end += 1
            found.append((place, text[place:end]))
        return found

    def rarest(self, word: str) -> list[tuple[int, str]]:
        """The grams to look up: one more than a single edit can change, rarest first."""
        grams = self.split(word)
        covering = Counter(at for place, gram in grams for at in range(place, place + len(gram)))
        order = sorted(grams, key=lambda g: (self.frequent.get(g[1], 0), g[1], g[0]))
        return order[: max(covering.values()) + 1]


def count_words(documents: DataFrame, min_chars: int, min_count: int) -> DataFrame:
    """``word`` and its number of occurrences ``n``, of all words long and frequent enough."""

    def count(batch: pa.RecordBatch) -> dict:
        found = Counter()
        for text in batch.column("text").to_pylist():
            if text:  # lower() of bytes leaves all but A-Z alone
                found.update(RUN.findall(text.encode().lower().decode()))
        words = [w for w in found if len(w) >= min_chars]
        return {"word": pa.array(words, pa.string()), "n": pa.array([found[w] for w in words], pa.int64())}

    counts = map_batches(documents.select(F.col("text").cast("string").alias("text")), count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def gram_dictionary(words: DataFrame, longest: int = 4, parts: int = 5000) -> GramDictionary:
    """The frequent grams of a vocabulary: those in more than one ``parts``-th of its words, and over 20 places.

    A word holds few grams of each length, so they number a few dozen times ``parts`` at most,
    however large the vocabulary is.
    """
    text = words.select(F.concat(F.lit(START), "word", F.lit(END)).alias("text"))
    starts = text.select("text", F.explode(F.sequence(F.lit(1), F.char_length("text") - 1)).alias("place"))
    grams = starts.select(F.explode(F.array_distinct(F.array(
        *(F.substr("text", "place", F.lit(n)) for n in range(2, longest + 1))))).alias("gram"))
    most = max(20, words.count() // parts)
    frequent = grams.groupBy("gram").count().where(F.col("count") > most)
    return GramDictionary({r["gram"]: r["count"] for r in frequent.collect()}, longest)


def near_words(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """``a``, ``b`` and their counts ``n_a``, ``n_b`` for all words that differ by one letter, each pair once.

    The shared gram lies at the same place in words of one length, and at the same or the next
    one in a word that is longer by a letter; only such grams meet.
    """
    sent = words.sparkSession.sparkContext.broadcast(dictionary)

    def index(batch: pa.RecordBatch) -> dict:
        rows = [(w, n, gram, place, len(w)) for w, n in zip(*(batch.column(c).to_pylist() for c in ("word", "n")))
                for place, gram in sent.value.rarest(w)]
        return dict(zip(("word", "n", "gram", "place", "size"), zip(*rows)))

    grams = map_batches(words, index, "word string, n long, gram string, place long, size long")
    longer = F.array(*(F.struct((F.col("size") + more).alias("size"), (F.col("place") + shift).alias("place"))
                       for more, shift in ((0, 0), (1, 0), (1, 1))))
    asks = grams.select(F.col("word").alias("a"), F.col("n").alias("n_a"), "gram", "size", F.explode(longer).alias("at"))
    asks = asks.select("a", "n_a", "gram", F.col("size").alias("own"), F.col("at.size").alias("size"), F.col("at.place").alias("place"))
    met = asks.join(grams.select(F.col("word").alias("b"), F.col("n").alias("n_b"), "gram", "size", "place"), ["gram", "size", "place"])
    once = (F.col("own") < F.col("size")) | (F.col("a") < F.col("b"))
    return met.where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b").distinct()


def roots_of(forms: DataFrame, work: WorkTables) -> DataFrame:
    """``word`` and ``root``: the last word reached by following ``form``.

    Every round doubles the steps that a word has gone. A form is at least twice as frequent as
    its word, so the longest way has as many steps as the largest count has bits.
    """
    roots = work.store(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = work.store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every word of the texts.

    Words are runs of Latin letters with at least ``min_chars`` letters and ``min_count``
    occurrences; A-Z count as lower case. ``n_near`` words differ from one by a single letter put
    in, left out or replaced. The form is the most frequent of them (of equals the first in code-point
    order) if it occurs at least ``ratio`` times as often, else null. The root is the end of the
    chain of forms. Null and empty texts have no words; other columns play no part.
    """
    if ratio < 2:
        raise ValueError("a ratio below 2 could lead words in a circle")
    work, lasting = (WorkTables(documents.sparkSession, f"spelling-{n}") for n in ("work", "result"))
    words = work.store(count_words(documents, min_chars, min_count))
    pairs = work.store(near_words(words, gram_dictionary(words)))
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a"))
    # The largest count, then the first word: the least of (-count, word).
    best = both.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("minus"), F.col("b").alias("form"))).alias("best"))
    leads = -F.col("best.minus") >= ratio * F.col("n")
    forms = work.store(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.form")).alias("form"), F.when(leads, -F.col("best.minus")).alias("form_n")))
    result = lasting.store(
        forms.join(roots_of(forms, work), "word", "left").withColumn("root", F.coalesce("root", "word")))
    work.drop()
    return result
