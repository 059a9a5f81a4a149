"""Drop lines that many documents repeat, and keep them in one document only.

Lines are compared by a hash of their key, never as text. The hashes are dealt out by range and
sorted by hash, document and position, so one pass over the sorted rows sees the first document of
every line and marks the line in all others. What comes back is a bitmap for each document
that loses lines; texts are only cut where someone asks for them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.llm.frames import WorkTables, free_name
from faresight.sources.tables import read_table

#: Space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\f\r"

#: A line with more than this share of all long lines is dealt out in slices of that size.
SLICES = 500


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def long_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``place`` and the 128-bit hash of the key of every line that is long enough."""
    lines = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
        F.posexplode(lines_of(F.col("text"))).alias("place", "line"))
    keys = lines.withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.char_length("line") >= min_chars)
    keys = keys.withColumn("line", lowered(F.col("line")))
    return keys.select("doc_id", "text_key", "place", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("more"))


def slices_of_hot_lines(lines: DataFrame) -> DataFrame:
    """``hot`` (a hash) and ``slices``: at most ``SLICES`` lines, found by a sketch of fixed size."""
    found = lines.agg(F.expr(f"approx_top_k(hash, {SLICES}, {8 * SLICES})").alias("top"), F.count("*").alias("total"))
    top = found.select("total", F.explode("top").alias("top"))
    share = F.ceil(F.col("top.count") * SLICES / F.col("total")).cast("int")
    return top.where(F.col("top.count") * SLICES > F.col("total")).select(F.col("top.item").alias("hot"), share.alias("slices"))


def repeated_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` and ``place`` of every line to drop.

    A line is dropped if its key has ``min_chars`` characters, at least ``min_documents`` ids hold
    it, and its document isn't the one with the largest id among them. Rows with equal ids are one
    document; so are rows without an id, which come before all others.
    """
    work = WorkTables(documents.sparkSession, "line-dedup")
    lines = long_lines(documents, min_chars)
    hot = F.broadcast(slices_of_hot_lines(lines))  # at most SLICES rows
    by_document = F.pmod(F.xxhash64("doc_id"), F.col("slices"))
    dealt = lines.join(hot, F.col("hash") == F.col("hot"), "left").withColumn("slice", by_document).drop("hot", "slices")
    line = Window.partitionBy("hash", "more", "slice")
    streamed = (
        dealt.repartitionByRange("hash", "more", "slice")
        .withColumn("turn", F.dense_rank().over(line.orderBy(F.desc_nulls_last("doc_id"))))
        .withColumn("holders", F.max("turn").over(line)))
    # Whole lines are settled here. Of sliced ones every row stays until their slices are put together.
    marked = work.store(streamed.where(F.col("slice").isNotNull() | ((F.col("turn") > 1) & (F.col("holders") >= min_documents))))
    firsts = marked.where("slice IS NOT NULL AND turn = 1").groupBy("hash", "more", "slice").agg(
        F.max("doc_id").alias("first"), F.max("holders").alias("holders"))
    whole = firsts.groupBy("hash", "more").agg(F.max("first").alias("first"), F.sum("holders").alias("all_holders"))
    sliced = marked.where("slice IS NOT NULL").join(F.broadcast(whole), ["hash", "more"]).where(
        (F.col("all_holders") >= min_documents) & ~F.col("doc_id").eqNullSafe(F.col("first")))
    columns = ["doc_id", "text_key", "place"]
    return marked.where("slice IS NULL").select(*columns).union(sliced.select(*columns))


def keep_bitmaps(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` and ``keep`` of every document that loses lines.

    ``keep`` is a compressed bitmap: it maps the number of each run of 64 lines that loses any to
    its bits, 1 for a line that stays. All other lines stay. ``text_key`` tells apart different
    texts with one id; equal rows share a bitmap.
    """
    dropped = repeated_lines(documents, min_chars, min_documents)
    bit = F.expr("shiftleft(1L, place % 64)")
    words = dropped.groupBy("doc_id", "text_key", F.shiftright("place", 6).alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("doc_id", "text_key").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def with_bitmaps(documents: DataFrame, bitmaps: DataFrame, keep: str) -> DataFrame:
    """``documents`` with the bitmap of each as column ``keep``, null where all lines stay."""
    of_id, of_text = free_name(documents, "of_id"), free_name(documents, "of_text")
    found = bitmaps.select(F.col("doc_id").alias(of_id), F.col("text_key").alias(of_text), F.col("keep").alias(keep))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(of_id)) & (F.xxhash64("text") == F.col(of_text))
    return documents.join(found, same, "left").drop(of_id, of_text)


def kept_text(text: Column, keep: Column) -> Column:
    """The lines that a bitmap keeps, joined by newlines; without any it is empty."""
    stays = lambda line, i: F.lit(1) == F.getbit(F.coalesce(F.element_at(keep, F.shiftright(i, 6)), F.lit(-1)), i % 64)
    whole = F.coalesce(text.cast("string"), F.lit(""))
    return F.when(keep.isNull(), whole).otherwise(F.array_join(F.filter(lines_of(text), stays), "\n"))


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``documents``, all columns unchanged but ``text``, which loses its repeated lines."""
    keep = free_name(documents, "keep")
    found = with_bitmaps(documents, keep_bitmaps(documents, min_chars, min_documents), keep)
    return found.withColumn("text", kept_text(F.col("text"), F.col(keep))).select(*documents.columns)


def line_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, and a digest of what stays of its text."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = with_bitmaps(documents, keep_bitmaps(documents), "keep")
    dropped = F.aggregate(F.map_values("keep"), F.lit(0), lambda n, bits: n + 64 - F.bit_count(bits))
    return found.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept_text(F.col("text"), F.col("keep")), 256).alias("kept_sha256"))
