"""Prepare a corpus for training: filter by quality and toxicity, drop near copies, mix sources, encode.

Each stage takes all documents that the one before kept, as a table, and the folder of the
input tables. ``run`` applies them in order to ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm import bpe, quality_rules, set_join, source_mixing, toxicity
from faresight.llm.frames import WorkTables
from faresight.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    work = WorkTables(spark, "quality-stage")
    measured = work.store(quality_rules.measure_documents(docs))
    cutoffs = quality_rules.fit_cutoffs(measured, read_table(spark, sf_dir, "labels"))
    work.drop()
    return quality_rules.keep_good(docs, cutoffs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out())
    return toxicity.keep_clean(docs, toxicity.fit(docs, labels))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return set_join.one_of_each_group(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in an order that follows the sources' target weights, with their position in it last."""
    mixed = source_mixing.mix(docs)
    position = mixed.columns[-1]
    return mixed.orderBy(position).select(*docs.columns, position)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, in the mixed order and with the position, as stored files come back in any order."""
    position = docs.columns[-1]
    ordered = docs.select("doc_id", "text", F.col(position).alias("position")).orderBy("position")
    return bpe.encode_documents(ordered, bpe.ship_vocabulary(spark), keep="position")


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", clean_documents),
    ("near duplicates", distinct_documents),
    ("source mixing", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = WorkTables(spark, name.replace(" ", "-")).store(stage(spark, docs, sf_dir))
    return docs
