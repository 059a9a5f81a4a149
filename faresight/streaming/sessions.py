"""Dispatch sessions of for-hire bases, kept current while pickups stream in.

A session is a run of one base's pickups with no gap over thirty minutes.
Pickups may arrive in any order, so a micro-batch can extend, join or
split nothing but merge stored sessions: each batch folds its own pickups
into sessions, then merges them with the stored sessions of the bases it
touched. Sessions are merged as intervals with ``session_window`` and a
per-row gap (interval length plus thirty minutes), so an interval joins the
next when the pause between them is at most thirty minutes.

The stored table is partitioned by a hash bucket of the base; a batch
rewrites only the buckets of its bases. Every row carries the id of the
batch that last wrote it. A batch replayed after a failure skips the buckets
that already hold its id and redoes the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.functions.expressions import wall_micros
from faresight.plans.analytics import base_sessions
from faresight.session import path_exists
from faresight.sinks.tables import replace_partitions

GAP_MICROS = 30 * 60 * 1_000_000 + 1
BUCKETS = 64
SESSION_COLUMNS = ("base", "session_start", "session_end", "trips")


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge (base, session_start, session_end, trips) intervals less than or
    exactly thirty minutes apart; trips add up."""
    length = wall_micros("session_end") - wall_micros("session_start")
    gap = F.make_interval(secs=((length + F.lit(GAP_MICROS)) / F.lit(1_000_000)).cast("decimal(18,6)"))
    merged = intervals.groupBy("base", F.session_window("session_start", gap).alias("w")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("trips").cast("bigint").alias("trips"),
    )
    return merged.select(*SESSION_COLUMNS)


def _bucket():
    return F.pmod(F.xxhash64("base"), F.lit(BUCKETS)).cast("int")


def fold_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Merge one micro-batch of staged for-hire rows into the stored sessions."""
    batch.persist()
    try:
        _fold(batch, batch_id, table)
    finally:
        batch.unpersist()


def _fold(batch: DataFrame, batch_id: int, table: str) -> None:
    spark = batch.sparkSession
    exists = path_exists(spark, table)
    new = base_sessions(batch)
    if exists:
        written = spark.read.parquet(table).where(F.col("batch_id") == batch_id).select("bucket").distinct()
        new = new.where(~_bucket().isin([r[0] for r in written.collect()]))
    buckets = [r[0] for r in new.select(_bucket().alias("b")).distinct().collect()]
    if not buckets:
        return
    stamp = F.lit(batch_id).cast("bigint").alias("batch_id")
    if not exists:
        merge_sessions(new).select(*SESSION_COLUMNS, stamp, _bucket().alias("bucket")).write.partitionBy(
            "bucket"
        ).parquet(table)
        return
    stored = spark.read.parquet(table).where(F.col("bucket").isin(buckets))
    bases = new.select("base").distinct()
    untouched = stored.join(bases, "base", "left_anti")
    touched = stored.join(bases, "base", "left_semi").select(*SESSION_COLUMNS)
    merged = merge_sessions(touched.unionByName(new)).select(*SESSION_COLUMNS, stamp, _bucket().alias("bucket"))
    replace_partitions(spark, table, untouched.unionByName(merged), "bucket", buckets)


def session_stream(staged_stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Run the stream of staged for-hire rows to the end; return the sessions."""
    query = (
        staged_stream.writeStream.foreachBatch(lambda b, i: fold_batch(b, i, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    spark = staged_stream.sparkSession
    return spark.read.parquet(table).select(*SESSION_COLUMNS)
