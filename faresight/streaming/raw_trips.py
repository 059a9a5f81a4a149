"""Streaming jobs over arriving raw trip files.

Every job reads new files from a landing folder, keeps its source progress
in a checkpoint folder, and leaves its result in a stored table. A restart
resumes from the checkpoint; nothing is counted twice.

Jobs that keep one row per trip hold no streaming state: each micro-batch is
folded into the stored partitions of its pickup dates, which know the batch
that last wrote them. Only the hourly counts are a stateful aggregation. It
has no watermark, because rows that are weeks late must still count, and keeps
one state row per hour and zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.plans.windowed import daily_payment_report, unify_fleet_columns
from faresight.session import remove_own_path
from faresight.sinks.tables import fold_partitions, read_stored, rewrite_dates, upsert


def raw_trip_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of the landing folder as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append each arriving row once to a Parquet table (file sink, exactly once).

    The sink commits files through its own log, and readers of ``table``
    see only committed files, so a restart never duplicates or loses rows.
    """
    _run(stream.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return stream.sparkSession.read.parquet(table)


def _stage_batch(batch: DataFrame, table: str, batch_id: int) -> tuple[DataFrame, str]:
    """Write a micro-batch once to its own folder and read it from there.

    The merge reads the batch several times; staging it computes the
    stateful micro-batch exactly once.
    """
    staged = f"{table.rstrip('/')}__batches/{batch_id}"
    batch.write.mode("overwrite").parquet(staged)
    return batch.sparkSession.read.parquet(staged), staged


def _merge_updates(table: str, keys: list[str], partition_col: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows, staged = _stage_batch(batch, table, batch_id)
        if not rows.isEmpty():
            upsert(rows, table, keys, partition_col)
        remove_own_path(batch.sparkSession, staged)

    return merge


def _stateful(stream_agg: DataFrame, table: str, checkpoint: str, keys: list[str], partition_col: str) -> DataFrame:
    _run(
        stream_agg.writeStream.outputMode("update").foreachBatch(_merge_updates(table, keys, partition_col)),
        checkpoint,
    )
    return stream_agg.sparkSession.read.parquet(table).drop(partition_col)


def _dated(trips: DataFrame) -> DataFrame:
    return trips.withColumn("pickup_date", F.to_date("pickup_datetime"))


def _fold_stream(
    trips: DataFrame,
    table: str,
    checkpoint: str,
    combine: Callable[[DataFrame], DataFrame],
    after: Callable[[SparkSession, list], None] | None = None,
) -> DataFrame:
    """Fold arriving trips into a table by pickup date; ``after`` gets the dates of each micro-batch."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        dates = fold_partitions(batch, batch_id, table, "pickup_date", lambda rows: _dated(combine(rows)), ["pickup_datetime"])
        if after and dates:
            after(batch.sparkSession, dates)

    _run(_dated(trips).writeStream.foreachBatch(fold), checkpoint)
    return read_stored(trips.sparkSession, table, combine(trips).schema).drop("pickup_date", "batch_id")


def _smallest(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the smallest by the ``order`` columns, NULLs last."""
    fields = [x for c in order for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    best = rows.groupBy(*key).agg(F.min(F.struct(*fields)).alias("best"))
    return best.select(*key, *(F.col(f"best.{c}").alias(c) for c in order))


def hourly_zone_counts(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Pickups per hour-aligned window and pickup zone; late rows update their window."""
    trips = unify_fleet_columns(stream).where(F.col("pickup_datetime").isNotNull())
    counts = trips.groupBy(
        F.window("pickup_datetime", "1 hour").alias("w"), F.col("pulocationid").cast("int").alias("pickup_location_id")
    ).agg(F.count(F.lit(1)).alias("trips"))
    shaped = counts.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "pickup_location_id",
        "trips",
        F.to_date(F.col("w.start")).alias("window_date"),
    )
    return _stateful(shaped, table, checkpoint, ["window_start", "pickup_location_id"], "window_date")


DEDUP_KEY = [
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "taxi_type",
    "trip_distance",
    "passenger_count",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
]


def trip_dedup(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Each distinct trip once, with its first extraction time and number of copies."""
    trips = unify_fleet_columns(stream).select(
        *DEDUP_KEY, F.col("extracted_at").alias("first_extracted_at"), F.lit(1).cast("bigint").alias("copies")
    )
    return _fold_stream(
        trips,
        table,
        checkpoint,
        lambda rows: rows.groupBy(*DEDUP_KEY).agg(
            F.min("first_extracted_at").alias("first_extracted_at"), F.sum("copies").alias("copies")
        ),
    )


UPSERT_KEY = ["vendorid", "pickup_datetime", "pulocationid", "service_type"]
UPSERT_ORDER = ["dropoff_datetime", "dolocationid", "trip_distance", "fare_amount", "total_amount"]


def trip_upsert(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """One row per (vendor, pickup, zone, service): the earliest drop-off, then the
    smallest drop-off zone, distance, fare and total (NULLs last)."""
    trips = unify_fleet_columns(stream).where(F.col("vendorid").isNotNull())
    shaped = trips.select(
        F.col("vendorid").cast("int").alias("vendorid"),
        "pickup_datetime",
        F.col("pulocationid").cast("int").alias("pulocationid"),
        F.when(F.col("taxi_type") == "yellow", "Yellow").when(F.col("taxi_type") == "green", "Green").alias("service_type"),
        "dropoff_datetime",
        F.col("dolocationid").cast("int").alias("dolocationid"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
    )
    return _fold_stream(shaped, table, checkpoint, lambda rows: _smallest(rows, UPSERT_KEY, UPSERT_ORDER))


REPORT_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]


def daily_payment_report_stream(
    stream: DataFrame, payments: DataFrame, trips_table: str, report_table: str, checkpoint: str
) -> DataFrame:
    """Keep the daily fleet-by-payment report current while trips arrive.

    Trips are deduplicated across the whole stream: of each trip, the stored
    trips table keeps the smallest fleet, then payment name. Each micro-batch
    recomputes the report only for the dates its trips fall on.
    """
    named = unify_fleet_columns(stream).where(F.col("pickup_datetime").isNotNull())
    lookup = payments.select(F.col("payment_type_id").cast("double").alias("__pid"), "payment_type_name")
    named = named.join(lookup, F.col("payment_type").cast("double") == F.col("__pid"), "left")
    shaped = named.select(
        "pickup_datetime",
        "dropoff_datetime",
        F.col("pulocationid").cast("int").alias("pickup_location_id"),
        F.col("dolocationid").cast("int").alias("dropoff_location_id"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        "taxi_type",
        "payment_type_name",
    )

    def report(spark: SparkSession, dates: list) -> None:
        stored = spark.read.parquet(trips_table).where(F.col("pickup_date").isin(dates))
        rewrite_dates(daily_payment_report(stored), report_table, "trip_date", dates)

    _fold_stream(shaped, trips_table, checkpoint, lambda rows: _smallest(rows, REPORT_KEY, ["taxi_type", "payment_type_name"]), report)
    return stream.sparkSession.read.parquet(report_table).select(
        "trip_date", "taxi_type", "payment_type", "trip_count", "total_fare", "avg_fare"
    )
