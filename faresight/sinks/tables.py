"""Stored Parquet tables and their maintenance.

Plain Parquet has no transaction log, so updates work partition by
partition. The affected partitions are first computed into a complete copy
beside the table, in ``{path}-swaps``, and named in a small log there. Only
then does a dynamic partition overwrite put them into place, which leaves every
other partition untouched. A run may stop at any moment: before the log entry
the table is as it was, and after it the next reader or writer finishes the
swap from the copy. Tables are meant for one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.functions.expressions import ntz_literal
from faresight.session import hadoop_fs, path_exists, remove_own_path
from faresight.sources.files import common_type, exact_cast


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query; it is evaluated again on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the table has any file or partition; one stored without rows may have none.

    A swap that a stopped run left behind is finished first.
    """
    finish_swaps(spark, path)
    if not path_exists(spark, path):
        return False
    fs, folder = hadoop_fs(spark, path)
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(folder))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table; without any file yet, no rows of the given schema."""
    if table_exists(spark, path):
        return spark.read.option("mergeSchema", True).parquet(path)
    return spark.createDataFrame([], schema)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` in place of the table's old contents and read it back."""
    # Static, whatever the session says: a partition without new rows must go too.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_stored(df.sparkSession, path, df.schema)


def align_to(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``df`` in a target's column order and types; absent columns are NULL."""
    came = {n.lower(): t for n, t in df.dtypes}
    return df.select(*[
        (exact_cast(F.col(n), came[n.lower()], t) if n.lower() in came else F.lit(None).cast(t)).alias(n) for n, t in columns])


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Append a batch, matched to the stored table's columns by name.

    The first append creates the table. A column the batch lacks is NULL, and
    so is a new column in the stored rows. Values are never cast to a narrower
    type: where the batch has the wider one, the stored table is rewritten
    with it first. Appending the same batch twice stores it twice, by design.
    """
    spark = df.sparkSession
    batch = df
    if table_exists(spark, path):
        stored = spark.read.option("mergeSchema", True).parquet(path)
        came = {n.lower(): t for n, t in df.dtypes}
        kept = [(n, t if n in partition_by else common_type([t, came.get(n.lower(), t)])) for n, t in stored.dtypes]
        if kept != stored.dtypes:
            swap_in(align_to(stored, kept), path, partition_by, whole=True)
        have = {n.lower() for n, _ in kept}
        batch = align_to(df, kept + [(n, t) for n, t in df.dtypes if n.lower() not in have])
    writer = batch.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_stored(spark, path, batch.schema)


def _write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that exists as a whole or not at all."""
    fs, target = hadoop_fs(spark, path)
    draft = hadoop_fs(spark, f"{path}.draft")[1]
    out = fs.create(draft, True)
    out.write(text.encode())
    out.close()
    fs.rename(draft, target)


def _read_note(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.option("wholetext", True).text(path).first()[0])


def swap_in(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), whole: bool = False, emptied: Callable[[DataFrame], list[str]] | None = None
) -> None:
    """Put ``rows`` in place of the partitions that they belong to, or with ``whole`` of the entire table.

    They may be computed from the table itself. ``emptied`` names, from the stored copy, the folders of
    partitions that end up without rows.
    """
    spark = rows.sparkSession
    swap = f"{path.rstrip('/')}-swaps/{uuid.uuid4().hex[:12]}"
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    writer.parquet(f"{swap}/copy")
    # Read back with partition columns last, as they are not in the files.
    layout = sorted(rows.schema.fields, key=lambda f: f.name in partition_by)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in layout])
    note = {"schema": schema.jsonValue(), "partition_by": list(partition_by), "whole": whole, "emptied": []}
    if emptied:
        note["emptied"] = emptied(spark.read.schema(schema).parquet(f"{swap}/copy"))
    _write_note(spark, f"{swap}/ready", json.dumps(note))
    _put_in_place(spark, path, swap)
    remove_own_path(spark, swap)


def _put_in_place(spark: SparkSession, path: str, swap: str) -> None:
    """Overwrite the table's partitions from a complete copy; doing so again changes nothing."""
    note = _read_note(spark, f"{swap}/ready")
    schema = T.StructType.fromJson(note["schema"])
    writer = spark.read.schema(schema).parquet(f"{swap}/copy").write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "static" if note["whole"] else "dynamic")
    (writer.partitionBy(*note["partition_by"]) if note["partition_by"] else writer).parquet(path)
    in_files = T.StructType([f for f in schema.fields if f.name not in note["partition_by"]])
    for folder in note["emptied"]:
        spark.createDataFrame([], in_files).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def finish_swaps(spark: SparkSession, path: str) -> None:
    """Finish what a stopped run had begun to put into place.

    Its copy stays, marked as done, since only the run that wrote a folder removes it.
    """
    log = f"{path.rstrip('/')}-swaps"
    if not path_exists(spark, log):
        return
    fs, folder = hadoop_fs(spark, log)
    for swap in sorted(fs.listStatus(folder), key=lambda s: s.getModificationTime()):
        swap = f"{log}/{swap.getPath().getName()}"
        if path_exists(spark, f"{swap}/ready") and not path_exists(spark, f"{swap}/done"):
            _put_in_place(spark, path, swap)
            _write_note(spark, f"{swap}/done", "{}")


def replace_partitions(
    spark: SparkSession,
    path: str,
    combined: DataFrame,
    partition_col: str,
    affected: Iterable,
    sort_within: Sequence[str] = (),
) -> None:
    """Replace the ``affected`` partitions of ``path`` by ``combined``."""
    # Range partitioning on (partition value, a finer column) spreads a date
    # that holds many rows over several tasks and files.
    finer = list(sort_within) or [c for c in combined.columns if c != partition_col][:1]
    data = combined.repartitionByRange(partition_col, *finer).sortWithinPartitions(partition_col, *finer)

    def emptied(copy: DataFrame) -> list[str]:
        present = {r[0] for r in copy.select(F.col(partition_col).cast("string")).distinct().collect()}
        gone = [v for v in affected if (None if v is None else str(v)) not in present]
        folders = [_partition_dir(path, partition_col, v) for v in gone]
        return [f.rsplit("/", 1)[1] for f in folders if path_exists(spark, f)]

    swap_in(data, path, [partition_col], emptied=emptied)


def _partition_dir(path: str, partition_col: str, value) -> str:
    text = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
    return f"{path.rstrip('/')}/{partition_col}={text}"


def _read_partitions(spark: SparkSession, path: str, partition_col: str, values: Iterable, kind: T.DataType) -> DataFrame | None:
    """The table's rows with these partition values, or ``None`` if it has no such partition.

    Only their folders are listed and only their files' schemas merged, however many partitions the table has.
    """
    folders = [f for v in values if path_exists(spark, f := _partition_dir(path, partition_col, v))]
    if not folders:
        return None
    found = spark.read.option("mergeSchema", True).option("basePath", path).parquet(*folders)
    return found.withColumn(partition_col, F.col(partition_col).cast(kind))


def _write_new_partitions(rows: DataFrame, path: str, partition_col: str, sort_within: Sequence[str] = ()) -> None:
    """Add partitions that do not exist yet; the table is not read, so no staging copy is needed."""
    finer = list(sort_within) or [c for c in rows.columns if c != partition_col][:1]
    (
        rows.repartitionByRange(partition_col, *finer)
        .sortWithinPartitions(partition_col, *finer)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def _as_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` in the stored table's column order; a column that the table lacks is an error, not a loss."""
    if unknown := set(rows.columns) - set(stored.columns):
        raise ValueError(f"the stored table has no columns {sorted(unknown)}")
    return rows.select(*stored.columns)


def window_dates(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    """Calendar dates touched by the half-open window ``[start, end)``."""
    last = (end - dt.timedelta(microseconds=1)).date()
    out, d = [], start.date()
    while d <= last:
        out.append(d)
        d += dt.timedelta(days=1)
    return out


def rewrite_window(
    new_rows: DataFrame,
    path: str,
    ts_col: str,
    partition_col: str,
    start: dt.datetime,
    end: dt.datetime,
) -> DataFrame:
    """Delete the table's rows with ``start <= ts_col < end``, insert ``new_rows``.

    ``partition_col`` must be the calendar date of ``ts_col``; only the
    partitions of dates the window touches are read and rewritten. Rows of
    those dates outside the window, and rows with a NULL time, are kept.
    New rows outside the window are rejected.
    """
    spark = new_rows.sparkSession
    lo, hi = ntz_literal(start), ntz_literal(end)
    in_window = (F.col(ts_col) >= lo) & (F.col(ts_col) < hi)
    # Checked while the rows are written, so the batch is computed only once.
    guarded = F.when(
        ~in_window | F.col(ts_col).isNull(),
        F.raise_error(F.lit(f"new rows fall outside the window [{start}, {end})")),
    ).otherwise(F.col(ts_col))
    batch = new_rows.withColumn(ts_col, guarded).withColumn(partition_col, F.to_date(F.col(ts_col)))
    if not table_exists(spark, path):
        _write_new_partitions(batch, path, partition_col, [ts_col])
        return read_stored(spark, path, batch.schema)
    dates = window_dates(start, end)
    old = _read_partitions(spark, path, partition_col, dates, T.DateType())
    if old is None:
        _write_new_partitions(_as_stored(batch, spark.read.parquet(path)), path, partition_col, [ts_col])
        return spark.read.parquet(path)
    kept = old.where(~in_window | F.col(ts_col).isNull())
    combined = kept.unionByName(_as_stored(batch, old))
    replace_partitions(spark, path, combined, partition_col, dates, [ts_col])
    return spark.read.parquet(path)


def rewrite_dates(
    new_rows: DataFrame,
    path: str,
    date_col: str,
    dates: Sequence[dt.date],
) -> DataFrame:
    """Replace all rows of the given dates (the table is partitioned by ``date_col``)."""
    spark = new_rows.sparkSession
    guarded = F.when(
        ~F.col(date_col).isin(list(dates)) | F.col(date_col).isNull(),
        F.raise_error(F.lit("new rows fall outside the dates being replaced")),
    ).otherwise(F.col(date_col))
    new_rows = new_rows.withColumn(date_col, guarded)
    if not table_exists(spark, path):
        _write_new_partitions(new_rows, path, date_col)
        return read_stored(spark, path, new_rows.schema)
    old = _read_partitions(spark, path, date_col, dates, T.DateType())
    if old is None:
        _write_new_partitions(_as_stored(new_rows, spark.read.parquet(path)), path, date_col)
        return spark.read.parquet(path)
    replace_partitions(spark, path, _as_stored(new_rows, old), date_col, dates)
    return spark.read.parquet(path)


def upsert(
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
    sort_within: Sequence[str] = (),
) -> DataFrame:
    """Merge ``batch`` into the table: rows with a matching key are replaced.

    Keys must be unique in the batch, and a key must always fall into the
    same partition (the partition value is derived from the key). Only the
    partitions the batch touches are read and rewritten. New batch columns
    are added to the table, NULL in old rows; no column is removed.
    """
    spark = batch.sparkSession
    if not table_exists(spark, path):
        _write_new_partitions(batch, path, partition_col, sort_within or list(keys)[:1])
        return read_stored(spark, path, batch.schema)
    affected = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not affected:
        return spark.read.option("mergeSchema", "true").parquet(path)
    old = _read_partitions(spark, path, partition_col, affected, batch.schema[partition_col].dataType)
    if old is None:
        _write_new_partitions(batch, path, partition_col, sort_within or list(keys)[:1])
        return spark.read.option("mergeSchema", "true").parquet(path)
    kept = _anti_null_safe(old, batch.select(*keys), keys)
    combined = kept.unionByName(batch, allowMissingColumns=True)
    replace_partitions(spark, path, combined, partition_col, affected, sort_within)
    return spark.read.option("mergeSchema", "true").parquet(path)


def one_of(col: str | Column, values: Iterable) -> Column:
    """Whether a column holds one of the values, of which one may be ``None``; never NULL."""
    col = F.col(col) if isinstance(col, str) else col
    found = col.isNotNull() & col.isin([v for v in values if v is not None])
    return found | col.isNull() if None in values else found


def fold_partitions(
    batch: DataFrame,
    batch_id: int,
    path: str,
    partition_col: str,
    combine: Callable[[DataFrame], DataFrame],
    sort_within: Sequence[str] = (),
) -> list:
    """Fold one micro-batch of a stream into the stored partitions that it touches.

    ``combine`` reduces stored and new rows together to the rows to store. These
    carry the id of the batch that wrote them: a batch replayed after a failure
    skips the partitions that already hold its id and redoes the others, so even
    counts stay right. Returns the values of all partitions touched.
    """
    spark = batch.sparkSession
    batch.persist()
    try:
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
        stamp = F.lit(batch_id).cast("bigint")
        if not table_exists(spark, path):
            if touched:
                _write_new_partitions(combine(batch).withColumn("batch_id", stamp), path, partition_col, sort_within)
            return touched
        stored = spark.read.parquet(path).where(one_of(partition_col, touched))
        done = {r[0] for r in stored.where(F.col("batch_id") == stamp).select(partition_col).distinct().collect()}
        if pending := [v for v in touched if v not in done]:
            rows = batch.unionByName(stored.drop("batch_id")).where(one_of(partition_col, pending))
            replace_partitions(spark, path, combine(rows).withColumn("batch_id", stamp), partition_col, pending, sort_within)
        return touched
    finally:
        batch.unpersist()


def _anti_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key (NULLs equal) does not occur in ``right``."""
    r = right.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")


def high_water_filter(batch: DataFrame, target: DataFrame | None, col: str, look_back: dt.timedelta | None = None) -> DataFrame:
    """Rows of ``batch`` strictly later than the target's maximum of ``col``.

    With no target, or an empty one, every row passes. ``look_back`` moves
    the mark earlier to pick up late rows (the upsert makes that safe).
    """
    if target is None:
        return batch
    mark = target.agg(F.max(col)).first()[0]
    if mark is None:
        return batch
    if look_back is not None:
        mark = mark - look_back
    return batch.where(F.col(col) > ntz_literal(mark))


def keep_latest_load(spark: SparkSession, path: str, loaded_at: str) -> DataFrame:
    """Shrink an append-only table: of rows that several loads delivered alike, those of the latest load stay.

    Rows are alike if all columns but ``loaded_at`` are equal, with NULL equal to NULL, NaN to NaN and
    negative zero to zero. Repeats within the latest load stay. A stopped run loses no rows, and
    running again changes nothing.
    """
    if not table_exists(spark, path):
        raise ValueError(f"no table is stored at {path}")
    stored = spark.read.option("mergeSchema", True).parquet(path)
    alike = Window.partitionBy(*(c for c in stored.columns if c != loaded_at)).orderBy(F.desc_nulls_last(loaded_at))
    # A rank limit lets each task drop older repeats before the shuffle.
    latest = stored.withColumn("__rank", F.rank().over(alike)).where("__rank = 1").drop("__rank")
    swap_in(latest, path, whole=True)
    return spark.read.parquet(path)
