"""Table layouts for the raw yellow trips: a date-partitioned, vendor-clustered
copy, per-period exports, and range queries that read only their partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions.expressions import ntz_literal
from faresight.session import job_dir
from faresight.sinks.materialized import materialized
from faresight.sources.tables import read_table, table_path


def partition_cluster_write(df: DataFrame, path: str, time_col: str, date_col: str, cluster_col: str) -> DataFrame:
    """Store ``df`` partitioned by the date of ``time_col``, rows ordered by ``cluster_col``.

    Rows are range-partitioned on (date, cluster column, time) before writing,
    so a date or cluster value holding a large share of the rows is split over
    several tasks and files; each file is sorted by the cluster column and covers a narrow
    range of it, which Parquet min/max statistics use to skip row groups.
    """
    dated = df.withColumn(date_col, F.to_date(F.col(time_col)))
    (
        dated.repartitionByRange(date_col, cluster_col, time_col)
        .sortWithinPartitions(date_col, cluster_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(date_col)
        .parquet(path)
    )
    return read_partitioned(df.sparkSession, path, date_col)


def read_partitioned(spark: SparkSession, path: str, date_col: str) -> DataFrame:
    stored = spark.read.parquet(path)
    return stored.withColumn(date_col, F.col(date_col).cast("date"))


def closed_range(df: DataFrame, time_col: str, lo: dt.datetime, hi: dt.datetime, date_col: str | None = None) -> DataFrame:
    """Rows with ``lo <= time_col <= hi``; on a date-partitioned table the
    matching date predicate is added so only the range's partitions are read."""
    out = df.where((F.col(time_col) >= ntz_literal(lo)) & (F.col(time_col) <= ntz_literal(hi)))
    if date_col is not None:
        out = out.where((F.col(date_col) >= F.lit(lo.date())) & (F.col(date_col) <= F.lit(hi.date())))
    return out


def partition_cluster_rewrite(spark: SparkSession, base: str) -> DataFrame:
    """The yellow trips rewritten partitioned by drop-off date and clustered by vendor."""
    path = f"{job_dir(spark, 'partition_cluster_rewrite')}/yellow_by_dropoff_date"
    return partition_cluster_write(
        read_table(spark, base, "yellow_tripdata"), path, "tpep_dropoff_datetime", "dropoff_date", "VendorID"
    )


def active_vendors(df: DataFrame, lo: dt.datetime, hi: dt.datetime, date_col: str | None = None) -> DataFrame:
    """Distinct vendors (NULL included) with a drop-off in the closed range."""
    return closed_range(df, "tpep_dropoff_datetime", lo, hi, date_col).select("VendorID").distinct()


def active_vendors_range(
    spark: SparkSession,
    base: str,
    lo: dt.datetime = dt.datetime(2019, 3, 1),
    hi: dt.datetime | dt.date = dt.date(2019, 3, 15),
) -> DataFrame:
    """Distinct yellow vendors with drop-offs in ``[lo, hi]``, answered from the
    date-partitioned copy (reading only the range's partitions); the plain
    table gives the same rows. The copy is stored once per state of the raw
    table. A date as ``hi`` means midnight of that day."""
    if not isinstance(hi, dt.datetime):
        hi = dt.datetime.combine(hi, dt.time())
    partitioned = materialized(
        spark,
        "yellow_by_dropoff_date",
        [table_path(base, "yellow_tripdata")],
        lambda: read_table(spark, base, "yellow_tripdata"),
        write=lambda df, path: partition_cluster_write(df, path, "tpep_dropoff_datetime", "dropoff_date", "VendorID"),
    )
    return active_vendors(partitioned, lo, hi, "dropoff_date")


ACTIVE_VENDORS_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_tripdata
WHERE tpep_dropoff_datetime >= TIMESTAMP '2019-03-01' AND tpep_dropoff_datetime <= TIMESTAMP '2019-03-15'
"""

PARTITION_CLUSTER_REWRITE_SQL = """
SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM yellow_tripdata
"""


def file_period(filename_col: str = "filename"):
    """The ``YYYY-MM`` named in a source file name."""
    return F.regexp_extract(F.col(filename_col), r"(\d{4}-\d{2})", 1)


def export_period(df: DataFrame, root: str, period: str, period_col: str = "month") -> DataFrame:
    """Write one period's rows under ``{root}/{period_col}={period}``.

    Only that period's folder is replaced, also by no rows; other periods'
    folders are left as they are. Returns the folder read back.
    """
    folder = f"{root}/{period_col}={period}"
    df.drop(period_col).write.mode("overwrite").parquet(folder)
    back = df.sparkSession.read.option("basePath", root).parquet(folder)
    return back.withColumn(period_col, F.col(period_col).cast("string"))


def period_export(spark: SparkSession, base: str, period: str = "2019-03") -> DataFrame:
    """Yellow rows whose source file names ``period``, exported under that period's folder."""
    yellow = read_table(spark, base, "yellow_tripdata")
    rows = yellow.where(file_period() == period)
    return export_period(rows, f"{job_dir(spark, 'period_export')}/yellow_by_month", period)


PERIOD_EXPORT_SQL = """
SELECT *, '2019-03' AS month FROM yellow_tripdata WHERE regexp_extract(filename, '(\\d{4}-\\d{2})', 1) = '2019-03'
"""
