"""Session-level helpers: where jobs keep their tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``), if configured."""
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        if opt.isDefined():
            found = opt.get()
    return found.rstrip("/") if found else None


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by every executor where jobs keep their stored tables.

    The checkpoint folder named by ``spark.checkpoint.dir`` when set,
    otherwise the session's table warehouse (``spark.sql.warehouse.dir``).
    Both are cluster settings; no machine-local folder is chosen here.
    """
    found = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return found.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/faresight/{job}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop filesystem that holds ``path`` and the path object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging areas)."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


# Settings for large clusters: many shuffle partitions that adaptive
# execution coalesces to ~256 MB each, skewed partitions split at run time,
# 256 MB input splits, and a RocksDB state store for streaming state.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def materialize(df):
    """Compute ``df`` once and cut its lineage.

    Uses a reliable checkpoint in ``spark.checkpoint.dir`` when one is set,
    otherwise writes the rows as Parquet below the shared folder and reads
    them back. Later actions read the stored rows instead of recomputing.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is not None:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
        return df.checkpoint(eager=True)
    path = job_dir(spark, "materialized-batch")
    df.write.parquet(path)
    return spark.read.parquet(path)
