"""Count the tokens of each document in flat token files without an index.

A file is one run of fixed-width ids in which an end-of-document id closes every document.
Files are read in blocks; each block is searched for that id at once, and a prefix scan over
the blocks' summaries tells where the first document of each block began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.llm.frames import WorkTables, map_batches
from faresight.session import hadoop_fs


def read_range(path: str, start: int, size: int) -> bytes:
    """Bytes of a file in any store that Arrow knows by its address, or in a folder that all executors share."""
    scheme, _, place = path.partition(":")
    store, place = (LocalFileSystem(), place) if scheme == "file" else FileSystem.from_uri(path)
    with store.open_input_file(place) as f:
        return f.read_at(size, start)


def scan_blocks(spark: SparkSession, folder: str, end_id: int, width: int, block_tokens: int) -> DataFrame:
    """``file``, ``block``, its number of tokens, and the places in the file of all end ids in it.

    Files of any size are read in ranges: a task holds one block at a time.
    """
    size = block_tokens * width
    fs, root = hadoop_fs(spark, folder)
    below = len(fs.makeQualified(root).toString()) + 1
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).where("length > 0").select("path", "length")
    starts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / size))
    blocks = files.select("path", F.explode(starts).alias("block")).repartition("path", "block")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                ids = np.frombuffer(read_range(path, block * size, size), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + block * block_tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block]), pa.array([len(ids)]), pa.array([ends], pa.list_(pa.int64()))],
                    ["file", "block", "tokens", "ends"])

    found = blocks.mapInArrow(scan, "file string, block long, tokens long, ends array<long>")
    return found.withColumn("file", F.substring("file", below + 1, 1 << 30))


def count_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """``file``, ``document`` (its place in the file), ``start``, ``n_tokens`` and ``closed``.

    Counts leave out the end id itself; two end ids in a row enclose an empty document.
    Tokens after the last end id are a document that is not closed. Empty files hold none.
    ``file`` is the path below ``folder``.
    """
    blocks = WorkTables(spark, "token-files").store(scan_blocks(spark, folder, end_id, width, block_tokens))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    is_last = F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()
    summaries = blocks.select("file", "block", "tokens", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    scanned = summaries.select(
        "file", "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("opened"),
        F.when(is_last, F.col("block") * F.lit(block_tokens).cast("long") + F.col("tokens")).alias("file_end"))
    joined = blocks.join(scanned, ["file", "block"])
    opened = F.concat(F.array("opened"), F.transform("ends", lambda e: e + 1))
    closes = F.concat("ends", F.array("file_end"))
    spans = F.arrays_zip(opened.alias("start"), closes.alias("end"))
    found = joined.select("file", "documents", F.size("ends").alias("n"), F.posexplode(spans).alias("i", "x"))
    return found.where("i < n OR x.end > x.start").select(
        "file", (F.col("documents") + F.col("i")).alias("document"), F.col("x.start"),
        (F.col("x.end") - F.col("x.start")).alias("n_tokens"), (F.col("i") < F.col("n")).alias("closed"))
