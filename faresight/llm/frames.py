"""Small helpers shared by the corpus operators: batch mapping, free names, stored tables, row numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faresight.session import job_dir, remove_own_path


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it returns the output columns by name."""
    names = schema.names if isinstance(schema, StructType) else [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = fn(batch)
                arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in (out[n] for n in names)]
                yield pa.RecordBatch.from_arrays(arrays, names)
        pa.default_memory_pool().release_unused()  # the worker lives on, and its next task may need little

    return df.mapInArrow(run, schema)


def filter_batches(df: DataFrame, keep: Callable[[pa.RecordBatch], Iterable[bool]]) -> DataFrame:
    """The rows of ``df`` for which ``keep`` says so, every column unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(keep(batch), pa.bool_()))

    return df.mapInArrow(run, df.schema)


class WorkTables:
    """Intermediate Parquet tables of one job, below the shared folder.

    ``drop`` removes them once no result reads them any more. A table that a returned
    DataFrame still reads stays until the folder is cleared.
    """

    def __init__(self, spark, job: str):
        self.spark, self.root, self.count = spark, job_dir(spark, job), 0

    def store(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        remove_own_path(self.spark, self.root)


def number_rows(df: DataFrame, key: str, number: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in stored order.

    Rows are stored once with their position; each partition numbers its own rows
    of a key, and the counts of the partitions before it are added. A key with most
    of the rows is therefore numbered by as many tasks as there are partitions.
    """
    place, part, offset = (free_name(df, n) for n in ("place", "part", "offset"))
    placed = WorkTables(df.sparkSession, "numbered").store(df.withColumn(place, F.monotonically_increasing_id()))
    placed = placed.withColumn(part, F.shiftright(F.col(place), 33))
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(key, part).count()
        .select(F.col(key).alias(f"{offset}_key"), F.col(part).alias(f"{offset}_part"),
                F.coalesce(F.sum("count").over(before), F.lit(0)).alias(offset))
    )
    within = F.row_number().over(Window.partitionBy(key, part).orderBy(place))
    return (
        placed.withColumn(number, within)
        .join(offsets, F.col(key).eqNullSafe(F.col(f"{offset}_key")) & (F.col(part) == F.col(f"{offset}_part")))
        .withColumn(number, F.col(number) + F.col(offset) - 1)
        .drop(place, part, offset, f"{offset}_key", f"{offset}_part")
    )
