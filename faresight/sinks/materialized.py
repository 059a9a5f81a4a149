"""Stored intermediate models, rebuilt only when their inputs change.

Reports read the trip fact and the monthly mart many times; rebuilding the
fact (a full deduplication shuffle) for each report would repeat the most
expensive step. A materialised model is stored once under the shared folder,
keyed by a fingerprint of its input files (path, size, modification time),
and read by every later job until an input changes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from faresight.session import hadoop_fs, path_exists, shared_dir


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Digest of the listed inputs' file names, sizes and modification times."""
    h = hashlib.sha256()
    for path in paths:
        fs, jpath = hadoop_fs(spark, path)
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:20]


def materialized(
    spark: SparkSession,
    name: str,
    inputs: Sequence[str],
    build: Callable[[], DataFrame],
    version: str = "1",
    write: Callable[[DataFrame, str], object] | None = None,
) -> DataFrame:
    """The stored result of ``build()`` for the current state of ``inputs``.

    ``version`` names the state of the model's definition, so that results of
    an older one aren't read. ``write`` stores a frame under a path in a layout
    of its own.

    The first call for a given input state writes the result; a write that
    did not finish (no success marker) is redone. Later calls read it.
    """
    path = f"{shared_dir(spark)}/faresight/materialized/{name}-{version}-{input_fingerprint(spark, inputs)}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        if write:
            write(build(), path)
        else:
            build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
