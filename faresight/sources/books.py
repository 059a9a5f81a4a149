"""Book records from a JSON REST endpoint: fetching, normalising, cataloguing.

A response body is one JSON object keyed by the requested book key. It is
parsed with a declared schema (no inference pass over the data), turned
into one parent row per book, and its arrays into child tables linked by
(request_id, bibkey, position). Bodies that cannot be used go to a
quarantine with a reason instead of failing the load.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.operators.dedup import keep_first

# Fields of one book record; numbers of pages arrive as numbers or quoted text.
BOOK_RECORD = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("number_of_pages", T.StringType()),
        T.StructField(
            "authors",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])),
        ),
        T.StructField("cover", T.StructType([T.StructField("small", T.StringType()), T.StructField("medium", T.StringType())])),
        T.StructField("publishers", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
        T.StructField("publish_date", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)
BODY_SCHEMA = T.MapType(T.StringType(), BOOK_RECORD)


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Responses with their parsed body (``books``) and a quarantine ``reason``.

    ``reason`` is NULL for a usable body; otherwise one of ``http_<status>``,
    ``null_body``, ``unparsable`` (not JSON, e.g. cut off) or
    ``not_book_object`` (JSON, but not an object of book records).
    """
    parsed = responses.withColumn("books", F.from_json("body", BODY_SCHEMA, {"mode": "PERMISSIVE"}))
    keys = F.json_object_keys("body")
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), "null_body")
        .when(keys.isNull(), "unparsable")
        .when(F.col("books").isNull(), "not_book_object")
    )
    return parsed.withColumn("reason", reason)


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("request_id", "reason")


def _books(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "request_id", "requested_at", F.explode("books").alias("bibkey", "book")
    )


PARENT_COLUMNS = ("request_id", "bibkey", "title", "number_of_pages", "cover__small", "cover__medium", "publish_date", "notes")


def book_parents(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per returned book, nested cover fields flattened to ``cover__*``."""
    return _books(parsed).select(
        "request_id",
        "bibkey",
        F.col("book.title").alias("title"),
        F.col("book.number_of_pages").try_cast("bigint").alias("number_of_pages"),
        F.col("book.cover.small").alias("cover__small"),
        F.col("book.cover.medium").alias("cover__medium"),
        F.col("book.publish_date").alias("publish_date"),
        F.col("book.notes").alias("notes"),
        *keep,
    )


def book_authors(parsed: DataFrame) -> DataFrame:
    """Child rows: one per element of a book's ``authors`` array, with its 0-based position."""
    return _books(parsed).select(
        "request_id", "bibkey", F.posexplode("book.authors").alias("position", "author")
    ).select("request_id", "bibkey", F.col("position").cast("int"), "author.name", "author.url")


def book_publishers(parsed: DataFrame) -> DataFrame:
    """Child rows: one per element of a book's ``publishers`` array."""
    return _books(parsed).select(
        "request_id", "bibkey", F.posexplode("book.publishers").alias("position", "publisher")
    ).select("request_id", "bibkey", F.col("position").cast("int"), F.col("publisher.name").alias("name"))


def normalized_key(c: str = "bibkey"):
    """``ISBN:<digits>`` whatever the case of the prefix."""
    return F.concat(F.lit("ISBN:"), F.regexp_extract(F.col(c), r"(?i)^\s*isbn:\s*(.*)$", 1))


def book_catalog(parsed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The latest record per normalised key, with author count, plus its child tables.

    Latest means greatest ``requested_at``, ties to the larger request id;
    chosen by an aggregate, so a key fetched very often is reduced map-side.
    """
    books = _books(parsed).select(
        normalized_key().alias("bibkey"),
        F.col("bibkey").alias("source_bibkey"),
        "request_id",
        "requested_at",
        F.col("book.title").alias("title"),
        F.col("book.number_of_pages").try_cast("bigint").alias("number_of_pages"),
        F.coalesce(F.size("book.authors"), F.lit(0)).alias("author_count"),
        "book",
    )
    books = books.withColumn("author_count", F.when(F.col("author_count") < 0, 0).otherwise(F.col("author_count")))
    latest = keep_first(books, ["bibkey"], [("requested_at", "desc"), ("request_id", "desc")], tie_break=[])
    catalog = latest.select(
        "bibkey", "request_id", "requested_at", "title", "number_of_pages", F.col("author_count").cast("int")
    )
    authors = latest.select("bibkey", F.posexplode("book.authors").alias("position", "a")).select(
        "bibkey", F.col("position").cast("int"), "a.name", "a.url"
    )
    publishers = latest.select("bibkey", F.posexplode("book.publishers").alias("position", "p")).select(
        "bibkey", F.col("position").cast("int"), F.col("p.name").alias("name")
    )
    return catalog, authors, publishers


def judge_answers(answers: DataFrame, attempt: int) -> DataFrame:
    """What the ``attempt``-th answers say about their keys; ``status`` is NULL where a key must be asked again.

    ``came`` is NULL for a key without an answer. If a body repeats the key, its last record counts.
    """
    status = F.col("http_status")
    whole = (status == 200) & F.json_object_keys("body").isNotNull()
    same_key = lambda entry: F.upper(F.trim(entry["key"])) == F.upper("bibkey")
    records = F.filter(F.map_entries(F.from_json("body", BODY_SCHEMA, {"mode": "PERMISSIVE"})), same_key)
    judged = answers.withColumn("book", F.when(whole, F.try_element_at(records, F.lit(-1))["value"]))
    found = F.col("book").isNotNull()
    return judged.select(
        "bibkey",
        F.when(F.col("came").isNull(), "failed").when(found, "found").when(whole | (status == 404), "missing").alias("status"),
        F.when(F.col("came").isNull(), attempt - 1).otherwise(attempt).cast("int").alias("attempts"),
        F.col("book.title").alias("title"),
        F.col("book.number_of_pages").try_cast("bigint").alias("number_of_pages"),
        F.when(found, F.coalesce(F.array_size("book.authors"), F.lit(0))).alias("author_count"),
        F.col("book.authors").alias("authors"),
    )


# ------------------------------------------------------------ fetching

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("bibkeys", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

Transport = Callable[[str, dict], tuple[int, str]]


def http_transport(url: str, params: dict, timeout: float = 30.0) -> tuple[int, str]:
    """Unauthenticated GET returning (status, body text)."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def fetch_books(
    keys: DataFrame,
    endpoint: str = "https://openlibrary.org/api/books",
    batch_size: int = 50,
    transport: Transport = http_transport,
    jscmd: str = "data",
    attempts: int = 3,
    pause: float = 0.5,
) -> DataFrame:
    """Fetch book records for a column ``bibkey`` of keys; keep status and whole body.

    Keys are sent ``batch_size`` per request from the executors, one
    request at a time per task, so the number of concurrent requests equals
    the number of partitions of ``keys``. A request that is refused for now
    (429, 5xx) is sent up to ``attempts`` times, ``pause`` seconds apart. A failed
    request yields a row with the error and no body rather than failing the job.
    """

    # Ship this module's code with the task, so executors need not have the
    # package installed to run the fetch and its default transport.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            values = pdf["bibkey"].tolist()
            for i in range(0, len(values), batch_size):
                chunk = ",".join(values[i : i + batch_size])
                at = dt.datetime.now()
                try:
                    for attempt in range(1, attempts + 1):
                        status, body = transport(endpoint, {"bibkeys": chunk, "format": "json", "jscmd": jscmd})
                        if attempt == attempts or (status != 429 and status < 500):
                            break
                        time.sleep(pause)
                    rows.append((chunk, at, status, body, None))
                except Exception as err:
                    rows.append((chunk, at, None, None, f"{type(err).__name__}: {err}"))
            yield pd.DataFrame(rows, columns=FETCH_SCHEMA.fieldNames())

    return keys.select("bibkey").mapInPandas(fetch, FETCH_SCHEMA)
