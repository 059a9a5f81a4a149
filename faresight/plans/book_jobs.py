"""Jobs over stored book responses: parent and child tables, and the catalog."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.session import job_dir, materialize
from faresight.sinks.tables import replace_table
from faresight.sources import books as bk
from faresight.sources.tables import read_table


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return bk.parse_bodies(read_table(spark, base, "book_responses"))


def book_json_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Parent table of returned books; unusable bodies are stored in a quarantine."""
    parsed = _parsed(spark, base)
    root = job_dir(spark, "book_json_normalize")
    replace_table(bk.quarantine(parsed), f"{root}/book_quarantine")
    return replace_table(bk.book_parents(parsed), f"{root}/books")


def book_authors_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Author child table (and the sibling publisher table, stored beside it)."""
    parsed = _parsed(spark, base)
    root = job_dir(spark, "book_authors_normalize")
    replace_table(bk.book_publishers(parsed), f"{root}/books__publishers")
    return replace_table(bk.book_authors(parsed), f"{root}/books__authors")


def book_catalog_load(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Rebuild the catalog (latest record per ISBN) and its child tables from scratch.

    They replace those that an earlier run stored below ``root``; without it, the
    run gets a folder of its own.
    """
    catalog, authors, publishers = bk.book_catalog(_parsed(spark, base))
    root = root or job_dir(spark, "book_catalog_load")
    replace_table(authors, f"{root}/book_catalog__authors")
    replace_table(publishers, f"{root}/book_catalog__publishers")
    return replace_table(catalog, f"{root}/book_catalog")


def sync_books(keys: DataFrame, ask: Callable[[DataFrame], DataFrame], root: str) -> DataFrame:
    """Ask an endpoint for every key until each has a final answer, then replace the stored catalog.

    ``ask`` takes ``bibkey`` and ``attempt`` (from 1) and returns ``bibkey``, ``http_status`` and ``body``, at most one row
    for a key. A 404 and a 200 with a complete JSON object are final; after anything else the key is asked again
    in the next round, together with all others that still wait. A key without a row gets no more answers.

    Below ``root``, the catalog has one row per key with its ``status`` (found, missing or failed) and number
    of answers; the authors of found books and the failed keys have tables of their own.
    """
    waiting, settled, attempt = keys.select("bibkey").distinct(), [], 0
    while attempt == 0 or not waiting.isEmpty():
        attempt += 1
        answers = ask(waiting.withColumn("attempt", F.lit(attempt))).select("bibkey", "http_status", "body", F.lit(True).alias("came"))
        judged = materialize(bk.judge_answers(waiting.join(answers, "bibkey", "left"), attempt))
        settled.append(judged.where("status IS NOT NULL"))
        waiting = judged.where("status IS NULL").select("bibkey")
    books = materialize(reduce(DataFrame.unionByName, settled))
    authors = books.select("bibkey", F.posexplode("authors").alias("position", "a"))
    replace_table(authors.select("bibkey", "position", "a.name", "a.url"), f"{root}/book_catalog__authors")
    replace_table(books.where("status = 'failed'").select("bibkey", "attempts"), f"{root}/book_catalog__failed")
    return replace_table(books.drop("authors"), f"{root}/book_catalog")


def requested_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct normalised book keys named in the stored requests."""
    req = read_table(spark, base, "book_responses")
    keys = req.select(F.explode(F.split("bibkeys", ",")).alias("bibkey"))
    return keys.select(bk.normalized_key().alias("bibkey")).distinct()


_BOOKS_SQL = """
WITH ok AS (
  SELECT request_id, requested_at, body FROM book_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), kv AS (
  SELECT request_id, requested_at,
         unnest(map_entries(json_transform(body, '"MAP(VARCHAR, JSON)"'))) AS e
  FROM ok
), b AS (
  SELECT request_id, requested_at, e.key AS bibkey, e.value AS rec FROM kv
)
"""

BOOK_JSON_NORMALIZE_SQL = _BOOKS_SQL + """
SELECT request_id, bibkey, rec->>'title' AS title,
       TRY_CAST(rec->>'number_of_pages' AS BIGINT) AS number_of_pages,
       rec->'cover'->>'small' AS cover__small, rec->'cover'->>'medium' AS cover__medium,
       rec->>'publish_date' AS publish_date, rec->>'notes' AS notes
FROM b
"""

BOOK_AUTHORS_NORMALIZE_SQL = _BOOKS_SQL + """
, a AS (
  SELECT request_id, bibkey, unnest(range(CAST(json_array_length(rec->'authors') AS BIGINT))) AS position, rec FROM b
  WHERE json_type(rec->'authors') = 'ARRAY'
)
SELECT request_id, bibkey, CAST(position AS INTEGER) AS position,
       rec->'authors'->(CAST(position AS INTEGER))->>'name' AS name,
       rec->'authors'->(CAST(position AS INTEGER))->>'url' AS url
FROM a
"""

BOOK_CATALOG_LOAD_SQL = _BOOKS_SQL + """
, k AS (
  SELECT 'ISBN:' || regexp_extract(bibkey, '(?i)^\\s*isbn:\\s*(.*)$', 1) AS bibkey, request_id, requested_at,
         rec->>'title' AS title, TRY_CAST(rec->>'number_of_pages' AS BIGINT) AS number_of_pages,
         CAST(COALESCE(json_array_length(rec->'authors'), 0) AS INTEGER) AS author_count
  FROM b
), r AS (
  SELECT *, row_number() OVER (PARTITION BY bibkey ORDER BY requested_at DESC, request_id DESC) AS rn FROM k
)
SELECT bibkey, request_id, requested_at, title, number_of_pages, author_count FROM r WHERE rn = 1
"""
