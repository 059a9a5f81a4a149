"""Book responses: parent and child tables, quarantine, catalog, fetching."""

from __future__ import annotations

import datetime as dt

import pytest

from faresight.plans import book_jobs as bj
from faresight.sources import books as bk
from tests.compare import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (bj.book_json_normalize, bj.BOOK_JSON_NORMALIZE_SQL),
        (bj.book_authors_normalize, bj.BOOK_AUTHORS_NORMALIZE_SQL),
        (bj.book_catalog_load, bj.BOOK_CATALOG_LOAD_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_duckdb_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def _responses(spark, rows):
    return spark.createDataFrame(
        rows, "request_id bigint, bibkeys string, requested_at timestamp_ntz, http_status int, body string"
    )


def test_two_books_two_authors_and_none(spark):
    # Invented response bodies, made up for this test.
    body = (
        '{"ISBN:111": {"title": "Ünïcode", "number_of_pages": "12", "authors": '
        '[{"name": "A", "url": "u1"}, {"name": "B"}], "cover": {"small": "s"}}, '
        '"isbn:222": {"title": "Two", "number_of_pages": 7.5, "authors": []}}'
    )
    t = dt.datetime(2024, 1, 1)
    parsed = bk.parse_bodies(
        _responses(
            spark,
            [
                (1, "ISBN:111,isbn:222", t, 200, body),
                (2, "ISBN:333", t, 200, '{"ISBN:333": {"title": "cut'),
                (3, "ISBN:444", t, 404, None),
                (4, "ISBN:555", t, 200, "{}"),
                (5, "ISBN:666", t, 200, '{"error": "rate limited"}'),
            ],
        )
    )
    parents = {r.bibkey: r for r in bk.book_parents(parsed).collect()}
    assert set(parents) == {"ISBN:111", "isbn:222"}
    assert parents["ISBN:111"].number_of_pages == 12 and parents["ISBN:111"].title == "Ünïcode"
    assert parents["isbn:222"].number_of_pages is None
    assert parents["ISBN:111"].cover__small == "s" and parents["ISBN:111"].cover__medium is None
    authors = sorted((r.bibkey, r.position, r.name, r.url) for r in bk.book_authors(parsed).collect())
    assert authors == [("ISBN:111", 0, "A", "u1"), ("ISBN:111", 1, "B", None)]
    reasons = {r.request_id: r.reason for r in bk.quarantine(parsed).collect()}
    assert reasons == {2: "unparsable", 3: "http_404", 5: "not_book_object"}


def test_catalog_keeps_latest_and_normalises_keys(spark):
    t = dt.datetime(2024, 1, 1)
    parsed = bk.parse_bodies(
        _responses(
            spark,
            [
                (1, "isbn:9", t, 200, '{"isbn:9": {"title": "old", "authors": [{"name": "x"}]}}'),
                (2, "ISBN:9", t + dt.timedelta(days=1), 200, '{"ISBN:9": {"title": "new"}}'),
                (3, "ISBN:9", t + dt.timedelta(days=1), 200, '{"ISBN:9": {"title": "newest id"}}'),
            ],
        )
    )
    catalog, authors, _ = bk.book_catalog(parsed)
    rows = catalog.collect()
    assert [(r.bibkey, r.request_id, r.title, r.author_count) for r in rows] == [("ISBN:9", 3, "newest id", 0)]
    assert authors.count() == 0


def test_fetch_batches_keys_through_the_transport(spark):
    calls = []

    def transport(url, params):
        calls.append(params["bibkeys"])
        return 200, "{}"

    keys = spark.createDataFrame([(f"ISBN:{i}",) for i in range(7)], "bibkey string").coalesce(1)
    out = bk.fetch_books(keys, batch_size=3, transport=transport).collect()
    assert [r.http_status for r in out] == [200, 200, 200]
    assert sum(len(r.bibkeys.split(",")) for r in out) == 7
