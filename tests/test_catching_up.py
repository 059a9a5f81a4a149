"""A fleet that catches up over months with and without files, and an endpoint that must be asked again. All input is made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from faresight.plans.book_jobs import sync_books


def test_keys_are_asked_until_their_answer_is_final(spark, scratch):
    record = '{"isbn:1": {"title": "Old"}, "ISBN:1": {"title": "New", "number_of_pages": "12", "authors": [{"name": "A"}]}}'
    told = [("ISBN:1", 1, 500, None), ("ISBN:1", 2, 200, record[:30]), ("ISBN:1", 3, 200, record), ("ISBN:1", 4, 404, None),
            ("ISBN:2", 1, 404, None), ("ISBN:3", 1, 200, "{}"), ("ISBN:4", 1, 429, "slow down"), ("ISBN:4", 2, 500, None)]
    answers = spark.createDataFrame(told, "bibkey string, attempt int, http_status int, body string")
    found = sync_books(answers.select("bibkey"), lambda waiting: waiting.join(answers, ["bibkey", "attempt"]), scratch)
    assert sorted(map(tuple, found.collect())) == [
        ("ISBN:1", "found", 3, "New", 12, 1), ("ISBN:2", "missing", 1, None, None, None),
        ("ISBN:3", "missing", 1, None, None, None), ("ISBN:4", "failed", 2, None, None, None)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/book_catalog__failed").collect()] == [("ISBN:4", 2)]
    assert spark.read.parquet(f"{scratch}/book_catalog__authors").where(F.col("name") == "A").count() == 1
