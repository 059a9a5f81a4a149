"""Stored intermediates are reused while inputs are unchanged and rebuilt after."""

from __future__ import annotations

from faresight.sinks.materialized import input_fingerprint, materialized


def test_rebuilt_only_when_inputs_change(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame([(1,), (2,)], "x int").write.parquet(src)
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(src).selectExpr("sum(x) AS s")

    assert materialized(spark, "t", [src], build).first().s == 3
    assert materialized(spark, "t", [src], build).first().s == 3
    assert len(builds) == 1
    before = input_fingerprint(spark, [src])
    spark.createDataFrame([(10,)], "x int").write.mode("append").parquet(src)
    assert input_fingerprint(spark, [src]) != before
    assert materialized(spark, "t", [src], build).first().s == 13
    assert len(builds) == 2
