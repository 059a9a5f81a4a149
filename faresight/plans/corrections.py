"""Lasting star schema that takes corrected files: withdrawn trips go, and trips that they had displaced return.

Raw feeds are stored by file, the fact and the mart by month. A trip's key holds its pickup time,
so all rows that can displace each other lie in one month, and only the months that the old or the
new version of a file touches are derived again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions.expressions import month_start
from faresight.plans import star_schema as ss
from faresight.sinks.tables import one_of, read_stored, replace_partitions, replace_table


@dataclass(frozen=True)
class Fleet:
    """How the rows of one raw feed become trips."""

    feed: str
    pickup: str
    service: str
    stage: Callable[[DataFrame], DataFrame]


YELLOW = Fleet("yellow_tripdata", "tpep_pickup_datetime", "Yellow", ss.stage_yellow)
GREEN = Fleet("green_tripdata", "lpep_pickup_datetime", "Green", ss.stage_green)

MONEY = "decimal(28,3)"


def trips_of(fleet: Fleet, raw: DataFrame, payments: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact rows of one fleet with their ``pickup_month``."""
    staged = fleet.stage(raw).withColumn("service_type", F.lit(fleet.service))
    if "trip_type" not in staged.columns:
        staged = staged.withColumn("trip_type", F.lit(1).cast("int"))
    fact = ss.trip_fact(ss.clean_trips(staged.select(*ss.UNION_COLUMNS), payments), ss.zone_dimension(zones))
    return fact.withColumn("pickup_month", month_start("pickup_datetime"))


def store_star(root: str, yellow: DataFrame, green: DataFrame, payments: DataFrame, zones: DataFrame) -> None:
    """Store both feeds by file, and the fact and mart built from them by month, below ``root``."""
    for fleet, raw in ((YELLOW, yellow), (GREEN, green)):
        replace_table(raw.repartition("filename"), f"{root}/{fleet.feed}", ["filename"])
    fact = trips_of(YELLOW, yellow, payments, zones).unionByName(trips_of(GREEN, green, payments, zones))
    fact = replace_table(fact.repartitionByRange("pickup_month", "trip_id"), f"{root}/fct_trips", ["pickup_month"])
    replace_table(ss.monthly_zone_revenue(fact).repartition("revenue_month"), f"{root}/fct_monthly_zone_revenue", ["revenue_month"])


def correct_file(root: str, fleet: Fleet, filename: str, corrected: DataFrame, payments: DataFrame, zones: DataFrame) -> DataFrame:
    """Replace one monthly file by ``corrected`` and bring fact and mart up to date.

    Returns one row per (zone, month, service) of the mart whose trip count or revenue changed, also
    stored as ``mart_changes``. The raw feed is replaced last: until then the old rows still tell
    which months to derive again, so a run that stopped is simply repeated. Repeating a finished
    correction changes nothing and returns no rows.
    """
    spark = corrected.sparkSession
    raw_path, fact_path, mart_path = (f"{root}/{t}" for t in (fleet.feed, "fct_trips", "fct_monthly_zone_revenue"))
    stored = read_stored(spark, raw_path, corrected.schema)
    corrected = corrected.where(F.col("filename") == filename).select(*stored.columns)
    of_file = F.col("filename") == filename
    month = month_start(fleet.pickup)
    touched = stored.where(of_file).select(month.alias("m")).union(corrected.select(month.alias("m"))).distinct()
    months = [r["m"] for r in touched.collect()]  # one row per month
    raw = stored.where(~of_file).unionByName(corrected).where(one_of(month, months))
    fact = spark.read.parquet(fact_path)
    others = fact.where(one_of(F.col("pickup_month"), months) & (F.col("service_type") != fleet.service))
    replace_partitions(
        spark, fact_path, trips_of(fleet, raw, payments, zones).select(*fact.columns).unionByName(others), "pickup_month", months, ["trip_id"])

    mart = spark.read.parquet(mart_path)
    renewed = ss.monthly_zone_revenue(spark.read.parquet(fact_path).where(one_of(F.col("pickup_month"), months)))
    changes = replace_table(
        mart_changes(mart.where(one_of(F.col("revenue_month"), months)), renewed), f"{root}/mart_changes")
    replace_partitions(spark, mart_path, renewed.select(*mart.columns), "revenue_month", months)
    replace_partitions(spark, raw_path, corrected, "filename", [filename])
    return changes


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mart rows whose trips or revenue differ, with both values; 0 where a side lacks the row."""
    keys = ["pickup_zone", "revenue_month", "service_type"]

    def side(mart: DataFrame, name: str) -> DataFrame:
        return mart.select(*keys, F.col("total_monthly_trips").alias(f"{name}_trips"),
                           F.col("revenue_monthly_total_amount").cast(MONEY).alias(f"{name}_revenue"))

    # Both sides are added up per key, which also matches missing months.
    both = side(before, "old").unionByName(side(after, "new"), allowMissingColumns=True)
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    summed = both.groupBy(*keys).agg(
        total("old_trips", "bigint"), total("new_trips", "bigint"), total("old_revenue", MONEY), total("new_revenue", MONEY))
    return summed.where("old_trips != new_trips OR old_revenue != new_revenue")


# ------------------------------------------------------------ reconciliation


def _by_month(rows: DataFrame, pickup: str | Column, trips: dict[str, Column | None]) -> DataFrame:
    """Counts and exact revenue per month and service, for each named condition."""
    sums = []
    for name, kept in trips.items():
        amount = F.col("total_amount").cast("decimal(18,3)")
        counted = F.count("*") if kept is None else F.count_if(kept)
        sums += [counted.alias(f"{name}_trips"), F.sum(amount if kept is None else F.when(kept, amount)).alias(f"{name}_revenue")]
    return rows.groupBy(month_start(pickup).alias("revenue_month"), "service_type").agg(*sums)


def revenue_reconciliation(mart: DataFrame, yellow: DataFrame, green: DataFrame) -> DataFrame:
    """How the raw feeds lead to the stored mart, per month and service, in trips and revenue.

    Every raw row has one reason: it lacks a vendor, it is a duplicate of a kept trip, the mart
    holds it, or it is pending because the mart is older. ``pending`` is negative where the mart
    holds more than the feeds do now. The mart is read as it is.
    """
    feeds = [
        raw.select(F.col(fleet.pickup).alias("picked_up"), F.col("VendorID").isNull().alias("nameless"), "total_amount",
                   F.lit(fleet.service).alias("service_type"))
        for fleet, raw in ((YELLOW, yellow), (GREEN, green))]
    raw = _by_month(feeds[0].unionByName(feeds[1]), "picked_up", {"raw": None, "no_vendor": F.col("nameless")})
    kept = _by_month(ss.kept_trips(ss.union_trips(ss.stage_green(green), ss.stage_yellow(yellow))), "pickup_datetime", {"kept": None})
    held = mart.groupBy("revenue_month", "service_type").agg(
        F.sum("total_monthly_trips").alias("mart_trips"), F.sum("revenue_monthly_total_amount").alias("mart_revenue"))
    keys = ["revenue_month", "service_type"]
    joined = raw
    for other in (kept, held):
        side = other.withColumnsRenamed({k: f"_{k}" for k in keys})
        joined = joined.join(side, F.expr(" AND ".join(f"{k} <=> _{k}" for k in keys)), "left").drop(*(f"_{k}" for k in keys))
    value = lambda name: F.coalesce(F.col(name), F.lit(0))
    columns = []
    for what, kind in (("trips", "bigint"), ("revenue", MONEY)):
        steps = {
            "raw": value(f"raw_{what}"), "no_vendor": value(f"no_vendor_{what}"),
            "duplicate": value(f"raw_{what}") - value(f"no_vendor_{what}") - value(f"kept_{what}"),
            "mart": value(f"mart_{what}"), "pending": value(f"kept_{what}") - value(f"mart_{what}")}
        columns.append([c.cast(kind).alias(f"{name}_{what}") for name, c in steps.items()])
    return joined.select(*keys, *(c for pair in zip(*columns) for c in pair))
