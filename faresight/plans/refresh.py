"""Whole-run jobs: the star-schema refresh with its declared tests, the quality
report over stored models, and incremental maintenance of the trip fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.plans import star_jobs as sj
from faresight.plans import star_schema as ss
from faresight.plans import windowed as wd
from faresight.quality import checks as qc
from faresight.session import job_dir, materialize, path_exists, shared_dir
from faresight.sinks.materialized import input_fingerprint
from faresight.sinks.tables import finish_swaps, high_water_filter, publish_view, replace_table, upsert
from faresight.sources.tables import read_table, table_path

# Stored model names below a refresh's folder.
MODELS = (
    "payment_type_lookup",
    "taxi_zone_lookup",
    "clean_trips",
    "dim_zones",
    "fct_trips",
    "dim_vendors",
    "fct_monthly_zone_revenue",
)


def publish_staging(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Publish the three staging models as views; returns those of the yellow and green trips."""
    publish_view(ss.stage_fhv(read_table(spark, base, "fhv_tripdata")), "stage_fhv_trips")
    return (
        publish_view(ss.stage_yellow(read_table(spark, base, "yellow_tripdata")), "stage_yellow_trips"),
        publish_view(ss.stage_green(read_table(spark, base, "green_tripdata")), "stage_green_trips"),
    )


def build_star_schema(spark: SparkSession, base: str, root: str) -> dict[str, str]:
    """Stage, clean, model and store every star-schema table below ``root``.

    Staging models are views; the rest are stored tables. Returns the
    stored tables' paths by model name.
    """
    paths = {m: f"{root}/{m}" for m in MODELS}
    payments = replace_table(read_table(spark, base, "payment_type_lookup"), paths["payment_type_lookup"])
    zones_seed = replace_table(read_table(spark, base, "taxi_zones"), paths["taxi_zone_lookup"])
    yellow, green = publish_staging(spark, base)
    clean = replace_table(ss.clean_trips(ss.union_trips(green, yellow), payments), paths["clean_trips"])
    zones = replace_table(ss.zone_dimension(zones_seed), paths["dim_zones"])
    fact = replace_table(qc.enforce_contract(ss.trip_fact(clean, zones), ss.FACT_SCHEMA), paths["fct_trips"])
    replace_table(ss.vendor_dimension(fact), paths["dim_vendors"])
    replace_table(ss.monthly_zone_revenue(fact), paths["fct_monthly_zone_revenue"])
    return paths


def star_schema_checks(spark: SparkSession, paths: dict[str, str]) -> list[qc.Check]:
    """The star schema's declared tests, reading the stored models as they are."""
    read = spark.read.parquet
    pay, clean, zones = read(paths["payment_type_lookup"]), read(paths["clean_trips"]), read(paths["dim_zones"])
    fact, vendors, mart = read(paths["fct_trips"]), read(paths["dim_vendors"]), read(paths["fct_monthly_zone_revenue"])
    staged = {"stage_yellow_trips": spark.table("stage_yellow_trips"), "stage_green_trips": spark.table("stage_green_trips")}
    checks = [
        qc.Check("payment_type_lookup", "unique", "payment_type", qc.unique(pay, "payment_type")),
        qc.Check("payment_type_lookup", "not_null", "payment_type", qc.not_null(pay, "payment_type")),
    ]
    for name, frame in staged.items():
        checks.append(qc.not_null_counts(name, frame, ("vendor_id", "pickup_datetime")))
    checks += [
        qc.Check("clean_trips", "unique", "trip_id", qc.unique(clean, "trip_id")),
        qc.not_null_counts("clean_trips", clean, ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")),
        qc.Check(
            "clean_trips", "accepted_values", "service_type",
            qc.accepted_values(clean, "service_type", ["Green", "Yellow"]), F.sum("failures"),
        ),
        qc.Check("dim_zones", "unique", "location_id", qc.unique(zones, "location_id")),
        qc.Check("dim_zones", "not_null", "location_id", qc.not_null(zones, "location_id")),
        qc.Check("dim_vendors", "unique", "vendor_id", qc.unique(vendors, "vendor_id")),
        qc.Check("dim_vendors", "not_null", "vendor_id", qc.not_null(vendors, "vendor_id")),
        *sj.fact_checks(fact, zones),
        *sj.mart_checks(mart),
    ]
    return checks


def star_schema_refresh(
    spark: SparkSession, base: str, root: str | None = None, fail_on_error: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Full rebuild from the raw feeds to the mart, then every declared test.

    All tests run and are stored as a report (``data_test_results``) before
    the outcome is decided; with ``fail_on_error`` any failing test then
    raises :class:`~faresight.quality.checks.DataTestFailure`. Returns
    (the stored mart, the test report).
    """
    root = root or job_dir(spark, "star_schema_refresh")
    paths = build_star_schema(spark, base, root)
    report = replace_table(qc.run_checks(star_schema_checks(spark, paths)), f"{root}/data_test_results")
    if fail_on_error:
        qc.raise_on_failures(report)
    return spark.read.parquet(paths["fct_monthly_zone_revenue"]), report


def star_schema_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """One full star-schema run; returns the mart. Test outcomes are stored, not raised."""
    mart, _ = star_schema_refresh(spark, base, fail_on_error=False)
    return mart


def windowed_checks(spark: SparkSession, seed: DataFrame, staging: DataFrame, report: DataFrame) -> list[qc.Check]:
    """The windowed pipeline's declared tests."""
    return [
        qc.Check("payment_lookup", "unique", "payment_type_id", qc.unique(seed, "payment_type_id")),
        qc.Check("payment_lookup", "not_null", "payment_type_id", qc.not_null(seed, "payment_type_id")),
        qc.Check("payment_lookup", "not_null", "payment_type_name", qc.not_null(seed, "payment_type_name")),
        qc.Check("staging_trips", "not_null", "pickup_datetime", qc.not_null(staging, "pickup_datetime")),
        qc.Check("staging_trips", "not_empty", None, qc.not_empty(staging)),
        qc.Check("trips_report", "non_negative", "trip_count", qc.sign(report, "trip_count")),
    ]


def quality_report(
    spark: SparkSession,
    base: str,
    start: dt.datetime = wd.DEFAULT_WINDOW[0],
    end: dt.datetime = wd.DEFAULT_WINDOW[1],
    models: str | None = None,
) -> DataFrame:
    """Every declared check over the stored models, one row per check.

    The checks read the stored tables without rebuilding them and are
    evaluated together, one report row per check with its failures and
    ``pass`` / ``fail`` status. ``models`` is the folder of the stored models;
    by default it belongs to the current state of the raw tables, and models
    that were never stored there are built first.
    """
    tables = (*sj.FACT_INPUTS, "trips_raw", "payment_lookup")
    if models is None:
        state = input_fingerprint(spark, [table_path(base, t) for t in tables])
        models = f"{shared_dir(spark)}/faresight/models/{sj.model_version()}-{start:%Y%m%d}-{end:%Y%m%d}-{state}"
    if not path_exists(spark, f"{models}/complete/_SUCCESS"):
        store_models(spark, base, models, start, end)
    publish_staging(spark, base)
    seed, staging, report = (
        spark.read.parquet(f"{models}/windowed/{t}") for t in ("payment_lookup", "staging_trips", "trips_report"))
    checks = star_schema_checks(spark, {m: f"{models}/star/{m}" for m in MODELS}) + windowed_checks(spark, seed, staging, report)
    return replace_table(qc.run_checks(checks), f"{job_dir(spark, 'quality_report')}/data_test_results")


def store_models(spark: SparkSession, base: str, root: str, start: dt.datetime, end: dt.datetime) -> None:
    """Build and store the star schema and the windowed pipeline's tables below ``root``."""
    build_star_schema(spark, base, f"{root}/star")
    seed = replace_table(read_table(spark, base, "payment_lookup"), f"{root}/windowed/payment_lookup")
    staged = wd.stage_window(read_table(spark, base, "trips_raw"), seed, f"{root}/windowed/staging_trips", start, end)
    wd.report_window(staged, f"{root}/windowed/trips_report", start, end)
    replace_table(spark.range(1), f"{root}/complete")


# ------------------------------------------------------------ incremental fact

_STATE_SCHEMA = T.StructType(
    [T.StructField("mark", T.TimestampNTZType()), T.StructField("status", T.StringType())]
)


def _read_state(spark: SparkSession, target: str):
    state = f"{target}/_incremental_state"
    if not path_exists(spark, state):
        return None
    row = spark.read.parquet(state).first()
    return row


def _write_state(spark: SparkSession, target: str, mark, status: str) -> None:
    spark.createDataFrame([(mark, status)], _STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{target}/_incremental_state"
    )


def incremental_fact(
    batch_fact: DataFrame,
    target: str,
    full_refresh: bool = False,
    look_back: dt.timedelta | None = None,
) -> DataFrame:
    """Load fact rows later than the stored high-water mark and upsert them by ``trip_id``.

    The first run, an empty target or ``full_refresh`` rebuild the table
    from every row. Otherwise only rows with a pickup strictly after the
    stored maximum (less ``look_back``) are merged: rows with a known
    ``trip_id`` are replaced, others inserted, new columns added. Rows
    without a pickup time are never loaded. The mark of a run in progress
    is recorded first, so rerunning after an interruption merges the same
    rows again instead of skipping them.
    """
    spark = batch_fact.sparkSession
    rows = batch_fact.where(F.col("pickup_datetime").isNotNull()).withColumn("pickup_date", F.to_date("pickup_datetime"))
    finish_swaps(spark, target)
    exists = path_exists(spark, target) and path_exists(spark, f"{target}/_incremental_state")
    if full_refresh or not exists:
        data = rows.repartitionByRange("pickup_date", "trip_id").sortWithinPartitions("pickup_date", "trip_id")
        data.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("pickup_date").parquet(target)
        _write_state(spark, target, spark.read.parquet(target).agg(F.max("pickup_datetime")).first()[0], "done")
    else:
        mark = _read_state(spark, target).mark
        _write_state(spark, target, mark, "running")
        if mark is None:
            new = rows
        else:
            stored = spark.createDataFrame([(mark,)], "pickup_datetime timestamp_ntz")
            new = high_water_filter(rows, stored, "pickup_datetime", look_back)
        # Computed once: the upsert reads the batch to find its partitions and again to write.
        batch = materialize(new)
        upsert(batch, target, ["trip_id"], "pickup_date", sort_within=["trip_id"])
        newest = batch.agg(F.max("pickup_datetime")).first()[0]
        _write_state(spark, target, max((m for m in (mark, newest) if m is not None), default=None), "done")
    stored = spark.read.option("mergeSchema", "true").parquet(target)
    return stored.drop("pickup_date")
