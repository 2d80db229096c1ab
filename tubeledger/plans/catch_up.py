"""Catch up after an outage: every missed extraction run, in date order, each on the tables the run
before left.

The loop is over runs (a few a day), never over rows; every run is one or more Spark jobs.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.errors import NumberFormatException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tubeledger.operators.quality import DataQualityError
from tubeledger.plans.extraction import run_extraction
from tubeledger.plans.landing import upsert_posts
from tubeledger.plans.marts import build_marts
from tubeledger.plans.seed import write_checked
from tubeledger.session import configure, new_location, table_location
from tubeledger.sources.tables import read_table
from tubeledger.sources.warehouse import current_tables, make_current

_REPORT = ("run_date date, source string, status string, new_posts long, changed_posts long, "
           "creators long, posts long")


def pending_runs(records: DataFrame, responses: DataFrame) -> list[tuple[date, str]]:
    """Run dates of landed records (``landed``) and of stored API responses (``api``), in the order in
    which they are applied: by date, ``landed`` first."""
    runs = (records.select("run_date", F.lit("landed").alias("source"))
            .unionByName(responses.select("run_date", F.lit("api").alias("source"))).distinct())
    return sorted((tuple(r) for r in runs.collect()), key=lambda run: (run[0], run[1] == "api"))


def apply_run(spark: SparkSession, warehouse: str, run: tuple[date, str], seed: DataFrame, responses: DataFrame,
              records: DataFrame) -> tuple[str, int, int]:
    """Merge one run into the warehouse's tables: its status, the posts it added and those it changed.

    A run that fails its checks, or holds a malformed counter, leaves both tables current.  Any other
    error (a lost cluster, a full disk) stops the catch-up.
    """
    run_date, source = run
    before, now, changes = current_tables(spark, warehouse), datetime.now(timezone.utc), Observation()
    try:
        if source == "landed":
            new = write_checked({"raw_posts": upsert_posts(before["raw_posts"], records, run_date, now, changes)})
        else:
            new = run_extraction(seed, responses.where(F.col("run_date") == F.lit(run_date)),
                                 before["raw_creators"], before["raw_posts"], now, changes=changes)
    except (DataQualityError, NumberFormatException):
        return "failed", 0, 0
    make_current(spark, warehouse, {name: path for name, (path, _) in new.items()})
    return "loaded", changes.get["added"], changes.get["changed"]


def catch_up_runs(spark: SparkSession, warehouse: str, seed: DataFrame, responses: DataFrame,
                  records: DataFrame, mart_dir: str) -> DataFrame:
    """Apply every run to the warehouse's creators and posts, then rebuild the marts.

    One row per run: ``run_date, source, status, new_posts, changed_posts, creators, posts``, the last two
    being the tables' rows after it.  The warehouse must already hold both tables.
    """
    report = []
    for run in pending_runs(records, responses):
        outcome = apply_run(spark, warehouse, run, seed, responses, records)
        after = current_tables(spark, warehouse)
        report.append((*run, *outcome, after["raw_creators"].count(), after["raw_posts"].count()))
    tables = current_tables(spark, warehouse)
    build_marts(tables["raw_creators"], tables["raw_posts"], mart_dir)
    return spark.createDataFrame(report, _REPORT)


def catch_up_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start a warehouse from the raw tables in ``base_dir`` and apply all runs stored beside them."""
    configure(spark)
    warehouse = new_location(spark, "catch_up")
    first = write_checked({name: read_table(spark, base_dir, name) for name in ("raw_creators", "raw_posts")})
    make_current(spark, warehouse, {name: path for name, (path, _) in first.items()})
    return catch_up_runs(spark, warehouse, read_table(spark, base_dir, "creator_seed"),
                         read_table(spark, base_dir, "api_responses"), read_table(spark, base_dir, "post_updates"),
                         table_location(spark, "mart"))
