"""The creator seed list: active creators to extract, submitted additions,
handle collisions, and the raw tables' declared constraints."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.functions import strip_handle
from tubeledger.operators.merge import insert_missing
from tubeledger.operators.quality import constraint_violations, require_clean
from tubeledger.operators.seed_files import read_submitted_lines
from tubeledger.operators.staging import active_seed
from tubeledger.session import configure, table_location
from tubeledger.sources.sinks import materialize, overwrite_table, run_concurrently, write_new_version
from tubeledger.sources.tables import read_table

# Declared rules of the raw tables: NOT NULL, UNIQUE and VARCHAR lengths.
RAW_TABLE_RULES = [
    ("creator_seed", "handle", "not_null"),
    ("raw_creators", "handle", "not_null"),
    ("raw_creators", "channel_id", "not_null"),
    ("raw_posts", "video_id", "not_null"),
    ("raw_posts", "channel_id", "not_null"),
    ("creator_seed", "handle", "unique"),
    ("raw_creators", "handle", "unique"),
    ("raw_creators", "channel_id", "unique"),
    ("raw_posts", "video_id", "unique"),
    ("creator_seed", "handle", "max_length_100"),
    ("raw_creators", "handle", "max_length_100"),
    ("raw_creators", "channel_id", "max_length_100"),
    ("raw_posts", "video_id", "max_length_100"),
    ("raw_posts", "channel_id", "max_length_100"),
    ("creator_seed", "name", "max_length_255"),
    ("raw_creators", "title", "max_length_255"),
]


def seed_insert_missing(seed: DataFrame, requests: DataFrame, now: datetime | None = None) -> DataFrame:
    """The new seed: every seed row unchanged plus, for each non-NULL
    requested handle not yet in the seed (exact match), its first request by
    line number, active and stamped with the load time."""
    return insert_missing(seed, requests.select("line_no", "handle", "name"), "handle",
                          "line_no", now)


def load_seed_files(seed: DataFrame, lines: DataFrame, now: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """(the new seed, the rejected lines) after loading submitted comma-separated files.

    The new seed is every seed row unchanged plus, for each accepted handle that it lacks (exact match), its
    first accepted line, active and stamped with the load time.  The parsed lines are written once, for
    both results."""
    read = materialize(read_submitted_lines(lines), "submitted_lines")
    accepted = read.where(F.col("reason").isNull()).select("line_no", "handle", "name")
    return (insert_missing(seed, accepted, "handle", "line_no", now),
            read.where(F.col("reason").isNotNull()).select("line_no", "file_name", "line", "reason"))


def seed_handle_collisions(seed: DataFrame) -> DataFrame:
    """Stripped handles (leading ``@`` removed) reached by two or more seed
    rows, with the original handles sorted by code point."""
    return (seed.groupBy(strip_handle("handle").alias("handle"))
            .agg(F.array_sort(F.collect_list("handle")).alias("seed_handles"),
                 F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))


def raw_constraint_violations(seed: DataFrame, creators: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per declared rule of the raw tables with its violation count."""
    return constraint_violations(
        {"creator_seed": seed, "raw_creators": creators, "raw_posts": posts}, RAW_TABLE_RULES)


def require_raw_constraints(tables: dict[str, DataFrame]) -> None:
    """Stop a load (``DataQualityError``) when any declared rule of the given
    raw tables (keyed ``creator_seed``, ``raw_creators``, ``raw_posts``) is
    broken."""
    rules = [r for r in RAW_TABLE_RULES if r[0] in tables]
    require_clean(constraint_violations(tables, rules), "violations", "raw table constraints")


def write_checked(tables: dict[str, DataFrame]) -> dict[str, tuple[str, DataFrame]]:
    """Write each raw table to a new location, then check the declared rules on the written rows.

    Every table is computed once.  A broken rule stops the load (``DataQualityError``); nothing refers to
    the new locations yet, so the tables in use stay as they are."""
    written = run_concurrently({name: lambda name=name, df=df: write_new_version(df, "raw", name)
                                for name, df in tables.items()})
    require_raw_constraints({name: df for name, (_, df) in written.items()})
    return written


# --------------------------------------------------------------------- jobs


def load_active_seed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return active_seed(read_table(spark, base_dir, "creator_seed"))


def seed_insert_missing_job(spark: SparkSession, base_dir: str,
                            seed_path: str | None = None) -> DataFrame:
    """Check the new seed against the declared rules, then write and return it."""
    configure(spark)
    new_seed = seed_insert_missing(read_table(spark, base_dir, "creator_seed"),
                                   read_table(spark, base_dir, "seed_requests"))
    require_raw_constraints({"creator_seed": new_seed})
    return overwrite_table(new_seed, seed_path or table_location(spark, "raw", "creator_seed"))


def load_seed_csv_job(spark: SparkSession, base_dir: str, seed_path: str | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """Set rejected lines aside, then write and return the new seed."""
    configure(spark)
    new_seed, rejected = load_seed_files(read_table(spark, base_dir, "creator_seed"),
                                         read_table(spark, base_dir, "seed_files"))
    overwrite_table(rejected, quarantine_path or table_location(spark, "raw", "seed_files_quarantine"))
    return overwrite_table(new_seed, seed_path or table_location(spark, "raw", "creator_seed"))


def seed_handle_collisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return seed_handle_collisions(read_table(spark, base_dir, "creator_seed"))


def check_raw_constraints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The constraint report; loads call ``require_clean`` on it and stop on
    any violation."""
    configure(spark)
    return raw_constraint_violations(read_table(spark, base_dir, "creator_seed"),
                                     read_table(spark, base_dir, "raw_creators"),
                                     read_table(spark, base_dir, "raw_posts"))
