"""Streams over the landed post records: the continuously merged posts
table, distinct videos per channel and month, and tag counts over each
video's latest record.

Each stream keeps one aggregate per video in Spark's state store (first
and/or last record by (run_date, seq)), so records may arrive in any order
and repeats change nothing; see ``state.ChangeLog``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger import schemas
from tubeledger.functions import from_iso, month_label
from tubeledger.operators.aggregates import tag_counts
from tubeledger.operators.merge import latest_post_records, load_time, merge_post_aggregates
from tubeledger.session import configure, table_location
from tubeledger.sources.sinks import overwrite_table
from tubeledger.sources.tables import read_table, table_path
from tubeledger.sources.warehouse import files_under, fingerprint
from tubeledger.streaming.state import ChangeLog, run_to_completion


def _key():
    """Arrival order of a landed record."""
    return F.struct("run_date", "seq")


def read_landed_stream(spark: SparkSession, directory: str, file_pattern: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Landed records as a stream: Parquet files in ``directory`` (a glob
    such as ``inbox/*`` reaches subfolders; only files matching
    ``file_pattern`` when given), picked up as they land."""
    reader = spark.readStream.schema(schemas.POST_UPDATES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(directory)


def stream_upsert_posts(spark: SparkSession, posts: DataFrame, landed_dir: str, log_root: str,
                        checkpoint: str, file_pattern: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Merge landed records into the posts table as they arrive.

    Quarantined records (bad dates, before the cutoff, negative metrics) are
    left out, as in the batch merge.  The state store keeps each video's
    first and last record; each batch
    logs the videos it changed, stamped with that batch's load time.  The
    returned table is the posts merged with every video's latest state,
    which equals replaying all records in (run_date, seq) order."""
    from tubeledger.plans.landing import mergeable_records
    records = mergeable_records(read_landed_stream(spark, landed_dir, file_pattern, files_per_batch))
    updates = latest_post_records(records)
    log = ChangeLog(spark, log_root, ["video_id"])
    current = run_to_completion(updates, log, checkpoint, "upsert_posts",
                                stamp=lambda rows: rows.withColumn("__loaded_at", load_time()))
    return posts if current is None else merge_post_aggregates(posts, current)


def stream_monthly_posts(spark: SparkSession, landed_dir: str, log_root: str, checkpoint: str,
                         file_pattern: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Distinct landed videos per channel and publishing month of the video's
    first record."""
    stream = read_landed_stream(spark, landed_dir, file_pattern, files_per_batch)
    updates = stream.groupBy("video_id").agg(
        F.min_by(F.struct("channel_id", "published_at"), _key()).alias("first"))
    current = run_to_completion(updates, ChangeLog(spark, log_root, ["video_id"]), checkpoint,
                                "monthly_posts")
    if current is None:
        return spark.createDataFrame([], "channel_id string, year_month string, videos bigint")
    return (current.groupBy(F.col("first.channel_id").alias("channel_id"),
                            month_label(from_iso("first.published_at")).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("videos")))


def stream_tag_counts(spark: SparkSession, landed_dir: str, log_root: str, checkpoint: str,
                      file_pattern: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Normalised tag occurrences per channel over each video's latest
    landed record; a later record replaces the video's earlier tags."""
    stream = read_landed_stream(spark, landed_dir, file_pattern, files_per_batch)
    updates = stream.groupBy("video_id").agg(
        F.max_by(F.struct("channel_id", "tags"), _key()).alias("last"))
    current = run_to_completion(updates, ChangeLog(spark, log_root, ["video_id"]), checkpoint,
                                "tag_counts")
    if current is None:
        return spark.createDataFrame([], "channel_id string, tag string, total bigint")
    return tag_counts(current.select("last.channel_id", "last.tags"), ["channel_id"], "total")


# --------------------------------------------------------------------- jobs


def source_name(spark: SparkSession, base_dir: str, table: str) -> str:
    """A folder name for a stream's source, the same in every session.

    A folder of part files keeps its name as files are added, so a stream goes on from there.  A table that is
    one file can only be rewritten, which a stream wouldn't notice; its name changes with the file, and
    the stream starts over.
    """
    path = table_path(base_dir, table)
    files = files_under(spark, path)
    one_file = not files.where(F.element_at(F.split("path", "/"), -1) == path.split("/")[-1]).isEmpty()
    return fingerprint(spark, path) if one_file else hashlib.sha256(path.encode()).hexdigest()[:16]


def table_files(base_dir: str, name: str) -> str:
    """A stream's path of a table that is one file or a folder of part files.

    Written as a glob, because Spark takes a plain path to a stream's source for a folder.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def run_dirs(spark: SparkSession, name: str, base_dir: str, table: str) -> tuple[str, str]:
    """Where a stream over one table keeps its changes and progress; a later call goes on from there."""
    root = table_location(spark, "streams", name, source_name(spark, base_dir, table))
    return f"{root}/changes", f"{root}/checkpoint"


def stream_upsert_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    log, ckpt = run_dirs(spark, "upsert_posts", base_dir, "post_updates")
    merged = stream_upsert_posts(spark, read_table(spark, base_dir, "raw_posts"),
                                 table_files(base_dir, "post_updates"), log, ckpt)
    return overwrite_table(merged, f"{log}_merged")


def stream_monthly_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    log, ckpt = run_dirs(spark, "monthly_posts", base_dir, "post_updates")
    return stream_monthly_posts(spark, table_files(base_dir, "post_updates"), log, ckpt)


def stream_tag_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    log, ckpt = run_dirs(spark, "tag_counts", base_dir, "post_updates")
    return stream_tag_counts(spark, table_files(base_dir, "post_updates"), log, ckpt)
