"""Landed post records from the daily extraction runs: merges into the raw
posts table and audits of the landing zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tubeledger.functions import from_iso
from tubeledger.operators.merge import merge_post_records, metric_history
from tubeledger.plans.seed import write_checked
from tubeledger.session import configure, table_location
from tubeledger.sources.sinks import overwrite_table
from tubeledger.sources.tables import read_table

DEFAULT_RUN_DATE = date(2026, 6, 30)
CUTOFF = datetime(2026, 1, 1)
_ORDER = ("run_date", "seq")


def quarantine_reasons(records: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Every landed record with its rejection reason (NULL when mergeable):
    ``bad_date``, ``before_cutoff`` or ``negative_metric``, first match wins."""
    published = from_iso("published_at")
    bound = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    reason = (F.when(published.isNull(), "bad_date")
              .when(published < bound, "before_cutoff")
              .when((F.col("views") < 0) | (F.col("likes") < 0), "negative_metric"))
    return records.withColumn("reason", reason)


def quarantined_records(records: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Records that cannot be merged: ``seq, video_id, reason``."""
    return (quarantine_reasons(records, cutoff).where(F.col("reason").isNotNull())
            .select("seq", "video_id", "reason"))


def mergeable_records(records: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Records that pass the quarantine rules."""
    return quarantine_reasons(records, cutoff).where(F.col("reason").isNull()).drop("reason")


def upsert_posts(posts: DataFrame, records: DataFrame, run_date: date | None = DEFAULT_RUN_DATE,
                 now: datetime | None = None, changes: Observation | None = None) -> DataFrame:
    """The posts table after merging one run's mergeable records (every run
    when ``run_date`` is None); see ``merge_post_records`` for ``changes``."""
    if run_date is not None:
        records = records.where(F.col("run_date") == F.lit(run_date))
    return merge_post_records(posts, mergeable_records(records), now, _ORDER, changes)


def replay_post_history(posts: DataFrame, records: DataFrame, now: datetime | None = None) -> DataFrame:
    """Every landed run applied in run-date order.

    Applying runs one after another keeps each video's first identity and its
    last metrics in (run_date, seq) order, which is exactly one merge over all
    records; that single merge is what runs, with one shuffle instead of one
    per run.
    """
    return upsert_posts(posts, records, None, now)


def duplicate_landed_records(records: DataFrame) -> DataFrame:
    """(run_date, video_id) pairs landed more than once, with their copies."""
    return (records.groupBy("run_date", "video_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def extraction_run_summary(posts: DataFrame, records: DataFrame) -> DataFrame:
    """Per run: records, distinct videos and channels, videos new to both the
    table and earlier runs, and records without statistics."""
    per_run = records.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("video_id").alias("videos"),
        F.countDistinct("channel_id").alias("channels"),
        F.count_if(F.col("views").isNull()).alias("without_stats"))
    first_seen = (records.groupBy("video_id").agg(F.min("run_date").alias("run_date"))
                  .join(posts.select("video_id"), "video_id", "left_anti")
                  .groupBy("run_date").agg(F.count(F.lit(1)).alias("new_videos")))
    return per_run.join(first_seen, "run_date", "left").select(
        "run_date", "records", "videos", "channels",
        F.coalesce("new_videos", F.lit(0)).cast("long").alias("new_videos"), "without_stats")


def title_changes(posts: DataFrame, records: DataFrame) -> DataFrame:
    """Stored posts whose latest landed title differs (NULL-safely, exactly)
    from the stored one, which the merge keeps."""
    latest = records.groupBy("video_id").agg(
        F.max_by("title", F.struct(*_ORDER)).alias("latest_title"))
    joined = posts.select("video_id", F.col("title").alias("stored_title")).join(
        latest, "video_id", "inner")
    return joined.where(~F.col("stored_title").eqNullSafe(F.col("latest_title")))


def _growth_rows(records: DataFrame) -> DataFrame:
    """Per video and run: the highest-seq record's views and channel, with the
    views of the video's record on the previous run date."""
    last = records.groupBy("video_id", "run_date").agg(
        F.max_by(F.struct("views", "channel_id"), "seq").alias("r")).select(
        "video_id", "run_date", "r.views", "r.channel_id")
    # the run dates, sorted: one entry per extraction day, computed once
    runs = records.agg(F.array_sort(F.collect_set("run_date"))).scalar()
    w = Window.partitionBy("video_id").orderBy("run_date")
    with_prev = last.select(
        "video_id", "run_date", "views", "channel_id",
        F.lag("run_date").over(w).alias("__lag_run"),
        F.lag("views").over(w).alias("prev_views")).withColumn("__runs", runs)
    pos = F.array_position("__runs", F.col("run_date"))
    prev_run = F.when(pos > 1, F.element_at("__runs", (pos - 1).cast("int")))
    return (with_prev.withColumn("prev_run", prev_run)
            .where((F.col("__lag_run") == F.col("prev_run")) & F.col("views").isNotNull()
                   & F.col("prev_views").isNotNull())
            .select("video_id", "channel_id", "run_date", "prev_views", "views",
                    (F.col("views") - F.col("prev_views")).alias("views_gain")))


def view_growth_between_runs(records: DataFrame) -> DataFrame:
    """Per video and run, the view gain over the video's record of the
    previous run date (the table's preceding distinct run date).

    The run dates travel as one sorted array (one entry per extraction day);
    the per-video comparison is a window partitioned by video.
    """
    return _growth_rows(records).drop("channel_id")


def creator_view_growth(records: DataFrame, creators: DataFrame) -> DataFrame:
    """Per creator and run date: how many of its videos were measured on both
    that run and the previous one, and their summed view gain -- momentum
    rather than totals.  Videos of channels without a creator row are left
    out; the channel is the one on the video's record of that run."""
    growth = _growth_rows(records)
    return (growth.join(creators.select("channel_id", "handle"), "channel_id", "inner")
            .groupBy("handle", "run_date")
            .agg(F.count(F.lit(1)).alias("videos"),
                 F.sum("views_gain").cast("long").alias("views_gain")))


# --------------------------------------------------------------------- jobs


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, base_dir, "raw_posts"), read_table(spark, base_dir, "post_updates")


def upsert_posts_job(spark: SparkSession, base_dir: str,
                     run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Merge one run into the posts table, write the new table to a new
    location, check the written rows and return them."""
    posts, records = _tables(spark, base_dir)
    return write_checked({"raw_posts": upsert_posts(posts, records, run_date)})["raw_posts"][1]


def replay_post_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    posts, records = _tables(spark, base_dir)
    return write_checked({"raw_posts": replay_post_history(posts, records)})["raw_posts"][1]


def post_metric_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the history table and return its rows."""
    posts, records = _tables(spark, base_dir)
    return overwrite_table(metric_history(posts, mergeable_records(records)),
                           table_location(spark, "history", "post_metrics"))


def duplicate_landed_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_landed_records(_tables(spark, base_dir)[1])


def quarantine_landed_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantined_records(_tables(spark, base_dir)[1])


def extraction_run_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return extraction_run_summary(*_tables(spark, base_dir))


def title_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_changes(*_tables(spark, base_dir))


def view_growth_between_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return view_growth_between_runs(_tables(spark, base_dir)[1])


def creator_view_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    posts, records = _tables(spark, base_dir)
    return creator_view_growth(records, read_table(spark, base_dir, "raw_creators"))
