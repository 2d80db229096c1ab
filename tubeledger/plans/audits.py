"""Audits across tables: which sources know a creator, what the last load missed, and how the landed runs
move the rankings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.functions import strip_handle
from tubeledger.operators.merge import latest_post_records, merge_post_aggregates
from tubeledger.operators.ranking import top_k
from tubeledger.operators.staging import published_since
from tubeledger.operators.wiki import resolve_wiki_handles
from tubeledger.plans.landing import CUTOFF, mergeable_records
from tubeledger.session import configure
from tubeledger.sources.sinks import materialize
from tubeledger.sources.tables import read_table


def creator_source_coverage(seed: DataFrame, creators: DataFrame, posts: DataFrame, users: DataFrame,
                            feed: DataFrame) -> DataFrame:
    """For every handle in any source: ``seed_rows, active_seed_rows, in_creators, stored_posts, wiki_pages,
    feed_posts``, 0 or false where a source lacks it.

    Each source gives rows of one shape with its own count set, and a single grouping adds them up.  Counts
    are partially aggregated before the shuffle, so a handle with a third of the feed is one row per task.
    """
    per_channel = posts.groupBy("channel_id").agg(F.count(F.lit(1)).alias("stored"))
    stored = creators.select("handle", "channel_id").join(per_channel, "channel_id", "left")
    counts = ("seed_rows", "active_seed_rows", "creator_rows", "stored_posts", "wiki_pages", "feed_posts")

    def rows(df: DataFrame, handle: str, **given) -> DataFrame:
        return df.select(F.col(handle).alias("handle"),
                         *[F.coalesce(given.get(c, F.lit(0)), F.lit(0)).cast("long").alias(c) for c in counts])

    one = F.lit(1)
    every = (rows(seed.withColumn("handle", strip_handle("handle")), "handle", seed_rows=one,
                  active_seed_rows=F.col("active").cast("int"))
             .unionByName(rows(stored, "handle", creator_rows=one, stored_posts=F.col("stored")))
             .unionByName(rows(users, "user_id", wiki_pages=one))
             .unionByName(rows(feed, "yt_user", feed_posts=one)))
    total = every.where(F.col("handle").isNotNull()).groupBy("handle").agg(*[F.sum(c).alias(c) for c in counts])
    return total.select("handle", "seed_rows", "active_seed_rows", (F.col("creator_rows") > 0).alias("in_creators"),
                        "stored_posts", "wiki_pages", "feed_posts")


def top_views_changes(creators: DataFrame, posts: DataFrame, records: DataFrame, k: int = 3) -> DataFrame:
    """Posts that enter, leave or move within their creator's top ``k`` by views when the landed records are
    merged: ``handle, video_id, title, old_rank, new_rank, old_views, new_views``.

    The merge runs once, carrying each post's old views along.  Only creators with landed posts are ranked,
    as no other ranking can change.  Both rankings are cut to their leaders before the shuffle.
    """
    merged = merge_post_aggregates(posts, latest_post_records(mergeable_records(records)), carry=("views",))
    dated = merged.where(F.col("published_at").isNotNull()).join(creators.select("channel_id", "handle"), "channel_id")
    both = materialize(dated.select("handle", "video_id", "title", "stored", "landed", "old_views",
                                    F.col("views").alias("new_views")), "views_before_and_after")
    touched = both.where("landed").select("handle").distinct()
    both = both.join(touched, "handle", "left_semi")
    old = top_k(both.where("stored"), "handle", "old_views", k, nulls_first=True, name="old_rank")
    new = top_k(both, "handle", "new_views", k, nulls_first=True, name="new_rank")
    columns = ["handle", "video_id", "title", "old_views", "new_views"]
    ranks = old.select(*columns, "old_rank", F.lit(None).cast("int").alias("new_rank")).unionByName(
        new.select(*columns, F.lit(None).cast("int").alias("old_rank"), "new_rank"))
    per_post = ranks.groupBy(*columns).agg(F.max("old_rank").alias("old_rank"), F.max("new_rank").alias("new_rank"))
    return per_post.where(~F.col("old_rank").eqNullSafe(F.col("new_rank"))).select(
        "handle", "video_id", "title", "old_rank", "new_rank", "old_views", "new_views")


def load_freshness(seed: DataFrame, creators: DataFrame, posts: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Per active seed handle, what the last load failed to refresh: ``handle, creator_state, due_posts,
    stale_posts, oldest_load``.

    The last load is the date of the greatest load time in either table.  ``creator_state`` is ``missing``,
    ``stale`` or ``fresh``.  Due are the creator's posts published since the cutoff, which every load
    refreshes.  Posts are counted per channel before they meet the creators.
    """
    last = creators.select("loaded_at").unionByName(posts.select("loaded_at")).agg(F.max("loaded_at").cast("date")).scalar()

    def stale(loaded_at: str):
        return ~F.coalesce(F.col(loaded_at).cast("date") == F.col("last_load"), F.lit(False))

    due = published_since(posts, cutoff).withColumn("last_load", last).groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("due"), F.count_if(stale("loaded_at")).alias("stale"),
        F.min("loaded_at").alias("oldest_load"))
    state = F.when(F.col("channel_id").isNull(), "missing").when(stale("loaded_at"), "stale").otherwise("fresh")
    handles = seed.where("active").select(strip_handle("handle").alias("handle")).distinct()
    return (handles.join(creators.select("handle", "channel_id", "loaded_at"), "handle", "left")
            .join(due, "channel_id", "left").withColumn("last_load", last)
            .select("handle", state.alias("creator_state"), F.coalesce("due", F.lit(0)).cast("long").alias("due_posts"),
                    F.coalesce("stale", F.lit(0)).cast("long").alias("stale_posts"), "oldest_load"))


# --------------------------------------------------------------------- jobs


def _read(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, base_dir, name) for name in names]


def creator_source_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    seed, creators, posts, pages, responses, feed = _read(
        spark, base_dir, "creator_seed", "raw_creators", "raw_posts", "wiki_pages", "wiki_responses", "post_feed")
    return creator_source_coverage(seed, creators, posts, resolve_wiki_handles(pages, responses), feed)


def top_views_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_views_changes(*_read(spark, base_dir, "raw_creators", "raw_posts", "post_updates"))


def load_freshness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_freshness(*_read(spark, base_dir, "creator_seed", "raw_creators", "raw_posts"))
