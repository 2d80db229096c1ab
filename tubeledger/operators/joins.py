"""Joins between posts and creators or users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubeledger.operators.staging import stage_creators, stage_posts


def creator_posts(raw_posts: DataFrame, raw_creators: DataFrame) -> DataFrame:
    """Dated posts joined with their creator's handle and channel title.

    An inner equi-join on ``channel_id``: posts of channels without a creator
    and undated posts are absent.  The creators side is small (one row per
    tracked channel); adaptive execution turns the join into a broadcast once
    the creators' measured size is under the broadcast threshold, otherwise it
    stays a shuffle join.
    """
    posts = stage_posts(raw_posts)
    creators = stage_creators(raw_creators).select("channel_id", "handle", "channel_title")
    return (posts.join(creators, "channel_id", "inner")
            .select("handle", "channel_title", "video_id", "title", "published_at",
                    "year_month", "views", "likes", "tags"))


def unmatched_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Distinct left keys with no equal right key.

    An anti join, not ``NOT IN``: a NULL left key is reported (once) and NULL
    right keys hide nothing.
    """
    keys = left.select(left_key).distinct()
    r = right.select(F.col(right_key).alias("__rk")).where(F.col("__rk").isNotNull())
    return keys.join(r, keys[left_key] == r["__rk"], "left_anti")


def attach_stats(videos: DataFrame, stats: DataFrame) -> DataFrame:
    """Videos with ``views, likes, tags`` looked up by ``video_id``; a video
    without statistics gets 0, 0 and []."""
    s = stats.select("video_id", "views", "likes", "tags")
    return videos.join(s, "video_id", "left").select(
        *[c for c in videos.columns],
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        F.coalesce("likes", F.lit(0)).cast("long").alias("likes"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"))
