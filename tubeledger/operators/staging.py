"""Projections and filters that prepare the raw tables for reporting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubeledger.functions import from_epoch, is_recent, month_label, month_parts


def active_seed(seed: DataFrame) -> DataFrame:
    """Seed creators to extract: ``handle, name`` where ``active`` is true
    (false and NULL are excluded)."""
    return seed.where(F.col("active")).select("handle", "name")


def stage_creators(raw_creators: DataFrame) -> DataFrame:
    """Raw creators with the channel title renamed to ``channel_title``."""
    return raw_creators.select(
        "channel_id", "handle", F.col("title").alias("channel_title"), "loaded_at")


def stage_posts(raw_posts: DataFrame) -> DataFrame:
    """Dated raw posts with their publishing month (``yyyy/MM``)."""
    return (raw_posts.where(F.col("published_at").isNotNull())
            .select("video_id", "channel_id", "title", "published_at", "views", "likes",
                    "tags", month_label("published_at").alias("year_month"), "loaded_at"))


def published_since(df: DataFrame, cutoff: datetime | str | Column,
                    column: str = "published_at") -> DataFrame:
    """Rows published at or after ``cutoff`` (inclusive); undated rows drop out."""
    if isinstance(cutoff, datetime):  # as text, since a datetime literal would move with the driver's time zone
        cutoff = cutoff.replace(tzinfo=None).isoformat(sep=" ")
    bound = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("timestamp_ntz")
    return df.where(F.col(column) >= bound)


def feed_posts(feed: DataFrame) -> DataFrame:
    """The notebook feed with epoch seconds converted to UTC timestamps."""
    return feed.select("yt_user", "title", from_epoch("published_at").alias("published_at"),
                       "likes", "views", "tags")


def resolved_users(users: DataFrame) -> DataFrame:
    """User rows with a resolved ``user_id``; repeats are kept."""
    return users.where(F.col("user_id").isNotNull())


def with_tags(posts: DataFrame, column: str = "tags") -> DataFrame:
    """Posts with a non-NULL, non-empty tag array."""
    return posts.where(F.size(column) > 0)


def recent_posts(posts: DataFrame, months: int = 6, column: str = "published_at") -> DataFrame:
    """Posts within ``months`` calendar months of the newest post of the
    whole frame (measured as ``months_between`` does); undated posts drop
    out.  The anchor is a scalar subquery, computed once."""
    anchor = posts.agg(month_parts(F.max(column))).scalar()
    return posts.where(is_recent(column, None, months, anchor_parts=anchor))
