"""Declared schemas of the warehouse tables, landing records and API bodies."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType, TimestampType,
)

_S = StringType()
_TAGS = ArrayType(StringType())

CREATOR_SEED = StructType([
    StructField("handle", _S), StructField("name", _S),
    StructField("active", BooleanType()), StructField("added_at", TimestampNTZType()),
])

SEED_REQUESTS = StructType([
    StructField("line_no", LongType()), StructField("handle", _S), StructField("name", _S),
])

RAW_CREATORS = StructType([
    StructField("handle", _S), StructField("channel_id", _S), StructField("title", _S),
    StructField("loaded_at", TimestampNTZType()),
])

RAW_POSTS = StructType([
    StructField("video_id", _S), StructField("channel_id", _S), StructField("title", _S),
    StructField("published_at", TimestampNTZType()), StructField("views", LongType()),
    StructField("likes", LongType()), StructField("tags", _TAGS),
    StructField("loaded_at", TimestampNTZType()),
])

POST_UPDATES = StructType([
    StructField("run_date", DateType()), StructField("seq", LongType()),
    StructField("video_id", _S), StructField("channel_id", _S), StructField("title", _S),
    StructField("published_at", _S), StructField("views", LongType()),
    StructField("likes", LongType()), StructField("tags", _TAGS),
])

API_RESPONSES = StructType([
    StructField("response_id", LongType()), StructField("run_date", DateType()),
    StructField("endpoint", _S), StructField("request_key", _S), StructField("page_token", _S),
    StructField("status", IntegerType()), StructField("body", _S),
    StructField("fetched_at", TimestampType()),
])

WIKI_PAGES = StructType([StructField("wiki_page", _S)])

WIKI_RESPONSES = StructType([
    StructField("wiki_page", _S), StructField("status", IntegerType()), StructField("body", _S),
    StructField("fetched_at", TimestampType()),
])

# Notebook post feed as landed: epoch seconds, not yet converted.
POST_FEED = StructType([
    StructField("yt_user", _S), StructField("title", _S), StructField("published_at", LongType()),
    StructField("likes", LongType()), StructField("views", LongType()), StructField("tags", _TAGS),
])

# The feed after loading: published_at as a UTC timestamp.
POSTS_CREATOR = StructType([
    StructField("yt_user", _S), StructField("title", _S),
    StructField("published_at", TimestampNTZType()),
    StructField("likes", LongType()), StructField("views", LongType()), StructField("tags", _TAGS),
])

USERS = StructType([StructField("user_id", _S), StructField("wiki_page", _S)])

# Submitted creator lists: one row per line of comma-separated text.
SEED_FILES = StructType([
    StructField("line_no", LongType()), StructField("file_name", _S), StructField("line", _S),
])

TABLES = {
    "creator_seed": CREATOR_SEED,
    "seed_requests": SEED_REQUESTS,
    "raw_creators": RAW_CREATORS,
    "raw_posts": RAW_POSTS,
    "post_updates": POST_UPDATES,
    "api_responses": API_RESPONSES,
    "wiki_pages": WIKI_PAGES,
    "wiki_responses": WIKI_RESPONSES,
    "post_feed": POST_FEED,
    "seed_files": SEED_FILES,
}

# --- JSON bodies, read with narrow schemas so only the used fields are parsed ---

WIKI_BODY = "parse struct<text: map<string, string>>"

CHANNEL_BODY = ("items array<struct<id: string, "
                "snippet: struct<title: string, description: string>>>")

UPLOADS_BODY = ("items array<struct<contentDetails: "
                "struct<relatedPlaylists: struct<uploads: string>>>>")

PLAYLIST_BODY = ("nextPageToken string, items array<struct<snippet: struct<"
                 "publishedAt: string, title: string, channelId: string, "
                 "resourceId: struct<videoId: string>>>>")

VIDEOS_BODY = ("items array<struct<id: string, "
               "statistics: struct<viewCount: string, likeCount: string>, "
               "snippet: struct<tags: array<string>>>>")
