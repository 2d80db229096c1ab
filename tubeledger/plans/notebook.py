"""Notebook reports over the post feed and the users resolved from
encyclopedia pages: recent top posts, unknown authors, monthly counts (sparse,
calendar-filled and pivoted) and top tags per user.

Users come from ``resolve_wiki_handles``; posts join users on
``yt_user = user_id`` exactly.  When k user rows hold one handle, each of its
posts counts k times (``dedupe_users=True`` counts it once).  Every report aggregates or ranks
the feed per author *before* that join, so the fan-out touches aggregated
rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger import schemas
from tubeledger.functions import is_recent, month_label, month_parts
from tubeledger.operators.aggregates import month_range_of_labels, tag_occurrences, zero_filled_grid
from tubeledger.operators.joins import unmatched_keys
from tubeledger.operators.ranking import top_k
from tubeledger.operators.staging import feed_posts, resolved_users
from tubeledger.operators.wiki import fetch_failures, link_inventory, resolve_wiki_handles
from tubeledger.session import configure, table_location
from tubeledger.sources.sinks import materialize, overwrite_table, run_concurrently
from tubeledger.sources.tables import read_table, table_path


def _users_rows(users: DataFrame, dedupe_users: bool = False) -> DataFrame:
    rows = resolved_users(users).select("user_id")
    return rows.distinct() if dedupe_users else rows


def _join_users(per_author: DataFrame, users: DataFrame, dedupe_users: bool = False) -> DataFrame:
    """Join per-author rows to every user row holding that handle (to one row
    per handle with ``dedupe_users``)."""
    u = _users_rows(users, dedupe_users)
    return per_author.join(u, per_author["yt_user"] == u["user_id"], "inner")


def recent_top(posts: DataFrame, users: DataFrame, metric: str, k: int = 3,
               months: int = 6, dedupe_users: bool = False) -> DataFrame:
    """Per user, the top k recent posts by ``metric``; ties kept, NULL last.

    Recency is measured from the newest post of the whole feed.  Ranks over
    the k-fold repeated rows of a user are 1 + k * (rank among the author's
    own posts - 1), so a post outside the author's own top k can never make
    the cut: the feed is cut to each author's top k first (a window group
    limit, applied map-side), then joined and ranked again.
    """
    anchor = posts.agg(month_parts(F.max("published_at"))).scalar()
    recent = posts.where(is_recent("published_at", None, months, anchor_parts=anchor)).select(
        "yt_user", "title", metric)
    leaders = top_k(recent.where(F.col("yt_user").isNotNull()), "yt_user", metric, k,
                    name="__author_rank").drop("__author_rank")
    joined = _join_users(leaders, users, dedupe_users).select("user_id", "title", metric)
    return top_k(joined, "user_id", metric, k).select("user_id", "title", metric, "rank")


def recent_top_likes(posts: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """Per user, the top k recent posts by likes."""
    return recent_top(posts, users, "likes", k)


def recent_top_views(posts: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """Per user, the top k recent posts by views."""
    return recent_top(posts, users, "views", k)


def unknown_authors(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct feed authors that match no resolved user (NULL reported once)."""
    return unmatched_keys(posts, users, "yt_user", "user_id")


def _author_months(posts: DataFrame) -> DataFrame:
    """Feed rows per author and month (``mes``; NULL for undated rows); NULL
    authors are kept so the counts also cover the whole feed."""
    return (posts.groupBy("yt_user", month_label("published_at").alias("mes"))
            .agg(F.count(F.lit(1)).alias("n")))


def _user_months(per_author: DataFrame, users: DataFrame, dedupe_users: bool = False) -> DataFrame:
    return (_join_users(per_author, users, dedupe_users)
            .groupBy("user_id", "mes")
            .agg(F.sum("n").cast("long").alias("publicacoes")))


def posts_per_month(posts: DataFrame, users: DataFrame, dedupe_users: bool = False) -> DataFrame:
    """Joined posts per user and month (``yyyy/MM``; NULL for undated posts).

    A handle held by k user rows counts each post k times; ``dedupe_users``
    counts it once."""
    return _user_months(_author_months(posts), users, dedupe_users)


def posts_per_calendar_month(posts: DataFrame, users: DataFrame,
                             dedupe_users: bool = False) -> DataFrame:
    """Counts for every resolved user row and every calendar month spanned by
    the feed, zeros filled; undated posts count nowhere.  The month range and
    the counts both come from one per-author aggregation of the feed."""
    return _calendar_grid(materialize(_author_months(posts), "author_months"), users, dedupe_users)


def _calendar_grid(per_author: DataFrame, users: DataFrame, dedupe_users: bool) -> DataFrame:
    counts = _user_months(per_author, users, dedupe_users).where(F.col("mes").isNotNull())
    return zero_filled_grid(_users_rows(users, dedupe_users), "user_id", month_range_of_labels(per_author, "mes"),
                            counts, month="mes", name="publicacoes").select(
        "user_id", "mes", "publicacoes")


def posts_per_month_wide(posts: DataFrame, users: DataFrame,
                         dedupe_users: bool = False) -> DataFrame:
    """``user_id`` and one summed column per calendar month, ascending.

    The month list (bounded by the feed's calendar span) is passed to the
    pivot explicitly, so Spark does not run a job to discover it.  The list
    and the counts share one aggregation of the feed.
    """
    per_author = materialize(_author_months(posts), "author_months")
    months = [r[0] for r in posts.sparkSession.range(1).select(
        F.explode(month_range_of_labels(per_author, "mes"))).collect()]
    long = _calendar_grid(per_author, users, dedupe_users)
    return long.groupBy("user_id").pivot("mes", months).agg(F.sum("publicacoes")).fillna(0)


def top_tags(posts: DataFrame, users: DataFrame, k: int = 3, dedupe_users: bool = False) -> DataFrame:
    """Per user, the k most used normalised tags over all posts, ties kept.
    NULL and empty elements are tags of their own."""
    per_author = (tag_occurrences(posts.where(F.col("yt_user").isNotNull()), ["yt_user"],
                                  keep_null_elements=True)
                  .groupBy("yt_user", "tag").agg(F.count(F.lit(1)).alias("n")))
    counts = (_join_users(per_author, users, dedupe_users).groupBy("user_id", "tag")
              .agg(F.sum("n").cast("long").alias("qtd")))
    return top_k(counts, "user_id", "qtd", k).select("user_id", "tag", "qtd", "rank")


def feed_author_activity(posts: DataFrame) -> DataFrame:
    """Per feed author (NULL is one group): posts, first and last post, and
    summed views and likes (0 when none)."""
    return posts.groupBy("yt_user").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("long").alias("likes"))


_FEED_COLUMNS = ["yt_user", "title", "published_at", "likes", "views", "tags"]


def validate_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw feed lines into (accepted, rejected).

    Rejection rules, first match wins: ``no_author`` (author NULL or blank),
    ``no_date`` (no publishing time), ``duplicate`` (an exact, NULL-equal copy
    of another line: all copies but one are rejected).

    Each line gets a row id; the copy kept of every group of identical lines
    is the one with the smallest id, found by a partially aggregated
    group-by.  Lines are then classified where they are, through a join on
    the line's columns, so a line repeated across a large share of the feed
    is split over many tasks (adaptive skew-join handling) rather than
    expanded in one.  Row ids depend only on the input files, so a
    recomputed task assigns the same ones.  The labelled lines are written
    once, and both results are read from there.
    """
    lines = feed.select(*_FEED_COLUMNS).withColumn("__id", F.monotonically_increasing_id())
    keepers = lines.groupBy(*_FEED_COLUMNS).agg(F.min("__id").alias("__keep"))
    k = keepers.select(*[F.col(c).alias(f"__k_{c}") for c in _FEED_COLUMNS], "__keep")
    cond = [lines[c].eqNullSafe(k[f"__k_{c}"]) for c in _FEED_COLUMNS]
    marked = lines.join(k, cond, "inner")
    no_author = F.col("yt_user").isNull() | F.col("yt_user").rlike(r"(?U)^\s*$")
    reason = (F.when(no_author, "no_author")
              .when(F.col("published_at").isNull(), "no_date")
              .when(F.col("__id") != F.col("__keep"), "duplicate"))
    tagged = materialize(marked.select(*_FEED_COLUMNS, reason.alias("reason")), "labelled_feed")
    rejected = tagged.where(F.col("reason").isNotNull())
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    return accepted, rejected


# --------------------------------------------------------------------- jobs


def _feed_and_users(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    feed = feed_posts(read_table(spark, base_dir, "post_feed"))
    users = resolve_wiki_handles(read_table(spark, base_dir, "wiki_pages"),
                                 read_table(spark, base_dir, "wiki_responses"))
    return feed, users


def resolve_wiki_handles_job(spark: SparkSession, base_dir: str,
                             users_path: str | None = None) -> DataFrame:
    """Resolve every listed page's handle and overwrite the users table."""
    configure(spark)
    users = resolve_wiki_handles(read_table(spark, base_dir, "wiki_pages"),
                                 read_table(spark, base_dir, "wiki_responses"))
    return overwrite_table(users, users_path or table_location(spark, "lake", "users_yt"),
                           name="users_yt")


def wiki_link_inventory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return link_inventory(read_table(spark, base_dir, "wiki_responses"))


def wiki_fetch_failures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return fetch_failures(read_table(spark, base_dir, "wiki_pages"),
                          read_table(spark, base_dir, "wiki_responses"))


def recent_top_likes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_top_likes(*_feed_and_users(spark, base_dir))


def recent_top_views_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_top_views(*_feed_and_users(spark, base_dir))


def unknown_authors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unknown_authors(*_feed_and_users(spark, base_dir))


def posts_per_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_per_month(*_feed_and_users(spark, base_dir))


def posts_per_calendar_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_per_calendar_month(*_feed_and_users(spark, base_dir))


def posts_per_month_wide_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_per_month_wide(*_feed_and_users(spark, base_dir))


def top_tags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_tags(*_feed_and_users(spark, base_dir))


def feed_author_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return feed_author_activity(feed_posts(read_table(spark, base_dir, "post_feed")))


def _read_source(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    if fmt == "json":
        from tubeledger.sources.files import read_json
        return read_json(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def ingest_wiki_pages(spark: SparkSession, source_path: str, table_path_: str,
                      fmt: str = "parquet") -> DataFrame:
    """Load the page list unchanged (explicit schema; ``fmt`` ``parquet`` or
    ``json`` lines, gzipped or not) and replace the lake table with it."""
    pages = _read_source(spark, source_path, schemas.WIKI_PAGES, fmt)
    return overwrite_table(pages, table_path_, name="creators_scrape_wiki")


def ingest_post_feed(spark: SparkSession, source_path: str, table_path_: str,
                     fmt: str = "parquet") -> DataFrame:
    """Load the post feed (explicit schema), converting epoch seconds to UTC
    timestamps, and replace the lake table with it."""
    feed = _read_source(spark, source_path, schemas.POST_FEED, fmt)
    return overwrite_table(feed_posts(feed), table_path_, name="posts_creator")


def ingest_wiki_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return ingest_wiki_pages(spark, table_path(base_dir, "wiki_pages"),
                             table_location(spark, "lake", "creators_scrape_wiki"))


def ingest_post_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return ingest_post_feed(spark, table_path(base_dir, "post_feed"),
                            table_location(spark, "lake", "posts_creator"))


LAKE_TABLES = ("creators_scrape_wiki", "posts_creator", "users_yt")


def open_lake(spark: SparkSession, lake: str | None = None) -> None:
    """Name the stored notebook tables ``lake.<table>`` in this session's catalog.

    The files lie at fixed places under ``lake`` (the shared folder's by default), so every session that
    calls this reads the tables by name, whichever session wrote them.
    """
    root = lake or table_location(spark, "lake")
    spark.sql("CREATE DATABASE IF NOT EXISTS lake")
    for name in LAKE_TABLES:
        if not spark.catalog.tableExists(f"lake.{name}"):
            spark.catalog.createTable(f"lake.{name}", path=f"{root}/{name}", source="parquet")


def notebook_run(spark: SparkSession, pages: DataFrame, responses: DataFrame, feed: DataFrame,
                 lake: str | None = None) -> DataFrame:
    """Replace the page, post and user tables of the lake, then run the seven reports from them.

    Returns ``name, row_count`` for the three tables and the seven reports.  The users are resolved from the
    written pages, and every report reads the written tables by name.
    """
    root = lake or table_location(spark, "lake")
    spark.sql("CREATE DATABASE IF NOT EXISTS lake")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").option("path", f"{root}/{name}").saveAsTable(f"lake.{name}")
        return spark.table(f"lake.{name}")

    written_pages = save(pages, "creators_scrape_wiki")
    posts = save(feed_posts(feed), "posts_creator")
    users = save(resolve_wiki_handles(written_pages, responses), "users_yt")
    results = {
        "ingest_wiki_pages": written_pages, "ingest_post_feed": posts, "resolve_wiki_handles": users,
        "recent_top_likes": recent_top_likes(posts, users), "recent_top_views": recent_top_views(posts, users),
        "unknown_authors": unknown_authors(posts, users), "posts_per_month": posts_per_month(posts, users),
        "posts_per_calendar_month": posts_per_calendar_month(posts, users),
        "posts_per_month_wide": posts_per_month_wide(posts, users), "top_tags": top_tags(posts, users)}
    counts = run_concurrently({name: df.count for name, df in results.items()})
    return spark.createDataFrame(sorted(counts.items()), "name string, row_count long")


def notebook_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return notebook_run(spark, *[read_table(spark, base_dir, name)
                                 for name in ("wiki_pages", "wiki_responses", "post_feed")])


def validate_post_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine rejected feed lines and load only the accepted ones.
    Returns the quarantined lines with their reason."""
    configure(spark)
    accepted, rejected = validate_feed(read_table(spark, base_dir, "post_feed"))
    quarantine = overwrite_table(rejected, table_location(spark, "lake", "posts_creator_quarantine"))
    overwrite_table(feed_posts(accepted), table_location(spark, "lake", "posts_creator"))
    return quarantine


def raw_time_bounds(raw_posts: DataFrame, feed: DataFrame) -> DataFrame:
    """Earliest and latest publishing time, dated and undated rows of the
    warehouse posts and of the feed."""
    def bounds(df: DataFrame, source: str) -> DataFrame:
        return df.agg(
            F.lit(source).alias("source"),
            F.min("published_at").alias("min_published"),
            F.max("published_at").alias("max_published"),
            F.count("published_at").alias("dated"),
            F.count_if(F.col("published_at").isNull()).alias("undated"))
    return bounds(raw_posts, "raw_posts").unionByName(bounds(feed_posts(feed), "post_feed"))


def raw_time_bounds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return raw_time_bounds(read_table(spark, base_dir, "raw_posts"),
                           read_table(spark, base_dir, "post_feed"))
