"""Creator and tag analytics over the warehouse tables: summaries, orphans,
latest posts, leaders, tag audits and approximate statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubeledger.functions import normalize_tag
from tubeledger.operators.aggregates import month_spine, tag_counts, tag_occurrences
from tubeledger.operators.joins import creator_posts
from tubeledger.operators.ranking import global_top_k, top_k
from tubeledger.operators.similarity import most_similar
from tubeledger.operators.staging import published_since
from tubeledger.session import configure
from tubeledger.sources.sinks import materialize
from tubeledger.sources.tables import read_table

# The extraction keeps videos published on or after this instant (UTC).
DEFAULT_CUTOFF = datetime(2026, 1, 1)


def creator_tag_counts(cp: DataFrame) -> DataFrame:
    """Occurrences of every normalised tag per creator (NULL elements skipped)."""
    return tag_counts(cp, ["handle"], "total")


def tag_engagement(cp: DataFrame) -> DataFrame:
    """Per normalised tag over the creator posts: posts carrying it (a post
    counts once however often it repeats the tag), distinct creators using
    it, and the average views and likes of those posts (non-NULL values;
    NULL when there are none).  NULL elements are skipped."""
    per_post = (cp.select("video_id", "handle", "views", "likes",
                          F.explode(F.array_distinct(F.filter(
                              F.transform("tags", lambda t: F.lower(F.trim(t))),
                              lambda t: t.isNotNull()))).alias("tag")))
    return per_post.groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("handle").alias("creators"),
        F.avg("views").alias("avg_views"),
        F.avg("likes").alias("avg_likes"))


def creator_weekday_activity(cp: DataFrame) -> DataFrame:
    """Per creator and ISO weekday of publishing (1 Monday .. 7 Sunday, UTC):
    posts, and the average of their non-NULL views (NULL when none) -- which
    days a creator publishes on, and which days draw views."""
    return cp.groupBy("handle", (F.weekday("published_at") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("views").alias("avg_views"))


def creator_monthly_engagement(cp: DataFrame) -> DataFrame:
    """Per creator and month: posts, summed views and likes, likes per view
    (NULL when there are no views)."""
    agg = cp.groupBy("handle", "year_month").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("long").alias("likes"))
    return agg.withColumn("like_rate", F.try_divide(F.col("likes").cast("double"),
                                                    F.nullif(F.col("views"), F.lit(0)).cast("double")))


def creator_summary(raw_posts: DataFrame, raw_creators: DataFrame) -> DataFrame:
    """One row per raw creator: posts (undated included), dated posts, first
    and last post and summed metrics.  Posts are aggregated per channel first,
    then joined to creators."""
    per_channel = raw_posts.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("published_at").alias("dated_posts"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"))
    joined = raw_creators.select("handle", "channel_id").join(per_channel, "channel_id", "left")
    return joined.select(
        "handle", "channel_id",
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
        F.coalesce("dated_posts", F.lit(0)).cast("long").alias("dated_posts"),
        "first_published", "last_published",
        F.coalesce("total_views", F.lit(0)).cast("long").alias("total_views"),
        F.coalesce("total_likes", F.lit(0)).cast("long").alias("total_likes"))


def posts_without_creator(raw_posts: DataFrame, raw_creators: DataFrame) -> DataFrame:
    """Channels with posts but no creator row, with their post counts."""
    per_channel = raw_posts.groupBy("channel_id").agg(F.count(F.lit(1)).alias("posts"))
    return per_channel.join(raw_creators.select("channel_id"), "channel_id", "left_anti")


def creators_without_posts(raw_posts: DataFrame, raw_creators: DataFrame) -> DataFrame:
    """Creators with no dated post, who therefore vanish from the marts.

    The posts side is reduced to its distinct channels first (partially
    aggregated), so a channel holding a large share of posts does not land
    whole in one task of the anti join."""
    dated = raw_posts.where(F.col("published_at").isNotNull()).select("channel_id").distinct()
    return raw_creators.select("handle", "channel_id").join(dated, "channel_id", "left_anti").select(
        "handle", "channel_id")


def latest_post_per_creator(cp: DataFrame) -> DataFrame:
    """Each creator's newest dated posts (all of them on a tie)."""
    return (top_k(cp, "handle", "published_at", 1)
            .select("handle", "video_id", "title", "published_at"))


def top_creators_by_views(cp: DataFrame, k: int = 10) -> DataFrame:
    """The k creators with the most total views, ties kept."""
    totals = materialize(cp.groupBy("handle").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("total_views")), "creator_totals")
    return global_top_k(totals, "total_views", k).select("handle", "posts", "total_views", "rank")


def monthly_tag_trends(raw_posts: DataFrame, k: int = 10) -> DataFrame:
    """The k most used normalised tags in each publishing month, ties kept,
    over all dated posts (with or without a creator)."""
    dated = raw_posts.where(F.col("published_at").isNotNull()).select(
        F.date_format("published_at", "yyyy/MM").alias("year_month"), "tags")
    counts = tag_counts(dated, ["year_month"], "total")
    return top_k(counts, "year_month", "total", k).select("year_month", "tag", "total", "rank")


def tag_variants(raw_posts: DataFrame) -> DataFrame:
    """Raw spellings behind every normalised tag, with their occurrences."""
    occ = tag_occurrences(raw_posts, [], raw_name="variant")
    return occ.groupBy("tag", "variant").agg(F.count(F.lit(1)).alias("occurrences"))


def posts_since_cutoff(raw_posts: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Stored posts published on or after the extraction cutoff."""
    return published_since(raw_posts, cutoff)


def approx_distinct_tags(cp: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalised tags per creator (HyperLogLog++, relative
    standard deviation ``rsd``); creators without tags get no row."""
    occ = tag_occurrences(cp, ["handle"])
    return occ.groupBy("handle").agg(
        F.approx_count_distinct("tag", rsd).cast("long").alias("distinct_tags"))


def approx_view_quantiles(cp: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles of views per
    creator; the sketch is merged across tasks, so a large creator is never
    sorted in one place."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    agg = cp.where(F.col("views").isNotNull()).groupBy("handle").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("handle", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_top_tags_global(raw_posts: DataFrame, k: int = 100) -> DataFrame:
    """The k most used normalised tags over all posts with their counts.

    Counts are exact (a partially aggregated group-by is cheap) and the top k
    is a distributed ``orderBy().limit()``; exact counts satisfy any error
    bound an estimate would.  Ties at the k-th place are broken by tag.
    """
    counts = tag_counts(raw_posts, [], "est_total")
    return counts.orderBy(F.col("est_total").desc(), F.col("tag").asc_nulls_last()).limit(k)


def tag_pairs(posts: DataFrame) -> DataFrame:
    """Tags used together on posts: ``tag_a, tag_b, posts, lift``, each pair once with the lesser tag first.

    ``lift`` compares the posts with both tags to what chance would give.  A post's tags are made distinct first,
    so pairs grow with the tags of one post, which are few, and are counted per task before the shuffle.
    """
    tags = posts.select(F.array_distinct(F.filter(
        F.transform("tags", normalize_tag), lambda t: t.isNotNull())).alias("tags")).where(F.size("tags") > 0)
    tags = materialize(tags, "post_tags")
    uses = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = (tags.select("tags", F.explode("tags").alias("tag_a"))
             .select("tag_a", F.explode(F.filter("tags", lambda t: t > F.col("tag_a"))).alias("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts")))
    tagged = tags.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (pairs.join(uses.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a")
            .join(uses.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b")
            .select("tag_a", "tag_b", "posts", (F.col("posts") * tagged / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def similar_creators(cp: DataFrame, k: int = 5) -> DataFrame:
    """For each creator the ``k`` others whose posts are tagged most alike: ``handle, similar_handle, similarity,
    shared_tags``.

    A tag weighs its uses by the creator times the log of how rare it is among creators; ``similarity`` is the cosine of
    two creators' weights.  Creators who only use tags that everyone uses have no direction, and so no rows.
    """
    counts = materialize(creator_tag_counts(cp), "creator_tags")
    tags = materialize(counts.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
                       .withColumn("col", F.monotonically_increasing_id()), "tag_rarity")
    tagged = counts.agg(F.countDistinct("handle").cast("double")).scalar()
    weights = materialize(counts.join(tags, "tag").select(
        "handle", "col", (F.col("total") * F.log(tagged / F.col("n"))).alias("weight")), "tag_weights")
    creators = materialize(weights.groupBy("handle").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
                           .where(F.col("length") > 0).withColumn("row", F.monotonically_increasing_id()), "creator_lengths")
    entries = weights.join(creators, "handle").select("row", "col", (F.col("weight") / F.col("length")).alias("weight"))
    return (most_similar(entries, k)
            .join(creators.select("row", "handle"), "row")
            .join(creators.select(F.col("row").alias("other"), F.col("handle").alias("similar_handle")), "other")
            .select("handle", "similar_handle", F.col("product").alias("similarity"), F.col("shared").alias("shared_tags")))


def breakout_posts(cp: DataFrame, window: int = 20, factor: float = 10.0) -> DataFrame:
    """Posts with at least ``factor`` times the median views of their creator's ``window`` posts before them: ``handle,
    video_id, title, published_at, views, usual_views, ratio``.

    Each month of a creator is ranked on its own, after the last posts of earlier months were added to it, ``window`` of
    them at most.  So no task needs all posts of a busy creator.
    """
    rows = materialize(cp.where(F.col("views").isNotNull()).select(
        "handle", "video_id", "title", "published_at", "views", "year_month"), "viewed_posts")
    month, order = ["handle", "year_month"], ["published_at", "video_id"]
    sizes = rows.groupBy(*month).agg(F.count(F.lit(1)).alias("n"))
    months = sizes.withColumn("through", F.sum("n").over(Window.partitionBy("handle").orderBy("year_month")))
    newest = Window.partitionBy(*month).orderBy(*[F.col(c).desc() for c in order])
    last = rows.withColumn("back", F.row_number().over(newest)).where(F.col("back") <= window).join(
        months.select(*month, "through"), month)
    later = months.select("handle", F.col("year_month").alias("to_month"), (F.col("through") - F.col("n")).alias("before"))
    # a post is carried to each later month that starts fewer than ``window`` posts after it
    carried = last.join(later, "handle").where(
        (F.col("to_month") > F.col("year_month")) & (F.col("before") - F.col("through") + F.col("back") <= window)).select(
        "handle", "video_id", "title", "published_at", "views", F.col("to_month").alias("year_month"), F.lit(False).alias("own"))
    earlier = Window.partitionBy(*month).orderBy(*order).rowsBetween(-window, -1)
    usual = rows.withColumn("own", F.lit(True)).unionByName(carried).withColumn(
        "usual_views", F.percentile("views", F.lit(0.5)).over(earlier))
    ratio = F.col("views") / F.col("usual_views")
    return usual.where(F.col("own") & (F.col("usual_views") > 0)).where(F.col("views") >= factor * F.col("usual_views")).select(
        "handle", "video_id", "title", "published_at", "views", "usual_views", ratio.alias("ratio"))


# --------------------------------------------------------------------- jobs


def _raw(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, base_dir, "raw_posts"), read_table(spark, base_dir, "raw_creators")


def _cp(spark: SparkSession, base_dir: str) -> DataFrame:
    return creator_posts(*_raw(spark, base_dir))


def creator_tag_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return creator_tag_counts(_cp(spark, base_dir))


def tag_engagement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_engagement(_cp(spark, base_dir))


def creator_weekday_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return creator_weekday_activity(_cp(spark, base_dir))


def creator_monthly_engagement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return creator_monthly_engagement(_cp(spark, base_dir))


def creator_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return creator_summary(*_raw(spark, base_dir))


def posts_without_creator_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_without_creator(*_raw(spark, base_dir))


def creators_without_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return creators_without_posts(*_raw(spark, base_dir))


def latest_post_per_creator_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_post_per_creator(_cp(spark, base_dir))


def top_creators_by_views_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_creators_by_views(_cp(spark, base_dir))


def monthly_tag_trends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return monthly_tag_trends(read_table(spark, base_dir, "raw_posts"))


def tag_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return tag_variants(read_table(spark, base_dir, "raw_posts"))


def posts_since_cutoff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return posts_since_cutoff(read_table(spark, base_dir, "raw_posts"))


def post_month_spine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return month_spine(read_table(spark, base_dir, "raw_posts"))


def approx_distinct_tags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_tags(_cp(spark, base_dir))


def approx_view_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_view_quantiles(_cp(spark, base_dir))


def approx_top_tags_global_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return approx_top_tags_global(read_table(spark, base_dir, "raw_posts"))


def tag_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return tag_pairs(read_table(spark, base_dir, "raw_posts"))


def breakout_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return breakout_posts(creator_posts(read_table(spark, base_dir, "raw_posts"), read_table(spark, base_dir, "raw_creators")))


def similar_creators_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_creators(_cp(spark, base_dir))
