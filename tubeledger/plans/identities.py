"""Who is who: group all names of one creator, and erase creators that were withdrawn."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.functions import strip_handle
from tubeledger.operators import api
from tubeledger.operators.components import components
from tubeledger.operators.wiki import link_inventory, resolve_wiki_handles
from tubeledger.session import configure, new_location
from tubeledger.sources.sinks import materialize, run_concurrently
from tubeledger.sources.tables import read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def creator_identities(seed: DataFrame, creators: DataFrame, wiki_responses: DataFrame, feed: DataFrame) -> DataFrame:
    """Every known name of a creator with the creator it belongs to: ``kind, name, creator, names``.

    A name is a kind (``at`` for handles, ``channel``, ``page``, ``user``, ``c``) and a text.  A stored creator links
    its handle with its channel, an encyclopedia page the page with each channel link in it.  Names linked directly or
    through others are one creator, known by the least ``kind:name``; ``names`` counts them.
    """
    def name(kind: Column | str, text: str) -> Column:
        return F.concat(F.lit(kind) if isinstance(kind, str) else kind, F.lit(":"), F.col(text))

    pages = materialize(link_inventory(wiki_responses), "page_links")
    links = creators.select(name("at", "handle").alias("a"), name("channel", "channel_id").alias("b")).unionByName(
        pages.select(name("page", "wiki_page").alias("a"), name(F.col("kind"), "target").alias("b"))).distinct()
    alone = _union([df.select(name("at", column).alias("node")) for df, column in (
        (seed.select(strip_handle("handle").alias("handle")), "handle"), (feed, "yt_user"), (creators, "handle"))]
        + [creators.select(name("channel", "channel_id").alias("node"))]).where("node is not null").distinct()
    linked = materialize(components(links.where("a is not null and b is not null")), "identities")
    every = linked.unionByName(alone.join(linked, "node", "left_anti").select("node", F.col("node").alias("component")))
    sizes = every.groupBy("component").agg(F.count("*").alias("names"))
    return every.join(sizes, "component").select(
        F.substring_index("node", ":", 1).alias("kind"), F.expr("substring(node, instr(node, ':') + 1)").alias("name"),
        F.col("component").alias("creator"), "names")


def without_creators(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven tables about creators without the rows of those withdrawn from the seed.

    Withdrawn is a handle whose seed rows are all inactive (NULL isn't).  With it go its channels, their posts and landed
    records, its feed lines and encyclopedia pages, and every API response to a request for its handle, a channel, an
    uploads playlist or one of its videos.
    """
    def keys(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.col(column).alias("__key")).where("__key is not null").distinct()

    def those(df: DataFrame, column: str, gone: DataFrame) -> DataFrame:
        return df.join(gone, df[column] == gone["__key"], "left_semi")

    def without(name: str, column: str, gone: DataFrame) -> DataFrame:
        return tables[name].join(gone, tables[name][column] == gone["__key"], "left_anti")

    responses, posts, updates = tables["api_responses"], tables["raw_posts"], tables["post_updates"]
    handles = materialize(tables["creator_seed"].groupBy(strip_handle("handle").alias("__key")).agg(
        F.every(F.coalesce(~F.col("active"), F.lit(False))).alias("gone")).where("gone").select("__key"), "withdrawn")
    lookups = api.parse_channel_lookups(responses)
    channels = materialize(keys(those(tables["raw_creators"], "handle", handles).select("channel_id").unionByName(
        those(lookups, "handle", handles).select("channel_id")), "channel_id"), "withdrawn_channels")
    items = api.parse_playlist_items(responses)
    videos = materialize(keys(_union([those(df, "channel_id", channels).select("video_id") for df in (posts, updates, items)]),
                              "video_id"), "withdrawn_videos")
    playlists = keys(those(api.parse_upload_playlists(responses), "channel_id", channels), "uploads_playlist")
    asked = _union([handles, channels, playlists]).distinct()
    batches = those(responses.where(F.col("endpoint") == api.VIDEOS).select(
        "response_id", F.explode(F.split("request_key", ",")).alias("video_id")), "video_id", videos)
    pages = keys(those(resolve_wiki_handles(tables["wiki_pages"], tables["wiki_responses"]), "user_id", handles), "wiki_page")
    unasked = without("api_responses", "request_key", asked)
    return {
        "raw_creators": without("raw_creators", "channel_id", channels),
        "raw_posts": without("raw_posts", "channel_id", channels),
        "post_updates": without("post_updates", "channel_id", channels),
        "api_responses": unasked.join(batches.select("response_id").distinct(), "response_id", "left_anti").select(*responses.columns),
        "wiki_pages": without("wiki_pages", "wiki_page", pages),
        "wiki_responses": without("wiki_responses", "wiki_page", pages),
        "post_feed": without("post_feed", "yt_user", handles)}


def erase_creators(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the seven tables without withdrawn creators into ``folder``, which must be new, and count what went:
    ``table_name, removed, kept``.  The given tables stay as they are; whoever keeps them switches to the folder once
    this has returned."""
    def write(name: str, kept: DataFrame) -> tuple[int, int]:
        kept.write.parquet(f"{folder}/{name}.parquet")
        left = kept.sparkSession.read.schema(kept.schema).parquet(f"{folder}/{name}.parquet").count()
        return tables[name].count() - left, left

    counts = run_concurrently({name: lambda name=name, kept=kept: write(name, kept) for name, kept in without_creators(tables).items()})
    return tables["creator_seed"].sparkSession.createDataFrame(
        [(name, *count) for name, count in counts.items()], "table_name string, removed long, kept long")


# --------------------------------------------------------------------- jobs


def creator_identities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return creator_identities(*[read_table(spark, base_dir, name)
                                for name in ("creator_seed", "raw_creators", "wiki_responses", "post_feed")])


def erase_creators_job(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    names = ("creator_seed", "raw_creators", "raw_posts", "post_updates", "api_responses", "wiki_pages", "wiki_responses", "post_feed")
    return erase_creators({name: read_table(spark, base_dir, name) for name in names}, new_location(spark, "erased"))
