"""Parsing of stored video-API responses into channels, playlists, playlist
items and video statistics.

Responses are stored once per fetch (``endpoint, request_key, page_token,
status, body, fetched_at``).  A request's *effective* response is its latest
successful one.  Bodies are parsed with narrow ``from_json`` schemas, so only
the used fields are materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubeledger import schemas
from tubeledger.functions import from_iso, parse_counter
from tubeledger.operators.page_chains import page_positions
from tubeledger.sources.sinks import materialize

REQUEST = ["endpoint", "request_key", "page_token"]
CHANNELS = "channels.forHandle"
UPLOADS = "channels.contentDetails"
PLAYLIST_ITEMS = "playlistItems"
VIDEOS = "videos"
STATS_BATCH = 50
# Playlist items published before this ISO-8601 text are not extracted.  The
# comparison is on the text, as the API returns whole-second UTC values.
CUTOFF_TEXT = "2026-01-01T00:00:00Z"


def effective_responses(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Per request, its status-200 response with the latest ``fetched_at``
    (ties to the higher ``response_id``).

    The winner of each request is chosen on narrow columns, then the
    responses are filtered to the winners with a semi join.  Bodies are
    never shuffled for the choice, and when the winners' measured size is
    small the semi join is broadcast, so they are not shuffled at all.
    """
    ok = responses.where(F.col("status") == 200)
    if endpoint:
        ok = ok.where(F.col("endpoint") == endpoint)
    winners = ok.groupBy(*REQUEST).agg(
        F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("response_id"))
    return ok.join(winners.select("response_id"), "response_id", "left_semi").select(
        *REQUEST, "response_id", "body", "fetched_at")


def latest_attempts(responses: DataFrame) -> DataFrame:
    """Per request, its latest stored attempt of any status."""
    latest = responses.groupBy(*REQUEST).agg(F.max_by(
        F.struct("status", "response_id", F.try_parse_json("body").isNotNull().alias("readable")), F.struct("fetched_at", "response_id")).alias("r"))
    return latest.select(*REQUEST, "r.status", "r.response_id", "r.readable")


def _first_item(body: str, schema: str) -> Column:
    return F.try_element_at(F.from_json(F.col(body), schema)["items"], F.lit(1))


def parse_channel_lookups(responses: DataFrame) -> DataFrame:
    """``handle, channel_id, channel_title, description`` per effective
    handle lookup; a lookup without items gives NULLs, a found channel
    without description gives an empty one."""
    eff = effective_responses(responses, CHANNELS)
    item = _first_item("body", schemas.CHANNEL_BODY)
    return eff.select(
        F.col("request_key").alias("handle"),
        item["id"].alias("channel_id"),
        item["snippet"]["title"].alias("channel_title"),
        F.when(item.isNotNull(), F.coalesce(item["snippet"]["description"], F.lit("")))
        .alias("description"))


def parse_upload_playlists(responses: DataFrame) -> DataFrame:
    """``channel_id, uploads_playlist`` per effective channel-details lookup."""
    eff = effective_responses(responses, UPLOADS)
    item = _first_item("body", schemas.UPLOADS_BODY)
    return eff.select(F.col("request_key").alias("channel_id"),
                      item["contentDetails"]["relatedPlaylists"]["uploads"].alias("uploads_playlist"))


def playlist_pages(responses: DataFrame) -> DataFrame:
    """Effective playlist pages: ``playlist_id, page_token, response_id,
    next_token, items, readable`` (false when the body is not valid JSON)."""
    eff = effective_responses(responses, PLAYLIST_ITEMS)
    body = F.from_json(F.col("body"), schemas.PLAYLIST_BODY)
    return eff.select(F.col("request_key").alias("playlist_id"), "page_token", "response_id",
                      body["nextPageToken"].alias("next_token"), body["items"].alias("items"),
                      F.try_parse_json("body").isNotNull().alias("readable"))


def kept_items(items: Column, cutoff_text: str = CUTOFF_TEXT) -> Column:
    """Items whose ``publishedAt`` text is present and not before the cutoff,
    in page order."""
    return F.filter(items, lambda it: it["snippet"]["publishedAt"] >= F.lit(cutoff_text))


def order_pages(pages: DataFrame, weight: str | None = None) -> DataFrame:
    """``pages`` with ``page_no`` (NULL when unreachable from the first page)
    and, with ``weight``, ``weight_before``; see ``page_positions``."""
    pos = page_positions(pages, weight).alias("q")
    p = pages.alias("p")
    ordered = p.join(pos, (F.col("p.playlist_id") == F.col("q.playlist_id"))
                     & F.col("p.page_token").eqNullSafe(F.col("q.page_token")), "left").select(
        "p.*", "q.page_no", "q.weight_before")
    return ordered if weight else ordered.drop("weight_before")


def ordered_playlist_pages(responses: DataFrame, cutoff_text: str = CUTOFF_TEXT) -> DataFrame:
    """Effective playlist pages with their chain position: ``playlist_id,
    page_token, response_id, next_token, items, kept, page_no, kept_before``.

    ``kept`` are the page's items not published before the cutoff and
    ``kept_before`` the number of kept items on the pages before it.  Jobs
    that need items, batches and page order compute this once and pass it on.
    """
    return ordered_pages(materialize(playlist_pages(responses), "playlist_pages"), cutoff_text)


def ordered_pages(pages: DataFrame, cutoff_text: str = CUTOFF_TEXT) -> DataFrame:
    """The same for pages that are already parsed, as ``playlist_pages`` returns them.  They are
    read more than once, so they should come from a written table."""
    pages = pages.withColumn("kept", kept_items(F.col("items"), cutoff_text))
    ordered = order_pages(pages.withColumn("__n", F.coalesce(F.size("kept"), F.lit(0))), "__n")
    return ordered.drop("__n").withColumnRenamed("weight_before", "kept_before")


def playlist_page_order(responses: DataFrame, ordered: DataFrame | None = None) -> DataFrame:
    """``playlist_id, page_token, response_id, page_no, is_last`` per
    effective playlist page."""
    ordered = ordered if ordered is not None else ordered_playlist_pages(responses)
    return ordered.select("playlist_id", "page_token", "response_id", "page_no",
                          F.col("next_token").isNull().alias("is_last"))


def _item_rows(ordered: DataFrame, items: str = "items") -> DataFrame:
    exploded = ordered.select("playlist_id", "page_token", "page_no",
                              F.posexplode(items).alias("item_pos", "item"))
    sn = F.col("item.snippet")
    return exploded.select(
        "playlist_id", "page_token", "page_no", F.col("item_pos").cast("int").alias("item_pos"),
        sn["resourceId"]["videoId"].alias("video_id"), sn["channelId"].alias("channel_id"),
        sn["title"].alias("title"), from_iso(sn["publishedAt"]).alias("published_at"),
        sn["publishedAt"].alias("published_text"))


def playlist_items(responses: DataFrame, ordered: DataFrame | None = None) -> DataFrame:
    """One row per item of the pages reachable from each playlist's first
    page, with ``page_no`` and the raw ``published_text``."""
    ordered = ordered if ordered is not None else ordered_playlist_pages(responses)
    return _item_rows(ordered.where(F.col("page_no").isNotNull()))


def parse_playlist_items(responses: DataFrame, ordered: DataFrame | None = None) -> DataFrame:
    """``playlist_id, page_token, item_pos, video_id, channel_id, title,
    published_at`` for every reachable playlist item; nothing is filtered."""
    return playlist_items(responses, ordered).select(
        "playlist_id", "page_token", "item_pos", "video_id", "channel_id", "title", "published_at")


def batch_video_ids(responses: DataFrame, size: int = STATS_BATCH,
                    ordered: DataFrame | None = None) -> DataFrame:
    """Kept videos of each playlist, in playlist order, in statistics
    requests of at most ``size`` ids: ``playlist_id, batch_no, ids, n``.

    A kept item's place in its playlist is the number of kept items on the
    pages before it (carried through the page-chain ranking) plus its place
    among the kept items of its own page, so no playlist-wide window is
    needed; each batch group holds at most ``size`` ids.
    """
    ordered = ordered if ordered is not None else ordered_playlist_pages(responses)
    rows = ordered.where(F.col("page_no").isNotNull()).select(
        "playlist_id", "kept_before", F.posexplode("kept").alias("pos", "item"))
    idx = F.col("kept_before") + F.col("pos")
    batched = rows.select(
        "playlist_id", (idx / size).cast("int").alias("batch_no"),
        F.struct(idx.alias("i"), F.col("item.snippet.resourceId.videoId").alias("id")).alias("e"))
    grouped = batched.groupBy("playlist_id", "batch_no").agg(
        F.array_sort(F.collect_list("e")).alias("e"))
    return grouped.select("playlist_id", "batch_no", F.col("e.id").alias("ids"),
                          F.size("e").cast("int").alias("n"))


def parse_video_stats(responses: DataFrame) -> DataFrame:
    """``video_id, views, likes, tags`` per item id of the effective
    statistics responses; the latest response wins for a repeated id,
    and within a response the last item.
    Absent counters are 0 and absent tags []; a malformed counter fails."""
    eff = effective_responses(responses, VIDEOS)
    items = eff.select("fetched_at", "response_id", F.posexplode(
        F.from_json(F.col("body"), schemas.VIDEOS_BODY)["items"]).alias("pos", "it"))
    latest = items.groupBy(F.col("it.id").alias("video_id")).agg(
        F.max_by("it", F.struct("fetched_at", "response_id", "pos")).alias("it"))
    return latest.select(
        "video_id",
        parse_counter(F.col("it.statistics.viewCount")).alias("views"),
        parse_counter(F.col("it.statistics.likeCount")).alias("likes"),
        F.coalesce(F.col("it.snippet.tags"), F.array().cast("array<string>")).alias("tags"))
