"""The daily extraction over stored API responses: which seed creators
resolve, which requests the run needs, and the refreshed raw creators and
posts tables; then the daily job that rebuilds the marts over them.

The run is validated as a whole before anything is written: a needed request
without a successful latest response, or a channel that would belong to two
handles, stops it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tubeledger.functions import join_ids, strip_handle
from tubeledger.operators import api
from tubeledger.operators.merge import load_time, merge_post_records, post_changes, upsert_creators
from tubeledger.operators.quality import DataQualityError
from tubeledger.operators.staging import active_seed
from tubeledger.plans.seed import require_raw_constraints, write_checked
from tubeledger.session import configure, table_location
from tubeledger.sources.sinks import materialize, overwrite_table, write_new_version
from tubeledger.sources.tables import read_table, table_path
from tubeledger.sources.warehouse import current_tables, fingerprint, make_current


def resolved_creators(seed: DataFrame, responses: DataFrame) -> DataFrame:
    """Active seed rows with their lookup key (handle without leading ``@``),
    channel and uploads playlist (NULL where the lookup found nothing)."""
    lookups = api.parse_channel_lookups(responses).select(
        F.col("handle").alias("key"), "channel_id", "channel_title")
    playlists = api.parse_upload_playlists(responses)
    seeds = active_seed(seed).select("handle", strip_handle("handle").alias("key"))
    return (seeds.join(lookups, "key", "left")
            .join(playlists, "channel_id", "left")
            .select("handle", "key", "channel_id", "channel_title", "uploads_playlist"))


def kept_playlist_items(responses: DataFrame, ordered: DataFrame | None = None) -> DataFrame:
    """Reachable playlist items whose publishing text is not before the
    cutoff."""
    items = api.playlist_items(responses, ordered)
    return items.where(F.col("published_text") >= F.lit(api.CUTOFF_TEXT))


def creator_extraction_status(seed: DataFrame, responses: DataFrame) -> DataFrame:
    """Per active seed row: ``handle, status, channel_id, kept_videos`` with
    status ``no_channel``, ``no_playlist``, ``no_videos`` or ``loaded``."""
    creators = resolved_creators(seed, responses)
    kept = kept_playlist_items(responses).groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("kept"))
    j = creators.join(kept, creators["uploads_playlist"] == kept["playlist_id"], "left")
    status = (F.when(F.col("channel_id").isNull(), "no_channel")
              .when(F.col("uploads_playlist").isNull(), "no_playlist")
              .when(F.coalesce("kept", F.lit(0)) == 0, "no_videos")
              .otherwise("loaded"))
    return j.select("handle", status.alias("status"), "channel_id",
                    F.when(status == "loaded", F.col("kept")).otherwise(F.lit(0))
                    .cast("long").alias("kept_videos"))


def complete_playlists(ordered: DataFrame) -> DataFrame:
    """Playlists whose stored chain of pages reaches a readable last page."""
    return ordered.where("page_no is not null and next_token is null and readable").select("playlist_id").distinct()


def needed_requests(seed: DataFrame, responses: DataFrame,
                    ordered: DataFrame | None = None,
                    resolved: DataFrame | None = None) -> DataFrame:
    """Every request the run depends on: ``endpoint, request_key,
    page_token``.  Handle lookups of active seeds, channel details of found
    channels, the first page of each uploads playlist and every page a
    reachable page points to, and the statistics batches of kept videos.
    Statistics are asked for once a playlist has been read to its end."""
    creators = resolved if resolved is not None else resolved_creators(seed, responses)
    lookups = creators.select(F.lit(api.CHANNELS).alias("endpoint"),
                              F.col("key").alias("request_key"),
                              F.lit(None).cast("string").alias("page_token"))
    details = creators.where(F.col("channel_id").isNotNull()).select(
        F.lit(api.UPLOADS).alias("endpoint"), F.col("channel_id").alias("request_key"),
        F.lit(None).cast("string").alias("page_token"))
    playlists = creators.where(F.col("uploads_playlist").isNotNull()).select(
        F.col("uploads_playlist").alias("playlist_id")).distinct()
    firsts = playlists.select(F.lit(api.PLAYLIST_ITEMS).alias("endpoint"),
                              F.col("playlist_id").alias("request_key"),
                              F.lit(None).cast("string").alias("page_token"))
    ordered = ordered if ordered is not None else api.ordered_playlist_pages(responses)
    reachable = ordered.where(F.col("page_no").isNotNull() & F.col("next_token").isNotNull())
    follow = reachable.join(playlists, "playlist_id", "left_semi").select(
        F.lit(api.PLAYLIST_ITEMS).alias("endpoint"), F.col("playlist_id").alias("request_key"),
        F.col("next_token").alias("page_token"))
    whole = complete_playlists(ordered).join(playlists, "playlist_id", "left_semi")
    batches = api.batch_video_ids(responses, ordered=ordered).join(whole, "playlist_id", "left_semi").select(
        F.lit(api.VIDEOS).alias("endpoint"), join_ids("ids").alias("request_key"),
        F.lit(None).cast("string").alias("page_token"))
    return lookups.unionByName(details).unionByName(firsts).unionByName(follow) \
        .unionByName(batches).distinct()


def request_problems(seed: DataFrame, responses: DataFrame,
                     ordered: DataFrame | None = None,
                     resolved: DataFrame | None = None) -> DataFrame:
    """Needed requests with no stored response, whose latest attempt did
    not succeed, or whose body is not valid JSON: ``endpoint, request_key, page_token, problem``."""
    needed = needed_requests(seed, responses, ordered, resolved).alias("n")
    latest = api.latest_attempts(responses).alias("l")
    cond = ((F.col("n.endpoint") == F.col("l.endpoint"))
            & (F.col("n.request_key") == F.col("l.request_key"))
            & F.col("n.page_token").eqNullSafe(F.col("l.page_token")))
    j = needed.join(latest, cond, "left")
    problem = (F.when(F.col("l.status").isNull(), "missing")
               .when(F.col("l.status") != 200, F.concat(F.lit("status "), F.col("l.status")))
               .when(~F.col("l.readable"), "unreadable body"))
    return j.select("n.endpoint", "n.request_key", "n.page_token", problem.alias("problem")).where(
        F.col("problem").isNotNull())


def run_responses(seed: DataFrame, responses: DataFrame) -> DataFrame:
    """Every stored attempt of the requests that a run over ``seed`` needs, each attempt once.

    This answers a run's requests from an earlier run's log instead of the API.  Requests meet their
    attempts in a join, so bodies are only read for what is needed."""
    needed = needed_requests(seed, responses).select(*[F.col(c).alias(f"__{c}") for c in api.REQUEST])
    same = [responses[c].eqNullSafe(needed[f"__{c}"]) for c in api.REQUEST]
    return responses.join(needed, same, "left_semi")


def request_states(seed: DataFrame, responses: DataFrame) -> DataFrame:
    """Every request that a stopped run needs, as far as its answers tell: ``endpoint, request_key, page_token,
    attempts, state``.

    ``state`` is ``missing``, ``retry`` (the latest attempt failed or can't be read) or ``done``.  Only requests that are
    done lead to others, so the run's steps see those answers alone."""
    latest = materialize(responses.groupBy(*api.REQUEST).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("response_id", ((F.col("status") == 200) & F.try_parse_json("body").isNotNull()).alias("done")),
                 F.struct("fetched_at", "response_id")).alias("r")).select(*api.REQUEST, "attempts", "r.*"), "latest_attempts")
    answered = materialize(responses.join(latest.where("done"), "response_id", "left_semi"), "answered_requests")
    needed = needed_requests(seed, answered)
    stored = latest.select(*[F.col(c).alias(f"__{c}") for c in api.REQUEST], "attempts", "done")
    same = [needed[c].eqNullSafe(stored[f"__{c}"]) for c in api.REQUEST]
    state = F.when(F.col("done"), "done").when(F.col("attempts") > 0, "retry").otherwise("missing")
    return needed.join(stored, same, "left").select(
        *api.REQUEST, F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), state.alias("state"))


def creators_batch(seed: DataFrame, responses: DataFrame,
                   resolved: DataFrame | None = None) -> DataFrame:
    """``handle, channel_id, title`` for each found creator (one row per
    lookup handle)."""
    resolved = resolved if resolved is not None else resolved_creators(seed, responses)
    found = resolved.where(F.col("channel_id").isNotNull())
    return found.groupBy(F.col("key").alias("handle")).agg(
        F.first("channel_id").alias("channel_id"), F.first("channel_title").alias("title"))


def refresh_raw_creators(seed: DataFrame, responses: DataFrame, creators: DataFrame,
                         now: datetime | None = None,
                         resolved: DataFrame | None = None) -> DataFrame:
    """The creators table after upserting every found seed creator."""
    return upsert_creators(creators, creators_batch(seed, responses, resolved), now)


def channel_conflicts(handle_channels: DataFrame) -> DataFrame:
    """Channels held by two or more distinct handles: ``channel_id, handles``."""
    return (handle_channels.where(F.col("channel_id").isNotNull())
            .groupBy("channel_id")
            .agg(F.array_sort(F.collect_set("handle")).alias("handles"))
            .where(F.size("handles") >= 2))


def channel_handle_conflicts(creators: DataFrame, responses: DataFrame) -> DataFrame:
    """Channels the run's lookups would give to more than one handle."""
    found = api.parse_channel_lookups(responses).where(F.col("channel_id").isNotNull()).select(
        "handle", F.col("channel_id").alias("__cid"))
    pairs = creators.select("handle", "channel_id").join(found, "handle", "full_outer").select(
        "handle", F.coalesce("__cid", "channel_id").alias("channel_id"))
    return channel_conflicts(pairs)


def refresh_raw_posts(seed: DataFrame, responses: DataFrame, posts: DataFrame,
                      now: datetime | None = None, ordered: DataFrame | None = None,
                      resolved: DataFrame | None = None, changes: Observation | None = None) -> DataFrame:
    """The posts table after merging the kept videos of every found
    creator's uploads playlist with their statistics; see ``merge_post_records`` for ``changes``."""
    resolved = resolved if resolved is not None else resolved_creators(seed, responses)
    playlists = resolved.where(
        F.col("uploads_playlist").isNotNull()).select(
        F.col("uploads_playlist").alias("playlist_id")).distinct()
    items = kept_playlist_items(responses, ordered).join(playlists, "playlist_id", "left_semi")
    stats = api.parse_video_stats(responses)
    # statistics stay NULL for a video without them: the merge turns that
    # into 0, 0 and [] (as attach_stats would) and tells it apart from a
    # NULL like count
    records = items.join(stats, "video_id", "left").select(
        "video_id", "channel_id", "title", F.col("published_text").alias("published_at"),
        "views", "likes", "tags", "playlist_id", "page_no", "item_pos")
    return merge_post_records(posts, records, now, ("playlist_id", "page_no", "item_pos"), changes)


def _stop_on(issues: DataFrame, sample: int = 20) -> None:
    """Stop the run (``DataQualityError``) when there are ``kind, detail`` rows.

    Only a sample reaches the driver; when the run stops, the whole issue
    list is written to the shared folder and its path is in the message.
    """
    first = [tuple(r) for r in issues.limit(sample).collect()]
    if first:
        path, _ = write_new_version(issues, "run_issues")
        raise DataQualityError(
            f"extraction run stopped; all issues are in {path}; first {len(first)}: {first}", first)


def validate_responses(seed: DataFrame, responses: DataFrame, ordered: DataFrame | None = None,
                       resolved: DataFrame | None = None) -> None:
    """Stop the run when a needed request has no successful, readable latest response."""
    _stop_on(request_problems(seed, responses, ordered, resolved).select(
        F.lit("request").alias("kind"),
        F.concat_ws(" ", "endpoint", "request_key", F.coalesce("page_token", F.lit("-")),
                    "problem").alias("detail")))


def validate_creators(creators: DataFrame) -> None:
    """Stop the run when the new creators table would give a channel to two handles."""
    _stop_on(channel_conflicts(creators).select(
        F.lit("channel_conflict").alias("kind"),
        F.concat("channel_id", F.lit(": "), F.array_join("handles", ", ")).alias("detail")))


def _refreshed(seed: DataFrame, responses: DataFrame, creators: DataFrame, posts: DataFrame,
               now: datetime, changes: Observation | None = None) -> dict[str, DataFrame]:
    """Both refreshed raw tables, once the responses are known to be complete."""
    # one small row per active seed creator, read by every later step: the
    # lookups and channel details are parsed from the response log once
    resolved = materialize(resolved_creators(seed, responses), "resolved_creators")
    ordered = materialize(api.ordered_playlist_pages(responses), "ordered_pages")
    validate_responses(seed, responses, ordered, resolved)
    return {"raw_creators": refresh_raw_creators(seed, responses, creators, now, resolved),
            "raw_posts": refresh_raw_posts(seed, responses, posts, now, ordered, resolved, changes)}


def run_extraction(seed: DataFrame, responses: DataFrame, creators: DataFrame, posts: DataFrame,
                   now: datetime | None = None,
                   tables: tuple[str, ...] = ("raw_creators", "raw_posts"), changes: Observation | None = None
                   ) -> dict[str, tuple[str, DataFrame]]:
    """The refreshed raw tables named in ``tables``, each as its new location and a scan of it.

    The run's responses are validated before anything is written.  Each merge is then written once,
    and the declared rules are checked on the written rows.  A channel claimed by two handles stops
    every run, whichever table it writes.  ``changes`` counts the posts added and changed.
    """
    new = _refreshed(seed, responses, creators, posts, now or datetime.now(timezone.utc), changes)
    written = write_checked_creators(new["raw_creators"])
    if "raw_posts" in tables:
        written |= write_checked({"raw_posts": new["raw_posts"]})
    return {name: written[name] for name in tables}


def write_checked_creators(creators: DataFrame) -> dict[str, tuple[str, DataFrame]]:
    """Write the new creators table and check it, naming the handles of a channel held twice."""
    path, written = write_new_version(creators, "raw", "raw_creators")
    validate_creators(written)
    require_raw_constraints({"raw_creators": written})
    return {"raw_creators": (path, written)}


def preview_refresh(seed: DataFrame, responses: DataFrame, creators: DataFrame, posts: DataFrame) -> DataFrame:
    """Which stored posts a run over ``responses`` would insert, update or reset to 0 views; see
    ``post_changes``.  Stops where the run would stop, and writes no raw table.

    Only the run's own videos are compared; the checks of the whole table read its ids alone.
    """
    now = datetime.now(timezone.utc)
    new = _refreshed(seed, responses, creators, posts, now)
    validate_creators(new["raw_creators"])
    require_raw_constraints(new)
    landed = new["raw_posts"].where(F.col("loaded_at") == load_time(now))
    return post_changes(posts, landed)


def delisted_posts(responses: DataFrame, posts: DataFrame) -> DataFrame:
    """Stored posts that their channel's uploads playlist no longer lists: ``video_id, channel_id, title,
    published_at``.

    Only playlists whose stored chain of pages reaches a readable last page count, since a page that is
    missing would make all its videos look delisted.  Dates don't matter.
    """
    pages = api.playlist_pages(responses)
    ordered = materialize(api.ordered_pages(materialize(pages, "playlist_pages")), "ordered_pages")
    whole = complete_playlists(ordered)
    checked = api.parse_upload_playlists(responses).join(
        whole, F.col("uploads_playlist") == whole["playlist_id"], "left_semi")
    listed = api.parse_playlist_items(responses, ordered).join(
        checked, F.col("playlist_id") == F.col("uploads_playlist")).select(
        F.col("uploads_playlist").alias("__playlist"), F.col("video_id").alias("__video")).distinct()
    stored = posts.join(checked, "channel_id")
    return stored.join(listed, (F.col("uploads_playlist") == F.col("__playlist"))
                       & (F.col("video_id") == F.col("__video")), "left_anti").select(
        "video_id", "channel_id", "title", "published_at")


def warehouse_of(spark: SparkSession, base_dir: str) -> str:
    """The warehouse whose raw tables began as those in ``base_dir``.  When those tables are replaced, a new
    one begins from them."""
    name = fingerprint(spark, table_path(base_dir, "raw_creators"), table_path(base_dir, "raw_posts"))
    return table_location(spark, "warehouse", name)


def daily_run(spark: SparkSession, warehouse: str, seed: DataFrame, responses: DataFrame,
              first_creators: DataFrame, first_posts: DataFrame, mart_dir: str) -> DataFrame:
    """Extract into the warehouse's raw tables, then build and check the marts over them.

    The run merges into what the last one left; the first one starts from ``first_creators`` and
    ``first_posts``.  Both new tables become current together, after all checks, so a run that stops
    leaves both old ones in use and the marts as they were.
    """
    from tubeledger.plans.marts import build_marts
    current = current_tables(spark, warehouse)
    new = run_extraction(seed, responses, current.get("raw_creators", first_creators),
                         current.get("raw_posts", first_posts))
    make_current(spark, warehouse, {name: path for name, (path, _) in new.items()})
    summary, _ = build_marts(new["raw_creators"][1], new["raw_posts"][1], mart_dir)
    return summary


# --------------------------------------------------------------------- jobs


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "api_responses")


def parse_channel_lookups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return api.parse_channel_lookups(_responses(spark, base_dir))


def parse_upload_playlists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return api.parse_upload_playlists(_responses(spark, base_dir))


def parse_playlist_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return api.parse_playlist_items(_responses(spark, base_dir))


def playlist_page_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return api.playlist_page_order(_responses(spark, base_dir))


def batch_video_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return api.batch_video_ids(_responses(spark, base_dir))


def parse_video_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return api.parse_video_stats(_responses(spark, base_dir))


def creator_extraction_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    responses = _responses(spark, base_dir)
    return creator_extraction_status(read_table(spark, base_dir, "creator_seed"), responses)


def channel_handle_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    responses = _responses(spark, base_dir)
    return channel_handle_conflicts(read_table(spark, base_dir, "raw_creators"), responses)


def _run_tables(spark: SparkSession, base_dir: str):
    responses = _responses(spark, base_dir)
    return (read_table(spark, base_dir, "creator_seed"), responses,
            read_table(spark, base_dir, "raw_creators"), read_table(spark, base_dir, "raw_posts"))


def refresh_raw_creators_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the run, then write and return the new creators table."""
    return run_extraction(*_run_tables(spark, base_dir), tables=("raw_creators",))["raw_creators"][1]


def refresh_raw_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the run, then write and return the new posts table."""
    return run_extraction(*_run_tables(spark, base_dir), tables=("raw_posts",))["raw_posts"][1]


def resume_extraction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the next fetch's work list (the requests not yet done) and return all requests."""
    responses = _responses(spark, base_dir)
    states = materialize(request_states(read_table(spark, base_dir, "creator_seed"), responses), "request_states")
    overwrite_table(states.where("state <> 'done'").select(*api.REQUEST), table_location(spark, "fetch", "work_list"))
    return states


def run_responses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the answers to all requests of a run and return them."""
    responses = _responses(spark, base_dir)
    return write_new_version(run_responses(read_table(spark, base_dir, "creator_seed"), responses), "fetch", "responses")[1]


def preview_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return preview_refresh(*_run_tables(spark, base_dir))


def delisted_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return delisted_posts(_responses(spark, base_dir), read_table(spark, base_dir, "raw_posts"))


def daily_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled job.  Called again, it merges into the tables that its last run left."""
    return daily_run(spark, warehouse_of(spark, base_dir), *_run_tables(spark, base_dir),
                     table_location(spark, "mart"))
