"""Keyed loads: insert-if-missing, creator upserts and partial post merges.

Parquet tables cannot be updated in place, so each merge computes the whole
new table as a DataFrame; callers write it to a new location.  Arrival order
is explicit (a line number, or run date and sequence number), and whole
structs are aggregated with ``min_by``/``max_by`` so a record's fields stay
together.  Both aggregate partially before the shuffle, so a video landed many
times (or a creator with many records) costs one row per task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tubeledger.functions import from_iso


def load_time(now: datetime | None = None) -> Column:
    """The load clock as a UTC timestamp without zone (a literal, so every
    row of one load gets the same value)."""
    now = now or datetime.now(timezone.utc)
    if now.tzinfo is not None:
        now = now.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def with_load_defaults(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Supply ``active = true`` and ``added_at = now`` when the columns are
    absent; an explicit NULL stays NULL."""
    defaults = {}
    if "active" not in df.columns:
        defaults["active"] = F.lit(True)
    if "added_at" not in df.columns:
        defaults["added_at"] = load_time(now)
    return df.withColumns(defaults) if defaults else df


def insert_missing(target: DataFrame, batch: DataFrame, key: str, order_by: str,
                   now: datetime | None = None) -> DataFrame:
    """Add batch rows whose key is not yet in ``target``; existing rows win.

    Rows with a NULL key are rejected.  Of several batch rows with one key,
    the first by ``order_by`` is taken.  New rows get the load defaults.
    """
    value_cols = [c for c in batch.columns if c not in (key, order_by)]
    first = (batch.where(F.col(key).isNotNull())
             .groupBy(key)
             .agg(F.min_by(F.struct(*value_cols), order_by).alias("__v"))
             .select(key, *[F.col(f"__v.{c}").alias(c) for c in value_cols]))
    new = first.join(target.select(key), key, "left_anti")
    new = with_load_defaults(new, now).select(*target.columns)
    return target.unionByName(new)


def upsert_creators(target: DataFrame, batch: DataFrame, now: datetime | None = None) -> DataFrame:
    """Merge ``handle, channel_id, title`` rows into the creators table on
    ``handle``: matched rows take the new channel and title, new handles are
    inserted, and both get ``loaded_at = now``; other rows stay unchanged.
    ``batch`` must hold one row per handle."""
    ts = load_time(now)
    t = target.select("handle", "channel_id", "title", "loaded_at", F.lit(True).alias("__t"))
    b = batch.select("handle", F.col("channel_id").alias("__cid"), F.col("title").alias("__title"),
                     F.lit(True).alias("__b"))
    j = t.join(b, "handle", "full_outer")
    hit = F.col("__b").isNotNull()
    return j.select(
        "handle",
        F.when(hit, F.col("__cid")).otherwise(F.col("channel_id")).alias("channel_id"),
        F.when(hit, F.col("__title")).otherwise(F.col("title")).alias("title"),
        F.when(hit, ts).otherwise(F.col("loaded_at")).alias("loaded_at"))


def latest_post_records(records: DataFrame, order: list[str] | tuple[str, ...] = ("run_date", "seq")
                        ) -> DataFrame:
    """Per video: its first record's ``channel_id, title, published_at`` and
    its last record's ``views, likes, tags`` in arrival order."""
    key = F.struct(*order)
    return records.groupBy("video_id").agg(
        F.min_by(F.struct("channel_id", "title",
                          from_iso("published_at").alias("published_at")), key).alias("__first"),
        F.max_by(F.struct("views", "likes", "tags"), key).alias("__last"))


def merge_post_records(target: DataFrame, records: DataFrame, now: datetime | None = None,
                       order: list[str] | tuple[str, ...] = ("run_date", "seq"),
                       changes: Observation | None = None) -> DataFrame:
    """Merge landed post records into the posts table on ``video_id``.

    Existing posts keep ``channel_id, title, published_at``; new posts take
    them from their first record.  ``views, likes, tags`` come from the last
    record: missing statistics (NULL views) give 0, 0 and []; a NULL like
    count gives 0 and NULL tags give [].  Merged rows get ``loaded_at = now``;
    posts without records are unchanged and nothing is deleted.  Replaying
    the same records changes only ``loaded_at``.

    ``changes`` learns, when the result is written, how many posts were ``added`` and how many stored ones
    ``changed`` their metrics, as ``post_changes`` would tell, without joining both tables again.
    """
    per_video = latest_post_records(records, order)
    if changes is None:
        return merge_post_aggregates(target, per_video, now)
    merged = merge_post_aggregates(target, per_video, now, METRICS)
    new = F.col("landed") & ~F.col("stored")
    other = F.lit(False)
    for c in METRICS:
        other = other | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return merged.observe(changes, F.count_if(new).alias("added"),
                          F.count_if(F.col("landed") & F.col("stored") & other).alias("changed")).select(*target.columns)


def _metrics(record: str) -> dict[str, Column]:
    """``views, likes, tags`` as the merge stores them from a landed record struct: missing statistics
    (NULL views) give 0, 0 and []; a NULL like count gives 0 and NULL tags give []."""
    no_stats = F.col(f"{record}.views").isNull()
    empty = F.array().cast("array<string>")
    return {
        "views": F.coalesce(F.col(f"{record}.views"), F.lit(0)).cast("long"),
        "likes": F.when(no_stats, F.lit(0)).otherwise(F.coalesce(F.col(f"{record}.likes"), F.lit(0))).cast("long"),
        "tags": F.when(no_stats, empty).otherwise(F.coalesce(F.col(f"{record}.tags"), empty))}


def merge_post_aggregates(target: DataFrame, per_video: DataFrame, now: datetime | None = None,
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """Merge per-video first/last records (``latest_post_records``) into the
    posts table; see ``merge_post_records``.  A ``__loaded_at`` column in
    ``per_video`` gives each video's load time, else ``now`` is used.

    ``carry`` names columns to keep from before the merge, as ``old_<name>``; the result then also
    says whether each post was ``stored`` before and has ``landed`` records."""
    loaded = F.col("__loaded_at") if "__loaded_at" in per_video.columns else load_time(now)
    per_video = per_video.select("video_id", "__first", "__last", loaded.alias("__loaded_at"),
                                 F.lit(True).alias("__r"))
    t = target.select("video_id", "channel_id", "title", "published_at", "views", "likes", "tags",
                      "loaded_at", F.lit(True).alias("__t"))
    j = t.join(per_video, "video_id", "full_outer")
    stored, landed = F.col("__t").isNotNull(), F.col("__r").isNotNull()

    def keep(c: str) -> Column:
        return F.when(stored, F.col(c)).otherwise(F.col(f"__first.{c}")).alias(c)

    return j.select(
        "video_id", keep("channel_id"), keep("title"), keep("published_at"),
        *[F.when(landed, value).otherwise(F.col(c)).alias(c) for c, value in _metrics("__last").items()],
        F.when(landed, F.col("__loaded_at")).otherwise(F.col("loaded_at")).alias("loaded_at"),
        *([stored.alias("stored"), landed.alias("landed")] if carry else []),
        *[F.col(c).alias(f"old_{c}") for c in carry])


METRICS = ("views", "likes", "tags")


def post_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Posts of ``new`` that ``old`` lacks, or holds with other metrics: ``video_id, channel_id, change,
    old_views, new_views, old_likes, new_likes``.

    ``change`` is ``inserted``, ``reset`` (views fell from above 0 to 0) or ``updated``.  Metrics compare
    NULL-safely, and tags element by element in order; a new load time alone is no change.  ``new`` may
    hold only the merged posts, which spares comparing the rest.
    """
    before = old.select("video_id", F.lit(True).alias("stored"), *[F.col(c).alias(f"old_{c}") for c in METRICS])
    same = F.col("stored").isNotNull()
    for c in METRICS:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    change = (F.when(F.col("stored").isNull(), "inserted")
              .when((F.col("old_views") > 0) & (F.col("views") == 0), "reset").otherwise("updated"))
    return new.join(before, "video_id", "left").where(~same).select(
        "video_id", "channel_id", change.alias("change"), "old_views", F.col("views").alias("new_views"),
        "old_likes", F.col("likes").alias("new_likes"))


def metric_history(posts: DataFrame, records: DataFrame) -> DataFrame:
    """Every state of each post's metrics and the runs between which it held: ``video_id, valid_from,
    valid_to, views, likes, tags``.

    The first state is the stored one (``valid_from`` NULL), then each run's last record per video, as the
    merge stores it.  Neighbouring states that are equal, NULL-safely, fold into one.  A post has at most one
    state a run, however often it landed, since repeats are reduced before the states are put in order.
    """
    landed = records.groupBy("video_id", "run_date").agg(
        F.max_by(F.struct(*METRICS), "seq").alias("r")).select(
        "video_id", "run_date", *[value.alias(c) for c, value in _metrics("r").items()])
    stored = posts.select("video_id", F.lit(None).cast("date").alias("run_date"), *METRICS)
    runs = Window.partitionBy("video_id").orderBy(F.col("run_date").asc_nulls_first())
    state = F.struct(*METRICS)
    states = stored.unionByName(landed).select(
        "*", F.lag(F.struct(state.alias("s"))).over(runs).alias("__before"))
    changed = states.where(F.col("__before").isNull() | ~F.col("__before.s").eqNullSafe(state))
    return changed.select("video_id", F.col("run_date").alias("valid_from"),
                          F.lead("run_date").over(runs).alias("valid_to"), *METRICS)
