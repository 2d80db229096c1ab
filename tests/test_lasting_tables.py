"""Runs that build on earlier ones: the warehouse's current versions, catch-up, dry runs, the metric
history and the notebook tables.  Videos, channels and responses here are made up for the tests."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import rows
from tests.test_extraction import _item, _page, T0
from tubeledger import schemas
from tubeledger.jobs import JOBS
from tubeledger.operators.merge import METRICS, merge_post_records, metric_history
from tubeledger.operators.quality import DataQualityError
from tubeledger.plans import audits, catch_up, extraction, landing, notebook
from tubeledger.session import configure
from tubeledger.sources.tables import read_table
from tubeledger.sources.warehouse import current_paths, current_tables, make_current


def _responses(videos, day=date(2026, 7, 1), channel="UC1", views="5"):
    """A complete run's responses: one creator with one playlist page."""
    stats = [{"id": v, "statistics": {"viewCount": views}} for v in videos]
    bodies = [
        ("channels.forHandle", "a", json.dumps({"items": [{"id": channel, "snippet": {"title": "T"}}]})),
        ("channels.contentDetails", channel,
         json.dumps({"items": [{"contentDetails": {"relatedPlaylists": {"uploads": "UU1"}}}]})),
        ("playlistItems", "UU1", _page([_item(v) for v in videos])),
        ("videos", ",".join(videos), json.dumps({"items": stats}))]
    return [(day.day * 100 + i, day, e, k, None, 200, b, T0.replace(month=day.month, day=day.day))
            for i, (e, k, b) in enumerate(bodies)]


@pytest.fixture
def base(spark, tmp_path):
    """A folder of raw tables that no API run has touched yet."""
    configure(spark)
    posts = [("old", "UC1", "stored", datetime(2026, 2, 1), 9, 9, ["x"], None)]
    for name, data in {"creator_seed": [("@a", "A", True, None)], "raw_creators": [("a", "UC1", "T", None)],
                       "raw_posts": posts, "api_responses": _responses(["v1"])}.items():
        spark.createDataFrame(data, schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def _new_responses(spark, base, data):
    spark.createDataFrame(data, schemas.API_RESPONSES).write.mode("overwrite").parquet(f"{base}/api_responses.parquet")


def test_each_daily_run_merges_into_the_last_ones_tables(spark, base):
    JOBS["daily_run"](spark, base)
    _new_responses(spark, base, _responses(["v2"], date(2026, 7, 2)))
    later = configure(spark.newSession())
    JOBS["daily_run"](later, base)
    posts = current_tables(later, extraction.warehouse_of(later, base))["raw_posts"]
    assert {r.video_id for r in posts.collect()} == {"old", "v1", "v2"}


def test_a_stopped_run_leaves_both_tables_current(spark, base):
    JOBS["daily_run"](spark, base)
    warehouse = extraction.warehouse_of(spark, base)
    before = current_paths(spark, warehouse)
    _new_responses(spark, base, _responses(["v2"])[:-1])
    with pytest.raises(DataQualityError):
        JOBS["daily_run"](spark, base)
    assert current_paths(spark, warehouse) == before and set(before) == {"raw_creators", "raw_posts"}


def test_replacing_the_given_tables_starts_anew(spark, base):
    first = extraction.warehouse_of(spark, base)
    assert extraction.warehouse_of(spark, base) == first
    spark.createDataFrame([], schemas.RAW_POSTS).write.mode("overwrite").parquet(f"{base}/raw_posts.parquet")
    assert extraction.warehouse_of(spark, base) != first


def test_catch_up_applies_runs_in_order_and_skips_failed_ones(spark, tmp_path):
    creators = spark.createDataFrame([("a", "UC1", "T", None)], schemas.RAW_CREATORS)
    posts = spark.createDataFrame([("old", "UC1", "s", datetime(2026, 2, 1), 9, 9, ["x"], None)], schemas.RAW_POSTS)
    warehouse = f"{tmp_path}/warehouse"
    for name, df in (("raw_creators", creators), ("raw_posts", posts)):
        df.write.parquet(f"{tmp_path}/{name}")
    make_current(spark, warehouse, {n: f"{tmp_path}/{n}" for n in ("raw_creators", "raw_posts")})
    landed = spark.createDataFrame([
        (date(2026, 7, 1), 1, "old", "UC1", "s", "2026-02-01T00:00:00Z", 10, 9, ["x"]),
        (date(2026, 7, 1), 2, "new", "UC1", "n", "2026-02-02T00:00:00Z", 1, 1, ["x"]),
        (date(2026, 7, 3), 3, "new", "UC1", "n", "2026-02-02T00:00:00Z", 1, 1, ["x"])], schemas.POST_UPDATES)
    runs = (_responses(["v1"], date(2026, 7, 1)) + _responses(["v2"], date(2026, 7, 2))[:-1]
            + _responses(["v3"], date(2026, 7, 4), views="7x") + _responses(["v1"], date(2026, 7, 5), views="6"))
    seed = spark.createDataFrame([("@a", "A", True, None)], schemas.CREATOR_SEED)
    got = catch_up.catch_up_runs(spark, warehouse, seed, spark.createDataFrame(runs, schemas.API_RESPONSES),
                                 landed, f"{tmp_path}/mart").collect()
    assert [tuple(r) for r in got] == [
        (date(2026, 7, 1), "landed", "loaded", 1, 1, 1, 2), (date(2026, 7, 1), "api", "loaded", 1, 0, 1, 3),
        (date(2026, 7, 2), "api", "failed", 0, 0, 1, 3), (date(2026, 7, 3), "landed", "loaded", 0, 0, 1, 3),
        (date(2026, 7, 4), "api", "failed", 0, 0, 1, 3), (date(2026, 7, 5), "api", "loaded", 0, 1, 1, 3)]


def test_preview_equals_a_comparison_of_the_whole_tables(spark, sf001):
    old = {r.video_id: r for r in read_table(spark, sf001, "raw_posts").collect()}
    new = {r.video_id: r for r in JOBS["refresh_raw_posts"](spark, sf001).collect()}
    want = set()
    for video, n in new.items():
        o = old.get(video)
        if o is None or any(o[c] != n[c] for c in METRICS):
            change = "inserted" if o is None else "reset" if (o.views or 0) > 0 and n.views == 0 else "updated"
            want.add((video, n.channel_id, change, o and o.views, n.views, o and o.likes, n.likes))
    got = [tuple(r) for r in JOBS["preview_refresh"](spark, sf001).collect()]
    assert set(got) == want and len(got) == len(want) and {c for _, _, c, *_ in got} >= {"inserted", "updated"}


def test_history_holds_the_merged_table_of_every_run(spark, sf001):
    posts, records = read_table(spark, sf001, "raw_posts"), read_table(spark, sf001, "post_updates")
    history = JOBS["post_metric_history"](spark, sf001)
    for (day,) in records.select("run_date").distinct().collect():
        after = landing.upsert_posts(posts, records.where(F.col("run_date") <= F.lit(day)), None)
        held = history.where((F.coalesce("valid_from", F.lit(day)) <= F.lit(day))
                             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
        columns = ["video_id", *METRICS]
        assert rows(held.select(columns).collect()) == rows(after.select(columns).collect())


def test_history_folds_equal_states_and_tells_null_from_zero(spark):
    stored = spark.createDataFrame([("v", "UC1", "t", None, 0, None, None, None)], schemas.RAW_POSTS)
    day = lambda d, views, tags: (date(2026, 7, d), d, "v", "UC1", "t", "2026-02-01T00:00:00Z", views, 0, tags)
    landed = spark.createDataFrame([day(1, None, None), day(2, 0, []), day(4, 3, ["b", "a"]), day(5, 3, ["a", "b"])],
                                   schemas.POST_UPDATES)
    got = sorted((r.valid_from or date.min, r.valid_to, r.likes, r.tags) for r in metric_history(stored, landed).collect())
    assert got == [(date.min, date(2026, 7, 1), None, None), (date(2026, 7, 1), date(2026, 7, 4), 0, []),
                   (date(2026, 7, 4), date(2026, 7, 5), 0, ["b", "a"]), (date(2026, 7, 5), None, 0, ["a", "b"])]


def test_only_completely_read_playlists_delist_posts(spark):
    def details(channel, playlist):
        return "channels.contentDetails", channel, None, json.dumps(
            {"items": [{"contentDetails": {"relatedPlaylists": {"uploads": playlist}}}]})

    log = [details("whole", "P1"), ("playlistItems", "P1", None, _page([_item("a")], "t")),
           ("playlistItems", "P1", "t", _page([_item("b", None)])),
           details("unfinished", "P2"), ("playlistItems", "P2", None, _page([_item("c")], "t")),
           details("empty", "P3"), ("playlistItems", "P3", None, _page([])),
           details("cut off", "P4"), ("playlistItems", "P4", None, _page([])[:-2])]
    responses = spark.createDataFrame([(i, date(2026, 7, 1), e, k, t, 200, b, T0)
                                       for i, (e, k, t, b) in enumerate(log)], schemas.API_RESPONSES)
    posts = spark.createDataFrame([(v, c, "t", None, 1, 1, [], None) for v, c in [
        ("a", "whole"), ("b", "whole"), ("gone", "whole"), ("x", "unfinished"), ("y", "empty"), ("z", "cut off"),
        ("w", "unknown")]], schemas.RAW_POSTS)
    assert {r.video_id for r in extraction.delisted_posts(responses, posts).collect()} == {"gone", "y"}


def test_posts_enter_leave_and_move_within_the_top_three(spark):
    creators = spark.createDataFrame([("a", "UC1", "T", None), ("b", "UC2", "T", None)], schemas.RAW_CREATORS)
    posts = spark.createDataFrame([(v, c, v, datetime(2026, 2, 1), n, 0, [], None) for v, c, n in [
        ("p1", "UC1", 40), ("p2", "UC1", 30), ("p3", "UC1", 20), ("p4", "UC1", 10), ("q", "UC2", 1)]], schemas.RAW_POSTS)
    landed = spark.createDataFrame([(date(2026, 7, 1), i, v, "UC1", v, "2026-02-01T00:00:00Z", n, 0, [])
                                    for i, (v, n) in enumerate([("p1", 41), ("p4", 35), ("p2", 36)])], schemas.POST_UPDATES)
    got = {tuple(r)[1:] for r in audits.top_views_changes(creators, posts, landed).collect()}
    assert got == {("p4", "p4", None, 3, 10, 35), ("p3", "p3", 3, None, 20, 20)}
    landed = landed.withColumn("views", F.when(F.col("video_id") == "p2", 50).otherwise(F.col("views")).cast("long"))
    got = {tuple(r)[1:] for r in audits.top_views_changes(creators, posts, landed).collect()}
    assert {("p2", "p2", 2, 1, 30, 50), ("p1", "p1", 1, 2, 40, 41)} <= got


def test_notebook_tables_are_read_by_name_in_a_later_session(spark, sf001):
    counts = {r.name: r.row_count for r in JOBS["notebook_run"](spark, sf001).collect()}
    single = {name: JOBS[name](spark, sf001).count() for name in counts}
    assert len(counts) == 10 and counts == single
    # a later application's catalog knows nothing, but the files are still there
    spark.sql("DROP DATABASE lake CASCADE")
    notebook.open_lake(spark)
    assert spark.table("lake.users_yt").count() == counts["resolve_wiki_handles"]
    assert rows(spark.table("lake.posts_creator").collect()) == rows(JOBS["ingest_post_feed"](spark, sf001).collect())


def test_a_merge_counts_what_it_adds_and_changes_while_it_is_written(spark, tmp_path):
    def post(video, views, likes, tags):
        return (video, "c", "title", datetime(2026, 2, 1), views, likes, tags, datetime(2026, 2, 2))

    def record(video, views, likes, tags, seq):
        return (video, "c", "title", "2026-02-01T00:00:00Z", views, likes, tags, date(2026, 3, 1), seq)

    stored = spark.createDataFrame([post("same", 1, 0, ["a", "b"]), post("order", 1, 0, ["a", "b"]), post("null", None, None, None),
                                    post("views", 1, 0, []), post("left", 5, 5, [])],
                                   "video_id string, channel_id string, title string, published_at timestamp_ntz, views long, "
                                   "likes long, tags array<string>, loaded_at timestamp_ntz")
    landed = spark.createDataFrame([record("same", 1, None, ["a", "b"], 1), record("order", 1, 0, ["b", "a"], 2), record("null", None, None, None, 3),
                                    record("views", 2, 0, [], 4), record("new", 1, 1, [], 5), record("new", 2, 1, [], 6)],
                                   "video_id string, channel_id string, title string, published_at string, views long, likes long, "
                                   "tags array<string>, run_date date, seq long")
    for records, want in ((landed, {"added": 1, "changed": 3}), (landed.where("seq < 0"), {"added": 0, "changed": 0})):
        changes = Observation()
        path = str(tmp_path / str(want["added"]))
        merge_post_records(stored, records, changes=changes).write.parquet(path)
        assert changes.get == want
        assert spark.read.parquet(path).columns == stored.columns
