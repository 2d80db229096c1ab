"""Small hand-built inputs for the rules that are easy to get wrong."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tubeledger.functions import extract_handle, from_epoch, from_iso, is_recent, normalize_tag
from tubeledger.operators.aggregates import tag_counts
from tubeledger.operators.joins import unmatched_keys
from tubeledger.operators.merge import insert_missing, merge_post_records
from tubeledger.operators.quality import DataQualityError
from tubeledger.operators.ranking import global_top_k, top_k
from tubeledger.operators.staging import active_seed, published_since
from tubeledger.plans import notebook
from tubeledger import schemas

POSTS = schemas.RAW_POSTS.simpleString()


def test_recency_follows_calendar_months_not_time_of_day(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 15, 0, 0),), (datetime(2024, 1, 14, 23, 59, 59),), (None,)],
        "p timestamp_ntz")
    anchor = F.lit("2024-07-15 12:00:00").cast("timestamp_ntz")
    got = [r[0] for r in df.select(is_recent("p", anchor).alias("k")).collect()]
    assert got == [True, False, False]


def test_recency_month_ends_match(spark):
    df = spark.createDataFrame([(datetime(2024, 2, 29, 1, 0),), (datetime(2024, 2, 28),)],
                               "p timestamp_ntz")
    anchor = F.lit("2024-08-31 00:00:00").cast("timestamp_ntz")
    got = [r[0] for r in df.select(is_recent("p", anchor)).collect()]
    months_between = [r[0] <= 6 for r in df.select(F.months_between(anchor, "p")).collect()]
    assert got == months_between == [True, False]


def test_top_three_keeps_ties(spark):
    df = spark.createDataFrame([("a", v) for v in (9, 7, 5, 5, 1)], "h string, likes long")
    got = sorted(r["rank"] for r in top_k(df, "h", "likes", 3).collect())
    assert got == [1, 2, 3, 3]


def test_null_metrics_rank_last_in_notebook_and_first_in_marts(spark):
    df = spark.createDataFrame([("a", v) for v in (5, 5, 1, None)], "h string, likes long")
    last = sorted((r.likes is None, r.likes) for r in top_k(df, "h", "likes", 3).collect())
    first = sorted((r.likes is None, r.likes) for r in top_k(df, "h", "likes", 3, nulls_first=True).collect())
    assert last == [(False, 1), (False, 5), (False, 5)]
    assert first == [(False, 5), (False, 5), (True, None)]


def _users(spark, rows):
    return spark.createDataFrame(rows, "user_id string, wiki_page string")


def _feed(spark, rows):
    return spark.createDataFrame(rows, schemas.POSTS_CREATOR)


def test_duplicate_users_repeat_posts(spark):
    feed = _feed(spark, [("A", "x", datetime(2024, 1, 5), 1, 1, None)])
    users = _users(spark, [("A", "p1"), ("A", "p2")])
    assert [r.publicacoes for r in notebook.posts_per_month(feed, users).collect()] == [2]
    grid = notebook.posts_per_calendar_month(feed, users).collect()
    assert sorted(r.publicacoes for r in grid) == [2, 2]
    wide = notebook.posts_per_month_wide(feed, users).collect()
    assert wide[0]["2024/01"] == 4


def test_recent_top_with_duplicate_users_ranks_repeated_rows(spark):
    feed = _feed(spark, [("A", "x", datetime(2024, 1, 5), 9, 1, None),
                         ("A", "y", datetime(2024, 1, 6), 7, 1, None)])
    users = _users(spark, [("A", "p1"), ("A", "p2"), ("A", "p3")])
    got = sorted((r.title, r["rank"]) for r in notebook.recent_top_likes(feed, users).collect())
    assert got == [("x", 1), ("x", 1), ("x", 1)]


def test_anti_join_reports_null_author_once(spark):
    posts = spark.createDataFrame([("a",), ("b",), (None,), (None,)], "yt_user string")
    users = _users(spark, [("a", "p"), (None, "q")])
    got = sorted((r.yt_user or "") for r in unmatched_keys(posts, users, "yt_user", "user_id").collect())
    assert got == ["", "b"]


def test_tags_count_occurrences_and_trim_spaces_only(spark):
    df = spark.createDataFrame([("h", [" Fun", "fun ", "", "\tfun"]), ("h", []), ("h", None)],
                               "handle string, tags array<string>")
    got = {r.tag: r.total for r in tag_counts(df, ["handle"]).collect()}
    assert got == {"fun": 2, "": 1, "\tfun": 1}


@pytest.mark.parametrize("html,expected", [
    ("see youtube.com/user/old then youtube.com/@joão.x.", "joão.x."),
    ("only youtube.com/channel/UC1 and youtube.com/c/name", None),
    ("youtube.com/user/old-name", "old-name"),
    ("nothing here", None),
])
def test_handle_extraction_prefers_at_links(spark, html, expected):
    df = spark.createDataFrame([(html,)], "html string")
    assert df.select(extract_handle("html")).first()[0] == expected


def test_post_merge_keeps_identity_and_resets_missing_stats(spark):
    target = spark.createDataFrame([("v1", "c1", "a", datetime(2026, 1, 2), 10, 3, ["x"], None)],
                                   schemas.RAW_POSTS)
    records = spark.createDataFrame(
        [(date(2026, 6, 28), 1, "v1", "c9", "b", "2026-01-03T00:00:00Z", None, None, None),
         (date(2026, 6, 28), 2, "v2", "c2", "n", "2026-02-03T04:05:06Z", 5, None, None)],
        schemas.POST_UPDATES)
    got = {r.video_id: r for r in merge_post_records(target, records).collect()}
    v1, v2 = got["v1"], got["v2"]
    assert (v1.channel_id, v1.title, v1.views, v1.likes, v1.tags) == ("c1", "a", 0, 0, [])
    assert v1.loaded_at is not None
    assert (v2.channel_id, v2.published_at, v2.views, v2.likes, v2.tags) == (
        "c2", datetime(2026, 2, 3, 4, 5, 6), 5, 0, [])


def test_post_merge_is_idempotent_apart_from_load_time(spark):
    target = spark.createDataFrame([("v1", "c1", "a", datetime(2026, 1, 2), 10, 3, ["x"], None)],
                                   schemas.RAW_POSTS)
    records = spark.createDataFrame(
        [(date(2026, 6, 28), 1, "v1", "c1", "b", "2026-01-03T00:00:00Z", 12, 4, ["y"]),
         (date(2026, 6, 29), 2, "v1", "c1", "b", "2026-01-03T00:00:00Z", 15, 5, ["z"])],
        schemas.POST_UPDATES)
    once = merge_post_records(target, records).drop("loaded_at").collect()
    twice = merge_post_records(merge_post_records(target, records), records).drop("loaded_at").collect()
    assert once == twice
    assert (once[0].views, once[0].likes, once[0].tags) == (15, 5, ["z"])


def test_epoch_seconds_convert_to_utc(spark):
    df = spark.createDataFrame([(1699165800,), (None,)], "e long")
    assert [r[0] for r in df.select(from_epoch("e")).collect()] == [datetime(2023, 11, 5, 6, 30), None]


def test_cutoff_is_inclusive_and_drops_undated(spark):
    df = spark.createDataFrame([("2026-01-01T00:00:00Z",), ("2025-12-31T23:59:59Z",), (None,)], "s string")
    kept = published_since(df.select(from_iso("s").alias("published_at")), datetime(2026, 1, 1))
    assert kept.count() == 1


def test_iso_parsing_rejects_other_forms(spark):
    df = spark.createDataFrame([("2026-03-04T17:00:05Z",), ("2026-03-04 17:00:05",), ("2026-13-04T17:00:05Z",)],
                               "s string")
    assert [r[0] for r in df.select(from_iso("s")).collect()] == [datetime(2026, 3, 4, 17, 0, 5), None, None]


def test_active_seed_excludes_false_and_null(spark):
    seed = spark.createDataFrame([("@a", "A", True, None), ("@b", "B", False, None), ("@c", "C", None, None)],
                                 schemas.CREATOR_SEED)
    assert [r.handle for r in active_seed(seed).collect()] == ["@a"]


def test_insert_missing_keeps_existing_and_first_request(spark):
    seed = spark.createDataFrame([("@a", "A", True, None)], schemas.CREATOR_SEED)
    reqs = spark.createDataFrame([(1, "@a", "other"), (2, "@b", "first"), (3, "@b", "second"), (4, None, "x")],
                                 schemas.SEED_REQUESTS)
    got = {r.handle: r for r in insert_missing(seed, reqs, "handle", "line_no").collect()}
    assert set(got) == {"@a", "@b"}
    assert got["@a"].name == "A" and got["@b"].name == "first" and got["@b"].active
    assert got["@b"].added_at is not None


def test_global_top_k_keeps_ties(spark):
    df = spark.createDataFrame([(f"h{i}", v) for i, v in enumerate([5, 5, 4, 3, 3, 1])], "handle string, v long")
    got = sorted(r["rank"] for r in global_top_k(df, "v", 4).collect())
    assert got == [1, 1, 3, 4, 4]


def test_wiki_errors_give_null_users(spark):
    pages = spark.createDataFrame([("P",), ("Q",), ("R",), (None,)], "wiki_page string")
    body = '{"parse": {"title": "P", "pageid": 1, "text": {"*": "x youtube.com/@p1 y"}}}'
    responses = spark.createDataFrame(
        [("P", 200, body, datetime(2026, 1, 1)),
         ("Q", 200, '{"error": {"code": "missingtitle"}}', datetime(2026, 1, 1)),
         ("R", 200, '{"parse": {"text": {"*": "trunc', datetime(2026, 1, 1))],
        schemas.WIKI_RESPONSES)
    from tubeledger.operators.wiki import fetch_failures, resolve_wiki_handles
    got = {r.wiki_page: r.user_id for r in resolve_wiki_handles(pages, responses).collect()}
    assert got == {"P": "p1", "Q": None, "R": None, None: None}
    reasons = {r.wiki_page: r.reason for r in fetch_failures(pages, responses).collect()}
    assert reasons == {"Q": "error_body", "R": "malformed"}


def test_quality_gate_raises_on_failures(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    from tubeledger.operators.quality import quality_report, require_clean
    report = quality_report({"m": df}, [("m", "k", "unique"), ("m", "k", "not_null")])
    got = {r.test: r.failures for r in report.collect()}
    assert got == {"unique": 1, "not_null": 1}
    with pytest.raises(DataQualityError):
        require_clean(report, "failures", "checks")


def test_normalize_tag_lowercases(spark):
    df = spark.createDataFrame([("  ÁB c ",)], "t string")
    assert df.select(normalize_tag("t")).first()[0] == "áb c"


def test_dedupe_users_counts_each_post_once(spark):
    feed = _feed(spark, [("A", "x", datetime(2024, 1, 5), 1, 1, ["t"])])
    users = _users(spark, [("A", "p1"), ("A", "p2")])
    assert [r.publicacoes for r in notebook.posts_per_month(feed, users, dedupe_users=True).collect()] == [1]
    assert [r.qtd for r in notebook.top_tags(feed, users, dedupe_users=True).collect()] == [1]
    wide = notebook.posts_per_month_wide(feed, users, dedupe_users=True).collect()
    assert wide[0]["2024/01"] == 1


def test_recent_posts_and_attached_stats(spark):
    from tubeledger.operators.joins import attach_stats
    from tubeledger.operators.staging import recent_posts
    posts = spark.createDataFrame([("v1", datetime(2024, 7, 15)), ("v2", datetime(2024, 1, 14)),
                                   ("v3", None)], "video_id string, published_at timestamp_ntz")
    assert sorted(r.video_id for r in recent_posts(posts).collect()) == ["v1"]
    stats = spark.createDataFrame([("v1", 5, 2, ["a"])], "video_id string, views long, likes long, tags array<string>")
    got = {r.video_id: (r.views, r.likes, r.tags) for r in attach_stats(posts, stats).collect()}
    assert got == {"v1": (5, 2, ["a"]), "v2": (0, 0, []), "v3": (0, 0, [])}


def test_loads_stop_on_broken_constraints(spark):
    from tubeledger.plans.seed import require_raw_constraints
    good = spark.createDataFrame([("@a", "A", True, None)], schemas.CREATOR_SEED)
    require_raw_constraints({"creator_seed": good})
    long_name = spark.createDataFrame([("@a", "x" * 256, True, None), ("@a", "B", True, None)],
                                      schemas.CREATOR_SEED)
    with pytest.raises(DataQualityError) as err:
        require_raw_constraints({"creator_seed": long_name})
    assert {f[2] for f in err.value.failures} == {"unique", "max_length_255"}


def test_feed_validation_with_a_heavily_repeated_line(spark):
    raw = [("A", "hot", 1700000000, 1, 1, ["t"])] * 2000 + [
        ("A", "x", 1700000001, 1, 1, None), ("A", "x", 1700000001, 1, 1, None),
        (" \t", "blank", 1700000002, 1, 1, []), (None, "none", None, None, None, None),
        ("B", "undated", None, 1, 1, ["a"]), ("B", "undated", None, 1, 1, ["a"])]
    feed = spark.createDataFrame(raw, schemas.POST_FEED).repartition(8)
    accepted, rejected = notebook.validate_feed(feed)
    reasons = Counter(r.reason for r in rejected.collect())
    assert reasons == {"duplicate": 2000, "no_author": 2, "no_date": 2}
    assert sorted(r.title for r in accepted.collect()) == ["hot", "x"]


def test_global_top_k_with_many_ties_at_the_cut(spark):
    rows = [(f"h{i}", 9) for i in range(2)] + [(f"t{i}", 5) for i in range(500)] + [("low", 1), ("n", None)]
    df = spark.createDataFrame(rows, "handle string, v long")
    got = Counter(r["rank"] for r in global_top_k(df, "v", 3).collect())
    assert got == {1: 2, 3: 500}
