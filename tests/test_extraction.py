"""Stored API responses: page chains, batching, run validation and fetching."""

import json
from datetime import date, datetime

import pytest

from tubeledger import schemas
from tubeledger.operators import api
from tubeledger.operators.quality import DataQualityError
from tubeledger.plans import extraction
from tubeledger.sources import fetch

T0 = datetime(2026, 7, 1, 6, 0)


def _item(vid, published="2026-02-01T00:00:00Z", channel="UC1"):
    snippet = {"title": f"t{vid}", "channelId": channel, "resourceId": {"videoId": vid}}
    if published:
        snippet["publishedAt"] = published
    return {"snippet": snippet}


def _page(items, nxt=None):
    body = {"items": items}
    if nxt:
        body["nextPageToken"] = nxt
    return json.dumps(body)


def _log(spark, rows):
    """rows: (endpoint, request_key, page_token, status, body)"""
    full = [(i + 1, date(2026, 7, 1), e, k, t, s, b, T0.replace(second=i % 60, minute=i // 60))
            for i, (e, k, t, s, b) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.API_RESPONSES)


def test_pages_follow_tokens_and_skip_orphans(spark):
    log = _log(spark, [
        ("playlistItems", "PL", None, 200, _page([_item("a")], "t1")),
        ("playlistItems", "PL", "t1", 200, _page([_item("b")], "t2")),
        ("playlistItems", "PL", "t2", 200, _page([_item("c")])),
        ("playlistItems", "PL", "old", 200, _page([_item("z")])),
    ])
    order = {r.page_token: (r.page_no, r.is_last) for r in api.playlist_page_order(log).collect()}
    assert order == {None: (0, False), "t1": (1, False), "t2": (2, True), "old": (None, True)}
    items = [r.video_id for r in api.parse_playlist_items(log).orderBy("page_token").collect()]
    assert sorted(items) == ["a", "b", "c"]


def test_old_video_on_first_page_does_not_stop_the_walk(spark):
    log = _log(spark, [
        ("playlistItems", "PL", None, 200, _page([_item("old", "2025-06-01T00:00:00Z")], "t1")),
        ("playlistItems", "PL", "t1", 200, _page([_item("new", "2026-03-01T00:00:00Z")])),
    ])
    got = [tuple(r.ids) for r in api.batch_video_ids(log).collect()]
    assert got == [("new",)]


def test_batches_of_fifty(spark):
    ids = [f"v{i:03d}" for i in range(101)]
    pages = [ids[i:i + 30] for i in range(0, 101, 30)]
    rows = []
    for n, chunk in enumerate(pages):
        token = None if n == 0 else f"p{n}"
        nxt = f"p{n + 1}" if n + 1 < len(pages) else None
        rows.append(("playlistItems", "PL", token, 200, _page([_item(v) for v in chunk], nxt)))
    got = sorted((r.batch_no, r.n, r.ids[0]) for r in api.batch_video_ids(_log(spark, rows)).collect())
    assert got == [(0, 50, "v000"), (1, 50, "v050"), (2, 1, "v100")]
    whole = [v for r in api.batch_video_ids(_log(spark, rows)).orderBy("batch_no").collect() for v in r.ids]
    assert whole == ids


def test_latest_successful_response_wins(spark):
    log = _log(spark, [
        ("channels.forHandle", "h", None, 200, json.dumps({"items": [{"id": "UC_old", "snippet": {"title": "o"}}]})),
        ("channels.forHandle", "h", None, 503, '{"error": {}}'),
        ("channels.forHandle", "h", None, 200, json.dumps({"items": [{"id": "UC_new", "snippet": {"title": "n"}}]})),
        ("channels.forHandle", "g", None, 200, json.dumps({"pageInfo": {}})),
    ])
    got = {r.handle: (r.channel_id, r.description) for r in api.parse_channel_lookups(log).collect()}
    assert got == {"h": ("UC_new", ""), "g": (None, None)}


def test_stats_default_to_zero_and_malformed_counts_fail(spark):
    body = json.dumps({"items": [{"id": "a", "statistics": {"viewCount": "7"}, "snippet": {}}]})
    got = api.parse_video_stats(_log(spark, [("videos", "a,b", None, 200, body)])).collect()
    assert [(r.video_id, r.views, r.likes, r.tags) for r in got] == [("a", 7, 0, [])]
    bad = json.dumps({"items": [{"id": "a", "statistics": {"viewCount": "7x"}}]})
    with pytest.raises(Exception):
        api.parse_video_stats(_log(spark, [("videos", "a", None, 200, bad)])).collect()


def _run_log(spark, videos_status=200, second_handle_channel=None):
    chan = lambda cid: json.dumps({"items": [{"id": cid, "snippet": {"title": "T"}}]})
    rows = [
        ("channels.forHandle", "a", None, 200, chan("UC1")),
        ("channels.contentDetails", "UC1", None, 200,
         json.dumps({"items": [{"contentDetails": {"relatedPlaylists": {"uploads": "UU1"}}}]})),
        ("playlistItems", "UU1", None, 200, _page([_item("v1"), _item("v0", "2025-01-01T00:00:00Z")])),
        ("videos", "v1", None, videos_status,
         json.dumps({"items": [{"id": "v1", "statistics": {"viewCount": "5", "likeCount": "2"}}]})),
    ]
    if second_handle_channel:
        rows.append(("channels.forHandle", "b", None, 200, chan(second_handle_channel)))
    return _log(spark, rows)


def _seed(spark, handles):
    return spark.createDataFrame([(h, h, True, None) for h in handles], schemas.CREATOR_SEED)


def test_refresh_merges_found_creators_and_kept_videos(spark):
    creators = spark.createDataFrame([], schemas.RAW_CREATORS)
    posts = spark.createDataFrame([("v1", "UC1", "stored", datetime(2026, 2, 1), 1, 1, ["x"], None)],
                                  schemas.RAW_POSTS)
    new = extraction.run_extraction(_seed(spark, ["@a"]), _run_log(spark), creators, posts)
    new_creators, new_posts = new["raw_creators"][1], new["raw_posts"][1]
    assert [(r.handle, r.channel_id) for r in new_creators.collect()] == [("a", "UC1")]
    got = [(r.video_id, r.title, r.views, r.likes) for r in new_posts.collect()]
    assert got == [("v1", "stored", 5, 2)]
    status = {r.handle: (r.status, r.kept_videos) for r in
              extraction.creator_extraction_status(_seed(spark, ["@a", "@zz"]), _run_log(spark)).collect()}
    assert status == {"@a": ("loaded", 1), "@zz": ("no_channel", 0)}


def test_failed_video_request_stops_the_run(spark):
    creators = spark.createDataFrame([], schemas.RAW_CREATORS)
    posts = spark.createDataFrame([], schemas.RAW_POSTS)
    with pytest.raises(DataQualityError):
        extraction.run_extraction(_seed(spark, ["@a"]), _run_log(spark, videos_status=403), creators, posts)


def test_channel_held_by_two_handles_stops_the_run(spark):
    creators = spark.createDataFrame([], schemas.RAW_CREATORS)
    posts = spark.createDataFrame([], schemas.RAW_POSTS)
    log = _run_log(spark, second_handle_channel="UC1")
    conflicts = extraction.channel_handle_conflicts(creators, log).collect()
    assert [(r.channel_id, r.handles) for r in conflicts] == [("UC1", ["a", "b"])]
    with pytest.raises(DataQualityError):
        extraction.run_extraction(_seed(spark, ["@a", "@b"]), log, creators, posts)


class FakeApi:
    """A made-up API for the test: two pages for one playlist, one transient
    failure on the first statistics call."""

    def __init__(self):
        self.calls = {}

    def __call__(self, endpoint, key, token):
        n = self.calls.get((endpoint, key, token), 0)
        self.calls[(endpoint, key, token)] = n + 1
        if endpoint == "channels.forHandle":
            return 200, json.dumps({"items": [{"id": "UC1", "snippet": {"title": "T"}}]})
        if endpoint == "channels.contentDetails":
            return 200, json.dumps({"items": [{"contentDetails": {"relatedPlaylists": {"uploads": "UU1"}}}]})
        if endpoint == "playlistItems":
            if token is None:
                return 200, _page([_item("v1")], "t1")
            return 200, _page([_item("v2")])
        if n == 0:
            return 429, '{"error": {"code": 429}}'
        return 200, json.dumps({"items": [{"id": i, "statistics": {"viewCount": "1"}} for i in key.split(",")]})


def test_fetch_run_follows_pages_and_retries(spark):
    log = fetch.fetch_run(spark, _seed(spark, ["@a"]), FakeApi, date(2026, 7, 1), backoff=0.0)
    counts = {(r.endpoint, r.status): r["count"] for r in log.groupBy("endpoint", "status").count().collect()}
    assert counts == {("channels.forHandle", 200): 1, ("channels.contentDetails", 200): 1,
                      ("playlistItems", 200): 2, ("videos", 429): 1, ("videos", 200): 1}
    stats = {r.video_id: r.views for r in api.parse_video_stats(log).collect()}
    assert stats == {"v1": 1, "v2": 1}
    assert log.select("response_id").distinct().count() == log.count()


def test_loops_are_cut(spark):
    log = _log(spark, [
        ("playlistItems", "PL", None, 200, _page([_item("a")], "t1")),
        ("playlistItems", "PL", "t1", 200, _page([_item("b")], "t2")),
        ("playlistItems", "PL", "t2", 200, _page([_item("c")], "t1")),
    ])
    order = {r.page_token: r.page_no for r in api.playlist_page_order(log).collect()}
    assert order == {None: 0, "t1": 1, "t2": 2}


class FakeWiki:
    """A made-up encyclopedia for the test: one page links a handle, one is
    missing, one fails once with 429."""

    def __init__(self):
        self.calls = {}

    def __call__(self, endpoint, page, token):
        n = self.calls.get(page, 0)
        self.calls[page] = n + 1
        if page == "Busy" and n == 0:
            return 429, ""
        if page == "Missing":
            return 200, json.dumps({"error": {"code": "missingtitle"}})
        html = f"<a href='https://www.youtube.com/@{page.lower()}'>x</a>"
        return 200, json.dumps({"parse": {"title": page, "pageid": 1, "text": {"*": html}}})


def test_wiki_pages_fetch_and_resolve(spark):
    from tubeledger.operators.wiki import resolve_wiki_handles
    pages = spark.createDataFrame([("Ana",), ("Busy",), ("Missing",), ("Ana",), ("",), (None,)],
                                  "wiki_page string")
    fetched = fetch.fetch_wiki_pages(pages, FakeWiki, backoff=0.0)
    assert fetched.count() == 4
    got = sorted((r.wiki_page or "", r.user_id or "") for r in resolve_wiki_handles(pages, fetched).collect())
    assert got == [("", ""), ("", ""), ("Ana", "ana"), ("Ana", "ana"), ("Busy", "busy"), ("Missing", "")]


def test_encyclopedia_requests_say_who_asks():
    request = fetch.WikiHttpTransport("https://wiki.invalid/api", "tubeledger/1.0 (mail@example.org)").request("A b")
    assert request.get_header("User-agent") == "tubeledger/1.0 (mail@example.org)"
    assert request.full_url.endswith("page=A+b&format=json&prop=text")
