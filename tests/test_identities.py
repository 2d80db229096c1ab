"""Creator identities, erasure and resumed extraction against plain-Python versions over the stored tables."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tubeledger import schemas
from tubeledger.jobs import JOBS
from tubeledger.plans import extraction, identities
from tubeledger.session import configure
from tubeledger.sources.tables import read_table

CUTOFF = "2026-01-01T00:00:00Z"


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root.rstrip('/')}/{request.param}"


def test_identities_equal_a_search_of_the_graph(spark, tables):
    read = lambda name, *cols: [tuple(r) for r in read_table(spark, tables, name).select(*cols).collect()]
    near = {}
    for handle, channel in read("raw_creators", "handle", "channel_id"):
        near.setdefault(("at", handle), set()).add(("channel", channel))
    for r in JOBS["wiki_link_inventory"](spark, tables).collect():
        near.setdefault(("page", r.wiki_page), set()).add((r.kind, r.target))
    for a, others in list(near.items()):
        for b in others:
            near.setdefault(b, set()).add(a)
    for handle in [h.lstrip("@") for h, in read("creator_seed", "handle")] + [u for u, in read("post_feed", "yt_user") if u is not None]:
        near.setdefault(("at", handle), set())
    want, seen = set(), set()
    for name in near:
        if name not in seen:
            group, todo = {name}, [name]
            while todo:
                todo += (new := near[todo.pop()] - group)
                group |= new
            seen |= group
            want |= {(*n, min(":".join(g) for g in group), len(group)) for n in group}
    got = [tuple(r) for r in JOBS["creator_identities"](spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def _withdraw(spark, tables):
    """The tables with more creators withdrawn, among them one that the responses know."""
    names = ("creator_seed", "raw_creators", "raw_posts", "post_updates", "api_responses", "wiki_pages", "wiki_responses", "post_feed")
    data = {name: read_table(spark, tables, name) for name in names}
    busy = data["api_responses"].where("endpoint = 'channels.forHandle' and body like '%snippet%'").agg(F.min("request_key")).first()[0]
    data["creator_seed"] = data["creator_seed"].withColumn(
        "active", F.when(F.regexp_replace("handle", "^@+", "") == busy, False).otherwise(F.col("active")))
    return data, busy


def test_erasing_removes_exactly_what_belongs_to_withdrawn_creators(spark, tables, tmp_path):
    configure(spark)
    data, busy = _withdraw(spark, tables)
    state = {}
    for r in data["creator_seed"].collect():
        state.setdefault(r.handle.lstrip("@"), []).append(r.active)
    handles = {h for h, active in state.items() if all(a is False for a in active)}
    assert busy in handles
    log = data["api_responses"]
    from tubeledger.operators import api
    channels = {r.channel_id for r in data["raw_creators"].collect() if r.handle in handles}
    channels |= {r.channel_id for r in api.parse_channel_lookups(log).collect() if r.handle in handles} - {None}
    videos = {r.video_id for df in (data["raw_posts"], data["post_updates"], api.parse_playlist_items(log))
              for r in df.collect() if r.channel_id in channels}
    asked = handles | channels | {r.uploads_playlist for r in api.parse_upload_playlists(log).collect() if r.channel_id in channels}
    pages = {r.wiki_page for r in JOBS["resolve_wiki_handles"](spark, tables).collect() if r.user_id in handles}
    gone = {
        "raw_creators": lambda r: r.channel_id in channels, "raw_posts": lambda r: r.channel_id in channels,
        "post_updates": lambda r: r.channel_id in channels, "post_feed": lambda r: r.yt_user in handles,
        "wiki_pages": lambda r: r.wiki_page in pages, "wiki_responses": lambda r: r.wiki_page in pages,
        "api_responses": lambda r: r.request_key in asked or (r.endpoint == "videos" and videos & set(r.request_key.split(",")))}
    report = {r.table_name: (r.removed, r.kept) for r in identities.erase_creators(data, f"{tmp_path}/new").collect()}
    for name, is_gone in gone.items():
        before = data[name].collect()
        kept = [r for r in before if not is_gone(r)]
        assert report[name] == (len(before) - len(kept), len(kept)), name
        assert rows(spark.read.parquet(f"{tmp_path}/new/{name}.parquet").collect()) == rows(kept)
    assert report["api_responses"][0] > 0


def _states(seed, log):
    """Follow the run's requests one by one, as a client would."""
    attempts, latest = {}, {}
    for r in sorted(log, key=lambda r: (r.fetched_at, r.response_id)):
        key = (r.endpoint, r.request_key, r.page_token)
        attempts[key], latest[key] = attempts.get(key, 0) + 1, r
    out = {}

    def ask(*key):
        r, body = latest.get(key), None
        if r is not None and r.status == 200:
            try:
                body = json.loads(r.body)
            except ValueError:
                pass
        out[key] = (attempts.get(key, 0), "missing" if r is None else "retry" if body is None else "done")
        return body

    for handle in {r.handle.lstrip("@") for r in seed if r.active}:
        found = (ask("channels.forHandle", handle, None) or {}).get("items") or []
        details = (ask("channels.contentDetails", found[0]["id"], None) or {}).get("items") if found else []
        if details:
            playlist = details[0]["contentDetails"]["relatedPlaylists"]["uploads"]
            token, kept, page = None, [], {}
            while page is not None:
                page = ask("playlistItems", playlist, token)
                if page is not None:
                    kept += [i["snippet"]["resourceId"]["videoId"] for i in page.get("items", [])
                             if i["snippet"].get("publishedAt", "") >= CUTOFF]
                    token = page.get("nextPageToken")
                    if token is None:
                        for i in range(0, len(kept), 50):
                            ask("videos", ",".join(kept[i:i + 50]), None)
                        break
    return {(*key, *state) for key, state in out.items()}


@pytest.mark.parametrize("lost", [0.0, 0.15])
def test_request_states_equal_a_client_that_follows_them(spark, tables, lost):
    configure(spark)
    rng = random.Random(8)
    seed = read_table(spark, tables, "creator_seed")
    log = []
    for r in read_table(spark, tables, "api_responses").orderBy("response_id").collect():
        pick = rng.random()
        if pick >= lost:
            log.append(r)
        elif pick > lost * 0.6:  # cut off, or failed at last
            log.append(type(r)(**{**r.asDict(), "body": r.body[:-2]} if pick > lost * 0.8 else {**r.asDict(), "status": 503}))
    got = [tuple(r) for r in extraction.request_states(seed, spark.createDataFrame(log, schemas.API_RESPONSES)).collect()]
    want = _states(seed.collect(), log)
    assert len(got) == len(want) and set(got) == want
    assert {state for *_, state in got} == ({"done"} if not lost else {"done", "retry", "missing"})
