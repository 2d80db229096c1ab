"""The extraction run over the stored sf0.01 responses, recomputed in plain
Python: effective responses, page chains, kept videos, statistics, creator
status and both refreshed tables."""

import json

import pandas as pd
import pytest

from tubeledger.jobs import JOBS

CUTOFF = "2026-01-01T00:00:00Z"


@pytest.fixture(scope="module")
def expected(sf001):
    log = pd.read_parquet(f"{sf001}/api_responses.parquet")
    ok = log[log.status == 200].copy()
    ok["page_token"] = ok.page_token.where(ok.page_token.notna(), None)
    ok = ok.sort_values(["fetched_at", "response_id"])
    eff = {}
    for r in ok.itertuples(index=False):
        eff[(r.endpoint, r.request_key, r.page_token)] = json.loads(r.body)
    seed = pd.read_parquet(f"{sf001}/creator_seed.parquet")
    active = seed[seed.active.eq(True)]
    stats = {}
    videos_sorted = [(r.fetched_at, r.response_id, json.loads(r.body)) for r in ok.itertuples(index=False)
                     if r.endpoint == "videos"]
    for _, _, body in sorted(videos_sorted, key=lambda x: (x[0], x[1])):
        for it in body.get("items", []):
            st = it.get("statistics", {})
            stats[it["id"]] = (int(st.get("viewCount", "0")), int(st.get("likeCount", "0")),
                               it.get("snippet", {}).get("tags", []) or [])
    status, found, items = {}, {}, []
    for handle in active.handle:
        key = handle.lstrip("@")
        look = eff.get(("channels.forHandle", key, None))
        item = (look or {}).get("items") or []
        if not item:
            status[handle] = ("no_channel", None, 0)
            continue
        cid, title = item[0]["id"], item[0].get("snippet", {}).get("title")
        found[key] = (cid, title)
        det = (eff.get(("channels.contentDetails", cid, None)) or {}).get("items") or []
        playlist = det[0]["contentDetails"]["relatedPlaylists"]["uploads"] if det else None
        if playlist is None:
            status[handle] = ("no_playlist", cid, 0)
            continue
        kept, token, seen = [], None, set()
        while ("playlistItems", playlist, token) in eff and token not in seen:
            seen.add(token)
            page = eff[("playlistItems", playlist, token)]
            for it in page.get("items", []):
                sn = it["snippet"]
                if sn.get("publishedAt") is not None and sn["publishedAt"] >= CUTOFF:
                    kept.append(sn)
            token = page.get("nextPageToken")
        status[handle] = ("loaded" if kept else "no_videos", cid, len(kept))
        items.extend(kept)
    return {"status": status, "found": found, "items": items, "stats": stats}


def test_creator_status(spark, sf001, expected):
    got = {r.handle: (r.status, r.channel_id, r.kept_videos)
           for r in JOBS["creator_extraction_status"](spark, sf001).collect()}
    assert got == expected["status"]


def test_refreshed_creators(spark, sf001, expected):
    before = pd.read_parquet(f"{sf001}/raw_creators.parquet").set_index("handle")
    got = {r.handle: r for r in JOBS["refresh_raw_creators"](spark, sf001).collect()}
    assert set(got) == set(before.index) | set(expected["found"])
    for handle, row in got.items():
        if handle in expected["found"]:
            assert (row.channel_id, row.title) == expected["found"][handle]
            assert row.loaded_at > before.loaded_at.max()
        else:
            assert row.channel_id == before.loc[handle, "channel_id"]
            assert row.loaded_at == before.loc[handle, "loaded_at"]


def test_refreshed_posts(spark, sf001, expected):
    before = pd.read_parquet(f"{sf001}/raw_posts.parquet").set_index("video_id")
    got = {r.video_id: r for r in JOBS["refresh_raw_posts"](spark, sf001).collect()}
    kept = {sn["resourceId"]["videoId"]: sn for sn in expected["items"]}
    assert set(got) == set(before.index) | set(kept)
    for vid, row in got.items():
        if vid in kept:
            views, likes, tags = expected["stats"].get(vid, (0, 0, []))
            assert (row.views, row.likes, list(row.tags)) == (views, likes, list(tags))
            if vid in before.index:
                assert row.title == before.loc[vid, "title"] or (
                    pd.isna(before.loc[vid, "title"]) and row.title is None)
            else:
                assert (row.channel_id, row.title) == (kept[vid]["channelId"], kept[vid]["title"])
        else:
            assert row.loaded_at == before.loc[vid, "loaded_at"]
