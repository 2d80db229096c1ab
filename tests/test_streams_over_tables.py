"""Streams read a table the same way whether it is one file or a folder of part files, and go on where an
earlier call stopped; responses and pages that can't be used stop a run."""

import json
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tests.test_extraction import _item, _log, _page
from tubeledger.jobs import JOBS
from tubeledger.operators import api
from tubeledger.operators.staging import published_since
from tubeledger.sources.fetch import fetch_pages
from tubeledger.sources.tables import read_table
from tubeledger.streaming.landed import run_dirs

STREAMS = ["stream_upsert_posts", "stream_monthly_posts", "stream_tag_counts", "stream_parse_playlist_items"]


@pytest.mark.parametrize("name", STREAMS)
def test_folder_and_file_tables_give_equal_rows(spark, sf001, tmp_path, name):
    for table in ("raw_posts", "post_updates", "api_responses"):
        read_table(spark, sf001, table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    want = JOBS[name](spark, sf001).drop("loaded_at")
    got = JOBS[name](spark, str(tmp_path)).drop("loaded_at")
    assert want.count() > 0
    assert rows(got.collect()) == rows(want.collect())


def test_a_stream_called_again_reads_only_new_files(spark, sf001, tmp_path):
    folder = tmp_path / "post_updates.parquet"
    updates = read_table(spark, sf001, "post_updates")
    updates.where("seq % 2 = 0").write.parquet(str(folder))
    JOBS["stream_monthly_posts"](spark, str(tmp_path)).count()
    updates.where("seq % 2 = 1").write.mode("append").parquet(str(folder))
    assert rows(JOBS["stream_monthly_posts"](spark, str(tmp_path)).collect()) == rows(
        JOBS["stream_monthly_posts"](spark, sf001).collect())
    log, _ = run_dirs(spark, "monthly_posts", str(tmp_path), "post_updates")
    assert sum(name.startswith("batch_id=") for name in os.listdir(log.removeprefix("file:"))) == 2


@pytest.mark.parametrize("name", STREAMS)
def test_a_rewritten_one_file_table_is_read_anew(spark, sf001, tmp_path, name):
    for table in ("raw_posts", "post_updates", "api_responses"):
        pq.write_table(pq.read_table(f"{sf001}/{table}.parquet").slice(0, 700), tmp_path / f"{table}.parquet")
    JOBS[name](spark, str(tmp_path)).count()
    for table in ("post_updates", "api_responses"):
        shutil.copy(f"{sf001}/{table}.parquet", tmp_path)
    shutil.copy(f"{sf001}/raw_posts.parquet", tmp_path)
    want = JOBS[name](spark, sf001).drop("loaded_at")
    assert rows(JOBS[name](spark, str(tmp_path)).drop("loaded_at").collect()) == rows(want.collect())


def test_a_playlist_whose_tokens_repeat_raises(spark):
    class Looping:
        def get(self, endpoint, key, token):
            return 200, json.dumps({"items": [], "nextPageToken": "again"})

        __call__ = get

    with pytest.raises(Exception, match="repeats page token"):
        fetch_pages(spark.createDataFrame([("PL",)], "playlist_id string"), Looping).collect()


def test_a_page_without_items_counts_as_empty(spark):
    log = _log(spark, [("playlistItems", "PL", None, 200, json.dumps({"nextPageToken": "t1"})),
                       ("playlistItems", "PL", "t1", 200, _page([_item("a")]))])
    assert [r.video_id for r in api.parse_playlist_items(log).collect()] == ["a"]
    assert [(r.batch_no, r.ids) for r in api.batch_video_ids(log).collect()] == [(0, ["a"])]


def test_the_last_repeat_of_a_video_in_a_response_wins(spark):
    items = [{"id": "v", "statistics": {"viewCount": str(n)}} for n in (9, 3, 5)]
    log = _log(spark, [("videos", "v", None, 200, json.dumps({"items": items}))])
    assert [(r.video_id, r.views) for r in api.parse_video_stats(log).collect()] == [("v", 5)]


def test_cutoff_does_not_move_with_the_time_zone(spark, monkeypatch):
    import time
    from datetime import datetime
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        df = spark.sql("select timestamp_ntz'2026-01-01 00:00:00' as published_at")
        assert published_since(df, datetime(2026, 1, 1)).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


@pytest.mark.parametrize("endpoint", ["channels.forHandle", "playlistItems", "videos"])
def test_truncated_bodies_stop_the_run(spark, sf001, tmp_path, endpoint):
    for table in ("creator_seed", "raw_creators", "raw_posts"):
        shutil.copy(f"{sf001}/{table}.parquet", tmp_path)
    cut = F.when(F.col("endpoint") == endpoint, F.expr("left(body, length(body) - 3)")).otherwise(F.col("body"))
    read_table(spark, sf001, "api_responses").withColumn("body", cut).write.parquet(f"{tmp_path}/api_responses.parquet")
    with pytest.raises(Exception, match="unreadable|problem|failed"):
        JOBS["refresh_raw_posts"](spark, str(tmp_path))
