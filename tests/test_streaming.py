"""Streams over landed records in several micro-batches, stopped and resumed."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tubeledger.plans.landing import replay_post_history
from tubeledger.sources.tables import read_table
from tubeledger.streaming import landed
from tubeledger.streaming.state import ChangeLog


@pytest.fixture(scope="module")
def landing(spark, sf001):
    """The landed records split into one file per run, in a fresh folder."""
    root = tempfile.mkdtemp(prefix="landing-")
    records = read_table(spark, sf001, "post_updates")
    dates = sorted(r[0] for r in records.select("run_date").distinct().collect())
    for i, d in enumerate(dates):
        records.where(F.col("run_date") == d).coalesce(1).write.parquet(f"{root}/in/run={i}")
    return root, dates, records


def _copy_runs(spark, src_root, dst, runs):
    for i in runs:
        spark.read.parquet(f"{src_root}/in/run={i}").coalesce(1).write.mode("overwrite").parquet(f"{dst}/run{i}")


def test_stream_upsert_equals_replay_across_batches_and_restarts(spark, sf001, landing):
    root, dates, records = landing
    work = tempfile.mkdtemp(prefix="stream-")
    posts = read_table(spark, sf001, "raw_posts")
    inbox = f"{work}/inbox"
    # the last run lands first: arrival order must not matter
    _copy_runs(spark, root, inbox, [2])
    partial = landed.stream_upsert_posts(spark, posts, f"{inbox}/*", f"{work}/state", f"{work}/ckpt")
    assert partial.count() >= posts.count()
    _copy_runs(spark, root, inbox, [0, 1])
    merged = landed.stream_upsert_posts(spark, posts, f"{inbox}/*", f"{work}/state", f"{work}/ckpt",
                                        files_per_batch=1)
    expected = replay_post_history(posts, records).drop("loaded_at")
    assert rows(merged.drop("loaded_at").collect()) == rows(expected.collect())
    again = landed.stream_upsert_posts(spark, posts, f"{inbox}/*", f"{work}/state", f"{work}/ckpt")
    assert rows(again.collect()) == rows(merged.collect())
    log = ChangeLog(spark, f"{work}/state", ["video_id"]).read()
    assert log.select("batch_id").distinct().count() == 3


def test_monthly_posts_do_not_double_count_on_resume(spark, landing):
    root, dates, records = landing
    work = tempfile.mkdtemp(prefix="stream-")
    inbox = f"{work}/in"
    _copy_runs(spark, root, inbox, [0])
    a = landed.stream_monthly_posts(spark, f"{inbox}/*", f"{work}/state", f"{work}/ckpt")
    _copy_runs(spark, root, inbox, [1, 2])
    b = landed.stream_monthly_posts(spark, f"{inbox}/*", f"{work}/state", f"{work}/ckpt")
    c = landed.stream_monthly_posts(spark, f"{inbox}/*", f"{work}/state", f"{work}/ckpt")
    total = records.select("video_id").distinct().count()
    assert sum(r.videos for r in b.collect()) == total
    assert rows(c.collect()) == rows(b.collect())
    assert sum(r.videos for r in a.collect()) <= total


def test_tag_counts_follow_each_videos_latest_record(spark, landing):
    root, dates, records = landing
    work = tempfile.mkdtemp(prefix="stream-")
    inbox = f"{work}/in"
    _copy_runs(spark, root, inbox, [1, 2, 0])
    got = landed.stream_tag_counts(spark, f"{inbox}/*", f"{work}/state", f"{work}/ckpt",
                                   files_per_batch=1)
    from tubeledger.operators.aggregates import tag_counts
    latest = records.groupBy("video_id").agg(
        F.max_by(F.struct("channel_id", "tags"), F.struct("run_date", "seq")).alias("l"))
    expected = tag_counts(latest.select("l.channel_id", "l.tags"), ["channel_id"], "total")
    assert rows(got.collect()) == rows(expected.collect())


def test_rewritten_batch_replaces_its_own_rows(spark):
    work = tempfile.mkdtemp(prefix="state-")
    log = ChangeLog(spark, work, ["k"])
    log.write_batch(spark.createDataFrame([("a", 1)], "k string, v long"), 0)
    log.write_batch(spark.createDataFrame([("a", 2), ("b", 5)], "k string, v long"), 1)
    log.write_batch(spark.createDataFrame([("a", 2), ("b", 5)], "k string, v long"), 1)
    assert sorted(map(tuple, log.current().collect())) == [("a", 2), ("b", 5)]


def test_playlist_items_stream_handles_pages_arriving_out_of_order(spark, sf001):
    from tubeledger.operators import api
    from tubeledger.streaming.responses import stream_parse_playlist_items
    log = read_table(spark, sf001, "api_responses")
    work = tempfile.mkdtemp(prefix="responses-")
    # newest responses land first, so later pages arrive before the pages linking to them
    for i, part in enumerate([log.where(F.col("response_id") % 3 == r) for r in (2, 1, 0)]):
        part.coalesce(1).write.parquet(f"{work}/in/part{i}")
    got = stream_parse_playlist_items(spark, f"{work}/in/*", f"{work}/changes", f"{work}/ckpt",
                                      files_per_batch=1)
    assert rows(got.collect()) == rows(api.parse_playlist_items(log).collect())
