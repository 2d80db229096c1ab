"""Readers and writers: JSON lines, the seed CSV, table replacement, views."""

import glob
import gzip
import json
import os
import tempfile
import time
from collections import Counter
from datetime import datetime

import duckdb
from pyspark.sql import functions as F

from tubeledger import schemas
from tubeledger.jobs import main
from tubeledger.plans.notebook import ingest_post_feed, ingest_wiki_pages
from tubeledger.sources import (
    overwrite_table, publish_view, read_catalog, read_json,
)
from tubeledger.sources.sinks import materialize


def test_gzipped_json_feed_loads_with_epoch_conversion(spark):
    work = tempfile.mkdtemp(prefix="json-")
    lines = [{"yt_user": "a", "title": "t", "published_at": 1699165800, "likes": 1, "views": 2,
              "tags": [" X", "x"]},
             {"yt_user": None, "title": "u", "published_at": None, "likes": None, "views": None,
              "tags": None}]
    with gzip.open(f"{work}/feed.json.gz", "wt") as f:
        f.write("\n".join(json.dumps(x) for x in lines + lines[:1]))
    out = ingest_post_feed(spark, f"{work}/feed.json.gz", f"{work}/table", fmt="json")
    got = sorted(out.collect(), key=lambda r: (r.yt_user is None, r.yt_user or ""))
    assert len(got) == 3
    assert got[0].published_at == datetime(2023, 11, 5, 6, 30) and got[0].tags == [" X", "x"]
    assert got[2].published_at is None
    again = ingest_post_feed(spark, f"{work}/feed.json.gz", f"{work}/table", fmt="json")
    assert again.count() == 3


def test_page_list_loads_unchanged(spark):
    work = tempfile.mkdtemp(prefix="json-")
    with open(f"{work}/pages.json", "w") as f:
        f.write('{"wiki_page": " A_b "}\n{"wiki_page": ""}\n{"wiki_page": null}\n{"wiki_page": " A_b "}\n')
    out = ingest_wiki_pages(spark, f"{work}/pages.json", f"{work}/t", fmt="json")
    assert sorted(("<null>" if r.wiki_page is None else r.wiki_page) for r in out.collect()) == ["", " A_b ", " A_b ", "<null>"]


def test_overwrite_replaces_and_views_are_queryable(spark):
    work = tempfile.mkdtemp(prefix="tbl-")
    df = spark.createDataFrame([(1,), (2,)], "x long")
    overwrite_table(df, f"{work}/t", name="numbers_view")
    overwrite_table(df.where("x = 1"), f"{work}/t", name="numbers_view")
    assert read_catalog(spark, "numbers_view").count() == 1
    publish_view(df, "all_numbers")
    assert read_catalog(spark, "select sum(x) from all_numbers").first()[0] == 3


def test_read_json_with_schema(spark):
    work = tempfile.mkdtemp(prefix="json-")
    with open(f"{work}/w.json", "w") as f:
        f.write('{"wiki_page": "P"}\n')
    assert read_json(spark, f"{work}/w.json", schemas.WIKI_PAGES, min_partitions=2).count() == 1


def test_written_intermediates_leave_no_shuffle_files(spark):
    def rows():
        return spark.range(5000, numPartitions=3).groupBy((F.col("id") % 1000).alias("k")).count()

    def shuffles():
        return {f for folder in glob.glob(f"{tempfile.gettempdir()}/blockmgr-*") for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before = shuffles()
    assert rows().collect() and shuffles() - before  # an ordinary result keeps its files
    before, setting = shuffles(), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    usual = spark.conf.get(setting)
    written = materialize(rows(), "counts")
    assert spark.conf.get(setting) == usual
    until = time.monotonic() + 10  # Spark deletes them in the background
    while shuffles() - before:
        assert time.monotonic() < until
        time.sleep(0.1)
    assert written.count() == 1000
