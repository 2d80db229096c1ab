"""Jobs without a plain-SQL statement, checked against brute-force pandas
versions over the sf0.01 tables, and properties checked on generated input."""

import math
import re
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tubeledger.functions import extract_handle
from tubeledger.jobs import JOBS


def _pd(spark, base, name):
    return pd.read_parquet(f"{base}/{name}.parquet")


def _creator_posts(base):
    posts = pd.read_parquet(f"{base}/raw_posts.parquet")
    creators = pd.read_parquet(f"{base}/raw_creators.parquet")
    posts = posts[posts.published_at.notna()]
    return posts.merge(creators[["channel_id", "handle"]], on="channel_id")


def _norm(tag):
    return tag.strip(" ").lower()


def test_approx_distinct_tags_within_five_percent(spark, sf001):
    cp = _creator_posts(sf001)
    exact = {}
    for h, tags in zip(cp.handle, cp.tags):
        if tags is not None:
            exact.setdefault(h, set()).update(_norm(t) for t in tags if t is not None)
    got = {r.handle: r.distinct_tags for r in JOBS["approx_distinct_tags"](spark, sf001).collect()}
    assert set(got) == {h for h, s in exact.items() if s}
    for h, n in got.items():
        assert abs(n - len(exact[h])) <= 0.05 * len(exact[h])


def test_approx_quantiles_within_one_percent_of_rank(spark, sf001):
    cp = _creator_posts(sf001)
    cp = cp[cp.views.notna()]
    by_handle = {h: sorted(g.views.astype(int)) for h, g in cp.groupby("handle")}
    for r in JOBS["approx_view_quantiles"](spark, sf001).collect():
        values = by_handle[r.handle]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_top_tags_meet_the_error_bounds(spark, sf001):
    posts = pd.read_parquet(f"{sf001}/raw_posts.parquet")
    exact = Counter(_norm(t) for tags in posts.tags if tags is not None for t in tags if t is not None)
    total = sum(exact.values())
    got = {r.tag: r.est_total for r in JOBS["approx_top_tags_global"](spark, sf001).collect()}
    assert len(got) == min(100, len(exact))
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * total
    hundredth = sorted(exact.values(), reverse=True)[99]
    for tag, n in exact.items():
        if n > hundredth + 0.002 * total:
            assert tag in got


def test_wide_pivot_agrees_with_long_form(spark, sf001):
    wide = JOBS["posts_per_month_wide"](spark, sf001).toPandas().set_index("user_id")
    long = JOBS["posts_per_calendar_month"](spark, sf001).toPandas()
    summed = long.groupby(["user_id", "mes"]).publicacoes.sum()
    assert list(wide.columns) == sorted(long.mes.unique())
    for (user, mes), n in summed.items():
        assert wide.loc[user, mes] == n


def test_raw_constraints_against_pandas(spark, sf001):
    t = {n: _pd(spark, sf001, n) for n in ("creator_seed", "raw_creators", "raw_posts")}
    got = {(r.table_name, r.column_name, r.rule): r.violations
           for r in JOBS["check_raw_constraints"](spark, sf001).collect()}
    assert len(got) == 16
    for (table, column, rule), n in got.items():
        s = t[table][column]
        if rule == "not_null":
            want = int(s.isna().sum())
        elif rule == "unique":
            want = int((s.dropna().value_counts() > 1).sum())
        else:
            limit = int(rule.rsplit("_", 1)[1])
            want = int(s.dropna().map(len).gt(limit).sum())
        assert n == want, (table, column, rule)


def test_seed_insert_missing_against_pandas(spark, sf001):
    seed = _pd(spark, sf001, "creator_seed")
    req = _pd(spark, sf001, "seed_requests").sort_values("line_no")
    req = req[req.handle.notna() & ~req.handle.isin(seed.handle)].drop_duplicates("handle")
    got = JOBS["seed_insert_missing"](spark, sf001).toPandas()
    assert len(got) == len(seed) + len(req)
    new = got[got.handle.isin(req.handle)].set_index("handle")
    for h, name in zip(req.handle, req.name):
        assert (new.loc[h, "name"] == name) or (pd.isna(name) and pd.isna(new.loc[h, "name"]))
        assert bool(new.loc[h, "active"]) and pd.notna(new.loc[h, "added_at"])
    kept = got[got.handle.isin(seed.handle)].set_index("handle").sort_index()
    assert kept["name"].fillna("").tolist() == seed.set_index("handle").sort_index()["name"].fillna("").tolist()


# Made-up page text for the test: link-like fragments in a small alphabet.
_PIECES = st.sampled_from(["youtube.com/@", "youtube.com/user/", "youtube.com/channel/", "youtube.com/c/",
                           "a", "Z", "ã", "ø", "ß", "2", "²", "_", ".", "-", " ", "/", "@", "<p>", "é"])


def _python_handle(text):
    for prefix in ("youtube.com/@", "youtube.com/user/"):
        m = re.search(re.escape(prefix) + r"([\w.\-]+)", text)
        if m:
            return m.group(1)
    return None


@settings(max_examples=60, deadline=None)
@given(st.lists(_PIECES, max_size=25))
def test_handle_extraction_matches_unicode_regex(spark, pieces):
    text = "".join(pieces)
    df = spark.createDataFrame([(text,)], "html string")
    assert df.select(extract_handle("html")).first()[0] == _python_handle(text)
