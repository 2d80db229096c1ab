"""The most similar rows of a matrix, and of creators by their tags, against all pairs in plain Python."""

import math
import random

import pyarrow as pa
import pytest
from tubeledger.plans.analytics import similar_creators

ENTRIES = "row long, col long, weight double"


def _all_pairs(cells, k):
    by_row = {}
    for row, col, weight in cells:
        by_row.setdefault(row, {})[col] = weight
    want = set()
    for a, x in by_row.items():
        pairs = [(-sum(x[c] * y[c] for c in x.keys() & y.keys()), b, len(x.keys() & y.keys())) for b, y in by_row.items() if a != b]
        want |= {(a, b, -p, n) for p, b, n in sorted(pairs)[:k] if p < 0}
    return want


def test_tags_that_all_creators_use_count_as_shared_but_weigh_nothing(spark):
    posts = [("ana", ["All", "rare", " RARE"]), ("bea", ["all", "rare", None]), ("cleo", ["all"]), ("dora", ["all", "own"]), ("eva", None)]
    got = similar_creators(spark.createDataFrame(posts, "handle string, tags array<string>")).collect()
    assert sorted((r.handle, r.similar_handle, r.shared_tags) for r in got) == [("ana", "bea", 2), ("bea", "ana", 2)]
    assert all(math.isclose(r.similarity, 1) for r in got)
