"""Vector searches against brute force over small tables with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tubeledger.llm.exact_search import exact_top_k
from tubeledger.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<double>, v int, lane string"


def _table(spark, whole):
    """Made-up vectors around a few centres, some repeated, with rows that can't be compared."""
    rng = np.random.default_rng(2)
    x = rng.standard_normal((900, 12)) + 2 * rng.standard_normal((9, 12))[np.arange(900) % 9]
    x = np.round(x * 10) if whole else x
    x[100:160] = x[100]
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(x)]
    odd = [(2000, None, 1, "x"), (2020, [1.0, None], 1, "x"), (2040, [float("nan")] * 12, 1, "x"), (None, [1.0] * 12, 1, "x"), rows[0]]
    return spark.createDataFrame(rows + odd, SCHEMA), x


def _brute(x, k):
    out = {}
    for q in range(0, len(x), 20):
        s = x @ x[q]
        s[q] = -np.inf
        out[q] = [(int(i), s[i]) for i in np.lexsort((np.arange(len(x)), -s))[:k]]
    return out


def _found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("lane_rows", [100, 8192])
def test_exact_search_equals_brute_force(spark, lane_rows):
    table, x = _table(spark, whole=True)
    assert _found(exact_top_k(table, F.col("vec_id") % 20 == 0, 7, lane_rows)) == _brute(x, 7)


@pytest.mark.parametrize("size", [1e9, 1e12, 1e20])
def test_long_vectors_keep_exact_scores(spark, size):
    """Against Python's whole numbers, with a few short vectors among the long ones."""
    rng = np.random.default_rng(5)
    x = np.rint(rng.standard_normal((120, 6)) * np.where(np.arange(120) % 9 == 0, 10, size)[:, None])
    df = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(x)], SCHEMA)
    whole, most, want = [[int(c) for c in v] for v in x], 2**63 - 1, {}
    for q in range(0, 120, 20):
        scores = [(-max(-most, min(most, sum(a * b for a, b in zip(whole[q], v)))), i) for i, v in enumerate(whole) if i != q]
        want[q] = [(i, -s) for s, i in sorted(scores)[:7]]
    assert _found(exact_top_k(df, F.col("vec_id") % 20 == 0, 7, 50)) == want


def test_nearest_finds_nine_of_ten(spark):
    table, x = _table(spark, whole=False)
    got, want = _found(nearest(table, F.col("vec_id") % 20 == 0, 7, 300)), _brute(x, 7)
    assert got.keys() == want.keys() and all(len(v) == 7 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 7 * len(want)


@pytest.mark.parametrize("search", [exact_top_k, nearest])
def test_tiny_tables(spark, search):
    empty = spark.createDataFrame([], SCHEMA)
    assert search(empty, F.col("vec_id") % 20 == 0).count() == 0
    few = spark.createDataFrame([(0, [1.0, 2.0], 1, "x"), (1, [3.0], 1, "x"), (2, [1.0, 1.0], 1, "x")], SCHEMA)
    assert {q: [i for i, _ in v] for q, v in _found(search(few, F.col("vec_id") == 0)).items()} == {0: [1, 2]}
