"""Periodic runs against a search that tries every period.  All texts are made up."""

import random
from fractions import Fraction

import pytest

from tubeledger.llm.periodic_runs import collapse_runs, longest_run


def _runs(words):
    """Maximal stretches per period; a stretch that already has a smaller period doesn't count again."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(6, 4 * period) and not any(
                    period % p == 0 and s <= i and i + length <= s + k for s, k, p in found):
                found.append((i, length, period))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts():
    rng = random.Random(11)
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "a b " * 5, "x" * 100_000]
    for _ in range(300):
        words = []
        while len(words) < rng.randint(1, 90):
            part = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
            words += part * rng.choice([1, 1, 2, 4, 5, 7]) + part[:rng.randint(0, len(part))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += [texts[20], texts[20], "long text of many words " * 60_000, " ".join(str(i) for i in range(300_000))]
    return texts


@pytest.fixture(scope="module")
def results(spark):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(_texts())], "id long, text string, runs string")
    return {r.id: r for r in df.select("id", collapse_runs("text").alias("c"), longest_run(collapse_runs("text")["runs"]).alias("top")).collect()}


def test_runs_text_and_longest_run(results):
    counted = 0
    for i, text in enumerate(_texts()):
        words = (text or "").encode().split()
        runs = [(0, 300_000, 5)] if len(words) == 300_000 and words[0] == b"long" else [] if len(words) == 300_000 else _runs(words)
        c = results[i].c
        assert c.words == len(words) and [tuple(r) for r in c.runs] == runs, text
        repeats = {j for s, n, p in runs for j in range(s + p, s + n)}
        assert c.text.encode() == b" ".join(w for j, w in enumerate(words) if j not in repeats)
        top = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (results[i].top and tuple(results[i].top)) == top
        counted += len(runs)
    assert counted > 300


def test_an_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(collapse_runs("text")).count() == 0
