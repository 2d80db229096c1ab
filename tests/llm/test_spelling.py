"""Near words and usual forms against a comparison of all pairs.  All words are made up."""

import random
from collections import Counter

import pytest

from tubeledger.llm.spelling import count_words, near_words, spelling_forms


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _words(rng, n):
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(n)]
    return sorted(set(stems))


@pytest.mark.parametrize("group_words", [3, 10_000])
def test_near_words_equal_a_comparison_of_all_pairs(spark, group_words):
    words = _words(random.Random(group_words), 250)
    df = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    got = [(r.word, r.near, r.near_n) for r in near_words(df, group_words).collect()]
    want = {(a, b, j + 1) for a in words for j, b in enumerate(words) if _near(a, b)}
    assert len(got) == len(want) > 100 and set(got) == want


def test_forms_and_roots(spark):
    rng = random.Random(3)
    uses = {w: rng.choice([5, 30, 200, 1500, 9000, 60000]) for w in _words(rng, 200)}
    rows = {r.word: r for r in spelling_forms(spark.createDataFrame(list(uses.items()), "word string, n long")).collect()}
    assert set(rows) == set(uses)
    forms = {}
    for word, n in uses.items():
        near = sorted((-uses[o], o) for o in uses if _near(word, o))
        forms[word] = near[0][1] if near and -near[0][0] >= 5 * n else None
        assert rows[word].n == n and rows[word].n_near == len(near)
        assert rows[word].form == forms[word] and rows[word].form_n == (uses[forms[word]] if forms[word] else None)
    for word in uses:
        root = word
        while forms[root]:
            root = forms[root]
        assert rows[word].root == root
    assert any(forms[w] and forms[forms[w]] for w in uses)


def test_words_are_maximal_runs_in_any_row(spark):
    texts = ["Señora señora SEÑORA", "xx-Letters9letters\x00LETTERS", None, "", "ab", "lettersÿ " * 30000, "letters letters", "letters letters"]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r.word: r.n for r in count_words(df, least_uses=2).collect()}
    assert got == {"señora": 2, "letters": 7, "lettersÿ": 30000}
    assert count_words(df.limit(0)).count() == 0 and spelling_forms(count_words(df.limit(0))).count() == 0
