"""Stages that turn raw documents into training data, over small made-up tables."""

import collections

import pytest

from corpus_pipeline import STAGES, as_tokens, in_training_order, with_known_language, without_near_copies, without_repeated_passages
from tubeledger.llm.pieces import decoded, model_bytes

# the last three columns have names that the stages' own results also use
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, cleaned string, tokens string"
ENGLISH = "the river was cold and the old boat stayed near the shore while people walked home"
GERMAN = "der Fluss war kalt und das alte Boot blieb am Ufer, als die Leute nach Hause gingen"


def _row(doc_id, text, lang=None, source="web"):
    return doc_id, text, lang, source, None if text is None else len(text), "s", "c", "t"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: labelled ones, some without a label, and null, empty, repeated and very long ones."""
    rows = [_row(i, f"{ENGLISH} number {i}", "en", "books") for i in range(20)] + [_row(20 + i, f"{GERMAN} Nummer {i}", "de") for i in range(20)]
    rows += [_row(50, ENGLISH), _row(51, GERMAN), _row(52, None, "en"), _row(53, "", "en", None), _row(54, "12 34 --", "de")]
    # longer than the megabyte of text that is handled at a time
    rows += [_row(55, " ".join(f"wort{i} und" for i in range(130_000)), "de"), _row(None, "the people without a number", None, None)]
    return spark.createDataFrame([*rows, rows[3], rows[3]], SCHEMA)


@pytest.mark.parametrize("stage", [s for _, s in STAGES], ids=[n for n, _ in STAGES])
def test_stages_take_an_empty_table_and_keep_the_columns(spark, odd, stage):
    result = stage(spark, odd.limit(0), "")
    assert result.count() == 0
    if stage is not as_tokens:
        assert stage(spark, odd, "").columns == odd.columns


def test_missing_languages_are_filled_in_and_texts_without_letters_go(spark, odd):
    got = with_known_language(spark, odd, "").collect()
    ids = collections.Counter(r.doc_id for r in got)
    assert ids == collections.Counter({**dict.fromkeys(range(40), 1), 3: 3, 50: 1, 51: 1, 55: 1, None: 1})
    lang = {r.doc_id: r.lang for r in got}
    assert (lang[50], lang[51], lang[None], lang[0], lang[20]) == ("en", "de", "en", "en", "de")


def test_documents_without_any_label_stay_as_they_are(spark, odd):
    bare = odd.selectExpr(*[f"cast(null as string) as {c}" if c == "lang" else c for c in odd.columns])
    assert with_known_language(spark, bare, "").count() == odd.count()


def test_texts_of_one_line_and_without_text_lose_nothing_to_repeated_passages(spark, odd):
    key = lambda r: (r.doc_id is None, r.doc_id or 0)
    assert sorted(without_repeated_passages(spark, odd, "").collect(), key=key) == sorted(odd.collect(), key=key)


def test_one_of_each_group_of_near_copies_stays(spark, odd):
    got = collections.Counter(r.doc_id for r in without_near_copies(spark, odd, "").collect())
    # the numbered sentences share over three quarters of their shingles with the sentence alone
    assert got == collections.Counter([0, 20, 52, 53, 54, 55, None])


def test_order_repeats_rows_at_most_as_often_as_the_mix_allows(spark, odd):
    before = collections.Counter(r.doc_id for r in odd.distinct().collect())
    after = collections.Counter(r.doc_id for r in in_training_order(spark, odd.distinct(), "").collect())
    assert after and after.keys() <= before.keys() and max(after.values()) <= 2


def test_tokens_decode_to_the_texts(spark, odd):
    got = as_tokens(spark, odd, "")
    assert got.columns == ["doc_id", "lang", "source", "n_tokens", "tokens"]
    texts = {r.doc_id: r.text for r in odd.collect()}
    rows = got.select("doc_id", "n_tokens", decoded("tokens", model_bytes()).alias("text")).collect()
    assert len(rows) == odd.count() and all(r.text == texts[r.doc_id] for r in rows)
    assert {r.doc_id: r.n_tokens for r in rows}[53] == 0


def test_texts_are_cleaned_of_repeated_passages_once(spark, odd):
    plan = without_repeated_passages(spark, odd, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_exact_copies_of_several_lines_leave_no_scraps(spark):
    texts = ["\n".join(f"document {i} says word {i * j} in line {j}" for j in range(2 + i % 9)) for i in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t) for i, t in enumerate(texts)] + [(200, texts[3] + "\n")]
    left = without_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in left.collect()) == list(range(60))
    assert without_near_copies(spark, left, "").where("doc_id >= 60").count() == 0
