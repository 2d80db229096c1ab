"""Main-text extraction: blocks, the labeller's gradients, held-out layouts and odd pages.  All pages and
words are made up."""

import random

import numpy as np
import pytest

from tubeledger.llm.main_text import (INPUTS, Labeller, _padded, extract, features, learn_main_text, main_text,
                                      train_labeller)
from tubeledger.llm.page_blocks import blocks
from tubeledger.llm.page_layouts import MARK, Layouts

_rng = random.Random(4)
WORDS = ["".join(_rng.choice("aeioulmnrst") for _ in range(_rng.randint(2, 9))) + _rng.choice(["", "", "", ",", "."]) for _ in range(3000)]


@pytest.fixture(scope="module")
def model():
    return train_labeller(WORDS)


def test_blocks_decode_join_and_skip():
    html = ("<title>no</title><style>p{}</style><script>var t='</p>';</script><p class='Big intro'>a &amp;  <b>b</b>c<br>d\n e"
            "<p>f <a href='/'>link</a><li>g<li>h</p></div><!-- no --><svg><text>no</text></svg>&copy; i &lt;j&gt;")
    page = blocks(html)
    assert [b.text for b in page] == ["a & bc d e", "f link", "g", "h", "© i <j>"]
    assert page[0].path == {"<p>", "big", "intro"} and [b.linked for b in page] == [0, 4, 0, 0, 0]
    assert "<p>" not in page[2].path and blocks("") == [] and blocks("<div></div> ") == []


def test_deeply_nested_and_very_long_pages():
    page = blocks("<div>" * 50_000 + "deep" + "</div>" * 50_000 + "<p>" + "word " * 500_000)
    assert [len(b.text) for b in page] == [4, 2_499_999]


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    model = Labeller.new(rng)
    for name in ("into", "back", "out"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    x, real = _padded([rng.random((n, INPUTS)) for n in (3, 5)])
    wanted = (rng.random(real.shape) > 0.5) * real

    def loss():
        score, _ = model.forward(x, real)
        return float((np.logaddexp(0, score) - wanted * score)[real > 0].sum() / real.sum())

    for weight, slope in zip(model.weights(), model.gradients(x, real, wanted)):
        for _ in range(6):
            at = tuple(rng.integers(0, n) for n in weight.shape)
            kept = weight[at]
            weight[at] = kept + 1e-3
            up = loss()
            weight[at] = kept - 1e-3
            down = loss()
            weight[at] = kept
            assert slope[at] == pytest.approx((up - down) / 2e-3, abs=2e-4)


def test_held_out_layouts(model):
    layouts, right, total = Layouts(WORDS[::-1], 1234), 0, 0
    for _ in range(300):
        page = blocks(layouts.page())
        wanted = [MARK in b.text for b in page]
        for b in page:
            b.text = b.text.replace(MARK, "") or " "
        x, real = _padded([features(page)])
        right += sum((s > 0) == w for s, w in zip(model.forward(x, real)[0][:, 0], wanted))
        total += len(page)
    assert right / total > 0.97


def test_hand_written_pages(model):
    text = ["The harbour opens again", "After two years of work, the old harbour opens again on Monday. Boats of any size may come in.",
            "The town paid for most of it, and people who live there are glad, as far as one can tell."]
    pages = [
        f"<header><ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul></header><main><h1>{text[0]}</h1><p>{text[1]}</p>"
        f"<div class='ad'>Buy our boats now, they are cheap.</div><p>{text[2]}</p></main><aside><h3>Related</h3><a href='/x'>More boats</a></aside>"
        "<div id='comments'><p>I don't like this harbour at all, said someone.</p></div><footer>© The Harbour Paper</footer>",
        f"<div class='cookie-notice'>We use cookies. <button>Accept</button></div><nav><a href='/'>Home</a></nav>"
        f"<div id='content'><h1>{text[0]}</h1><p>{text[1]}</p><p>{text[2]}</p></div><form>Email <input></form><div class='footer'>Terms</div>"]
    assert extract(model, pages) == ["\n".join(text)] * 2


def test_odd_rows_and_an_empty_table(spark, model):
    page = f"<nav><a href='/'>Home</a></nav><article><p>{' '.join(WORDS[:60])}</p></article>"
    rows = [(1, page, "x"), (1, page, "x"), (2, None, None), (3, "", "x"), (None, "<p", "x"), (4, "<div></div>", "x")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = [r.main for r in df.select(main_text("html", model).alias("main")).collect()]
    assert got[:4] == [" ".join(WORDS[:60])] * 2 + ["", ""] and got[5] == "" and None not in got
    assert isinstance(learn_main_text(df.limit(0)), Labeller)
    assert df.limit(0).select(main_text("html", model)).count() == 0
