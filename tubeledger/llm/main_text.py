"""Extract the main text of web pages with a recurrent labeller of their blocks.

A bidirectional LSTM reads all blocks of a page in order and decides for each whether it belongs to the
article.  It sees the names of the elements around a block and the block's words, both hashed, its length, links
and place, and, through its two passes, the whole page.  It is trained when it is needed, in seconds, on
made-up layouts filled with words of a sample of the pages.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.llm.page_blocks import Block, blocks
from tubeledger.llm.page_layouts import MARK, Layouts
from tubeledger.llm.words import slabs
from tubeledger.sources.tables import read_table

SAMPLE_PAGES = 200
SAMPLE_WORDS = 50_000
TRAINING_PAGES = 2400
PATH_SIZE, WORD_SIZE, OTHER_SIZE, UNITS = 192, 64, 8, 24
INPUTS = PATH_SIZE + WORD_SIZE + OTHER_SIZE
_TOGETHER = 6000


@lru_cache(maxsize=1 << 14)
def _place(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % PATH_SIZE


def features(page: list[Block]) -> np.ndarray:
    """One row per block: hashed surroundings, hashed words, then length, links, punctuation and place."""
    n = len(page)
    x = np.zeros((n, INPUTS), dtype=np.float32)
    for i, block in enumerate(page):
        x[i, [_place(name) for name in block.path]] = 1
    for slab in slabs(pa.array([block.text for block in page], pa.string())):
        at = np.repeat(np.arange(len(slab)) + slab.first, np.diff(slab.bounds))
        where = at * WORD_SIZE + (slab.hashes(lower=True) % np.uint64(WORD_SIZE)).astype(np.int64)
        x[:, PATH_SIZE:PATH_SIZE + WORD_SIZE] += np.bincount(where, minlength=n * WORD_SIZE).reshape(n, WORD_SIZE)
    words = x[:, PATH_SIZE:PATH_SIZE + WORD_SIZE]
    words /= np.maximum(np.sqrt((words ** 2).sum(axis=1, keepdims=True)), 1)
    size = np.array([len(block.text) for block in page], dtype=np.float32)
    rest = x[:, PATH_SIZE + WORD_SIZE:]
    rest[:, 0] = np.log1p(size) / 5
    rest[:, 1] = [min(block.linked / len(block.text), 1) for block in page]
    rest[:, 2] = [min(10 * sum(map(block.text.count, ".,;")) / len(block.text), 1) for block in page]
    rest[:, 3] = np.arange(n) / n
    rest[:, 4] = np.cumsum(size) / size.sum()
    rest[:, 5] = np.log1p(n) / 5
    rest[:, 6] = size / size.max()
    rest[:, 7] = 1
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Labeller:
    """Weights of one LSTM per direction (``into``, ``back``) and of the output (``out``, its bias last)."""

    into: np.ndarray
    back: np.ndarray
    out: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator) -> Labeller:
        into = rng.normal(0, 0.1, (2, INPUTS, 4 * UNITS)).astype(np.float32)
        into[:, -1, UNITS:2 * UNITS] += 1  # forget little at first
        back = rng.normal(0, 0.15, (2, UNITS, 4 * UNITS)).astype(np.float32)
        return cls(into, back, rng.normal(0, 0.1, 2 * UNITS + 1).astype(np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.into, self.back, self.out]

    def forward(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Scores (blocks, pages) for inputs (blocks, pages, inputs); ``real`` is 0 where a page has ended."""
        steps, pages, _ = x.shape
        hidden, kept = np.zeros((2, steps, pages, UNITS), dtype=np.float32), []
        for way in (0, 1):
            gates_in = x @ self.into[way]
            h = c = np.zeros((pages, UNITS), dtype=np.float32)
            saved = [None] * steps
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                gates = gates_in[t] + h @ self.back[way]
                ifo, g = _sigmoid(gates[:, :3 * UNITS]), np.tanh(gates[:, 3 * UNITS:])
                before, h_before = c, h
                c = (ifo[:, UNITS:2 * UNITS] * before + ifo[:, :UNITS] * g) * real[t, :, None]
                squashed = np.tanh(c)
                h = ifo[:, 2 * UNITS:] * squashed
                hidden[way, t] = h
                saved[t] = (ifo, g, before, squashed, h_before)
            kept.append(saved)
        both = np.concatenate((hidden[0], hidden[1]), axis=2)
        return both @ self.out[:-1] + self.out[-1], (both, kept)

    def gradients(self, x: np.ndarray, real: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss over the real blocks."""
        score, (both, kept) = self.forward(x, real)
        error = (_sigmoid(score) - wanted) * real / real.sum()
        d_into, d_back = np.zeros_like(self.into), np.zeros_like(self.back)
        d_out = np.append(np.tensordot(error, both, ((0, 1), (0, 1))), error.sum()).astype(np.float32)
        steps = len(x)
        for way in (0, 1):
            d_hidden = error[:, :, None] * self.out[way * UNITS:(way + 1) * UNITS]
            d_gates = np.zeros((*x.shape[:2], 4 * UNITS), dtype=np.float32)
            d_h = d_c = np.zeros_like(d_hidden[0])
            for t in range(steps - 1, -1, -1) if way == 0 else range(steps):
                ifo, g, before, squashed, h_before = kept[way][t]
                i, f, o = ifo[:, :UNITS], ifo[:, UNITS:2 * UNITS], ifo[:, 2 * UNITS:]
                d_h = d_h + d_hidden[t]
                d_c = (d_c + d_h * o * (1 - squashed ** 2)) * real[t, :, None]
                d_gates[t] = np.concatenate((d_c * g * i * (1 - i), d_c * before * f * (1 - f),
                                             d_h * squashed * o * (1 - o), d_c * i * (1 - g ** 2)), axis=1)
                d_back[way] += h_before.T @ d_gates[t]
                d_h, d_c = d_gates[t] @ self.back[way].T, d_c * f
            d_into[way] = np.tensordot(x, d_gates, ((0, 1), (0, 1)))
        return [d_into, d_back, d_out]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, real = np.zeros((longest, len(pages), INPUTS), dtype=np.float32), np.zeros((longest, len(pages)), dtype=np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i], real[:len(page), i] = page, 1
    return x, real


def train_labeller(words: list[str], pages: int = TRAINING_PAGES, rounds: int = 3, seed: int = 7) -> Labeller:
    """A labeller trained on ``pages`` made-up layouts filled with ``words``."""
    layouts, rng, examples = Layouts(words, seed), np.random.default_rng(seed), []
    for _ in range(pages):
        page = blocks(layouts.page())
        wanted = np.array([MARK in block.text for block in page], dtype=np.float32)
        for block in page:
            block.text = block.text.replace(MARK, "") or " "
        examples.append((features(page), wanted))
    examples.sort(key=lambda e: len(e[1]))
    batches = [examples[i:i + 32] for i in range(0, pages, 32)]
    model = Labeller.new(rng)
    means, squares, step = [np.zeros_like(w) for w in model.weights()], [np.zeros_like(w) for w in model.weights()], 0
    for turn in range(rounds):
        for b in rng.permutation(len(batches)):
            x, real = _padded([page for page, _ in batches[b]])
            # without some of the names, the rest of the page has to tell
            x[..., :PATH_SIZE] *= rng.random((*x.shape[:2], PATH_SIZE)) > 0.1
            wanted = np.zeros_like(real)
            for i, (_, labels) in enumerate(batches[b]):
                wanted[:len(labels), i] = labels
            step += 1
            for weight, slope, mean, square in zip(model.weights(), model.gradients(x, real, wanted), means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                rate = 0.01 * (0.3 ** turn)
                weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


def extract(model: Labeller, htmls: list[str | None]) -> list[str]:
    """The main text of each page: its blocks of the article, one a line; empty if there are none."""
    texts, waiting, size = [""] * len(htmls), [], 0

    def label() -> None:
        # pages of like length together, so that little is padded
        waiting.sort(key=lambda page: len(page[1]))
        at = 0
        while at < len(waiting):
            to = at + 1
            while to < len(waiting) and len(waiting[to][1]) <= 1.3 * len(waiting[at][1]) + 4:
                to += 1
            x, real = _padded([features(page) for _, page in waiting[at:to]])
            score, _ = model.forward(x, real)
            for i, (place, page) in enumerate(waiting[at:to]):
                texts[place] = "\n".join(block.text for block, s in zip(page, score[:, i]) if s > 0)
            at = to
        waiting.clear()

    for i, html in enumerate(htmls):
        page = blocks(html or "")
        if page:
            waiting.append((i, page))
            size += len(page)
        if size >= _TOGETHER:
            label()
            size = 0
    label()
    return texts


def learn_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> Labeller:
    """Train a labeller for these pages (``html``).  Of the first ``sample_pages`` pages under a megabyte it takes
    up to 50,000 words to fill its made-up layouts; nothing else is learned from the table."""
    sample = pages.where("length(html) < 1000000").select("html").limit(sample_pages).collect()
    words = [word for row in sample for block in blocks(row.html) for word in block.text.split()]
    # from markup-free words only, so that made-up pages stay well-formed
    return train_labeller([word for word in words if not set(word) & set("<>&")][:SAMPLE_WORDS])


def main_text(html: Column | str, model: Labeller) -> Column:
    """The main text of a page: the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and comments.  Each block is one line.  Null and empty pages give an empty text."""
    def run(htmls: pa.Array) -> pa.Array:
        return pa.array(extract(model, htmls.to_pylist()), pa.string())

    return F.arrow_udf(run, "string")(html)


def extract_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = read_table(spark, base_dir, "pages")
    found = pages.select("page_id", "url", main_text("html", learn_main_text(pages)).alias("text"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
