"""Score texts with a backoff n-gram model of words, pairs and triples.

Word counts over the whole training corpus give the base model, every word with one added.  On top of it
stands a backoff automaton: its states are the last one or two words, its arcs carry discounted
probabilities of the next word, and a failure arc leads from each state to the shorter one at the price of
its backoff weight.  Every pair and triple that occurs at least twice in training is an arc.

The price of leaving a state is paid on entering it and given back by the arcs out of it.  A text's score
is then a sum of one weight for each of its words, pairs and triples, whatever their order, so the model can
stay a Spark table of any size that is joined to the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.llm.keys import KEY, keyed
from tubeledger.llm.language import in_part
from tubeledger.llm.words import mix, slabs
from tubeledger.sources.sinks import materialize, passing_results
from tubeledger.sources.tables import read_table

END = np.uint64(0x5DEECE66D)  # the token that ends each text
HEAD_GRAMS = 1 << 19  # grams with weights sent to every task; the others are joined
FILTER_BITS = 27
BLOCK_GRAMS = 1 << 20  # grams that are counted at once
JOINS = 3  # the rarer grams are joined in this many parts, one after the other, so that less is on disk at once
PRIOR = 500.0  # how many occurrences of a state its shorter state's probabilities weigh like
_TURN = np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slabs of documents: the first one's index, all token hashes, and the documents' bounds."""
    for slab in slabs(texts):
        counts = np.diff(slab.bounds)
        bounds = np.concatenate([[0], np.cumsum(counts + 1)])
        out = np.full(bounds[-1], END)
        inner = np.ones(len(out), bool)
        inner[bounds[1:] - 1] = False
        out[inner] = slab.hashes(lower=True)
        yield slab.first, out, bounds


def joined(history: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash of a gram, given those of the gram without its last word and of the gram without its first."""
    return mix(history * _TURN + suffix)


def longer(grams: np.ndarray) -> np.ndarray:
    """Hashes of the grams one word longer that end at the same places; the first place has none."""
    return np.concatenate([np.zeros(1, np.uint64), joined(grams[:-1], grams[1:])])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(words, return_counts=True) for _, words, _ in tokens(batch.column(0))]
        if found:
            words, at = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([c for _, c in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["gram", "n"])


@dataclass
class Filter:
    """Tells most grams that a table lacks from those it may hold, by two bits of each gram.  It has a fixed
    size and only saves work: with a larger table, more grams pass that the join then drops."""

    bits: np.ndarray

    def passes(self, grams: np.ndarray) -> np.ndarray:
        cell = grams >> np.uint64(64 - FILTER_BITS)
        bits = self.bits[cell >> np.uint64(6)]
        return (bits >> (cell & np.uint64(63))) & (bits >> (grams & np.uint64(63))) & np.uint64(1) > 0


def gram_filter(table: DataFrame) -> Filter:
    cell = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    bits = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - FILTER_BITS}) & 63 as int)) | shiftleft(1L, cast(gram & 63 as int))")
    cells = table.groupBy(F.shiftright(cell, 6).alias("at")).agg(F.bit_or(bits).alias("bits"))
    with passing_results(table.sparkSession) as passing:
        found = passing(cells, "gram_filter").toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return Filter(bits)


def _merged(history: np.ndarray, suffix: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each gram once, ordered by hash: the hash, the two shorter grams in it, and the sum of its counts."""
    grams = joined(history, suffix)
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][:len(grams)])
    return grams[first], history[order[first]], suffix[order[first]], np.add.reduceat(n[order], first) if len(first) else n


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value for the numbers between every two edges."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _grams(size: int, blocks: int, shorter: Filter | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of grams of ``size`` words, each given by the two shorter grams in it, if both pass ``shorter``.
    A row holds those whose hashes fall into one of ``blocks`` equal ranges."""
    def rows(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        history, suffix = (np.concatenate(x) for x in zip(*found))
        grams, history, suffix, n = _merged(history, suffix, np.ones(len(history), np.uint32))
        block = ((grams >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]][:len(block)])
        edges = np.append(starts, len(block))
        return pa.RecordBatch.from_arrays([pa.array(block[starts]), *(_packed(x, edges) for x in (history, suffix, n.astype(np.uint32)))],
                                          ["block", "history", "suffix", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in batches:
            for _, grams, bounds in tokens(batch.column(0)):
                place = np.arange(len(grams)) - np.repeat(bounds[:-1], np.diff(bounds))
                for _ in range(size - 2):
                    grams = longer(grams)
                at = np.flatnonzero(place >= size - 1)
                if shorter:
                    passed = shorter.passes(grams)
                    at = at[passed[at] & passed[at - 1]]
                found.append((grams[at - 1], grams[at]))
                waiting += len(at)
                if waiting >= BLOCK_GRAMS:
                    yield rows(found)
                    found, waiting = [], 0
        if found:
            yield rows(found)

    return run


def _recurring(block: pa.Table) -> pa.Table:
    """The grams of a block that occur at least twice."""
    history, suffix, n = (np.frombuffer(b"".join(block[c].to_pylist()), kind) for c, kind in (("history", np.uint64), ("suffix", np.uint64), ("n", np.uint32)))
    _, history, suffix, n = _merged(history, suffix, n.astype(np.int64))
    return pa.table({"history": history[n > 1].view(np.int64), "suffix": suffix[n > 1].view(np.int64), "n": n[n > 1]})


def _joined(history: pa.Array, suffix: pa.Array) -> pa.Array:
    return pa.array(joined(history.to_numpy().view(np.uint64), suffix.to_numpy().view(np.uint64)).view(np.int64))


def _arcs(training: DataFrame, size: int, shorter: DataFrame, blocks: int, write: Callable[[DataFrame, str], DataFrame],
          known: Filter | None = None) -> DataFrame:
    """Every gram of ``size`` words that occurs at least twice: the probability of its last word after the
    others, and after the others but the first.  ``shorter`` has the grams of one word less."""
    counts = (training.select("text").mapInArrow(_grams(size, blocks, known), "block long, history binary, suffix binary, n binary")
              .groupBy("block").applyInArrow(_recurring, "history long, suffix long, n long"))
    found = (F.col("n") + PRIOR * F.col("lower")) / (F.col("seen") + PRIOR)
    with passing_results(training.sparkSession) as passing:
        arcs = (passing(counts, "recurring_grams").join(shorter.select(F.col("gram").alias("suffix"), F.col("found").alias("lower")), "suffix")
                .join(shorter.select(F.col("gram").alias("history"), F.col("n").alias("seen")), "history")
                .select("history", "suffix", "n", "lower", found.alias("found")))
        return write(arcs.select(F.arrow_udf(_joined, "long")("history", "suffix").alias("gram"), "history", "n", "lower", "found"), f"grams_of_{size}")


def gram_weights(training: DataFrame, counts: DataFrame, below: int, write: Callable[[DataFrame, str], DataFrame] = materialize) -> DataFrame:
    """What each gram adds to a text's score: ``base`` to the base model's, and ``more`` to the automaton's
    on top of that.  ``word`` is 1 for single words.  ``write`` stores the result."""
    blocks = 1 + below // BLOCK_GRAMS
    with passing_results(training.sparkSession) as passing:
        with passing_results(training.sparkSession) as earlier:
            pairs = _arcs(training, 2, counts.withColumn("found", (F.col("n") + 1) / F.lit(float(below))), blocks, earlier)
            arcs = pairs.unionByName(_arcs(training, 3, pairs, blocks, earlier, gram_filter(pairs)))
            # what the arcs leave is shared among all other words as the shorter state shares it
            left = [F.greatest(1 - F.sum(c), F.lit(1e-15)) for c in ("found", "lower")]
            backoff = passing(arcs.groupBy("history").agg(F.log10(left[0] / left[1]).alias("price")), "backoff")
            steps = passing(arcs.select("gram", "history", "n", F.log10(F.col("found") / F.col("lower")).alias("gain")).join(backoff, "history")
                            .select("gram", "n", (F.col("gain") - F.col("price")).alias("step")), "gram_steps")
        words = counts.select("gram", "n", F.lit(1).alias("word"), F.log10(F.col("n") + 1).alias("base"), F.lit(0.0).alias("step"))
        return write(words.unionByName(steps.select("gram", "n", F.lit(0).alias("word"), F.lit(0.0).alias("base"), "step"))
                     .join(backoff.withColumnRenamed("history", "gram"), "gram", "left")
                     .select("gram", "n", "word", "base", (F.col("step") + F.coalesce("price", F.lit(0.0))).alias("more")), "gram_weights")


@dataclass
class Head:
    """Weights of the most frequent grams, ordered by hash."""

    grams: np.ndarray
    word: np.ndarray
    base: np.ndarray
    more: np.ndarray

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.grams):
            return np.zeros(len(grams), np.int64), np.zeros(len(grams), bool)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return at, self.grams[at] == grams


def head_grams(weights: DataFrame) -> Head:
    """About ``HEAD_GRAMS`` of the most frequent grams.  Of those that are as frequent as the last one taken,
    the lowest hashes go in, so nothing has to be sorted."""
    sizes = weights.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    n, upto = sizes["n"].to_numpy(), np.cumsum(sizes["count"].to_numpy())
    k = int(np.searchsorted(upto, HEAD_GRAMS, side="right"))  # the first count whose grams do not all fit
    taken = F.lit(True)
    if k < len(n):
        before = int(upto[k - 1]) if k else 0
        share = (HEAD_GRAMS - before) / (int(upto[k]) - before)
        taken = (F.col("n") > int(n[k])) | ((F.col("n") == int(n[k])) & (F.shiftrightunsigned("gram", 32) < int(share * 2**32)))
    top = weights.where(taken).toArrow()
    grams = top["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return Head(grams[order], *[top[c].to_numpy()[order] for c in ("word", "base", "more")])


def _score(head: Head, known: Filter, below: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: its tokens, what the head grams add to the known words and to both scores, and the
    rarer grams with how often each occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy(zero_copy_only=False) for k in KEY]
            for first, words, bounds in tokens(batch.column(2)):
                size = np.diff(bounds)
                document = np.repeat(np.arange(len(size)), size)
                place = np.arange(len(words)) - bounds[document]
                pairs = longer(words)
                passed = known.passes(pairs) & (place > 0)
                # a triple recurs only if both pairs in it do
                third = np.flatnonzero(passed[1:] & passed[:-1] & (place[1:] > 1)) + 1
                triples = joined(pairs[third - 1], pairs[third])
                likely = known.passes(triples)
                first_words, second = np.flatnonzero(known.passes(words)), np.flatnonzero(passed)
                grams = np.concatenate([words[first_words], pairs[second], triples[likely]])
                order = np.argsort(grams)
                grams, owner = grams[order], document[np.concatenate([first_words, second, third[likely]])[order]]
                at, found = head.find(grams)
                n_known, base, more = (np.bincount(owner[found], column[at[found]], len(size)) for column in (head.word, head.base, head.more))
                g, d = grams[~found], owner[~found]
                order = np.argsort(d.astype(np.min_scalar_type(len(size))), kind="stable")
                g, d = g[order], d[order]
                new = np.flatnonzero(np.r_[True, (g[1:] != g[:-1]) | (d[1:] != d[:-1])][:len(g)])
                ends = pa.array(np.searchsorted(d[new], np.arange(len(size) + 1)).astype(np.int32))
                part = slice(first, first + len(size))
                base -= size * np.log10(below)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[0][part]), pa.array(keys[1][part]), pa.array(size.astype(np.int64)), pa.array(n_known.astype(np.int64)),
                     pa.array(base), pa.array(base + more), pa.ListArray.from_arrays(ends, pa.array(g[new].view(np.int64))),
                     pa.ListArray.from_arrays(ends, pa.array(np.diff(new, append=len(g)).astype(np.int64)))],
                    [*KEY, "n_tokens", "n_known", "base_score", "score", "rare", "times"])

    return run


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """log10 probabilities of whole texts under a model of the ``training`` texts.

    Both have ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (those that occur in training), ``train_tokens``, ``base_score`` (single words, one added
    to each count) and ``score`` (the automaton's).  A null text counts as empty, so it has only its end.
    Words are lower-cased in A to Z.

    Counts cover all training texts.  The most frequent ``HEAD_GRAMS`` words, pairs and triples travel to
    every task; the weights of rarer ones are joined to the texts that hold them.
    """
    with passing_results(documents.sparkSession) as passing:
        with passing_results(documents.sparkSession) as earlier:
            counts = earlier(training.select("text").mapInArrow(_count_words, "gram long, n long")
                             .groupBy("gram").agg(F.sum("n").alias("n")), "word_counts")
            total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).head()
            below = total + distinct + 1
            weights = gram_weights(training, counts, below, passing)
        read = materialize(keyed(documents, "text").select(*KEY, "text").mapInArrow(
            _score(head_grams(weights), gram_filter(weights), below),
            "__doc_key long, __text_key long, n_tokens long, n_known long, base_score double, score double, rare array<long>, times array<long>")
            .withColumn("row", F.monotonically_increasing_id()), "text_scores")
        rare = (read.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x"))
                .select("row", F.col("x.rare").alias("gram"), F.col("x.times").alias("times")).join(weights.drop("n"), "gram"))
        sums = [F.sum(F.col("times") * F.col(c)).alias(c) for c in ("word", "base", "more")]
        parts = [materialize(rare.where(F.pmod("gram", F.lit(JOINS)) == k).groupBy("row").agg(*sums), "rare_scores") for k in range(JOINS)]
    rare = reduce(DataFrame.unionByName, parts).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("word", "base", "more")])
    word, base, more = F.coalesce("word", F.lit(0)), F.coalesce("base", F.lit(0.0)), F.coalesce("more", F.lit(0.0))
    scored = (read.drop("rare", "times").join(rare, "row", "left")
              .groupBy(*KEY).agg(*[F.first(c).alias(n) for c, n in (
                  (F.col("n_tokens"), "n_tokens"), (F.col("n_known") + word, "n_known"),
                  (F.col("base_score") + base, "base_score"), (F.col("score") + base + more, "score"))]))
    return (keyed(documents, "doc_id", "text").drop("text").join(scored, KEY)
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = in_part(7, 2)
    return (score_texts(documents, documents.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
