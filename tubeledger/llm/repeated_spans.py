"""Remove long word sequences that occur more than once, by compacting a de Bruijn graph.

The graph's edges are runs of ``window`` words; an edge met twice is a repeated run.  Writing every run
out would multiply the text, so runs are first compacted into paths.  Each run is led by one of the short
word sequences in it, the one with the least hash, and neighbouring runs mostly share their leader: the
runs of one leader form a path.  A leader met once can't lie in a repeated run.  If all paths of a leader
are the same text, none branches and the whole path repeats.  Only where paths branch are their runs
compared one by one, and of equal paths there only one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.llm.keys import KEY, keyed
from tubeledger.llm.words import Slab, sequence_hashes, slabs
from tubeledger.sources.sinks import materialize
from tubeledger.sources.tables import read_table

WINDOW = 35
LEADER = 12


def paths(slab: Slab, words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The paths of a slab: each one's first run, number of runs, and leader's hash."""
    short = min(LEADER, window)
    leads, _ = sequence_hashes(words, slab.bounds, short)
    size = np.diff(slab.bounds)
    runs = np.maximum(size - window + 1, 0)
    starts = np.repeat(slab.bounds[:-1], runs) + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    if not len(starts):
        return starts, starts, leads[:0]
    least, at = leads[starts].copy(), starts.copy()
    for step in range(1, window - short + 1):
        later = leads[starts + step]
        less = later < least
        least[less], at[less] = later[less], starts[less] + step
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)])
    return starts[new], np.diff(new, append=len(starts)), least[new]


def _document(slab: Slab, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(slab.bounds, starts, side="right") - 1


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _find_paths(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy(zero_copy_only=False) for k in KEY]
            for slab in slabs(batch.column("text")):
                words = slab.hashes()
                first, runs, leader = paths(slab, words, window)
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sequence_hashes(words, slab.bounds, window)[0], dtype=np.uint64)])
                content = (total[first + runs] - total[first]) ^ runs.astype(np.uint64)
                document = _document(slab, first)
                yield pa.RecordBatch.from_arrays(
                    [_signed(leader), _signed(content), *(pa.array(k[slab.first + document]) for k in keys),
                     pa.array((first - slab.bounds[document]).astype(np.int32)), pa.array(runs.astype(np.int32))],
                    ["leader", "content", *KEY, "first", "runs"])

    return run


def _branching_runs(window: int):
    """Every run of the listed paths, with its hash and leader."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy(zero_copy_only=False) for k in KEY]
            wanted = batch.column("branching")
            ends, items = wanted.offsets.to_numpy(), wanted.values
            first, runs, leader = (items.field(i).to_numpy() for i in range(3))
            for slab in slabs(batch.column("text")):
                hashes, _ = sequence_hashes(slab.hashes(), slab.bounds, window)
                part = slice(ends[slab.first], ends[slab.first + len(slab)])
                document = np.repeat(np.arange(len(slab)), np.diff(ends[slab.first:slab.first + len(slab) + 1]))
                n = runs[part].astype(np.int64)
                offset = np.repeat(first[part], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                document = np.repeat(document, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(leader[part], n)), _signed(hashes[slab.bounds[document] + offset]),
                     *(pa.array(k[slab.first + document]) for k in keys), pa.array(offset.astype(np.int32))],
                    ["leader", "run", *KEY, "first"])

    return run


def _without(window: int):
    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, repeated in zip(texts, spans, strict=True):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            cover = np.zeros(len(words) + 1, np.int64)
            if repeated.is_valid:
                first, runs = (repeated.values.field(i).to_numpy() for i in range(2))
                np.add.at(cover, first, 1)
                np.add.at(cover, first + runs + window - 1, -1)
            keep = np.cumsum(cover)[:-1] == 0
            kept = b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k) if not keep.all() else b" ".join(words)
            out.append((len(words), len(words) - int(keep.sum()), kept.decode("utf-8", "surrogatepass")))
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
                                          ["words", "removed", "text"])

    return run


def remove_repeated_spans(documents: DataFrame, window: int = WINDOW, name: str = "cleaned") -> DataFrame:
    """The documents' columns and a struct called ``name``, in place of any column of that name: the number of ``words``, how many were
    ``removed``, and the ``text`` of the others, joined by single spaces.

    A word is removed if it lies in a run of ``window`` words that also starts anywhere else, in the same
    document or another; all copies go.  Words are runs of anything but ASCII white space.  A null text
    has no words.  Rows equal in ``doc_id`` and text count as repeats of each other.  Runs are compared by
    two 64-bit hashes, of the run and of its leader.
    """
    plain = keyed(documents, "text")
    found = materialize(plain.mapInArrow(_find_paths(window), "leader long, content long, __doc_key long, __text_key long, first int, runs int"), "word_paths")
    leaders = (found.groupBy("leader").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
               .where("n > 1").select("leader", (F.col("low") != F.col("high")).alias("branches")))
    met = materialize(found.join(leaders, "leader"), "repeated_paths")
    # of equal paths, which repeat as a whole, one is enough to compare with those that branch off
    branching = met.where("branches")
    distinct = materialize(branching.groupBy("leader", "content").agg(
        F.count("*").alias("n"), F.min(F.struct(*KEY, "first", "runs")).alias("one")), "distinct_paths")
    compared = (distinct.select("leader", "one.*").groupBy(*KEY)
                .agg(F.collect_set(F.struct("first", "runs", "leader")).alias("branching")))
    runs = materialize(plain.join(compared, KEY).select(*KEY, "text", "branching")
                       .mapInArrow(_branching_runs(window), "leader long, run long, __doc_key long, __text_key long, first int"), "branching_runs")
    # written first, so that the joins with them can be split where one path or run is very common
    twice = materialize(runs.groupBy("leader", "run").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "repeated_runs")
    copied = branching.join(distinct.where("n > 1").select("leader", "content"), ["leader", "content"])
    spans = (met.where("not branches").select(*KEY, "first", "runs")
             .unionByName(copied.select(*KEY, "first", "runs"))
             .unionByName(runs.join(twice, ["leader", "run"]).select(*KEY, "first", F.lit(1).alias("runs")))
             .groupBy(*KEY).agg(F.collect_set(F.struct("first", "runs")).alias("__spans")))
    without = F.arrow_udf(_without(window), "words long, removed long, text string")
    return (keyed(documents, *documents.columns).join(spans, KEY, "left")
            .select(*[c for c in documents.columns if c != name], without("text", "__spans").alias(name)))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the runs of 35 words that occur more than once, as a digest of what is left."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return (remove_repeated_spans(documents)
            .select("doc_id", F.col("cleaned.words").alias("n_words"), F.col("cleaned.removed").alias("n_removed"),
                    F.sha2(F.col("cleaned.text").cast("binary"), 256).alias("kept_sha256")))
