"""Group documents whose word shingles overlap, through an index of token-count vectors.

A document's point in the index counts its shingles in a fixed number of hash groups.  Two documents can
share at most the sum of the smaller counts, group by group, so boxes of points, and then points, that
can't share enough are never compared; the pairs left are verified on their full shingle sets.

In one tree over all documents the boxes would overlap too much to prune.  The tree is therefore grown per
neighbourhood: documents that share enough shingles of their rarest thirds, directly or through others.
Two sets with a Jaccard similarity of 3/4 always do, whatever order "rarest" means, so no link is lost.
One shared phrase is not enough for long texts: such chance meetings would soon connect most of a large corpus.
The points alone then split the neighbourhoods further, before any full set is sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubeledger.llm.components import fewer_links
from tubeledger.llm.keys import KEY, keyed
from tubeledger.llm.words import Slab, mix, sequence_hashes, slabs
from tubeledger.operators.components import components
from tubeledger.sources.sinks import materialize
from tubeledger.sources.tables import read_table

WORDS = 5
# Sets of a and b shingles link when 100 * common >= 75 * (all of both), that is 7 * common >= 3 * (a + b).
# They then differ in size by a third at most.
FREQUENT = 1 << 18  # shingles sent to every task to be ordered last; any choice gives the same links
LOCALLY_FREQUENT = 4
PAIRED = 32  # sets that share a rare shingle are paired up to this number of sets; more are chained by size
PER_GROUP = 4  # mean count of a point's coordinates; more shingles get more groups
LEAF = 16
CELL_SHINGLES = 1 << 22
CELL_POINTS = 1 << 25  # the same for cells of points alone, which are far smaller than their sets


def shingles(slab: Slab) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct shingle hashes in ascending order, their letters, and the documents' bounds.

    A document with fewer than five words has its whole sequence as its only shingle.
    """
    words = slab.hashes(lower=True)
    hashes, inside = sequence_hashes(words, slab.bounds, WORDS)
    size = np.diff(slab.bounds)
    document = np.repeat(np.arange(len(size)), size)[inside]
    letters = np.concatenate([[0], np.cumsum(slab.ends - slab.starts)])
    begin = np.flatnonzero(inside)
    hashes, letter = hashes[inside], letters[begin + WORDS * (len(begin) > 0)] - letters[begin]
    for length in range(1, WORDS):
        short = np.flatnonzero(size == length)
        if len(short):
            whole = mix(sequence_hashes(words, slab.bounds, length)[0][slab.bounds[short]] + np.uint64(length))
            document, hashes = np.concatenate([document, short]), np.concatenate([hashes, whole])
            letter = np.concatenate([letter, np.zeros(len(short), letter.dtype)])
    order = np.lexsort((hashes, document))
    document, hashes = document[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return hashes[new], letter[order][new], np.searchsorted(document[new], np.arange(len(size) + 1))


def set_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per document's shingle set; equal sets get equal ones."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def points(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Each document's counts of shingles per hash group, as 16-bit numbers.  The number of groups is a
    power of two that grows with the set."""
    size = np.diff(bounds)
    groups = 1 << np.ceil(np.log2(np.maximum(size / PER_GROUP, 8))).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(groups)])
    at = np.repeat(starts[:-1], size) + (hashes & np.repeat(groups - 1, size).astype(np.uint64)).astype(np.int64)
    counts = np.bincount(at, minlength=starts[-1]).astype(np.uint16)
    return [counts[a:b].tobytes() for a, b in zip(starts, starts[1:])]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and hash; and rows of shingles that are frequent in the batch."""
    for batch in batches:
        doc, key, text_key = (batch.column(c) for c in ("doc_id", *KEY))
        every = []
        for slab in slabs(batch.column("text")):
            hashes, _, bounds = shingles(slab)
            every.append(hashes)
            part = slice(slab.first, slab.first + len(slab))
            none = pa.nulls(len(slab), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [doc[part], key[part], text_key[part], pa.array(np.diff(bounds).astype(np.int64)),
                 pa.array(set_hashes(hashes, bounds)), pa.array(points(hashes, bounds), pa.binary()), none, none],
                ["doc_id", *KEY, "n", "node", "point", "shingle", "times"])
        found, times = np.unique(np.concatenate(every) if every else np.zeros(0, np.uint64), return_counts=True)
        often = times >= LOCALLY_FREQUENT
        none = pa.nulls(int(often.sum()), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.nulls(len(none), doc.type), none, none, none, none, pa.nulls(len(none), pa.binary()), pa.array(found[often].view(np.int64)),
                                          pa.array(times[often].astype(np.int64))], ["doc_id", *KEY, "n", "node", "point", "shingle", "times"])


def _rarest(frequent: np.ndarray, level: np.ndarray):
    """The rarest third of each set, and one more: those not known to be frequent, longest first, since
    unrelated texts seldom share long words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, np.int64)
            for slab in slabs(batch.column(0)):
                hashes, letter, bounds = shingles(slab)
                size, node = np.diff(bounds), set_hashes(hashes, bounds)
                document = np.repeat(np.arange(len(size)), size)
                rank = np.zeros(len(hashes), np.int8)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                    rank = np.where(frequent[at] == hashes, level[at], 0).astype(np.int8)
                order = np.lexsort((hashes, -letter, rank, document))
                place = np.arange(len(hashes)) - bounds[document]
                first = np.zeros(len(size), bool)  # copies within the batch are sent once
                first[np.unique(node, return_index=True)[1]] = True
                first &= ~np.isin(node, seen)
                seen = np.concatenate([seen, node[first]])
                keep = (3 * place <= size[document]) & first[document]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[order][keep].view(np.int64)), pa.array(node[document[keep]]),
                     pa.array(size[document[keep]].astype(np.int32))], ["shingle", "node", "n"])

    return run


def _can_link(point: pa.Array, other: pa.Array, n: pa.Array, n_other: pa.Array) -> pa.Array:
    """Whether two sets can share enough, as far as their points tell."""
    out = []
    for p, q, size, other_size in zip(*(x.to_pylist() for x in (point, other, n, n_other)), strict=True):
        p, q = sorted((np.frombuffer(p, np.uint16), np.frombuffer(q, np.uint16)), key=len)
        if len(p) < len(q):  # twice as fine, since their sizes differ by a third at most
            q = q[:len(p)] + q[len(p):]
        out.append(7 * int(np.minimum(p, q).sum(dtype=np.int64)) >= 3 * (size + other_size))
    return pa.array(out, pa.bool_())


def neighbours(rare: DataFrame, points_of: DataFrame | None = None) -> DataFrame:
    """Links ``a, b`` that connect all similar sets, from the ``shingle, node, n`` of each set's rarest third.

    Take the set whose third ends first in the order of shingles: what it shares up to there is in both thirds.  So
    the thirds of similar sets have at least ``(3 * (n + n_b)) / 7 - (n - n / 3)`` shingles in common, n being the
    larger size, and half of them are either shingles of few sets or crowded ones.  Pairs are counted for shingles of
    few sets only.  The sets of a crowded one are linked in a chain, save those with too few crowded shingles for that half.

    Pairs that meet by chance grow with the square of the corpus and would join ever more neighbourhoods.  With
    ``points_of``, each ``node`` and its ``point`` once, pairs whose points rule a link out are dropped.
    """
    same = Window.partitionBy("shingle")
    by_size = same.orderBy("n", "node")
    met = materialize(rare.withColumn("rows", F.count("*").over(same)).where("rows > 1").select("shingle", "node", "n").distinct()
                      .withColumn("few", F.count("*").over(same) <= PAIRED), "rare_shingles")
    smaller = F.collect_list(F.struct(F.col("node").alias("b"), F.col("n").alias("n_b"))).over(by_size.rowsBetween(1 - PAIRED, -1))
    pairs = (met.where("few").select(F.col("node").alias("a"), "n", smaller.alias("smaller"))
             .select("a", "n", F.inline("smaller")).where("3 * n <= 4 * n_b")
             .groupBy("a", "n", "b", "n_b").agg(F.count("*").alias("common"))
             .where("7 * (2 * common + n - n div 3 - 1) >= 3 * (n + n_b)"))
    if points_of is not None:
        pairs = (materialize(pairs.select("a", "n", "b", "n_b"), "rare_pairs")
                 .join(points_of.select(F.col("node").alias("a"), F.col("point").alias("p")), "a")
                 .join(points_of.select(F.col("node").alias("b"), F.col("point").alias("q")), "b")
                 .where(F.arrow_udf(_can_link, "boolean")("p", "q", "n", "n_b")))
    chains = (met.where("not few").withColumn("crowded", F.count("*").over(Window.partitionBy("node"))).where("24 * crowded >= n")
              .select(F.col("node").alias("a"), "n", F.lag("node").over(by_size).alias("b"), F.lag("n").over(by_size).alias("n_b"))
              .where("3 * n <= 4 * n_b"))
    return pairs.select("a", "b").unionByName(chains.select("a", "b"))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slab in slabs(batch.column("text")):
            hashes, _, bounds = shingles(slab)
            part = slice(slab.first, slab.first + len(slab))
            sets = [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c)[part] for c in ("node", "n", "cells")), pa.array(sets, pa.binary())],
                                             ["node", "n", "cells", "shingles"])


def close_points(point: list[np.ndarray], size: np.ndarray, side: np.ndarray, verify=None) -> list[tuple[int, int]]:
    """Links that connect all points that are connected by sharing enough, as far as their counts tell.

    ``size`` ascends.  Points of side 0 are compared with all others, those of side 1 or 2 only with other
    sides.  ``verify`` narrows down a point's partners; without it the bound decides.  A pair that links
    made so far already connect is not compared again.
    """
    groups = np.array([len(p) for p in point])
    label, found, coordinates = np.arange(len(size)), [], 0
    for i in range(len(size)):
        if groups[i] != coordinates:  # partners are as fine as this point or twice as fine; fold those once
            coordinates, low = groups[i], i
            high = np.searchsorted(groups, 2 * coordinates, side="right")
            table = np.array([p if len(p) == coordinates else p[:coordinates] + p[coordinates:] for p in point[low:high]])
            boxes = np.maximum.reduceat(table, np.arange(0, len(table), LEAF), axis=0)
            least = size[low:high:LEAF]
        if (i - low) % LEAF == 0:  # which boxes can hold partners of this leaf's points
            reach = 7 * np.minimum(boxes[(i - low) // LEAF], boxes).sum(1, dtype=np.int64) >= 3 * (size[i] + least)
        other = np.arange(i + 1, np.searchsorted(size, 4 * size[i] // 3, side="right"))
        other = other[reach[(other - low) // LEAF] & (label[other] != label[i]) & ((side[other] != side[i]) | (side[i] == 0))]
        for part in np.array_split(other, len(other) * coordinates // (1 << 22) + 1):
            part = part[7 * np.minimum(table[i - low], table[part - low]).sum(1, dtype=np.int64) >= 3 * (size[i] + size[part])]
            if verify and len(part):
                part = verify(i, part)
            if len(part):
                joined, one = np.unique(label[part], return_index=True)
                found += [(i, int(j)) for j in part[one]]
                label[np.isin(label, joined)] = label[i]
    return found


def link(sets: list[np.ndarray], side: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets, in ascending order of size, that are connected by similarity."""
    size = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(size)])
    every = np.concatenate(sets)
    shingle = np.unique(every, return_inverse=True)[1]
    members = [shingle[a:b] for a, b in zip(starts, starts[1:])]
    present = np.zeros(len(every), bool)

    def similar(i: int, other: np.ndarray) -> np.ndarray:
        present[members[i]] = True
        common = np.add.reduceat(present[np.concatenate([members[j] for j in other])], np.cumsum(size[other]) - size[other], dtype=np.int64)
        present[members[i]] = False
        return other[7 * common >= 3 * (size[i] + size[other])]

    return close_points([np.frombuffer(p, np.uint16) for p in points(every, starts)], size, side, similar)


def _link_cell(column: str):
    """Links within a cell, from whole ``shingles`` or from each ``point`` alone."""
    def run(cell: pa.Table) -> pa.Table:
        node, once = np.unique(cell["node"].to_numpy(), return_index=True)  # repeated rows send a set again
        once = once[np.argsort(cell["n"].to_numpy()[once], kind="stable")]
        node, size, side = (cell[c].to_numpy()[once] for c in ("node", "n", "side"))
        values = cell[column].take(pa.array(once)).to_pylist()
        if column == "point":
            pairs = close_points([np.frombuffer(p, np.uint16) for p in values], size, side)
        else:
            pairs = link([np.frombuffer(s, np.uint64) for s in values], side)
        pairs = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"a": node[pairs[:, 0]], "b": node[pairs[:, 1]]})

    return run


def _linked(cells: DataFrame, column: str) -> DataFrame:
    return (cells.select("node", "n", column, F.explode("cells").alias("cell")).select("node", "n", column, "cell.*")
            .groupBy("component", "band", "i", "j").applyInArrow(_link_cell(column), "a long, b long"))


def _cells(members: DataFrame, most: int) -> DataFrame:
    """Where each set is compared: in its neighbourhood's only cell, or in several if that is large.

    Large neighbourhoods are cut by size, each band a third wider than the last, and by hash.  Links join
    the same or next bands, so each pair of parts that can hold links gets a cell.
    """
    band = F.floor(F.log(F.col("n")) / F.log(F.lit(4 / 3)) + 1e-9).cast("int")
    members = members.withColumn("band", band)
    sums = members.groupBy("component", "band").agg(F.sum("n").alias("n"))
    parts = (sums.groupBy("component").agg(F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct(
        "band", F.ceil(F.col("n") / most).cast("int").alias("parts")))).alias("parts")))
    own, mine = F.col("parts")[F.col("band")], F.col("part")

    def count(b):
        return F.coalesce(F.try_element_at("parts", b), F.lit(0))

    def cell(low, i, j, side):
        return F.struct(F.col("component").alias("component"), low.cast("int").alias("band"), i.cast("int").alias("i"), j.cast("int").alias("j"), side.cast("int").alias("side"))

    def each(n, make):
        return F.transform(F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda k: k < n), make)

    # A part meets each other part of its band, and each part of the next band; its own pairs are compared
    # along with the next band's first part.  j counts the parts of the same band first, then the next's.
    same = F.filter(each(own, lambda k: cell(F.col("band"), F.least(mine, k), F.greatest(mine, k), F.when(mine < k, 1).otherwise(2))),
                    lambda c: c["i"] != c["j"])
    above = each(F.greatest(count(F.col("band") + 1), F.lit(1)), lambda k: cell(F.col("band"), mine, own + k, F.when(k == 0, 0).otherwise(1)))
    below = each(count(F.col("band") - 1), lambda k: cell(F.col("band") - 1, k, count(F.col("band") - 1) + mine, F.lit(2)))
    single = F.array(cell(F.lit(-1), F.lit(0), F.lit(0), F.lit(0)))
    return (members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), own).cast("int"))
            .withColumn("cells", F.when(F.col("all") <= most, single).otherwise(F.concat(same, above, below))))


def join_by_shingles(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the hashes in ``KEY``, ``n_shingles``, the number of its distinct
    shingles of five words, ``component_id``, the least ``doc_id`` reachable over links, and ``leads``:
    whether it is the document of that id.

    Documents link when their sets' Jaccard similarity is 3/4 or more.  Words are runs of anything but
    ASCII white space, with A to Z lower-cased.  A text with fewer than five words is one shingle; null
    texts and texts without words have none and link with nothing.  Sets are compared once however many
    documents share them.  Null ids never name a component unless all its ids are null.
    """
    plain = keyed(documents, "doc_id", "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    read = materialize(plain.mapInArrow(_summaries, f"doc_id {id_type}, __doc_key long, __text_key long, n long, node long, point binary, shingle long, times long"), "shingle_sets")
    often = (read.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
             .orderBy(F.desc("times"), "shingle").limit(FREQUENT).toArrow())
    frequent, level = often["shingle"].to_numpy().view(np.uint64), np.log2(often["times"].to_numpy()).astype(np.int8)
    order = np.argsort(frequent)
    sets = read.where("n > 0")
    near = neighbours(documents.select("text").mapInArrow(_rarest(frequent[order], level[order]), "shingle long, node long, n int"),
                      sets.groupBy("node").agg(F.first("point").alias("point")))
    distinct = materialize(sets.groupBy("node").agg(F.first("n").alias("n"), F.first("point").alias("point"),
                                                    F.min(F.struct(*KEY)).alias("key")).join(components(fewer_links(near)), "node"), "shingle_points")
    close = _linked(_cells(distinct, CELL_POINTS), "point")
    members = _cells(distinct.select("node", "n", "key").join(components(close), "node"), CELL_SHINGLES)
    links = _linked(plain.select("text", *KEY).join(members.select("node", "n", "cells", "key.*"), KEY)
                    .select("text", "node", "n", "cells")
                    .mapInArrow(_sets, "node long, n long, cells array<struct<component:long,band:int,i:int,j:int,side:int>>, shingles binary"),
                    "shingles")
    grouped = materialize(sets.join(components(links), "node", "left")
                          .withColumn("component", F.coalesce("component", "node")), "shingle_groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *KEY)).alias("first")
    leads = (F.col("__doc_key") == F.col("first.__doc_key")) & (F.col("__text_key") == F.col("first.__text_key"))
    return (grouped.join(grouped.groupBy("component").agg(first), "component")
            .select("doc_id", *KEY, F.col("n").alias("n_shingles"), F.col("first.doc_id").alias("component_id"), leads.alias("leads"))
            .unionByName(read.where("n = 0").select("doc_id", *KEY, F.col("n").alias("n_shingles"),
                                                    F.col("doc_id").alias("component_id"), F.lit(True).alias("leads"))))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without those that are near copies of one with a smaller id; repeated rows stay once."""
    leading = join_by_shingles(documents).where("leads").select(*KEY).distinct()
    return (keyed(documents, *documents.columns).join(leading, KEY).dropDuplicates(KEY).select(*documents.columns))


def join_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of shingles and its group of near copies."""
    return join_by_shingles(read_table(spark, base_dir, "documents")).select("doc_id", "n_shingles", "component_id")
