"""Exact top-k inner products by descending vector length, with bounds that skip most of the work.

Vectors are stored in lanes from the longest to the shortest.  A rotation moves as much of their
length as possible into the leading dimensions, so the product of those dimensions plus the product
of the two remaining lengths (Cauchy-Schwarz) bounds the whole inner product closely from above.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.llm.vectors import (LANE_ROWS, SLAB_ROWS, best, matrix, search_lanes, table, top,
                                    usable_vectors)
from tubeledger.sources.sinks import materialize
from tubeledger.sources.tables import read_table

BLOCK = 2048
LEADING = 16


FOUND = "query_id long, vec_id long, score long"
MOST = (1 << 63) - 1


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the whole table, strongest first.

    Each task adds up the products of every two components of its vectors, so width * width numbers a task
    are shuffled, and as many reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(pa.Table.from_batches([batch]), "v", width)
            total += x.T @ x
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in (i, j, total)], ["i", "j", "xy"])

    gram = np.zeros((width, width))
    for i, j, xy in vectors.select("v").mapInArrow(run, "i long, j long, xy double").groupBy("i", "j").agg(F.sum("xy")).collect():
        gram[i, j] = xy
    scale = np.abs(gram).max(initial=0)
    return np.linalg.eigh(gram / scale if scale else gram)[1][:, ::-1].copy()


def products(q: np.ndarray, x: np.ndarray, longest: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows as integers; exact where ``wanted``.

    ``longest`` bounds each product's size.  Doubles hold those up to 2**53, integers of 64 bits the next, and
    Python's the rest, which then count as the largest or smallest number that 64 bits hold.
    """
    small = longest < 2.0 ** 53
    out = np.where(small, q @ x.T, 0).astype(np.int64)
    r, c = np.nonzero(wanted & ~small & (longest < 2.0 ** 62))
    for part in range(0, len(r), BLOCK):
        i, j = r[part:part + BLOCK], c[part:part + BLOCK]
        out[i, j] = (q[i].astype(np.int64) * x[j].astype(np.int64)).sum(axis=1)
    for i, j in zip(*np.nonzero(wanted & (longest >= 2.0 ** 62)), strict=True):
        out[i, j] = max(-MOST, min(MOST, sum(int(a) * int(b) for a, b in zip(q[i], x[j], strict=True))))
    return out


def search_block(turn: np.ndarray, k: int):
    """A function that finds each query's k best vectors of one lane, given the score to beat."""
    width = len(turn)

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return table(*[np.zeros(0, np.int64)] * 3)
        q, x = matrix(queries, "v", width), matrix(vectors, "v", width)
        asked, ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
        order = np.argsort(-np.linalg.norm(x, axis=1), kind="stable")
        x, ids = x[order], ids[order]
        floor = queries["floor"].to_numpy(zero_copy_only=False).astype(float)
        # a little lower, as a double may round a long up
        floor = np.where(np.isnan(floor), -np.inf, floor - np.abs(floor) * 2.0 ** -50)
        turned_q, turned_x = q @ turn, x @ turn
        length_q, length_x = np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1)
        rest_q, rest_x = (np.linalg.norm(m[:, LEADING:], axis=1) for m in (turned_q, turned_x))
        slack = 1e-9 * (1 + length_q * length_x[0])
        pool = [np.zeros(0, np.int64)] * 3
        for a in range(0, len(x), BLOCK):
            part = slice(a, a + BLOCK)
            if not (length_q * length_x[a] + slack >= floor).any():
                break  # this block's longest vector is too short for every query, and so is all that follows
            bound = turned_q[:, :LEADING] @ turned_x[part, :LEADING].T + np.outer(rest_q, rest_x[part])
            worth = bound + slack[:, None] >= floor[:, None]
            worth &= asked[:, None] != ids[None, part]
            rows, cols = np.flatnonzero(worth.any(1)), np.flatnonzero(worth.any(0))
            if not len(rows):
                continue
            worth = worth[np.ix_(rows, cols)]
            scores = products(q[rows], x[a + cols], np.outer(length_q[rows], length_x[a + cols]), worth)
            worth &= scores >= floor[rows, None]
            if len(cols) > k:
                kth = np.partition(np.where(worth, scores, -MOST - 1), -k, axis=1)[:, -k]
                worth &= scores >= kth[:, None]
            r, c = np.nonzero(worth)
            pool = [np.concatenate(p) for p in zip(pool, (rows[r], ids[a + cols[c]], scores[r, c]), strict=True)]
            keep = best(*pool, k)
            pool = [p[keep] for p in pool]
            full, last, count = np.unique(pool[0][::-1], return_index=True, return_counts=True)
            worst = pool[2][::-1][last].astype(float)
            worst -= np.abs(worst) * 2.0 ** -50
            floor[full[count == k]] = np.maximum(floor[full[count == k]], worst[count == k])
        return table(asked[pool[0]], pool[1], pool[2])

    return search


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, lane_rows: int = LANE_ROWS) -> DataFrame:
    """The k highest inner products of each query row with all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components must be whole numbers for scores
    to be exact; ``is_query`` picks the queries by ``vec_id``.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score`` (long); ties go to the smaller ``vec_id``.  A query with fewer than k
    other rows gets them all.  Null ids and vectors, and vectors with null or non-finite components,
    take no part.  A score that a long can't hold counts as the largest or smallest it can.  A repeated id
    counts once, with its smallest vector.  Missing trailing components count as zeros.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = materialize(usable_vectors(vectors).withColumn("length", length), "vectors")
    n, width = rows.agg(F.count("*"), F.max(F.size("v"))).head()
    turn = rotation(rows, width or 1)
    lanes = max(1, math.ceil(n / lane_rows))
    laid = materialize(rows.repartitionByRange(lanes, F.desc("length"), "vec_id")
                       .withColumn("lane", F.spark_partition_id()), "vectors_by_length")
    longest = {lane: most for lane, most in laid.groupBy("lane").agg(F.max("length")).collect()}
    if not longest:
        longest = {0: 0.0}
    first = min(longest)
    queries = laid.where(is_query).drop("lane")
    slabs = max(1, math.ceil(queries.count() / SLAB_ROWS))
    search = search_block(turn, k)
    start = queries.withColumns({"lanes": F.array(F.lit(first)), "floor": F.lit(None).cast("double")})
    found = search_lanes(start, laid.where(F.col("lane") == first), slabs, search, FOUND)
    rest = sorted(set(longest) - {first})
    if rest:
        found = materialize(found, "found_in_longest")
        floors = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        reach = F.array(*[F.struct(F.lit(lane).alias("lane"), F.lit(longest[lane]).alias("most")) for lane in rest])
        can_beat = F.filter(reach, lambda x: F.col("floor").isNull() | (x["most"] * F.col("length") * (1 + 1e-9) >= F.col("floor")))
        later = (queries.join(floors, F.col("vec_id") == F.col("query_id"), "left").drop("query_id")
                 .withColumn("lanes", F.transform(can_beat, lambda x: x["lane"])))
        found = found.unionByName(search_lanes(later, laid.where(F.col("lane") != first), slabs, search, FOUND))
    return top(found, k)


def search_scaled_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, on components scaled to whole 64ths."""
    vectors = read_table(spark, base_dir, "embeddings")
    # doubles from 2**52 on are whole already, and floor() would turn them into longs
    def scale(x: Column) -> Column:
        times = x.cast("double") * 64
        return F.when(F.abs(times) < 2.0 ** 52, F.floor(times).cast("double")).otherwise(times)

    scaled = F.transform("embedding", scale)
    return exact_top_k(vectors.select("vec_id", scaled.alias("embedding")), F.col("vec_id") % 20 == 0)
