"""Approximate nearest neighbours by multi-index hashing.

Learned rotations turn vectors into binary codes: one bit per rotated component, its sign.  Codes are
cut into 16-bit substrings, and each lane of the index groups its vectors by the value of every
substring.  Two codes that differ in at most r bits differ in at most r / m bits in one of their m
substrings, so probing the values that near to the query's in any substring finds every code within
r bits.  Those are then ranked by their real inner products.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.llm.vectors import (LANE_ROWS, SLAB_ROWS, best, matrix, search_lanes, table, top,
                                    usable_vectors)
from tubeledger.sources.sinks import materialize
from tubeledger.sources.tables import read_table

BITS = 256
SAMPLE_ROWS = 8192
SAMPLE_QUERIES = 512
TARGET = 0.98
QUERY_BLOCK = 256


def lifted(x: np.ndarray, longest: float, query: bool = False) -> np.ndarray:
    """Add a component that gives every vector the length ``longest`` (queries: zero), so that the
    smallest angle to a query means the largest inner product."""
    rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(longest ** 2 - (x ** 2).sum(1), 0))
    return np.column_stack([x, rest])


def learn_rotations(x: np.ndarray, bits: int = BITS, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """Rotations of ``x`` side by side, each turned until the components' signs lose least."""
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    turns = []
    for _ in range(math.ceil(bits / width)):
        turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
        for _ in range(rounds if len(x) else 0):
            u, _, v = np.linalg.svd(x.T @ np.sign(x @ turn))
            turn = u @ v
        turns.append(turn)
    return np.column_stack(turns)[:, :bits]


def codes(x: np.ndarray, turns: np.ndarray) -> np.ndarray:
    return np.packbits(x @ turns > 0, axis=1)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)).sum(1, dtype=np.int64)


def learn_radius(x: np.ndarray, longest: float, turns: np.ndarray, k: int) -> int:
    """The radius that holds ``TARGET`` of the k nearest neighbours within the sample.

    The whole table is denser than the sample, so its nearest neighbours lie closer still.
    """
    q = x[:SAMPLE_QUERIES]
    if len(x) < 2:
        return turns.shape[1]
    near = np.argsort(-(q @ x.T) + np.where(np.eye(len(q), len(x)), np.inf, 0), axis=1)[:, :min(k, len(x) - 1)]
    far = distance(np.repeat(codes(lifted(q, longest, True), turns), near.shape[1], axis=0),
                   codes(lifted(x, longest), turns)[near.ravel()])
    return int(np.quantile(far, TARGET, method="higher"))


def search_block(turns: np.ndarray, longest: float, radius: int, k: int):
    """A function that probes one lane of the index for a slab of queries."""
    width, parts = len(turns) - 1, turns.shape[1] // 16
    ones = np.bitwise_count(np.arange(1 << 16, dtype=np.uint16))

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return table(*[np.zeros(0)] * 3)
        q, x = matrix(queries, "v", width), matrix(vectors, "v", width)
        asked, ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
        code_q = codes(lifted(q, longest, True), turns)
        code_x = np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint8).reshape(len(x), -1)
        index = [np.unique(code_x.view(np.uint16)[:, part], return_inverse=True) for part in range(parts)]
        out = [table(*[np.zeros(0)] * 3)]
        for a in range(0, len(q), QUERY_BLOCK):
            block = slice(a, a + QUERY_BLOCK)
            near = np.zeros((len(asked[block]), len(x)), dtype=bool)
            for part, (values, holders) in enumerate(index):
                probes = ones[code_q[block].view(np.uint16)[:, part, None] ^ values[None, :]] <= radius // parts
                near |= probes[:, holders]
            other = asked[block, None] != ids[None, :]
            r, c = np.nonzero(near & other)
            hit = distance(code_q[block][r], code_x[c]) <= radius
            r, c = r[hit], c[hit]
            # queries with fewer than k codes in reach take all others of the lane
            few = np.flatnonzero(np.bincount(r, minlength=len(near)) < k)
            more_r, more_c = np.nonzero(other[few])
            keep = ~np.isin(r, few)
            r, c = np.concatenate([r[keep], few[more_r]]), np.concatenate([c[keep], more_c])
            scores = np.concatenate([np.einsum("ij,ij->i", q[block][r[i:i + 65536]], x[c[i:i + 65536]])
                                     for i in range(0, len(r), 65536)] or [np.zeros(0)])
            first = best(r, ids[c], scores, k)
            out.append(table(asked[block][r[first]], ids[c[first]], scores[first]))
        return pa.concat_tables(out)

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, lane_rows: int = LANE_ROWS,
            bits: int = BITS) -> DataFrame:
    """About the k largest inner products of each query row with all other rows.

    Rotations and radius are learned on at most ``SAMPLE_ROWS`` rows, those with the lowest hashed
    ids; every row is indexed.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product of the original vectors; ties go to the smaller ``vec_id``.  A query gets k rows,
    or all others if there are fewer.  Null ids, null or zero vectors, and vectors with null or
    non-finite components take no part.  A repeated id counts once, with its smallest vector.
    """
    rows = materialize(usable_vectors(vectors, zero=False), "nearest_vectors")
    squared = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    n, width, longest = rows.agg(F.count("*"), F.max(F.size("v")), F.sqrt(F.max(squared))).head()
    width, longest = width or 1, longest or 1.0
    sample = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("v").toArrow(), "v", width)
    turns = learn_rotations(lifted(sample, longest), bits)
    radius = learn_radius(sample, longest, turns, k)

    def encode(batches):
        for batch in batches:
            x = matrix(pa.table(batch), "v", width)
            code = [row.tobytes() for row in codes(lifted(x, longest), turns)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(code, pa.binary())], ["vec_id", "v", "code"])

    lanes = max(1, math.ceil(n / lane_rows))
    index = materialize(rows.mapInArrow(encode, "vec_id long, v array<double>, code binary")
                        .withColumn("lane", F.pmod(F.xxhash64("vec_id"), F.lit(lanes)).cast("int")), "nearest_index")
    queries = index.where(is_query).select("vec_id", "v", F.sequence(F.lit(0), F.lit(lanes - 1)).alias("lanes"))
    slabs = max(1, math.ceil(queries.count() / SLAB_ROWS))
    return top(search_lanes(queries, index, slabs, search_block(turns, longest, radius, k)), k)


def search_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """About the 20 nearest other embeddings of every twentieth one."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
