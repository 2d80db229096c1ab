"""Vector tables, and searching them block by block.

A search compares slabs of queries with lanes of vectors.  Each (slab, lane) pair is one group of a
shuffle, bounded in size on both sides, so any number of queries and vectors spreads over the
cluster and a lost executor costs only its own groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LANE_ROWS = 8192
SLAB_ROWS = 8192
FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame, zero: bool = True) -> DataFrame:
    """``vec_id`` and the vector ``v`` in double precision, of the rows that can be compared.

    Rows with a null id, a null vector, or a null or non-finite component are left out, and so are
    vectors of zeros (an empty one too) unless ``zero``.  An id that repeats counts once, with its
    smallest vector.
    """
    v = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), v.alias("v")).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite)
    if not zero:
        rows = rows.where(F.exists("v", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("v").alias("v"))


def matrix(rows: pa.Table, column: str, width: int) -> np.ndarray:
    """An array column as a matrix; shorter vectors are filled up with zeros."""
    data = rows[column].combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.float64()))
    sizes = np.diff(data.offsets.to_numpy())
    flat = data.values.to_numpy(zero_copy_only=False)[data.offsets[0].as_py():] if len(data) else np.zeros(0)
    if (sizes == width).all():
        return flat[:len(data) * width].reshape(-1, width)
    out = np.zeros((len(data), width))
    out[np.repeat(np.arange(len(data)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat[:sizes.sum()]
    return out


def best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indexes of each row's k highest scores, ties to smaller ids, ordered by row."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    return order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]


def table(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.Table:
    return pa.table({"query_id": queries.astype(np.int64), "vec_id": ids.astype(np.int64), "score": scores})


def search_lanes(queries: DataFrame, vectors: DataFrame, slabs: int,
                 search: Callable[[pa.Table, pa.Table], pa.Table], found: str = FOUND) -> DataFrame:
    """Run ``search(queries, vectors)`` on every pair of a query slab and a lane.

    ``queries`` hold ``lanes``, the array of lanes each has to visit; ``vectors`` hold their ``lane``.
    """
    asked = (queries.withColumn("slab", F.pmod(F.xxhash64("vec_id"), F.lit(slabs)).cast("int"))
             .withColumn("lane", F.explode("lanes")).drop("lanes"))
    held = vectors.withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(slabs - 1)))).toDF(*vectors.columns, "slab")
    return (asked.groupBy("slab", "lane").cogroup(held.groupBy("slab", "lane"))
            .applyInArrow(search, found))


def top(found: DataFrame, k: int) -> DataFrame:
    """Each query's k best of everything found for it, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
