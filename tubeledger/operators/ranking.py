"""Per-group rankings and top-k with ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, entity: str | list[str], metric: str,
                nulls_first: bool = False, name: str = "rank") -> DataFrame:
    """Descending rank of ``metric`` per ``entity``, with gaps after ties."""
    order = F.col(metric).desc_nulls_first() if nulls_first else F.col(metric).desc_nulls_last()
    keys = [entity] if isinstance(entity, str) else list(entity)
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(order)))


def top_k(df: DataFrame, entity: str | list[str], metric: str, k: int = 3,
          nulls_first: bool = False, name: str = "rank") -> DataFrame:
    """Rows ranked ``<= k`` per ``entity``; ties are kept, so a group may
    return more than k rows.

    Spark plans rank-then-filter as a window group limit: each map task keeps
    only its top rows per group before the shuffle, so a creator with a third
    of all posts sends just its few leaders to the ranking task.
    """
    return rank_within(df, entity, metric, nulls_first, name).where(F.col(name) <= k)


def global_top_k(df: DataFrame, metric: str, k: int, name: str = "rank") -> DataFrame:
    """Rows ranked ``<= k`` over the whole frame by ``metric`` descending,
    ties kept (NULL metrics are not ranked).

    The k-th largest value comes from a distributed top-k (``orderBy`` then
    ``limit``).  Fewer than k values lie strictly above it; they travel as a
    small array, and each row at or above the k-th value is ranked as one
    plus the number of those values greater than its own.  No whole-frame
    window is needed, so many rows tied at the k-th value are ranked where
    they are rather than in one task.
    """
    kth = (df.where(F.col(metric).isNotNull()).select(metric)
           .orderBy(F.col(metric).desc()).limit(k)
           .agg(F.min(metric)).scalar())
    above = df.where(F.col(metric) > kth).agg(
        F.coalesce(F.collect_list(metric), F.array())).scalar()
    leaders = df.where(F.col(metric) >= kth).withColumn("__above", above)
    rank = (F.size(F.filter("__above", lambda v: v > F.col(metric))) + 1).cast("int")
    return leaders.withColumn(name, rank).drop("__above")


def sort_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending order by ``keys`` (creator, then rank or month); meant as the
    last step of a report, since a global sort is a shuffle of its own."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
