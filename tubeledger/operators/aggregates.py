"""Aggregations: counts per creator and month, tag occurrences, time bounds,
month spines and zero-filled monthly grids.

Counts are always taken before any grid or user join, so shuffles carry one
row per (creator, month) or (creator, tag) rather than one per post, and a
creator holding a large share of posts is reduced by map-side partial
aggregation first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubeledger.functions import month_start, normalize_tag


def monthly_counts(posts: DataFrame, entity: str, month: str = "year_month",
                   name: str = "publicacoes") -> DataFrame:
    """``count(*)`` per entity and month."""
    return posts.groupBy(entity, month).agg(F.count(F.lit(1)).alias(name))


def tag_occurrences(posts: DataFrame, keys: list[str], keep_null_elements: bool = False,
                    tags: str = "tags", raw_name: str | None = None) -> DataFrame:
    """One row per tag element with its normalised ``tag``.

    NULL and empty arrays give no rows.  NULL elements are kept as a NULL tag
    only when ``keep_null_elements``.  ``raw_name`` also keeps the raw element.
    """
    exploded = posts.select(*keys, F.explode(tags).alias("__raw"))
    if not keep_null_elements:
        exploded = exploded.where(F.col("__raw").isNotNull())
    cols = [*keys, normalize_tag("__raw").alias("tag")]
    if raw_name:
        cols.append(F.col("__raw").alias(raw_name))
    return exploded.select(*cols)


def tag_counts(posts: DataFrame, keys: list[str], name: str = "total",
               keep_null_elements: bool = False) -> DataFrame:
    """Occurrences per key and normalised tag; repeats within a post count."""
    occ = tag_occurrences(posts, keys, keep_null_elements)
    return occ.groupBy(*keys, "tag").agg(F.count(F.lit(1)).alias(name))


def month_list(posts: DataFrame, month: str = "year_month") -> Column:
    """Sorted array of the distinct months present, as a scalar subquery.

    Its size is bounded by the calendar span of the data (one entry per
    month), not by the number of rows.
    """
    return posts.agg(F.array_sort(F.collect_set(month))).scalar()


def month_range(posts: DataFrame, column: str = "published_at") -> Column:
    """Every month label from the month of the least to that of the greatest
    non-NULL ``column``, inclusive, as a scalar-subquery array.  No dated row
    gives an empty array."""
    bounds = posts.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    spine = bounds.select(F.coalesce(
        F.transform(F.sequence(month_start("lo"), month_start("hi"), F.expr("INTERVAL 1 MONTH")),
                    lambda d: F.date_format(d, "yyyy/MM")),
        F.array().cast("array<string>")))
    return spine.scalar()


def month_range_of_labels(counts: DataFrame, month: str = "year_month") -> Column:
    """Every ``yyyy/MM`` label from the least to the greatest non-NULL label in
    ``counts``, inclusive, as a scalar-subquery array (empty when none).

    Taking the range from already aggregated counts avoids another scan of
    the posts."""
    def as_date(c: str) -> Column:
        return F.to_date(F.concat(F.col(c), F.lit("/01")), "yyyy/MM/dd")
    bounds = counts.agg(F.min(month).alias("lo"), F.max(month).alias("hi"))
    spine = bounds.select(F.coalesce(
        F.transform(F.sequence(as_date("lo"), as_date("hi"), F.expr("INTERVAL 1 MONTH")),
                    lambda d: F.date_format(d, "yyyy/MM")),
        F.array().cast("array<string>")))
    return spine.scalar()


def month_spine(posts: DataFrame, column: str = "published_at", name: str = "year_month") -> DataFrame:
    """One row per calendar month from the first to the last dated row."""
    spark = posts.sparkSession
    return spark.range(1).select(F.explode(month_range(posts, column)).alias(name))


def zero_filled_grid(entities: DataFrame | None, entity: str, months: Column, counts: DataFrame,
                     month: str = "year_month", name: str = "publicacoes") -> DataFrame:
    """Every entity row paired with every month in ``months``; the count from
    ``counts`` (keyed by entity and month) or 0.

    Each entity's counts are folded into a month-to-count map (at most one
    entry per month), joined to the entity rows, and the month array is then
    exploded per row: no cross join and no grid-sized shuffle.  With
    ``entities`` None the entities are those present in ``counts``, and no
    join is needed at all.
    """
    per_entity = counts.groupBy(entity).agg(
        F.map_from_entries(F.collect_list(F.struct(month, name))).alias("__by_month"))
    if entities is None:
        joined, keep = per_entity, [entity]
    else:
        joined, keep = entities.join(per_entity, entity, "left"), entities.columns
    exploded = joined.select(*keep, "__by_month", F.explode(months).alias(month))
    return exploded.select(
        *keep, month,
        F.coalesce(F.try_element_at(F.col("__by_month"), F.col(month)), F.lit(0)).cast("long").alias(name))
