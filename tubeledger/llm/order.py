"""Running totals within large groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10


def running_total(rows: DataFrame, group: str, place: str, value: str, name: str,
                  tie: Column | str | None = None, bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    ``place`` is a 64-bit hash that orders the rows of a group.  Its leading ``bits`` cut each
    group into 2**bits buckets.  Their totals, one row per bucket, give each bucket's start; rows
    are then summed inside their bucket only, so even a group with most of all rows is spread over
    many tasks.  ``group`` must not be null.  ``tie`` orders rows that are equal in ``place``.
    """
    bucketed = rows.withColumn("_bucket", F.shiftright(place, 64 - bits))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
              .select(group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(group, "_bucket")
              .orderBy(place, *([tie] if tie is not None else []))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (bucketed.join(starts, [group, "_bucket"])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_bucket", "_start"))
