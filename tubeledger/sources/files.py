"""File sources: JSON lines, optionally gzipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              min_partitions: int | None = None) -> DataFrame:
    """Read JSON lines; gzip files cannot be split, so spread them afterwards.

    With ``schema`` the files are parsed against it; without, Spark infers one.
    ``min_partitions`` repartitions the result so later stages get parallelism
    even when each gzip file lands in a single task.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if min_partitions:
        df = df.repartition(min_partitions)
    return df
