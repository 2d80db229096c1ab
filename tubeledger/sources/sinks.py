"""Sinks: replace a table, publish views and marts, write a new table version."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tubeledger.session import new_location, run_location

T = TypeVar("T")

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UNDER_WAY = "tubeledger.writes.underWay"  # kept in the session: how many such writes run, and its own setting
_OWN_CLEAN_UP = "tubeledger.writes.ownCleanUp"
_changing = Lock()


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    name: str | None = None) -> DataFrame:
    """Replace the table at ``path`` in full and return a scan of what was written.

    ``name`` also registers the written data as a temporary view.  The result
    reads the written files, so later steps do not recompute ``df``.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    written = df.sparkSession.read.format(fmt).load(path)
    if name:
        written.createOrReplaceTempView(name)
    return written


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_mart(df: DataFrame, path: str, name: str | None = None,
                 jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Rebuild a mart: overwrite it as files, and optionally in a database table.

    With ``jdbc_url`` the mart also replaces the table ``name`` (for example
    ``mart.mart_top_likes``) in the reporting database.
    """
    written = overwrite_table(df, path, name=(name or "").split(".")[-1] or None)
    if jdbc_url:
        if not name:
            raise ValueError("a database table name is needed to publish over JDBC")
        (written.write.mode("overwrite")
         .jdbc(jdbc_url, name, properties=dict(jdbc_properties or {})))
    return written


def write_new_version(df: DataFrame, *parts: str, fmt: str = "parquet") -> tuple[str, DataFrame]:
    """Write ``df`` to a fresh location under the shared folder.

    Spark cannot overwrite a table it is reading, so merges write each new
    version of a table to its own location.  Returns the path and a scan of it.
    """
    spark = df.sparkSession
    path = new_location(spark, *parts)
    df.write.format(fmt).save(path)
    return path, spark.read.format(fmt).load(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query in this block as soon as the query ends.

    Otherwise they stay until the driver's garbage collector finds them unused, so those of many steps
    pile up.  Meant for writes: a DataFrame that is run again would have to make its shuffles again.
    """
    def count(by: int) -> int:
        running = int(spark.conf.get(_UNDER_WAY, "0")) + by
        spark.conf.set(_UNDER_WAY, str(running))
        return running

    with _changing:
        if count(1) == 1:
            spark.conf.set(_OWN_CLEAN_UP, spark.conf.get(_CLEAN_UP, "false"))
            spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        with _changing:
            if count(-1) == 0:
                spark.conf.set(_CLEAN_UP, spark.conf.get(_OWN_CLEAN_UP))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result once to the shared folder and read it back.

    Used where one result feeds several parts of a plan that Spark cannot
    share (a scalar subquery and the main query, or several marts), so the
    input behind it is scanned once; it also cuts the lineage there, and the
    shuffle files behind it are deleted at once.
    """
    path = run_location(df.sparkSession, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Give a ``materialize`` whose tables are deleted when the block ends.

    For large steps on the way to a result.  What leaves the block must be written or fetched in it, since
    a DataFrame that still reads these tables fails afterwards.
    """
    made = []

    def write(df: DataFrame, label: str) -> DataFrame:
        path = run_location(spark, label)
        made.append(path)
        with shuffles_removed(spark):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield write
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run_concurrently(tasks: dict[str, Callable[[], T]], workers: int = 4) -> dict[str, T]:
    """Run independent write steps as concurrent Spark jobs and return their
    results by name.  Spark schedules jobs from several threads side by side,
    so small writes share the cluster instead of queueing."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
