"""Lasting tables that each run builds on.

A warehouse is a folder.  Every load writes a whole new version of a table to a location of its own,
since Spark can't overwrite a table it is reading.  One small table, ``versions``, says which locations
are current.  A load appends its row group there last, as a single file, so a run that stops earlier
leaves all tables as they were.  One run at a time may write to a warehouse.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger import schemas

_VERSIONS = "version long, table_name string, path string"


def files_under(spark: SparkSession, path: str) -> DataFrame:
    """``path, length, modificationTime`` of every file at or below ``path``; no rows when nothing is there."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, length long, modificationTime timestamp")
    return files.select("path", "length", "modificationTime")


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short name for the present files at ``paths``.  It changes when a file is added, removed or rewritten."""
    total = None
    for path in paths:
        one = files_under(spark, path)
        total = one if total is None else total.unionByName(one)
    state = total.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha256(f"{paths} {state[0]} {state[1]}".encode()).hexdigest()[:16]


def current_paths(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """Location of each table's current version; empty before the first load."""
    path = f"{warehouse.rstrip('/')}/versions"
    if files_under(spark, path).isEmpty():
        return {}
    versions = spark.read.schema(_VERSIONS).parquet(path)
    latest = versions.where(F.col("version") == versions.agg(F.max("version")).scalar())
    return {r.table_name: r.path for r in latest.collect()}


def current_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Scans of the current versions by table name; empty before the first load."""
    tables = {}
    for name, path in current_paths(spark, warehouse).items():
        reader = spark.read
        if name in schemas.TABLES:
            reader = reader.schema(schemas.TABLES[name])
        tables[name] = reader.parquet(path)
    return tables


def make_current(spark: SparkSession, warehouse: str, paths: dict[str, str]) -> None:
    """Name ``paths`` the current versions of their tables, all at once; other tables keep theirs."""
    path = f"{warehouse.rstrip('/')}/versions"
    current = current_paths(spark, warehouse)
    version = 1
    if current:
        version += spark.read.schema(_VERSIONS).parquet(path).agg(F.max("version")).first()[0]
    rows = [(version, name, where) for name, where in sorted({**current, **paths}.items())]
    spark.createDataFrame(rows, _VERSIONS).coalesce(1).write.mode("append").parquet(path)
