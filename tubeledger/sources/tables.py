"""Scans of the warehouse's Parquet tables with their declared schemas.

Reading with the declared schema (instead of inferring it) keeps column types
stable across files and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubeledger import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table by name; known tables are read with their declared schema."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_catalog(spark: SparkSession, name_or_sql: str) -> DataFrame:
    """Scan a catalog table by name, or run a SQL query over catalog tables
    and views (anything containing a space is taken as SQL)."""
    text = name_or_sql.strip()
    return spark.sql(text) if " " in text else spark.table(text)
