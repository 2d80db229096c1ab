"""Readers and writers: Parquet tables, JSON lines, CSV, JDBC and API fetches."""

from tubeledger.sources.tables import read_catalog, read_table, table_path
from tubeledger.sources.files import read_json
from tubeledger.sources.sinks import (
    materialize, overwrite_table, publish_view, publish_mart, write_new_version,
)

__all__ = [
    "read_catalog", "read_table", "table_path", "read_json",
    "materialize", "overwrite_table", "publish_view", "publish_mart", "write_new_version",
]
