"""A key for documents that also holds for null and repeated ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["__doc_key", "__text_key"]


def keyed(documents: DataFrame, *columns: str) -> DataFrame:
    """The named columns and the two hashes in ``KEY``, of the id and of the text.

    Rows that are equal in both are copies of one document and are treated alike.
    """
    return documents.select(*columns, F.coalesce(F.xxhash64("doc_id"), F.lit(0)).alias("__doc_key"),
                            F.xxhash64("text").alias("__text_key"))
