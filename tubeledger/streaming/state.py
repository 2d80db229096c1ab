"""Change logs for streaming merges.

A stream keeps its per-key state (for example each video's first and last
landed record) in Spark's state store: a streaming aggregation keyed by the
merge key, run in update mode, emits after each micro-batch only the keys the
batch touched, with their complete aggregate.  ``foreachBatch`` writes those
rows to ``<root>/batch_id=<id>``.  The current value of a key is its row from
the highest batch id.

* Work and writes per batch are proportional to the batch, not the table.
* A batch executed again after a failure overwrites its own folder with the
  same rows (the state store hands it the same state), so each batch's merge
  is written exactly once.
* Stream progress and state live in the query's checkpoint location, in the
  session's shared checkpoint folder; a stopped stream resumes there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.sources.warehouse import files_under


class ChangeLog:
    """Rows emitted per micro-batch, keyed; the latest row per key wins."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def write_batch(self, rows: DataFrame, batch_id: int,
                    stamp: Callable[[DataFrame], DataFrame] | None = None) -> None:
        out = stamp(rows) if stamp else rows
        out.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def read(self) -> DataFrame | None:
        """Every logged row with its ``batch_id``, or None before the first batch."""
        return None if files_under(self.spark, self.root).isEmpty() else self.spark.read.parquet(self.root)

    def current(self) -> DataFrame | None:
        """The latest row of every key (by batch id), without ``batch_id``."""
        rows = self.read()
        if rows is None:
            return None
        values = F.struct(*[c for c in rows.columns if c not in self.keys and c != "batch_id"])
        return rows.groupBy(*self.keys).agg(F.max_by(values, "batch_id").alias("v")).select(*self.keys, "v.*")


def run_to_completion(updates: DataFrame, log: ChangeLog, checkpoint: str,
                      name: str | None = None,
                      stamp: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
    """Run a streaming aggregation in update mode over everything available
    now, logging each batch's updated keys; returns the current rows.

    Re-running with the same ``checkpoint`` resumes where the last run
    stopped; with no new input nothing is added.
    """
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(lambda rows, batch_id: log.write_batch(rows, batch_id, stamp))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return log.current()
