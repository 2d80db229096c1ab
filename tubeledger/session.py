"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall-clock for timestamp conversions, ANSI mode so that a
# malformed number stops a job instead of becoming NULL,
# adaptive execution for runtime join selection, partition coalescing and
# skew splitting.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Texts go to Python a few megabytes at a time: what is made of them there takes several times their room,
    # and Spark's own limit of 64 MB a batch is meant for more memory beside the heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


# Holds the temporary root of a local session, so that all sessions of a process share it.
_LOCAL_ROOT = "TUBELEDGER_LOCAL_ROOT"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs need and return the session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "tubeledger", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide root folder for written tables, intermediates and stream progress.

    This is the folder named by ``spark.checkpoint.dir``, the same one in every session, so that
    a later session finds what an earlier one wrote.  (Spark's own checkpoint folder is a
    subfolder that changes with each session.)  A local session that names none gets a temporary
    folder; on a cluster that would be a different disk on every machine, so it is an error there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if _LOCAL_ROOT not in os.environ:
        os.environ[_LOCAL_ROOT] = tempfile.mkdtemp(prefix="tubeledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.environ[_LOCAL_ROOT])
    return os.environ[_LOCAL_ROOT]


def table_location(spark: SparkSession, *parts: str) -> str:
    """The stable path of a named table under the shared folder; writing there
    replaces the earlier copy."""
    return "/".join([shared_dir(spark).rstrip("/"), *parts])


def new_location(spark: SparkSession, *parts: str) -> str:
    """A fresh, never used path under the shared folder for one written table."""
    return "/".join([shared_dir(spark).rstrip("/"), *parts, uuid.uuid4().hex])


def run_location(spark: SparkSession, *parts: str) -> str:
    """A fresh path for an intermediate result, under one folder per application, so that a
    storage rule can expire a finished run's intermediates together."""
    return new_location(spark, "intermediate", spark.sparkContext.applicationId, *parts)
