"""Spread documents over shards of near equal size through fixed virtual slots.

A document's slot depends on its id alone.  Shards are made of whole slots, and the table that says
which shard holds which slot is small, stored and versioned.  Rebalancing or adding shards edits that
table; documents of slots that stay are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubeledger.session import new_location
from tubeledger.sources.sinks import materialize
from tubeledger.sources.tables import read_table

SLOTS = 4096
ROW_BYTES = 16


def sized(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Per document: bytes of its text (null: none) plus a fixed share per row, its text's checksum
    and its virtual slot.  Documents without an id share the slot of the null id by their text."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(slots))
        .cast("int").alias("virtual_slot"))


def slot_sizes(rows: DataFrame) -> DataFrame:
    """Bytes and rows of each virtual slot that has any."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def slot_map(sizes: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the map: from the largest slot down, each goes to the shard with fewest bytes.

    One row holds all slots while they are dealt; there are only as many as virtual slots.
    """
    loads = F.array_repeat(F.lit(0).cast("long"), shards)
    start = F.struct(loads.alias("loads"), F.expr("cast(array() as array<int>)").alias("shards"))

    def deal(so_far, slot):
        lightest = F.array_position(so_far["loads"], F.array_min(so_far["loads"])).cast("int") - 1
        return F.struct(
            F.transform(so_far["loads"], lambda load, i: F.when(i == lightest, load + slot["bytes"]).otherwise(load)).alias("loads"),
            F.concat(so_far["shards"], F.array(lightest)).alias("shards"))

    row = F.struct(F.col("bytes"), F.col("rows"), F.col("virtual_slot"))
    return (sizes.groupBy().agg(F.sort_array(F.collect_list(row), asc=False).alias("slots"))
            .withColumn("owners", F.aggregate("slots", start, deal, lambda end: end["shards"]))
            .select(F.explode(F.arrays_zip("slots", "owners")).alias("x"))
            .select(F.lit(1).alias("version"), "x.slots.virtual_slot", F.col("x.owners").alias("shard"),
                    "x.slots.bytes", "x.slots.rows"))


def add_shard(current: DataFrame) -> DataFrame:
    """The next version of a map, with one more shard.

    Every shard gives up small slots until it holds no more than its new share; they go to the new
    shard and nothing else moves.
    """
    everything = Window.partitionBy()
    shards = F.max("shard").over(everything) + 1
    kept = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
    return (current.withColumns({"_new": shards, "_share": F.sum("bytes").over(everything) / (shards + 1)})
            .withColumn("_kept", kept)
            .withColumn("shard", F.when(F.col("_kept") > F.col("_share"), F.col("_new")).otherwise(F.col("shard")).cast("int"))
            .withColumn("version", F.col("version") + 1)
            .select("version", "virtual_slot", "shard", "bytes", "rows"))


def save_map(current: DataFrame, path: str) -> DataFrame:
    """Store a version of the map beside the earlier ones and return it as stored."""
    version = current.select("version").head()
    target = f"{path.rstrip('/')}/version-{version[0] if version else 1:06d}"
    current.coalesce(1).write.mode("overwrite").parquet(target)
    return current.sparkSession.read.schema(current.schema).parquet(target)


def assign(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Give each sized document its shard and its gapless place within the shard.

    A shard's places are counted slot by slot, so no task has to hold a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = current.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (rows.join(F.broadcast(starts), "virtual_slot")  # as many rows as virtual slots
            .withColumn("slot", F.col("_start") + F.row_number().over(within) - 1).drop("_start"))


def shard_documents(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """Put all documents into shards of near equal bytes; the slot map is stored in the shared folder."""
    rows = materialize(sized(read_table(spark, base_dir, "documents")), "shard_sizes")
    current = save_map(slot_map(slot_sizes(rows), shards), new_location(spark, "slot_maps"))
    return assign(rows, current).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
