"""Mix document sources to target weights along a training schedule.

Every source gets a share of the token budget by its weight, and a curve that says when in
training it is wanted most.  Integrating the curve gives the source's cumulative demand; inverting
that demand turns a document's place in its source into a training position between 0 and 1.
Sorting by position gives the order to train in.
"""

from __future__ import annotations

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubeledger.llm.order import running_total
from tubeledger.sources.sinks import materialize
from tubeledger.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
# Relative demand at equally spaced times from the start to the end of training, given to the
# sources in turn: steady, fading out, and growing.
CURVES = ((1.0, 1.0), (1.5, 1.0, 0.5), (0.5, 1.0, 1.5))


def _position(demand: Column, curve: tuple[float, ...]) -> Column:
    """The time at which a curve has asked for the fraction ``demand`` of its whole.

    Between two knots the curve is a line, so the demand met since the knot is quadratic in time.
    """
    step = 1.0 / (len(curve) - 1)
    areas = [step * (a + b) / 2 for a, b in pairwise(curve)]
    whole = sum(areas)
    out = F.lit(1.0)
    for k, before in reversed(list(enumerate([0.0, *accumulate(areas)][:-1]))):
        rest = F.greatest(demand * whole - before, F.lit(0.0))
        start, slope = curve[k], (curve[k + 1] - curve[k]) / step
        root = start + F.sqrt(F.greatest(start * start + 2 * slope * rest, F.lit(0.0)))
        inside = F.when(rest > 0, 2 * rest / root).otherwise(0.0)
        out = F.when(demand * whole < before + areas[k], k * step + F.least(inside, F.lit(step))).otherwise(out)
    return out


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """One row per source: its size, turn, and the words the mix should take from it.

    Sources, in code-point order with null last, take ``weights`` in turn and share ``share``
    times all words.  None gets more than ``most`` times its own size; what it can't use is shared
    among the others by weight.  With sources ordered by the level at which they fill up, the
    common level is the highest that any source leaves to itself and those after it.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("full") / F.col("weight"), "turn")
    before = F.coalesce(F.sum("full").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy()
    return (sizes.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
            .withColumn("turn", F.row_number().over(turn) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int")))
            .withColumn("full", most * F.col("source_size"))
            .withColumn("budget", share * F.sum("source_size").over(whole))
            .withColumn("level", (F.col("budget") - before) / after)
            .withColumn("target", F.least("full", F.col("weight") * F.max("level").over(whole)))
            .select("source_key", "source_size", "turn", "target"))


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
        curves: tuple[tuple[float, ...], ...] = CURVES, seed: int = 7) -> DataFrame:
    """Which words of each document the mix takes, and when.

    Returns one row per document, in training order of its first use, with the documents' ``doc_id``
    and: ``size`` in words; its source's ``source_size`` and ``target``; ``taken``, the words the
    mix takes from it, repeats counted; ``text_key``, which tells apart documents of one id; and
    ``positions``, one training position for each time the document is used.

    A source's documents are used in a random but repeatable order, from the start again once all
    have been used.  The last document that a source's target reaches is cut there, so each source
    gives its target to the word.  Null texts and texts without words have size 0 and are never
    used.  A null source is a source of its own.  Repeated rows are separate documents.
    """
    sizes = materialize(documents.select(
        "doc_id", "source", F.concat(F.lit("s"), "source").alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("text_key"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")).fillna({"source_key": "null"}), "mix_sizes")
    targets = source_targets(sizes, weights, share, most)
    placed = (running_total(sizes.drop("source"), "source_key", "place", "size", "before", tie="doc_id")
              .join(targets, "source_key"))
    wanted = F.round("target").cast("long")
    rounds = F.sequence(F.lit(0), F.greatest(F.ceil(wanted / F.greatest("source_size", F.lit(1))) - 1, F.lit(0)).cast("int"))

    def start(k: Column) -> Column:
        return k * F.col("source_size") + F.col("before")

    used = F.filter(rounds, lambda k: (F.col("size") > 0) & (start(k) < wanted))
    taken = F.aggregate(used, F.lit(0).cast("long"),
                        lambda total, k: total + F.least(wanted - start(k), F.col("size")))

    def position(k: Column) -> Column:
        demand = start(k) / wanted
        out = _position(demand, curves[-1])
        for i, curve in enumerate(curves[:-1]):
            out = F.when(F.col("turn") % len(curves) == i, _position(demand, curve)).otherwise(out)
        return out

    return (placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "text_key",
                          F.transform(used, position).alias("positions"))
            .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id"))


def training_order(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents' rows, repeated and left out as ``mixed`` says, sorted by training position.

    Rows equal in ``doc_id`` and text are placed alike.  A document that is cut is kept whole.
    """
    keys = [F.coalesce(F.xxhash64("doc_id"), F.lit(0)).alias("__doc_key"), F.col("text_key").alias("__text_key")]
    when = (mixed.where(F.size("positions") > 0).select(*keys, "positions")
            .groupBy("__doc_key", "__text_key").agg(F.min("positions").alias("__positions")))
    return (documents.withColumns({"__doc_key": F.coalesce(F.xxhash64("doc_id"), F.lit(0)), "__text_key": F.xxhash64("text")})
            .join(when, ["__doc_key", "__text_key"])
            .withColumn("__position", F.explode("__positions"))
            .orderBy("__position", "__doc_key").select(*documents.columns))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents by source, 3 to 1 to 2 in turn, into one and a half times their words."""
    return mix(read_table(spark, base_dir, "documents"))
