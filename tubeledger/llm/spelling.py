"""Group the spelling variants of a corpus's words: words one inserted, deleted or replaced letter apart.

Two such words share their first or their last half, so only words with a common half are compared.  The
words of such a group are sorted and scanned once.  Rows of the edit matrix, against all words of the group
at a time, belong to a prefix: the next word keeps the rows of the letters it shares with the last one.
Each row holds only the three cells that can still lead to one edit, and only the words within one edit of
the prefix; a range of words whose prefix has no other word left is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubeledger.sources.sinks import materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
GROUP_WORDS = 10_000


def _count_words(least_letters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(f"{LETTERS}{{{least_letters},}}")
        for batch in batches:
            counts = Counter()
            for text in batch.column("text"):
                # only ASCII letters change case in bytes
                counts.update(runs.findall((text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return run


def count_words(documents: DataFrame, least_letters: int = 6, least_uses: int = 5) -> DataFrame:
    """``word, n`` for every maximal run of letters (A-Z in lower case) in the texts that has enough letters and uses.

    Null and empty texts add nothing.  Counts are added up per batch of documents before the shuffle.
    """
    return (documents.select("text").mapInArrow(_count_words(least_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses))


def near_in_group(words: list[str], shared: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the sorted, distinct ``words`` that has any, the places of those one edit away from it.

    All words have the same first ``shared`` letters (at least one) and lengths that differ by one at most.
    """
    lengths = np.array([len(w) for w in words])
    width = int(lengths.max())
    letters = np.zeros((len(words), width + 2), dtype=np.uint32)
    letters[:, :width] = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    same = letters[1:] == letters[:-1]
    common = np.concatenate(([0], np.where(same.all(axis=1), width, np.argmin(same, axis=1)))).tolist()
    start = np.ones(len(words), dtype=np.int8)
    # one row per letter after the shared ones: the words still near, and their edits when one letter
    # shorter than, as long as, and one letter longer than the prefix
    rows = [(np.arange(len(words)), start, start - 1, start)]
    for i, length in enumerate(lengths.tolist()):
        del rows[max(common[i] - shared, 0) + 1:]
        while True:
            near, shorter, equal, longer = rows[-1]
            depth = shared + len(rows) - 1
            if len(near) == 1:
                break
            if depth == length:
                edits = np.choose(lengths[near] - length + 1, (shorter, equal, longer))
                found = near[(edits <= 1) & (near != i)]
                if len(found):
                    yield i, found
                break
            letter, ahead = letters[i, depth], letters[near, depth - 1:depth + 2] if len(near) < len(words) else letters[:, depth - 1:depth + 2]
            wrong = ahead != letter
            shorter = np.minimum(shorter + wrong[:, 0], equal + 1)
            equal = np.minimum(np.minimum(equal + wrong[:, 1], longer + 1), shorter + 1)
            longer = np.minimum(longer + wrong[:, 2], equal + 1)
            kept = np.minimum(np.minimum(shorter, equal), longer) <= 1
            rows.append((near[kept], shorter[kept], equal[kept], longer[kept]))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each group, whose rows follow each other."""

    def found(group: tuple, rows: list[tuple]) -> Iterator[tuple[str, str, int]]:
        base, at_end, _, cell, blocks = group
        half = base - base // 2 if at_end else base // 2
        turn = slice(None, None, -1 if at_end else 1)
        rows = sorted((word[turn], n, block) for word, n, block in rows)
        words = [word for word, _, _ in rows]
        diagonal = cell // blocks == cell % blocks
        for i, places in near_in_group(words, half):
            word, _, block = rows[i]
            for j in places.tolist():
                other, n, other_block = rows[j]
                # each pair belongs to one group: by its shorter word, by its first half if that is common, and by its blocks
                if (min(len(word), len(other)) == base and (block != other_block or diagonal)
                        and not (at_end and word[:-(base // 2) - 1:-1] == other[:-(base // 2) - 1:-1])):
                    yield word[turn], other[turn], n

    def groups() -> Iterator[tuple[tuple, list[tuple]]]:
        last, rows = None, []
        for batch in batches:
            for base, at_end, half, cell, blocks, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                group = (base, at_end, half, cell, blocks)
                if group != last:
                    if len(rows) > 1:
                        yield last, rows
                    last, rows = group, []
                rows.append(tuple(row))
        if len(rows) > 1:
            yield last, rows

    out = []
    for group, rows in groups():
        out += found(group, rows)
        if len(out) >= 50_000:
            yield _pairs(out)
            out = []
    yield _pairs(out)


def _pairs(rows: list[tuple[str, str, int]]) -> pa.RecordBatch:
    words, near, counts = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(near, pa.string()), pa.array(counts, pa.int64())],
                                      ["word", "near", "near_n"])


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word, near, near_n`` for every two of the distinct ``words`` (``word, n``) one edit apart, in both directions.

    Words have two letters at least.  A group with more than ``group_words`` words is cut into blocks, and every two blocks are
    compared in a task of their own, so no group has to fit in one.
    """
    length = F.length("word")
    # the shorter word of a pair may be this one, or one letter shorter
    bases = words.withColumn("base", F.explode(F.array(length, length - 1))).where("base > 1")
    half = F.floor(F.col("base") / 2).cast("int")
    keys = bases.select("word", "n", "base", F.explode(F.array(
        F.struct(F.lit(False).alias("at_end"), F.left("word", half).alias("half")),
        F.struct(F.lit(True).alias("at_end"), F.right("word", F.col("base") - half).alias("half")))).alias("k")).select(
        "word", "n", "base", "k.*")
    group = ["base", "at_end", "half"]
    sizes = keys.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1").select(
        *group, F.ceil(F.col("size") / group_words).cast("int").alias("blocks"))
    placed = keys.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda j: F.least("block", j) * F.col("blocks") + F.greatest("block", j))
    cells = placed.select(*group, F.explode(others).alias("cell"), "blocks", "word", "n", "block")
    return (cells.repartition(*group, "cell").sortWithinPartitions(*group, "cell")
            .mapInArrow(_near_words, "word string, near string, near_n long"))


def spelling_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """Each of the ``words`` (``word, n``) with its usual spelling: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most used near word (ties: the least by code point) if it is used at least ``times`` times as
    often, else null.  ``root`` is reached by following forms to the last.  Each form is used ``times`` times as often as
    the word before, so a chain is short, and joins that double the steps reach its end.
    """
    words = materialize(words, "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    near = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.order") >= times * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.order")).alias("form_n"))).alias("f"))
        .select("word", "n", "n_near", "f.*"), "near_words")
    most = near.agg(F.max("n")).first()[0] or 1
    steps = near.where("form is not null").select("word", F.col("form").alias("root"))
    reached, longest = 1, len(np.base_repr(most, times))
    while reached < longest:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        reached *= 2
    return near.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
