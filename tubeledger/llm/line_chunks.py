"""Remove passages of two or more lines that other documents, or the same one, already hold.

Each document is cut into chunks of lines at places that the lines themselves choose: a rolling hash
over the last lines decides whether a chunk ends.  An inserted or deleted line therefore moves only the
nearest boundaries, and a long copied passage falls into the same chunks wherever it stands.  Chunks that
recur are found first, at the cost of one row each.  Short passages, and the ends of long ones, are found by
comparing every two neighbouring lines of which at least one is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.llm.keys import KEY, keyed
from tubeledger.sources.sinks import materialize
from tubeledger.sources.tables import read_table

LINES_SEEN = 2
ONE_IN = 4
_TURN = 0x9E3779B97F4A7C15
_FULL = (1 << 64) - 1


def chunks(text: str) -> list[tuple[int, int]]:
    """Line ranges of a text's chunks, ends excluded; together they cover all lines.  Only a text of one line
    has a chunk of one line."""
    lines = text.split("\n")
    seen = [xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) for line in lines]
    rolling, out, start = 0, [], 0
    drop = pow(_TURN, LINES_SEEN, 1 << 64)
    for i, code in enumerate(seen):
        rolling = (rolling * _TURN + code) & _FULL
        if i >= LINES_SEEN:
            rolling = (rolling - seen[i - LINES_SEEN] * drop) & _FULL
        if i == len(lines) - 1 or (i > start and i < len(lines) - 2 and (rolling >> 32) % ONE_IN == 0):
            out.append((start, i + 1))
            start = i + 1
    return out


def chunk_ends(text: str, _: list[int] | None) -> dict[int, int]:
    """The end of each chunk of several lines, by its first line."""
    return {a: b for a, b in chunks(text) if b - a > 1}


def lines_in(text: str, starts: list[int] | None) -> set[int]:
    """The lines of the chunks with these first lines."""
    ends = chunk_ends(text, None) if starts else {}
    return {line for a in starts or [] for line in range(a, ends[a])}


def pair_ends(text: str, removed: list[int] | None) -> dict[int, int]:
    """The end of each pair of neighbouring lines that aren't both in removed chunks, by its first line."""
    gone = lines_in(text, removed)
    return {a: a + 2 for a in range(text.count("\n")) if a not in gone or a + 1 not in gone}


def _digests(ends_in: Callable[[str, list[int] | None], dict[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, key, text_key, text, removed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", *KEY, "text", "chunks")), strict=True):
                if not text:
                    continue
                lines = text.split("\n")
                rows += [(doc, key, text_key, a, xxhash.xxh3_64_intdigest("\n".join(lines[a:b]).encode("utf-8", "surrogatepass")) - (1 << 63))
                         for a, b in ends_in(text, removed).items() if any(line.strip() for line in lines[a:b])]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [batch.schema.field("doc_id").type, *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", *KEY, "line", "digest"])

    return run


def _texts(ends_in: Callable[[str, list[int] | None], dict[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"digest": [], "passage": []}
            for text, removed, wanted in zip(*(batch.column(c).to_pylist() for c in ("text", "chunks", "wanted")), strict=True):
                ends, lines = ends_in(text, removed), text.split("\n")
                for item in wanted:
                    out["digest"].append(item["digest"])
                    out["passage"].append("\n".join(lines[item["line"]:ends[item["line"]]]))
            yield pa.RecordBatch.from_arrays([pa.array(out["digest"], pa.int64()), pa.array(out["passage"], pa.string())], ["digest", "passage"])

    return run


def _repeated(plain: DataFrame, ends_in: Callable[[str, list[int] | None], dict[int, int]], name: str) -> DataFrame:
    """Per document the first lines of those passages, out of the ones that ``ends_in`` names, that stand
    elsewhere before it, as a column called ``name``."""
    id_type = plain.schema["doc_id"].dataType.simpleString()
    found = materialize(plain.mapInArrow(_digests(ends_in), f"doc_id {id_type}, __doc_key long, __text_key long, line long, digest long"), f"line_{name}")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *KEY, "line")
    repeated = found.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    copies = materialize(found.join(repeated, "digest").withColumn("is_first", place.eqNullSafe(F.col("first"))).drop("first"), f"repeated_{name}")
    wanted = copies.groupBy(*KEY).agg(F.collect_set(F.struct("line", "digest")).alias("wanted"))
    same = (plain.select("text", "chunks", *KEY).join(wanted, KEY).select("text", "chunks", "wanted")
            .mapInArrow(_texts(ends_in), "digest long, passage string").groupBy("digest", "passage").agg(F.lit(1).alias("one"))
            .groupBy("digest").agg(F.count("*").alias("texts")).where("texts = 1").select("digest"))
    return materialize(copies.where(~F.col("is_first")).join(same, "digest").groupBy(*KEY).agg(F.collect_set("line").alias(name)), f"removed_{name}")


def _without(texts: pa.Array, removed_chunks: pa.Array, removed_pairs: pa.Array) -> pa.Array:
    out = []
    for text, chunk_starts, pair_starts in zip(texts.to_pylist(), removed_chunks.to_pylist(), removed_pairs.to_pylist(), strict=True):
        lines = text.split("\n") if text is not None else []
        gone = lines_in(text, chunk_starts) | {line for a in pair_starts or [] for line in (a, a + 1)}
        if gone:
            text = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        out.append({"text": text, "lines": len(lines), "removed": len(gone)})
    return pa.array(out, pa.struct([("text", pa.string()), ("lines", pa.int32()), ("removed", pa.int32())]))


def remove_repeated_chunks(documents: DataFrame, name: str = "cleaned") -> DataFrame:
    """The documents' columns and a struct called ``name``, in place of any column of that name: the ``text`` left, its ``lines`` before, and
    how many were ``removed``.

    A line is removed if it and a neighbour, not both blank, also stand next to each other at an earlier
    place, by ``doc_id`` and line; ids that are null come last.  So every passage of two or more lines goes
    from all places but its first.  Passages count as the same only if their bytes are: if texts that differ
    share a hash, all of them stay.  Rows equal in ``doc_id`` and text are treated alike.  Null and empty
    texts stay as they are.
    """
    plain = keyed(documents, "doc_id", "text")
    chunked = _repeated(plain.withColumn("chunks", F.lit(None).cast("array<long>")), chunk_ends, "chunks")
    paired = _repeated(plain.join(chunked, KEY, "left").select("doc_id", "text", *KEY, "chunks"), pair_ends, "pairs")
    removed = chunked.join(paired, KEY, "full").select(*KEY, F.col("chunks").alias("__chunks"), F.col("pairs").alias("__pairs"))
    # otherwise Spark may run it once for a filter on its result and again for the column
    without = F.arrow_udf(_without, "text string, lines int, removed int").asNondeterministic()
    return (keyed(documents, *documents.columns).join(removed, KEY, "left")
            .select(*[c for c in documents.columns if c != name], without("text", "__chunks", "__pairs").alias(name)))


def remove_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without passages of lines that stand elsewhere before it."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return (remove_repeated_chunks(documents)
            .select("doc_id", F.col("cleaned.lines").alias("n_lines"), F.col("cleaned.removed").alias("n_removed"), "cleaned.text"))
