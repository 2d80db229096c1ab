"""Identify the language of texts from known words, backing off to shorter and shorter character n-grams.

A word that the model knows counts by its log frequency in each language.  An unknown word counts by
its longest n-grams that are known: five characters, else four, down to one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.llm.words import SpanHashes, mix
from tubeledger.sources.sinks import materialize
from tubeledger.sources.tables import read_table

SAMPLE_DOCUMENTS = 8000  # of each language
TABLE_ROWS = 400_000
LONGEST = 5
SLAB_CHARS = 1 << 19
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass
class Lexicon:
    """Log frequencies per language of strings, by hash."""

    hashes: np.ndarray
    logs: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


def lexicon(strings: list[str], languages: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> Lexicon:
    """Counts of strings by language as smoothed log frequencies."""
    codes = code_points(strings)
    ends = np.cumsum([len(s) for s in strings], dtype=np.int64)
    starts = ends - np.diff(ends, prepend=0)
    hashes, row = np.unique(SpanHashes(mix(codes.astype(np.uint64)))(starts, ends), return_inverse=True)
    table = np.zeros((len(hashes), len(totals)))
    np.add.at(table, (row, languages), counts)
    # what a language has never shown is equally rare in all, so one with little text can't claim the others' words
    sizes = totals + 0.5 * len(hashes) + 1
    return Lexicon(hashes, np.log(table / sizes + 0.5 / sizes.max(initial=1)).astype(np.float32))


@dataclass
class LanguageModel:
    languages: list[str]
    words: Lexicon
    grams: dict[int, Lexicon] = field(default_factory=dict)

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the summed log frequencies, and the number of words."""
        texts = [t.lower() for t in texts]
        codes = code_points(texts)
        edge = np.zeros(len(codes) + 1, bool)
        bounds = np.cumsum([0, *map(len, texts)])
        edge[bounds] = True
        letter = letters()[codes]
        starts = np.flatnonzero(letter & (~np.r_[False, letter[:-1]][:len(codes)] | edge[:-1]))
        ends = np.flatnonzero(letter & (~np.r_[letter[1:], False][:len(codes)] | edge[1:])) + 1
        spans = SpanHashes(mix(codes.astype(np.uint64)))
        hashes, first, word = np.unique(spans(starts, ends), return_index=True, return_inverse=True)
        starts_once, ends_once = starts[first], ends[first]
        at, known = self.words.find(hashes)
        logs = np.zeros((len(hashes), len(self.languages)), np.float32)
        logs[known] = self.words.logs[at[known]]
        left = np.flatnonzero(~known)
        for n in range(LONGEST, 0, -1):
            room = np.maximum(ends_once[left] - starts_once[left] - n + 1, 0)
            owner = np.repeat(np.arange(len(left)), room)
            begin = starts_once[left][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(room) - room, room)
            at, known = self.grams[n].find(spans(begin, begin + n))
            found = np.bincount(owner[known], minlength=len(left))
            for k in range(len(self.languages)):
                total = np.bincount(owner[known], self.grams[n].logs[at[known], k], len(left))
                logs[left[found > 0], k] = total[found > 0] / found[found > 0]
            left = left[found == 0]
        text = np.searchsorted(bounds, starts, side="right") - 1
        total = np.column_stack([np.bincount(text, logs[word, k], len(texts)) for k in range(len(self.languages))]
                                or [np.zeros((len(texts), 0))])
        return total, np.bincount(text, minlength=len(texts))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Per text the likeliest language and its probability; ``und`` and 0 without letters."""
        names, sure = [], []
        at = 0
        while at < len(texts):
            to, chars = at, 0
            while to < len(texts) and (to == at or chars + len(texts[to]) <= SLAB_CHARS):
                chars += len(texts[to])
                to += 1
            total, words = self.scores(texts[at:to])
            if self.languages:
                odds = np.exp(total - total.max(1, keepdims=True))
                winner = total.argmax(1)
                names += [self.languages[w] if n else UNKNOWN for w, n in zip(winner, words, strict=True)]
                sure.append(np.where(words > 0, 1 / odds.sum(1), 0.0))
            else:
                names += [UNKNOWN] * (to - at)
                sure.append(np.zeros(to - at))
            at = to
        return names, np.concatenate(sure) if sure else np.zeros(0)


def learn_languages(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS, rows: int = TABLE_ROWS) -> LanguageModel:
    """Learn from the whole texts of about ``sample`` documents of each language, or all if it has fewer.

    Documents need a ``text`` and a ``lang``; copies of a text count once.  They are picked by a hash of their
    text, so runs agree.  Spark counts words and n-grams; the ``rows`` of each that are most frequent within
    their language are kept, which bounds the model's size.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("text").alias("code"))
    known = labelled.select("lang", "code").distinct().groupBy("lang").agg(F.count("*").alias("texts"))
    picked = (labelled.join(F.broadcast(known), "lang").where(F.col("code") / F.lit(2.0 ** 64) + 0.5 <= sample / F.col("texts"))
              .dropDuplicates(["lang", "code"]))
    words = materialize(picked.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("s"))
                        .groupBy("lang", "s").agg(F.count("*").alias("n")), "language_words")
    room = F.greatest(F.length("s") - F.col("size") + 1, F.lit(0))
    grams = (words.withColumn("size", F.explode(F.sequence(F.lit(1), F.lit(LONGEST)))).where(room > 0)
             .select("lang", "size", "n", F.explode(F.transform(
                 F.sequence(F.lit(1), room), lambda i: F.substring(F.col("s"), i, F.col("size")))).alias("s"))
             .groupBy("lang", "size", "s").agg(F.sum("n").alias("n")))
    totals = {(size, lang): n for size, lang, n in grams.groupBy("size", "lang").agg(F.sum("n")).collect()}
    totals |= {(0, lang): n for lang, n in words.groupBy("lang").agg(F.sum("n")).collect()}
    languages = sorted({lang for _, lang in totals})
    number = {lang: i for i, lang in enumerate(languages)}

    def build(table: pa.Table, size: int) -> Lexicon:
        total = np.array([totals.get((size, lang), 0) for lang in languages], float)
        return lexicon(table["s"].to_pylist(), np.array([number[x] for x in table["lang"].to_pylist()], int),
                       table["n"].to_numpy().astype(float), total)

    def most_frequent(table: DataFrame, *size: str) -> pa.Table:
        total = table.groupBy("lang", *size).agg(F.sum("n").alias("total"))
        return (table.join(F.broadcast(total), ["lang", *size]).orderBy(F.desc(F.col("n") / F.col("total")), "s", "lang", *size)
                .limit(rows).select(*table.columns).toArrow())

    kept = most_frequent(grams, "size")
    sizes = kept["size"].to_numpy()
    return LanguageModel(languages, build(most_frequent(words), 0),
                         {n: build(kept.filter(pa.array(sizes == n)), n) for n in range(1, LONGEST + 1)})


def identified(text: Column | str, model: LanguageModel) -> Column:
    """A struct column: ``lang_pred``, a language of the model, and ``score``, its probability.

    Null texts and texts without a letter give ``und`` and 0.  Whole texts are read.
    """
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, score = model.predict([t or "" for t in texts.to_pylist()])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])

    # otherwise Spark may run it once for a filter on the language and again for the column
    return predict.asNondeterministic()(text)


def in_part(modulus: int, remainder: int) -> Column:
    """Whether a document belongs to the part held out of training, by a checksum of its id."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return checksum % modulus == remainder


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language with a model learned on three quarters of the labelled ones."""
    documents = read_table(spark, base_dir, "documents")
    model = learn_languages(documents.where(~in_part(4, 2)).select("text", "lang"))
    return (documents.select("doc_id", in_part(4, 2).alias("held_out"), identified("text", model).alias("x"))
            .select("doc_id", "held_out", "x.lang_pred", "x.score"))
