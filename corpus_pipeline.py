"""Turn raw documents into token sequences for training a language model.

Each stage takes the documents that the one before it kept, as a table, and returns those it keeps; the
last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubeledger.llm.language import UNKNOWN, identified, learn_languages
from tubeledger.llm.line_chunks import remove_repeated_chunks
from tubeledger.llm.mixing import mix, training_order
from tubeledger.llm.pieces import encoded, model_bytes
from tubeledger.llm.shingle_join import one_of_each_group
from tubeledger.session import configure
from tubeledger.sources.sinks import materialize
from tubeledger.sources.tables import read_table


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill in missing languages and drop documents whose language can't be told: those without a text or a letter.

    The languages are learned from the documents' own labels, which stay as they are; without labels nothing changes.
    Repeated rows and empty tables are fine.
    """
    configure(spark)
    model = learn_languages(docs.select("text", "lang"))
    if not model.languages:
        return docs
    found = docs.withColumn("__language", identified("text", model)["lang_pred"]).where(F.col("__language") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "__language")).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep passages of lines that recur at their first place only; drop documents that this leaves without text.

    Null and empty texts hold no line to remove, so those documents stay.
    """
    configure(spark)
    cleaned = remove_repeated_chunks(docs, "__cleaned").where("__cleaned.removed = 0 or __cleaned.text rlike '[^ \\\\t\\\\r\\\\n]'")
    changed = {"text": F.col("__cleaned.text"), "n_chars": F.length("__cleaned.text").cast("long")}
    return cleaned.withColumns({c: x for c, x in changed.items() if c in docs.columns}).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; null and empty texts are like no other, so they stay."""
    configure(spark)
    return one_of_each_group(docs)


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their target shares, sorted by when to train."""
    configure(spark)
    return training_order(docs, mix(docs))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's language, source and piece ids: no ids for an empty text, null for a null one."""
    configure(spark)
    return (docs.select("doc_id", "lang", "source", encoded("text", model_bytes()).alias("x"))
            .select("doc_id", "lang", "source", F.size("x.tokens").alias("n_tokens"), "x.tokens"))


STAGES = [
    ("identify languages", with_known_language),
    ("remove repeated lines", without_repeated_passages),
    ("remove near copies", without_near_copies),
    ("mix sources", in_training_order),
    ("encode", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each one's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
