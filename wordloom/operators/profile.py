"""Text normalisation and per-document profiles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions import text as tx
from wordloom.operators.tokens import stopless_documents, stopless_words
from wordloom.sources.lexicons import inline_stop_words


def normalize_text(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, lower_text)``: squished white space and its lower case."""
    return (docs.select("doc_id", tx.squish("text").alias("text"))
            .withColumn("lower_text", F.lower("text")))


def text_counts(docs: DataFrame) -> DataFrame:
    """``(doc_id, nchar, word_count, eos_count)`` of the squished text."""
    s = tx.squish("text")
    return docs.select(
        "doc_id",
        F.length(s).cast("bigint").alias("nchar"),
        tx.word_count(s).alias("word_count"),
        tx.eos_count(s).alias("eos_count"),
    )


def lexical_diversity(docs: DataFrame) -> DataFrame:
    """``(doc_id, lexical_diversity)`` over the lower-case squished text."""
    return docs.select("doc_id", tx.lexical_diversity(F.lower(tx.squish("text"))).alias("lexical_diversity"))


def corpus_profile(docs: DataFrame, stop_words: DataFrame,
                   custom: Iterable[str] = tx.CUSTOM_STOP_WORDS) -> DataFrame:
    """Document profile: squished and lower text, stop-word-free text and counts.

    Only documents with at least one non-stop word have a row. With a stop list
    of bounded size every column, ``nostop`` included, comes from one projection
    of each document's row. A longer list goes through the token join and a
    regroup, joined back on ``doc_id``.
    """
    base = (docs.where(F.col("text").isNotNull())
            .select("doc_id", tx.squish("text").alias("text"))
            .select(
                "doc_id", "text",
                F.lower("text").alias("lower_text"),
                F.length("text").cast("bigint").alias("nchar"),
                tx.word_count("text").alias("word_count"),
                tx.eos_count("text").alias("eos_count"),
                tx.lexical_diversity(F.lower("text")).alias("lexical_diversity"),
            ))
    columns = ["doc_id", "text", "lower_text", "nostop", "nchar", "word_count", "eos_count",
               "lexical_diversity"]
    inline = inline_stop_words(stop_words, custom)
    if inline is not None:
        kept = base.withColumn("_kept", stopless_words("text", inline)).where(F.size("_kept") > 0)
        return kept.withColumn("nostop", F.array_join("_kept", " ")).select(*columns)
    nostop = stopless_documents(docs, stop_words, custom)
    return (nostop.join(base, "doc_id")
            .select(*columns))
