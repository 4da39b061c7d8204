"""Lexicons: small lookup tables joined to the corpus.

Lexicons are broadcast to every task so the corpus side never shuffles for a
lookup. A broadcast is only safe for a table of bounded size, so
:func:`bounded_broadcast` checks the row count first and leaves a larger table to
a shuffled join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import CUSTOM_STOP_WORDS

# Largest lexicon (in rows) that is shipped to every task.
MAX_BROADCAST_ROWS = 2_000_000

# Largest stop list written into a plan as a hash-set filter; longer lists are joined.
MAX_INLINE_STOP_WORDS = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows of the lexicon, never the corpus.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def extend_stop_words(stop_words: DataFrame, custom: Iterable[str] = CUSTOM_STOP_WORDS,
                      label: str = "custom") -> DataFrame:
    """Append custom words labelled ``label`` to a stop list; nothing is deduplicated."""
    spark = stop_words.sparkSession
    extra = spark.createDataFrame([(w, label) for w in custom], "word string, lexicon string")
    return stop_words.select("word", "lexicon").unionByName(extra)


def stop_set(stop_words: DataFrame, custom: Iterable[str] = ()) -> DataFrame:
    """Distinct stop words ``(word)``, with optional custom words added."""
    words = stop_words.select("word")
    custom = list(custom)
    if custom:
        spark = stop_words.sparkSession
        words = words.unionByName(spark.createDataFrame([(w,) for w in custom], "word string"))
    return words.distinct()


def inline_stop_words(stop_words: DataFrame, custom: Iterable[str] = (),
                      max_words: int | None = None) -> list[str] | None:
    """The distinct non-null stop words as a list, or None when there are more than ``max_words``.

    A bounded list can be written into the plan: ``NOT word IN (...)`` becomes a
    hash-set lookup that filters each document's word array in its own row, with
    no join and no regrouping. The check reads at most ``max_words + 1`` rows
    (default ``MAX_INLINE_STOP_WORDS``).
    """
    max_words = MAX_INLINE_STOP_WORDS if max_words is None else max_words
    words = stop_set(stop_words, custom).where(F.col("word").isNotNull())
    rows = words.limit(max_words + 1).collect()
    if len(rows) > max_words:
        return None
    return sorted(r["word"] for r in rows)


def polarity_lexicon(sentiment_words: DataFrame) -> DataFrame:
    """Distinct ``(word, sentiment)`` rows of the polarity lexicon."""
    return (sentiment_words.where(F.col("lexicon") == "polarity")
            .select("word", "sentiment").distinct())


def name_lexicon(person_names: DataFrame) -> DataFrame:
    """One tag per lower-case person name: ``[FIRST_NAME]`` wins over ``[LAST_NAME]``."""
    return (person_names
            .groupBy(F.lower("name").alias("name"))
            .agg(F.max(F.col("kind") == "first").alias("_first"))
            .select("name", F.when(F.col("_first"), "[FIRST_NAME]")
                    .otherwise("[LAST_NAME]").alias("type")))
