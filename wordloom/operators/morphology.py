"""Stems and lemmas of corpus words.

Stems come from a per-word function run in Arrow batches, once per distinct word of
a batch, so the token stream is neither shuffled nor joined.
Lemma dictionaries are lexicons and are broadcast when their size allows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions import text as tx
from wordloom.functions.porter import stem_column
from wordloom.operators.tokens import ordered_words, remove_stop_words, tokenize
from wordloom.sources.lexicons import bounded_broadcast


def stem_tokens(tokens: DataFrame) -> DataFrame:
    """Add ``stem``: the Porter stem of ``word``."""
    return tokens.withColumn("stem", stem_column("word"))


def stem_documents(docs: DataFrame, stop_words: DataFrame,
                   custom: Iterable[str] = tx.CUSTOM_STOP_WORDS) -> DataFrame:
    """``(doc_id, stems)``: stop-word-free text with each word stemmed, order kept."""
    kept = remove_stop_words(tokenize(docs), stop_words, custom=custom)
    return (ordered_words(stem_tokens(kept), "stem", "stems_arr")
            .select("doc_id", F.array_join("stems_arr", " ").alias("stems")))


def lemma_dictionary(lemma_pairs: DataFrame) -> DataFrame:
    """One lemma per word: the smallest lemma in binary order when there are several."""
    return lemma_pairs.groupBy("word").agg(F.min("lemma").alias("_lemma"))


def lemmatize_tokens(tokens: DataFrame, lemma_pairs: DataFrame) -> DataFrame:
    """Add ``lemma``: the dictionary lemma of ``word``, or the word itself."""
    lemmas = bounded_broadcast(lemma_dictionary(lemma_pairs))
    return (tokens.join(lemmas, "word", "left")
            .withColumn("lemma", F.coalesce("_lemma", "word")).drop("_lemma")
            .select(*tokens.columns, "lemma"))


def lemmatize_documents(docs: DataFrame, stop_words: DataFrame, lemma_pairs: DataFrame,
                        custom: Iterable[str] = tx.CUSTOM_STOP_WORDS) -> DataFrame:
    """``(doc_id, lemmas)``: stop-word-free text with each word lemmatised, order kept."""
    kept = remove_stop_words(tokenize(docs), stop_words, custom=custom)
    return (ordered_words(lemmatize_tokens(kept, lemma_pairs), "lemma", "lemma_arr")
            .select("doc_id", F.array_join("lemma_arr", " ").alias("lemmas")))
