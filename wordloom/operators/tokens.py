"""Word tokens, stop-word removal and n-grams.

Per-document work happens on arrays inside one row; tables are exploded only to
count or to join across documents. Arrays are exploded with the ``_outer``
generators and the empty rows filtered afterwards: a plain generator makes the
optimiser add a non-empty filter that repeats the tokenising regex. A stop list
of bounded size is written into the plan as a hash-set filter, so stop words
are removed inside each document's row (arrays) or token row; a longer list is
a broadcast anti join, or a shuffled one beyond the broadcast bound. Rebuilding
a document after a join is a group by ``doc_id`` on data that is already
partitioned by it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions import text as tx
from wordloom.sources.lexicons import bounded_broadcast, inline_stop_words, stop_set


def word_arrays(docs: DataFrame, *keep: str) -> DataFrame:
    """``(doc_id, words array<string>, *keep)``: lower-case words of each document."""
    return docs.select("doc_id", tx.words("text").alias("words"), *keep)


def tokenize(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence: ``(doc_id, pos, word, *keep)``; ``pos`` from 0."""
    return (word_arrays(docs, *keep)
            .select("doc_id", *keep, F.posexplode_outer("words").alias("pos", "word"))
            .where(F.col("pos").isNotNull())
            .select("doc_id", F.col("pos").cast("int").alias("pos"), "word", *keep))


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, word_col: str = "word",
                      custom: Iterable[str] = ()) -> DataFrame:
    """Tokens whose word is not a stop word (exact match); positions are kept."""
    inline = inline_stop_words(stop_words, custom)
    if inline is not None:
        word = F.col(word_col)
        return tokens.where(word.isNull() | ~word.isin(inline))
    stops = bounded_broadcast(stop_set(stop_words, custom).withColumnRenamed("word", "_stop"))
    return tokens.join(stops, tokens[word_col] == stops["_stop"], "left_anti")


def ordered_words(tokens: DataFrame, word_col: str = "word", out: str = "kept",
                  *keep: str) -> DataFrame:
    """Regroup exploded tokens into ``(doc_id, *keep, out array<string>)`` in ``pos`` order.

    A document's tokens are a bounded group (at most the words of one post), and
    the table is still partitioned by ``doc_id``, so this aggregate runs locally.
    """
    entries = F.array_sort(F.collect_list(F.struct("pos", F.col(word_col).alias("w"))))
    return (tokens.groupBy("doc_id", *keep)
            .agg(F.transform(entries, lambda e: e["w"]).alias(out)))


def stopless_words(text: str | Column, stop_list: list[str]) -> Column:
    """The lower-case words of ``text`` that are not in ``stop_list``, in order."""
    return F.filter(tx.words(text), lambda w: ~w.isin(stop_list))


def stopless_arrays(docs: DataFrame, stop_words: DataFrame,
                    custom: Iterable[str] = tx.CUSTOM_STOP_WORDS, *keep: str) -> DataFrame:
    """``(doc_id, *keep, kept array<string>)`` for documents with at least one non-stop word."""
    inline = inline_stop_words(stop_words, custom)
    if inline is not None:
        return docs.select("doc_id", *keep, stopless_words("text", inline).alias("kept")).where(F.size("kept") > 0)
    kept = remove_stop_words(tokenize(docs, *keep), stop_words, custom=custom)
    return ordered_words(kept, "word", "kept", *keep)


def stopless_documents(docs: DataFrame, stop_words: DataFrame,
                       custom: Iterable[str] = tx.CUSTOM_STOP_WORDS) -> DataFrame:
    """``(doc_id, nostop)``: each document's non-stop words joined by one space.

    Documents left with no word vanish.
    """
    return stopless_arrays(docs, stop_words, custom).select(
        "doc_id", F.array_join("kept", " ").alias("nostop"))


def ngrams_stop_before(docs: DataFrame, stop_words: DataFrame,
                       custom: Iterable[str] = tx.CUSTOM_STOP_WORDS) -> DataFrame:
    """Adjacent pairs of the stop-word-free word sequence: ``(doc_id, pos, ngram)``.

    ``pos`` counts over the remaining words, so a pair may bridge a removed word.
    """
    arr = stopless_arrays(docs, stop_words, custom)
    return (arr.select("doc_id", F.posexplode_outer(tx.bigrams("kept")).alias("pos", "pair"))
            .where(F.col("pos").isNotNull())
            .select("doc_id", F.col("pos").cast("int").alias("pos"),
                    F.concat_ws(" ", "pair.first", "pair.second").alias("ngram")))


def bigram_tokens(docs: DataFrame) -> DataFrame:
    """All adjacent word pairs of each full document: ``(doc_id, pos, first, second)``."""
    return (word_arrays(docs)
            .select("doc_id", F.posexplode_outer(tx.bigrams("words")).alias("pos", "pair"))
            .where(F.col("pos").isNotNull())
            .select("doc_id", F.col("pos").cast("int").alias("pos"),
                    F.col("pair.first").alias("first"), F.col("pair.second").alias("second")))


def ngrams_stop_after(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Adjacent pairs of the full text, dropped when either word is a stop word.

    ``(doc_id, pos, ngram, first, second)`` with ``pos`` the first word's position.
    A bounded stop list drops the pairs inside each document's array, before
    anything is exploded; a longer one is joined against the exploded pairs.
    """
    inline = inline_stop_words(stop_words)
    if inline is not None:
        numbered = F.transform(tx.bigrams("words"), lambda p, i: F.struct(
            i.alias("pos"), p["first"].alias("first"), p["second"].alias("second")))
        kept = F.filter(numbered, lambda p: ~p["first"].isin(inline) & ~p["second"].isin(inline))
        pairs = (word_arrays(docs).select("doc_id", F.explode_outer(kept).alias("p"))
                 .where(F.col("p").isNotNull())
                 .select("doc_id", F.col("p.pos").cast("int").alias("pos"),
                         F.col("p.first").alias("first"), F.col("p.second").alias("second")))
    else:
        pairs = bigram_tokens(docs)
        pairs = remove_stop_words(pairs, stop_words, word_col="first")
        pairs = remove_stop_words(pairs, stop_words, word_col="second")
    return pairs.select("doc_id", "pos", F.concat_ws(" ", "first", "second").alias("ngram"),
                        "first", "second")
