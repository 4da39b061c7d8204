"""TF-IDF weighting of document-term counts.

Document frequency comes from an aggregate by term joined back to the counts; a
window by term would send every occurrence of the commonest word to one task.
The join of counts to document frequencies is keyed by term, so its hottest key
is the commonest word: adaptive execution splits that skewed partition (the
document-frequency side has one row per term) instead of leaving it to one task.
Each task of the join holds only its terms' frequencies and never sorts the counts.
Counts that bring each document's total need no window by document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.config import checkpoint_dir
from wordloom.operators.tokens import word_arrays
from wordloom.sources.lexicons import bounded_broadcast


def tf_idf(counts: DataFrame, n_docs: int | Column, doc_col: str = "doc_id",
           term_col: str = "word", count_col: str = "n", log_base: float = math.e,
           frequencies: DataFrame | None = None) -> DataFrame:
    """Add ``tf``, ``idf`` and ``tf_idf`` to ``(doc, term, n)`` counts.

    ``tf = n / total n of the document``, ``idf = log(n_docs / df)`` in ``log_base``,
    where ``df`` is the number of documents containing the term. ``n_docs`` is a
    number or a one-value column such as a scalar subquery. When ``counts`` holds only
    part of the documents, ``frequencies`` gives ``(term, _df)`` of the whole corpus.
    A column ``doc_total`` of ``counts`` is taken as the document's total.
    """
    df_terms = frequencies if frequencies is not None else counts.groupBy(term_col).agg(F.count(F.lit(1)).alias("_df"))
    doc_total = F.col("doc_total") if "doc_total" in counts.columns else F.sum(count_col).over(Window.partitionBy(doc_col))
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    idf = F.log(n.cast("double") / F.col("_df"))
    if log_base != math.e:
        idf = idf / F.lit(math.log(log_base))
    return (counts.withColumn("tf", F.col(count_col) / doc_total)
            .join(df_terms.hint("shuffle_hash"), term_col)
            .withColumn("idf", idf)
            .withColumn("tf_idf", F.col("tf") * F.col("idf"))
            .drop("_df", "doc_total"))


def keyword_scores(bag: DataFrame) -> DataFrame:
    """``(doc_id, word, n, tf, idf, tf_idf)`` with natural-log IDF.

    ``N`` is the number of documents with at least one word, a scalar subquery
    that Spark runs once inside the same query.
    """
    n_docs = bag.select(F.count_distinct("doc_id")).scalar()
    return tf_idf(bag, n_docs).select("doc_id", "word", "n", "tf", "idf", "tf_idf")


def keyword_scores_of(bag: DataFrame, docs: DataFrame) -> DataFrame:
    """``keyword_scores`` over all of ``docs`` for a ``bag`` that holds some of them.

    Document frequencies are counted for the bag's words only, so just those words'
    counts are stored, however large the corpus is. An empty word stands in every
    document that has words, and its frequency is the number of such documents.
    """
    every = F.array(F.lit(""))
    words = word_arrays(docs).select(F.explode_outer(
        F.when(F.size("words") > 0, F.concat(every, F.array_distinct("words")))).alias("word"))
    wanted = bag.select("word").union(bag.sparkSession.createDataFrame([("",)], "word string")).distinct()
    checkpoint_dir(bag.sparkSession)
    frequencies = (words.join(bounded_broadcast(wanted), "word", "left_semi")
                   .groupBy("word").agg(F.count(F.lit(1)).alias("_df")).checkpoint())
    n_docs = frequencies.where("word = ''").select("_df").scalar()
    return tf_idf(bag, n_docs, frequencies=frequencies).select("doc_id", "word", "n", "tf", "idf", "tf_idf")


def pair_counts(pairs: DataFrame) -> DataFrame:
    """``(doc_id, bigram, n)``: occurrences of each word pair ``(doc_id, ngram)`` per document."""
    return pairs.groupBy("doc_id", F.col("ngram").alias("bigram")).agg(F.count(F.lit(1)).alias("n"))


def pair_scores(counts: DataFrame) -> DataFrame:
    """``(doc_id, bigram, n, tf, idf, tf_idf)`` of pair counts ``(doc_id, bigram, n)``.

    Natural-log IDF with ``N`` the number of documents that have at least one
    pair, the same weighting as single-word keywords.
    """
    n_docs = counts.select(F.count_distinct("doc_id")).scalar()
    return (tf_idf(counts, n_docs, term_col="bigram")
            .select("doc_id", "bigram", "n", "tf", "idf", "tf_idf"))
