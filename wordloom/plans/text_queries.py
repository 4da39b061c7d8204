"""Corpus queries over the post table: profiles, tokens, frequencies and TF-IDF.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import frequency as fq
from wordloom.operators import profile as pf
from wordloom.operators import tokens as tk
from wordloom.operators.weighting import keyword_scores_of, pair_counts, pair_scores
from wordloom.plans.corpus import docs, posts, table
from wordloom.plans.output import stored
from wordloom.sources.lexicons import extend_stop_words as _extend_stop_words

# Post ids below this cutoff form the small working subset of the corpus.
SUBSET_CUTOFF = 1099511628126
# Posts whose keywords are charted.
KEYWORD_CHART_CUTOFF = 1099511627804


def corpus_subset(spark: SparkSession, tables_dir: str, cutoff: int = SUBSET_CUTOFF) -> DataFrame:
    """Id and text of every post row with an id below ``cutoff``, repeats included."""
    return (posts(spark, tables_dir).where(F.col("post_id") < cutoff)
            .select(F.col("post_id").alias("doc_id"), "text"))


def extend_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop list with the custom words appended, labelled ``custom``."""
    return _extend_stop_words(table(spark, tables_dir, "stop_words"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.normalize_text(docs(spark, tables_dir))


def text_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.text_counts(docs(spark, tables_dir))


def lexical_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.lexical_diversity(docs(spark, tables_dir))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.tokenize(docs(spark, tables_dir))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.remove_stop_words(tk.tokenize(docs(spark, tables_dir)),
                                table(spark, tables_dir, "stop_words"))


def stopless_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.stopless_documents(docs(spark, tables_dir), table(spark, tables_dir, "stop_words"))


def ngrams_stop_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.ngrams_stop_before(docs(spark, tables_dir), table(spark, tables_dir, "stop_words"))


def ngrams_stop_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.ngrams_stop_after(docs(spark, tables_dir), table(spark, tables_dir, "stop_words"))


def bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fq.bag_of_words(tk.word_arrays(docs(spark, tables_dir)))


def top_words(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    return fq.top_words(tk.tokenize(docs(spark, tables_dir)), k)


def top_words_per_doc(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return fq.top_words_per_doc(tk.word_arrays(docs(spark, tables_dir)), k)


def word_cloud_weights(spark: SparkSession, tables_dir: str, min_count: int = 1) -> DataFrame:
    return fq.word_cloud_weights(tk.tokenize(docs(spark, tables_dir)),
                                 table(spark, tables_dir, "stop_words"), min_count)


def category_order(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return fq.category_order(tk.word_arrays(docs(spark, tables_dir)), k)


def user_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    toks = tk.tokenize(docs(spark, tables_dir, "user_handle"), "user_handle")
    return fq.user_top_words(toks, table(spark, tables_dir, "stop_words"), k)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fq.approx_vocabulary_size(tk.tokenize(docs(spark, tables_dir, "lang"), "lang"))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return fq.approx_top_words(tk.tokenize(docs(spark, tables_dir)), k)


def tf_idf_keywords(spark: SparkSession, tables_dir: str,
                    cutoff: int = KEYWORD_CHART_CUTOFF) -> DataFrame:
    """Scores of the chosen posts' words over the whole corpus, without stop words."""
    corpus = docs(spark, tables_dir)
    chosen = stored(fq.bag_of_words(tk.tokenize(corpus.where(F.col("doc_id") < cutoff))))
    return tk.remove_stop_words(keyword_scores_of(chosen, corpus), table(spark, tables_dir, "stop_words"))


def bigram_tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of each post's adjacent word pairs that hold no stop word."""
    pairs = tk.ngrams_stop_after(docs(spark, tables_dir), table(spark, tables_dir, "stop_words"))
    return pair_scores(stored(pair_counts(pairs)))
