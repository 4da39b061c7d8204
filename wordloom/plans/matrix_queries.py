"""Document-term matrix queries over the posts and over the news count matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import matrix as mx
from wordloom.plans.corpus import docs, table
from wordloom.plans.output import stored


def _dtm(spark: SparkSession, tables_dir: str, totals: bool = False) -> tuple[DataFrame, Column]:
    """Counts of the post matrix and its number of rows (every post, with or without terms)."""
    d = docs(spark, tables_dir)
    counts = stored(mx.document_term_matrix(d, table(spark, tables_dir, "stop_words"), totals=totals))
    return counts, d.select(F.count(F.lit(1))).scalar()


def clean_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.clean_corpus(docs(spark, tables_dir), table(spark, tables_dir, "stop_words"))


def document_term_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.document_term_matrix(docs(spark, tables_dir), table(spark, tables_dir, "stop_words"))


def dtm_tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts, n_docs = _dtm(spark, tables_dir, totals=True)
    return mx.dtm_tf_idf(counts, n_docs)


def dtm_top_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each post's ``k`` heaviest terms by the log2 TF-IDF of the matrix, ties kept."""
    counts, n_docs = _dtm(spark, tables_dir, totals=True)
    return mx.top_terms_per_doc(mx.dtm_tf_idf(counts, n_docs), k)


def dtm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts, n_docs = _dtm(spark, tables_dir)
    return mx.dtm_summary(counts, n_docs)


def dtm_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.dtm_sample(_dtm(spark, tables_dir)[0])


def news_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "news_counts")


def dtm_vocabulary(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return mx.first_terms(news_counts(spark, tables_dir), k)


def news_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.term_vocabulary(news_counts(spark, tables_dir))


def tidy_dtm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast the news counts to sparse rows and turn them back into cells."""
    cells = news_counts(spark, tables_dir)
    vocab = mx.term_vocabulary(cells)
    rows = mx.cast_dtm(cells, vocab)
    return mx.tidy_dtm(rows, vocab).select("document", "term", F.col("count").cast("double"))
