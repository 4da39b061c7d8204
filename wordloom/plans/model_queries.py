"""Queries over the word-vector file and the news count matrix's topic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import embeddings as em
from wordloom.operators import topics as tp
from wordloom.plans.corpus import table
from wordloom.sources.vectors import read_vector_lines

# The word whose neighbours the single-target search returns by default.
DEFAULT_TARGET = "vaccine"


def word_vectors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(vectors, quarantine)`` parsed from the vector-line table."""
    lines = read_vector_lines(spark, f"{tables_dir.rstrip('/')}/word_vectors.parquet")
    return em.parse_vector_lines(lines)


def nearest_words(spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET,
                  k: int = 10) -> DataFrame:
    vectors, _ = word_vectors(spark, tables_dir)
    query = spark.createDataFrame([(target,)], "word string")
    return em.nearest_words(vectors, query, k).select("rank", "word", "similarity")


def neighbours(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    vectors, _ = word_vectors(spark, tables_dir)
    return em.nearest_words(vectors, table(spark, tables_dir, "query_words"), k)


def news_topic_model(spark: SparkSession, tables_dir: str) -> tp.TopicModel:
    return tp.fit_lda(table(spark, tables_dir, "news_counts"), k=8, seed=1234)


def lda_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the eight-topic model and describe each topic by its ten heaviest terms."""
    return tp.topic_summary(news_topic_model(spark, tables_dir), 10)


def topic_term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.topic_term_weights(news_topic_model(spark, tables_dir))


def document_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.document_topics(news_topic_model(spark, tables_dir)).select(
        "document", "topic", F.col("gamma").cast("double"))
