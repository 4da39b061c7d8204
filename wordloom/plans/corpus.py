"""Loading the inputs every corpus query starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.sources.lexicons import read_table
from wordloom.sources.posts import corpus, read_posts


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_posts(spark, f"{tables_dir.rstrip('/')}/posts.parquet")


def docs(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Current row of every post as ``(doc_id, text, *extra)``."""
    return corpus(posts(spark, tables_dir), *extra)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)
