"""Prepare the documents table for training, stage by stage.

Bad documents go first, then lines that many documents share, then near-duplicates.
What is left is mixed to target weights and encoded. Each stage's result is written
as Parquet to the shared folder and read again by the next, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.config import fresh_output_dir
from wordloom.llm import bpe, line_dedup, mixing, quality_rules, queries, simhash
from wordloom.llm.tokenizer_files import tokenizer_path


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that does."""
    return quality_rules.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; n_chars follows the text."""
    kept = line_dedup.drop_shared_lines(docs, queries.MIN_SHARED_LINE_DOCS)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id.

    Rows that share an id are told apart by their text, and rows without an id come last.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), "text")
    groups = simhash.near_duplicate_groups(rows, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_MAX_DISTANCE, doc_id="key")
    firsts = groups.select(F.col("component_id").alias("key")).distinct()
    return rows.dropDuplicates(["key"]).join(firsts.hint("shuffle_hash"), "key", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each with its place in an order that holds every source near its target share."""
    return mixing.mix_documents(docs, queries.MIX_BLOCK_ROWS, into="mix_position")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in the mix, its token ids and their number, and the text they decode to.

    Files are not read in the order of their names, so the mix is the order of ``mix_position``.
    """
    path = tokenizer_path(queries.WORD_TOKENIZER)
    encoded = bpe.encode_texts(docs, path).select("doc_id", "lang", "source", "mix_position", "token_ids")
    return bpe.decode_ids(encoded, path).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", drop_bad_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = queries.documents(spark, sf_dir)
    folder = fresh_output_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
