"""Queries of (spark, tables_dir) that apply the operators to the whole documents table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.config import checkpoint_dir
from wordloom.llm import (bpe, importance, license_scan, line_dedup, private_data, quality_rules, simhash,
                          source_audit, substring_dedup, token_counts, url_filter)
from wordloom.llm.tokenizer_files import tokenizer_path

MIN_SHARED_LINE_DOCS = 10
SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE = 3, 2
REPEAT_WINDOW_WORDS = 50
TOKEN_LIMIT = 1024
MIX_BLOCK_ROWS = 64
MIN_TERM_DOCS = 10
SAMPLE_PERCENT, SAMPLE_MIN_WORDS = 5, 20
#: Host, path and verdict: which sections of which sites to read.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per licence notice found in a document, with its containment and place in words."""
    found = license_scan.add_notices(documents(spark, tables_dir).select("doc_id", "text"))
    # The outer form, since the filter that Spark derives from the other would scan every text twice.
    return found.select("doc_id", F.inline_outer("notices")).where(F.col("notice").isNotNull())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, given how its host's documents do."""
    checkpoint_dir(spark)
    counted = (documents(spark, tables_dir).select("doc_id", "source", quality_rules.count_for_rules("text").alias("c"))
               .checkpoint())
    hosts = quality_rules.host_verdicts(counted.withColumn("failed", quality_rules.rule_failed("c")), "source", "failed")
    return (quality_rules.judge_counts(counted, hosts, "source", "c")
            .select("doc_id", "c.n_words", "c.word_chars", "c.n_symbols", "c.n_dup_lines", "c.n_repeat_words",
                    "base_failed", "kept"))


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a digest of the four base kinds."""
    found = private_data.add_private_spans(documents(spark, tables_dir).select("doc_id", "text"), into="found")
    base = ("email", "ip", "card", "phone")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, sha256(private_data.spans_as_text(of_kinds(*base))).alias("base_sha256"),
                        private_data.spans_as_text(F.col("found")).alias("spans"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as a count and two digests."""
    path = tokenizer_path(WORD_TOKENIZER)
    encoded = bpe.encode_texts(documents(spark, tables_dir).select("doc_id", "text"), path).select("doc_id", "token_ids")
    decoded = bpe.decode_ids(encoded, path)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          sha256(F.array_join("token_ids", " ")).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(documents(spark, tables_dir), SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that a document before it holds as well."""
    kept = substring_dedup.remove_repeats(documents(spark, tables_dir), REPEAT_WINDOW_WORDS)
    return kept.select("doc_id", "n_words", "n_removed", sha256(F.col("kept_text")).alias("kept_sha256"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many documents share."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs, MIN_SHARED_LINE_DOCS)
    return kept.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and where a token budget would cut it."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    counted = token_counts.add_token_ends(docs, tokenizer_path(BYTE_TOKENIZER))
    n_tokens = token_counts.token_count("token_ends")
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"),
                          (n_tokens > TOKEN_LIMIT).alias("over_limit"),
                          token_counts.bytes_within("token_ends", TOKEN_LIMIT).alias("limit_bytes"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the longest rule that fits them, and whether the page may be read."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return url_filter.judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and its rank in a sample drawn by it."""
    target = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return importance.resample(documents(spark, tables_dir), target, SAMPLE_PERCENT, SAMPLE_MIN_WORDS)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source is from the others of its language, and the words that set it apart."""
    return source_audit.source_divergence(documents(spark, tables_dir), MIN_TERM_DOCS)
