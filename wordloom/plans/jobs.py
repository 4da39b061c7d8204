"""Batch jobs that write their results as tables.

Every job reads the input tables from ``tables_dir`` and writes below
``out_dir``; without one it takes a fresh folder under the session's output root
(see :mod:`wordloom.config`). A job returns its main table read back from
storage, and writes side tables next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.config import fresh_output_dir
from wordloom.operators import embeddings as em
from wordloom.operators import entities as en
from wordloom.operators import graph as gr
from wordloom.operators import ingest as ig
from wordloom.operators import matrix as mx
from wordloom.operators import profile as pf
from wordloom.operators import tagging as tg
from wordloom.operators import topics as tp
from wordloom.plans import analysis_queries as aq
from wordloom.plans import model_queries as mq
from wordloom.plans import text_queries as tq
from wordloom.plans.corpus import docs, table
from wordloom.operators.frequency import bag_of_words
from wordloom.operators.tokens import word_arrays
from wordloom.operators.weighting import keyword_scores
from wordloom.plans.output import write_table
from wordloom.sources.csv_corpus import read_corpus_csv as read_csv
from wordloom.sources.csv_corpus import write_corpus_csv
from wordloom.sources.posts import read_posts


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return (out_dir or fresh_output_dir(spark, job)).rstrip("/")


def keyword_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every word of every post by TF-IDF and write the keyword table.

    The bag of words is written first, with each post's number of words: the scores
    read it three times (the counts, document frequencies, the post count), and reading
    the stored table is cheaper than tokenising the corpus three times.
    """
    out = _out(spark, "keyword_job", out_dir)
    words = word_arrays(docs(spark, tables_dir)).withColumn("doc_total", F.size("words").cast("bigint"))
    bag = write_table(bag_of_words(words, "doc_total"), f"{out}/bag_of_words")
    return write_table(keyword_scores(bag), f"{out}/keywords")


def corpus_profile_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the document profile table: squished, lower and stop-word-free text plus counts."""
    out = _out(spark, "corpus_profile_job", out_dir)
    profile = pf.corpus_profile(docs(spark, tables_dir), table(spark, tables_dir, "stop_words"))
    return write_table(profile, f"{out}/document_profile")


def sentiment_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every post by polarity-word counts and write the sentiment table."""
    out = _out(spark, "sentiment_job", out_dir)
    return write_table(aq.document_sentiment(spark, tables_dir), f"{out}/sentiment")


def anonymization_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every post without stop words and with listed names replaced by their tag."""
    out = _out(spark, "anonymization_job", out_dir)
    return write_table(aq.anonymized_posts(spark, tables_dir), f"{out}/anonymized_posts")


def entity_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the token entity table and the per-post entity summaries."""
    out = _out(spark, "entity_job", out_dir)
    d = docs(spark, tables_dir)
    tagged = write_table(en.tag_entities(d, table(spark, tables_dir, "entity_phrases")),
                         f"{out}/token_entities")
    write_table(en.entity_summary(d, tagged), f"{out}/entity_summary")
    return tagged


def tagging_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the annotated token table and the upos and xpos frequency tables."""
    out = _out(spark, "tagging_job", out_dir)
    annotated = write_table(aq.annotated_tokens(spark, tables_dir), f"{out}/annotated_tokens")
    freq = tg.tag_frequency(annotated)
    write_table(freq.where(F.col("tag_kind") == "upos"), f"{out}/upos_frequency")
    write_table(freq.where(F.col("tag_kind") == "xpos"), f"{out}/xpos_frequency")
    return annotated


def bigram_graph_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the word-pair graph: the edge table and its vertex table."""
    out = _out(spark, "bigram_graph_job", out_dir)
    edges = write_table(gr.bigram_edges(docs(spark, tables_dir), table(spark, tables_dir, "stop_words")),
                        f"{out}/edges")
    write_table(gr.bigram_vertices(edges), f"{out}/vertices")
    return edges


def load_word_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the vector file; write the vector table and the quarantine of bad lines."""
    out = _out(spark, "load_word_vectors", out_dir)
    vectors, quarantine = mq.word_vectors(spark, tables_dir)
    write_table(quarantine, f"{out}/quarantine")
    return write_table(vectors, f"{out}/vectors")


def neighbour_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the vectors (quarantining bad lines) and write every query word's neighbours."""
    out = _out(spark, "neighbour_job", out_dir)
    vectors = load_word_vectors(spark, tables_dir, f"{out}/vectors")
    neighbours = em.nearest_words(vectors, table(spark, tables_dir, "query_words"), 10)
    return write_table(neighbours, f"{out}/neighbours")


def topic_model_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the eight-topic model, save it, and write topic-term and document-topic tables."""
    out = _out(spark, "topic_model_job", out_dir)
    tm = mq.news_topic_model(spark, tables_dir)
    tm.model.write().overwrite().save(f"{out}/lda_model")
    tm.vectorizer.write().overwrite().save(f"{out}/vectorizer")
    write_table(tp.document_topics(tm), f"{out}/document_topics")
    return write_table(tp.topic_term_weights(tm), f"{out}/topic_terms")


def cast_dtm(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the news vocabulary and return the count matrix as sparse rows."""
    out = _out(spark, "cast_dtm", out_dir)
    cells = table(spark, tables_dir, "news_counts")
    vocab = write_table(mx.term_vocabulary(cells), f"{out}/vocabulary")
    return write_table(mx.cast_dtm(cells, vocab), f"{out}/rows")


def ingest_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw posts: write the clean post table and the quarantine."""
    out = _out(spark, "ingest_posts", out_dir)
    raw = read_posts(spark, f"{tables_dir.rstrip('/')}/posts.parquet")
    return run_ingest(spark, raw, out)


def run_ingest(spark: SparkSession, delivered: DataFrame, out_dir: str,
               previous_state: str | None = None) -> DataFrame:
    """Merge ``delivered`` rows into the state at ``previous_state`` and write the tables.

    ``out_dir`` receives ``state`` (every current row), ``clean`` and
    ``quarantine``. Running again on the same rows, or on the rows appended
    since, with the previous state gives the same tables as one run over all rows.
    """
    prev = spark.read.parquet(previous_state) if previous_state else None
    state = write_table(ig.merge_current(prev, delivered), f"{out_dir}/state")
    write_table(ig.quarantined_posts(state), f"{out_dir}/quarantine")
    return write_table(ig.clean_posts(state), f"{out_dir}/clean")


def read_corpus_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every post row as a headered CSV, then read it back as a document table."""
    out = _out(spark, "read_corpus_csv", out_dir)
    posts = read_posts(spark, f"{tables_dir.rstrip('/')}/posts.parquet")
    write_corpus_csv(posts.select(F.col("post_id").alias("doc_id"), "text"), f"{out}/csv")
    return read_csv(spark, f"{out}/csv")
