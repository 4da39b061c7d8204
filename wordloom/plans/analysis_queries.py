"""Corpus queries: word graph, stems and lemmas, sentiment, entities and tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import entities as en
from wordloom.operators import graph as gr
from wordloom.operators import morphology as mo
from wordloom.operators import sentiment as se
from wordloom.operators import tagging as tg
from wordloom.operators.tokens import remove_stop_words as _remove_stop_words
from wordloom.operators.tokens import tokenize
from wordloom.plans.corpus import docs, table
from wordloom.sources.lexicons import name_lexicon as _name_lexicon


def bigram_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = gr.bigram_edges(docs(spark, tables_dir), table(spark, tables_dir, "stop_words"))
    return gr.bigram_vertices(edges)


def stem_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = _remove_stop_words(tokenize(docs(spark, tables_dir)), table(spark, tables_dir, "stop_words"))
    return mo.stem_tokens(toks).select("doc_id", "pos", "word", "stem")


def stem_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.stem_documents(docs(spark, tables_dir), table(spark, tables_dir, "stop_words"))


def lemmatize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = _remove_stop_words(tokenize(docs(spark, tables_dir)), table(spark, tables_dir, "stop_words"))
    return mo.lemmatize_tokens(toks, table(spark, tables_dir, "lemma_pairs"))


def lemmatize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.lemmatize_documents(docs(spark, tables_dir), table(spark, tables_dir, "stop_words"),
                                  table(spark, tables_dir, "lemma_pairs"))


def emotion_counts(spark: SparkSession, tables_dir: str, emotion: str = "joy") -> DataFrame:
    return se.emotion_counts(tokenize(docs(spark, tables_dir)),
                             table(spark, tables_dir, "sentiment_words"), emotion)


def emotion_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post, occurrences of words of each of the eight emotions, in one row."""
    return se.emotion_profile(tokenize(docs(spark, tables_dir)), table(spark, tables_dir, "sentiment_words"))


def document_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.document_sentiment(tokenize(docs(spark, tables_dir)), table(spark, tables_dir, "sentiment_words"))


def daily_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = tokenize(docs(spark, tables_dir, "created_at"), "created_at")
    scored = se.document_sentiment(toks, table(spark, tables_dir, "sentiment_words"), "created_at")
    return se.daily_sentiment_trend(scored)


def sentiment_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily positive, negative and neutral post counts per language code."""
    toks = tokenize(docs(spark, tables_dir, "created_at", "lang"), "created_at", "lang")
    scored = se.document_sentiment(toks, table(spark, tables_dir, "sentiment_words"), "created_at", "lang")
    return se.sentiment_by_language(scored)


def polarity_word_counts(spark: SparkSession, tables_dir: str, polarity: str = "negative") -> DataFrame:
    return se.polarity_word_counts(tokenize(docs(spark, tables_dir)), table(spark, tables_dir, "stop_words"),
                                   table(spark, tables_dir, "sentiment_words"), polarity)


def sentiment_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.sentiment_matrix(tokenize(docs(spark, tables_dir)), table(spark, tables_dir, "sentiment_words"))


def comparison_weights(spark: SparkSession, tables_dir: str, max_words: int = 100) -> DataFrame:
    return se.comparison_weights(sentiment_matrix(spark, tables_dir), max_words)


def gazetteer_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.gazetteer_mentions(docs(spark, tables_dir), table(spark, tables_dir, "countries"))


def name_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _name_lexicon(table(spark, tables_dir, "person_names"))


def find_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.find_names(docs(spark, tables_dir), table(spark, tables_dir, "person_names"))


def token_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.tag_entities(docs(spark, tables_dir), table(spark, tables_dir, "entity_phrases"))


def entity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.summarize_entities(en.tagged_documents(docs(spark, tables_dir), table(spark, tables_dir, "entity_phrases")))


def anonymized_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.anonymize_names(docs(spark, tables_dir), table(spark, tables_dir, "stop_words"),
                              table(spark, tables_dir, "person_names"))


def segment_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.segment_sentences(docs(spark, tables_dir))


def annotated_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.annotate(docs(spark, tables_dir), table(spark, tables_dir, "tag_lexicon"),
                       table(spark, tables_dir, "suffix_rules"))


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.tag_frequency(annotated_tokens(spark, tables_dir))


def top_words_by_tag(spark: SparkSession, tables_dir: str, tag: str = "ADJ") -> DataFrame:
    return tg.top_words_by_tag(annotated_tokens(spark, tables_dir), tag)
