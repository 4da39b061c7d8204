"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Run on the smallest scale and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir
from wordloom.plans import analysis_queries as aq
from wordloom.plans import jobs
from wordloom.plans import matrix_queries as mq
from wordloom.plans import model_queries as md
from wordloom.plans import text_queries as tq
from wordloom.plans.reference_sql import reference_sql

QUERIES = {
    "corpus_subset": tq.corpus_subset,
    "read_corpus_csv": jobs.read_corpus_csv,
    "extend_stop_words": tq.extend_stop_words,
    "normalize_text": tq.normalize_text,
    "text_counts": tq.text_counts,
    "lexical_diversity": tq.lexical_diversity,
    "corpus_profile_job": jobs.corpus_profile_job,
    "tokenize_words": tq.tokenize_words,
    "remove_stop_words": tq.remove_stop_words,
    "stopless_documents": tq.stopless_documents,
    "ngrams_stop_before": tq.ngrams_stop_before,
    "ngrams_stop_after": tq.ngrams_stop_after,
    "bag_of_words": tq.bag_of_words,
    "top_words": tq.top_words,
    "top_words_per_doc": tq.top_words_per_doc,
    "word_cloud_weights": tq.word_cloud_weights,
    "category_order": tq.category_order,
    "user_top_words": tq.user_top_words,
    "approx_top_words": tq.approx_top_words,
    "keyword_job": jobs.keyword_job,
    "tf_idf_keywords": tq.tf_idf_keywords,
    "bigram_tf_idf": tq.bigram_tf_idf,
    "bigram_graph_job": jobs.bigram_graph_job,
    "bigram_graph_vertices": aq.bigram_graph_vertices,
    "lemmatize_tokens": aq.lemmatize_tokens,
    "lemmatize_documents": aq.lemmatize_documents,
    "segment_sentences": aq.segment_sentences,
    "tagging_job": jobs.tagging_job,
    "tag_frequency": aq.tag_frequency,
    "top_words_by_tag": aq.top_words_by_tag,
    "clean_corpus": mq.clean_corpus,
    "document_term_matrix": mq.document_term_matrix,
    "dtm_tf_idf": mq.dtm_tf_idf,
    "dtm_top_terms": mq.dtm_top_terms,
    "dtm_summary": mq.dtm_summary,
    "dtm_sample": mq.dtm_sample,
    "cast_dtm": jobs.cast_dtm,
    "tidy_dtm": mq.tidy_dtm,
    "dtm_vocabulary": mq.dtm_vocabulary,
    "load_word_vectors": jobs.load_word_vectors,
    "nearest_words": md.nearest_words,
    "neighbour_job": jobs.neighbour_job,
    "gazetteer_mentions": aq.gazetteer_mentions,
    "name_lexicon": aq.name_lexicon,
    "anonymization_job": jobs.anonymization_job,
    "find_names": aq.find_names,
    "emotion_counts": aq.emotion_counts,
    "emotion_profile": aq.emotion_profile,
    "sentiment_job": jobs.sentiment_job,
    "daily_sentiment_trend": aq.daily_sentiment_trend,
    "sentiment_by_language": aq.sentiment_by_language,
    "polarity_word_counts": aq.polarity_word_counts,
    "sentiment_matrix": aq.sentiment_matrix,
    "comparison_weights": aq.comparison_weights,
    "ingest_posts": jobs.ingest_posts,
}

SQL = reference_sql()
# Stream queries share their reference with the batch ingest; they are run in
# the streaming tests.
CASES = sorted(set(SQL) & set(QUERIES))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, name, folder):
    d = tables_dir(folder)
    actual = QUERIES[name](spark, d).toPandas()
    expected = duck(d).execute(SQL[name]).df()
    assert_same_rows(actual, expected)
    if folder == "sf0.001" and name not in ("corpus_subset",):
        assert len(actual) > 0
