"""Plan shape: stop lists are filters or broadcast joins, the token path stays in the JVM, filters reach the scan."""

from __future__ import annotations

from tests.conftest import tables_dir
from wordloom.operators import entities
from wordloom.plans import text_queries as tq
from wordloom.plans.corpus import docs, table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounded_stop_list_is_a_hash_set_filter_without_join(spark):
    for name in ("remove_stop_words", "stopless_documents"):
        text = plan(getattr(tq, name)(spark, tables_dir("sf0.001")))
        assert "INSET" in text and "Join" not in text
        assert text.count("Exchange") == 1


def test_long_stop_list_is_the_broadcast_side(spark, monkeypatch):
    from wordloom.sources import lexicons
    monkeypatch.setattr(lexicons, "MAX_INLINE_STOP_WORDS", 0)
    text = plan(tq.remove_stop_words(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text and "BuildRight" in text


def test_token_path_has_no_python(spark):
    for name in ("tokenize_words", "bag_of_words", "tf_idf_keywords", "stopless_documents"):
        text = plan(getattr(tq, name)(spark, tables_dir("sf0.001")))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_subset_filter_reaches_the_scan(spark):
    text = plan(tq.corpus_subset(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(post_id), LessThan(post_id," in text
    assert "ReadSchema: struct<post_id:bigint,text:string>" in text


def test_posts_are_deduplicated_with_one_exchange_and_a_partial_limit(spark):
    text = plan(tq.tokenize_words(spark, tables_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning(post_id") == 1
    assert "WindowGroupLimit" in text


def test_entity_tokens_are_found_once_per_post(spark):
    d = tables_dir("sf0.001")
    text = plan(entities.tag_entities(docs(spark, d), table(spark, d, "entity_phrases")))
    assert text.count("aggregate(") == 1
