"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import prose, table
from wordloom.llm import queries


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d = (prose(seed, 300) for seed in range(4))
    given = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a), (4, b)]
    docs = table(spark, [(i, text, "en", "a", 0, "", "") for i, text in given])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(1, a), (2, b), (3, c), (0, d)])


OWN_NAMES = ("_counts _host _hash _kept _doc_id _position _row _dropped row key host counts failed hash kept dropped in_doc n position placed_id "
             "placed_source component_id fingerprint base_failed text_hash").split()


@pytest.mark.parametrize("n_rows", [40, 0])
def test_extra_columns_may_have_any_name(spark, n_rows):
    docs = table(spark, [(i, prose(i, 60), "en", "ab"[i % 2], 0, "", "") for i in range(40)]).where(F.col("doc_id") < n_rows)
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in OWN_NAMES})
    for stage in (corpus_pipeline.drop_bad_documents, corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_duplicates):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count() == n_rows
        assert all(r[name] == f"{name}{r['doc_id']}" for r in kept.collect() for name in OWN_NAMES)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == [*docs.columns, "mix_position"] and mixed.count() == n_rows
    assert corpus_pipeline.encode_documents(spark, mixed, "").count() == n_rows
