"""Steps whose work must stay where the documents lie, and the long way round that gives the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from wordloom.operators import entities, matrix
from wordloom.operators.frequency import bag_of_words
from wordloom.operators.tokens import word_arrays
from wordloom.operators.weighting import keyword_scores
from wordloom.plans.corpus import docs, table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows(df) -> list:
    return sorted(map(repr, df.collect()))


def test_scores_do_not_sort_the_counts(spark):
    d = docs(spark, tables_dir("sf0.001"))
    words = word_arrays(d).withColumn("doc_total", F.size("words").cast("bigint"))
    scores = keyword_scores(bag_of_words(words, "doc_total").localCheckpoint())
    assert "Window" not in plan(scores) and "SortMergeJoin" not in plan(scores)
    assert scores.where("abs(tf_idf - tf * idf) > 1e-12").isEmpty() and scores.groupBy("doc_id").agg(F.sum("tf").alias("s")).where("abs(s - 1) > 1e-9").isEmpty()
    stop_words = table(spark, tables_dir("sf0.001"), "stop_words")
    counts = matrix.document_term_matrix(d, stop_words, totals=True)
    assert rows(matrix.dtm_tf_idf(counts, 900)) == rows(matrix.dtm_tf_idf(counts.drop("doc_total"), 900))


def test_phrases_are_found_within_each_row(spark, monkeypatch):
    d = spark.createDataFrame([(1, "Erin read the Apache License, Apache"), (2, None), (3, ""), (4, "the New York Times of New York")], "doc_id long, text string")
    phrases = spark.createDataFrame([("Erin", "PER"), ("Apache License", "MISC"), ("New York", "LOC"), ("New York Times", "ORG")], "phrase string, entity string")
    found = entities.tagged_documents(d, phrases)
    assert "Exchange" not in plan(found) and "Generate" not in plan(found)
    monkeypatch.setattr(entities, "MAX_INLINE_FIRST_WORDS", 2)
    assert rows(entities.tagged_documents(d, phrases)) == rows(found)
