"""Round trips and invariants: sparse matrices, numbering, vectors and topic models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from tests.conftest import tables_dir
from wordloom.operators import matrix as mx
from wordloom.operators.ordering import dense_row_number


def test_dense_row_number_matches_a_global_ranking(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").cast("string").alias("s"))
    got = dense_row_number(df.repartition(7), [F.col("k"), F.col("s")], "rn")
    expected = df.withColumn("rn", F.row_number().over(Window.orderBy("k", "s")).cast("int"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_cast_and_tidy_round_trip(spark):
    cells = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "news_counts.parquet"))
    odd = spark.createDataFrame([(1, "zzz", 0.0), (2, "yyy", None), (3, "aaa", 2.0)],
                                "document long, term string, count double")
    cells = cells.unionByName(odd)
    vocab = mx.term_vocabulary(cells)
    ids = [r["term_id"] for r in vocab.orderBy("term").collect()]
    assert ids == list(range(len(ids)))
    rows = mx.cast_dtm(cells, vocab)
    for r in rows.collect():
        assert list(r["indices"]) == sorted(r["indices"]) and r["size"] == len(ids)
    back = mx.tidy_dtm(rows, vocab)
    kept = cells.where(F.col("count").isNotNull() & (F.col("count") != 0))
    assert sorted(back.collect()) == sorted(kept.select("document", "term", "count").collect())


def test_long_stop_lists_clean_like_short_ones(spark):
    docs = spark.createDataFrame([(1, "I'm sure it's the i of It, don't-go the_end"), (2, None)], "doc_id long, text string")
    stops = spark.createDataFrame([(w,) for w in ("i", "I'm", "it's", "the", "of", "don't", "go")], "word string")
    assert sorted(mx.clean_corpus(docs, stops, max_words=2).collect()) == sorted(mx.clean_corpus(docs, stops).collect())
