"""The side tables that jobs write next to the table they return."""

from __future__ import annotations

import pytest
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir
from wordloom.plans import jobs
from wordloom.plans.reference_sql import reference_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tagging_job_writes_both_tag_frequencies(spark, scratch, folder):
    d = tables_dir(folder)
    jobs.tagging_job(spark, d, scratch)
    expected = duck(d).execute(reference_sql()["tag_frequency"]).df()
    for kind in ("upos", "xpos"):
        written = spark.read.parquet(f"{scratch}/{kind}_frequency").toPandas()
        assert_same_rows(written, expected[expected["tag_kind"] == kind])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_entity_job_writes_a_summary_for_every_post(spark, scratch, folder):
    d = tables_dir(folder)
    found: dict[int, list[str]] = {}
    for row in jobs.entity_job(spark, d, scratch).orderBy("doc_id", "pos").collect():
        if row["entity"] != "O":
            found.setdefault(row["doc_id"], []).append(f"{row['term']}/{row['entity']}")
    posts = {row["post_id"] for row in spark.read.parquet(f"{d}/posts.parquet").select("post_id").collect()}
    summaries = spark.read.parquet(f"{scratch}/entity_summary").collect()
    assert found
    assert len(summaries) == len(posts)
    assert {row["doc_id"]: row["summary"] for row in summaries} == {p: ", ".join(found.get(p, [])) for p in posts}


def test_vector_job_quarantines_the_lines_that_it_does_not_load(spark, scratch):
    d = tables_dir("odd")
    loaded = jobs.load_word_vectors(spark, d, scratch).count()
    assert loaded + spark.read.parquet(f"{scratch}/quarantine").count() == spark.read.parquet(f"{d}/word_vectors.parquet").count()


def test_topic_job_saves_a_model_that_gives_the_tables_it_writes(spark, scratch):
    weights = jobs.topic_model_job(spark, tables_dir("sf0.001"), scratch)
    model = LocalLDAModel.load(f"{scratch}/lda_model")
    terms = CountVectorizerModel.load(f"{scratch}/vectorizer").vocabulary
    assert weights.count() == len(terms) * model.getK()
    heaviest = model.describeTopics(1).orderBy("topic").collect()
    beta = {(row["topic"], row["term"]): row["beta"] for row in weights.collect()}
    for row in heaviest:
        assert beta[row["topic"] + 1, terms[row["termIndices"][0]]] == pytest.approx(row["termWeights"][0])
    shares = spark.read.parquet(f"{scratch}/document_topics").groupBy("document").agg(F.count("topic").alias("n"), F.sum("gamma").alias("total"))
    for row in shares.collect():
        assert row["n"] == model.getK() and row["total"] == pytest.approx(1)
