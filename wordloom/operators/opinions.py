"""What positive and negative posts say: telling words, opinions of entities, and a classifier.

A post's class comes from the polarity lexicon. The words of a post are gathered once,
with a mark on those that the lexicon lists, and all later steps read that table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.entities import phrase_spans
from wordloom.operators.sentiment import polarity_flags
from wordloom.operators.tagging import segment_sentences
from wordloom.operators.tokens import remove_stop_words
from wordloom.sources.lexicons import bounded_broadcast

WORD_FEATURES = 1 << 18
# One text in ten is held out from the model whose accuracy is measured.
HELD_OUT_PARTS = 10


def classed_words(tokens: DataFrame, sentiment_words: DataFrame, *keep: str) -> DataFrame:
    """``(doc_id, *keep, overall_class, words)``: each document's class and its different words.

    ``words`` are ``(word, listed)``; ``listed`` tells whether the polarity lexicon has the word.
    The class is that of :func:`wordloom.operators.sentiment.document_sentiment`.
    """
    flags = bounded_broadcast(polarity_flags(sentiment_words).withColumn("listed", F.lit(True)))
    score = F.count_if(F.coalesce("is_positive", F.lit(False))) - F.count_if(F.coalesce("is_negative", F.lit(False)))
    word = F.struct("word", F.coalesce("listed", F.lit(False)).alias("listed"))
    return (tokens.join(flags, "word", "left").groupBy("doc_id", *keep)
            .agg(score.alias("score"), F.collect_set(word).alias("words"))
            .select("doc_id", *keep, F.when(F.col("score") > 0, "positive").when(F.col("score") < 0, "negative")
                    .otherwise("neutral").alias("overall_class"), "words"))


def class_sizes(classed: DataFrame) -> tuple[int, int]:
    """The numbers of positive and negative documents."""
    return tuple(classed.agg(*[F.count_if(F.col("overall_class") == c) for c in ("positive", "negative")]).first())


def class_keywords(classed: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(word, positive_posts, negative_posts, score, in_lexicon)`` of the result of ``classed_words``.

    ``score`` is the log odds ratio of a word between positive and negative documents over
    its standard error, with half a document added to every count. It is above 0 for words
    of positive documents and near 0 for rare ones. Neutral documents and stop words take no part.
    """
    n_positive, n_negative = class_sizes(classed)
    said = classed.where("overall_class != 'neutral'").select("overall_class", F.inline("words"))
    counts = said.groupBy("word", "listed").agg(
        F.count_if(F.col("overall_class") == "positive").alias("positive_posts"),
        F.count_if(F.col("overall_class") == "negative").alias("negative_posts"))
    p, q = F.col("positive_posts") + 0.5, F.col("negative_posts") + 0.5
    without_p, without_q = F.lit(n_positive + 1.0) - p, F.lit(n_negative + 1.0) - q
    score = F.ln(p * without_q / (q * without_p)) / F.sqrt(1 / p + 1 / without_p + 1 / q + 1 / without_q)
    return remove_stop_words(counts, stop_words).select(
        "word", "positive_posts", "negative_posts", score.alias("score"), F.col("listed").alias("in_lexicon"))


def entity_sentiment(docs: DataFrame, entity_phrases: DataFrame, sentiment_words: DataFrame) -> DataFrame:
    """``(phrase, entity, sentences, positive, negative, score)``: the tone of the sentences that mention a phrase.

    Words inside a mention have no tone, so a name such as Hope adds nothing. A sentence
    counts once for each different phrase in it. ``score`` runs from -1 to 1 and is null
    where no sentence holds a polarity word.
    """
    sentences = segment_sentences(docs).select(F.struct("doc_id", "sentence_id").alias("doc_id"), F.col("sentence").alias("text"))
    found = phrase_spans(sentences, entity_phrases)
    phrases = F.array_distinct(F.transform(F.filter("_spans", lambda s: s["n"] > 0), lambda s: F.struct(
        F.array_join(F.transform(F.slice("_t", s["pos"] + 1, s["n"]), lambda t: t["term"]), " ").alias("phrase"), s["entity"].alias("entity"))))
    free = F.flatten(F.transform("_spans", lambda s: F.transform(
        F.slice("_t", s["after"] + 1, s["pos"] - s["after"]), lambda t: F.lower(t["term"]))))
    # The phrases travel on one row of their own, not on every word's. Sentences without any give no
    # rows; a filter on the spans would find them all a second time.
    no_word, no_phrases = F.lit(None).cast("string"), F.lit(None).cast("array<struct<phrase:string,entity:string>>")
    parts = F.concat(F.array(F.struct(no_word.alias("word"), phrases.alias("phrases"))),
                     F.transform(free, lambda w: F.struct(w.alias("word"), no_phrases.alias("phrases"))))
    flags = bounded_broadcast(polarity_flags(sentiment_words))
    judged = (found.select("doc_id", F.inline_outer(F.when(F.size("_spans") > 1, parts))).where("word IS NOT NULL OR phrases IS NOT NULL").join(flags, "word", "left").groupBy("doc_id")
              .agg(F.first("phrases", ignorenulls=True).alias("phrases"),
                   *[F.count_if(F.coalesce(f"is_{c}", F.lit(False))).alias(c) for c in ("positive", "negative")]))
    totals = (judged.select(F.inline("phrases"), "positive", "negative").groupBy("phrase", "entity")
              .agg(F.count(F.lit(1)).alias("sentences"), F.sum("positive").alias("positive"), F.sum("negative").alias("negative")))
    return totals.withColumn("score", F.try_divide(
        (F.col("positive") - F.col("negative")).cast("double"), F.col("positive") + F.col("negative")))


@dataclass
class ToneClassifier:
    """A fitted classifier and its accuracy on held-out documents, null where none could be measured."""

    model: PipelineModel
    accuracy: float | None
    held_out: int

    def classify(self, documents: DataFrame) -> DataFrame:
        """``(doc_id, positive_probability, predicted_class)`` of ``(doc_id, words array<string>)``."""
        positive = vector_to_array("probability")[1]
        return self.model.transform(documents).select(
            "doc_id", positive.alias("positive_probability"),
            F.when(positive >= 0.5, "positive").otherwise("negative").alias("predicted_class"))


def _unlisted(classed: DataFrame) -> DataFrame:
    """The documents with only those of their words that the lexicon lacks."""
    others = F.transform(F.filter("words", lambda w: ~w["listed"]), lambda w: w["word"])
    return classed.withColumn("words", others)


def unclassed_documents(classed: DataFrame) -> DataFrame:
    """Documents of ``classed_words`` without any word of the polarity lexicon."""
    return _unlisted(classed.where(~F.exists("words", lambda w: w["listed"])))


def train_tone_classifier(classed: DataFrame, seed: int = 1234) -> ToneClassifier | None:
    """Learn how positive and negative documents read apart from their polarity words.

    ``classed`` is the result of ``classed_words``. Logistic regression learns from the
    presence of words, hashed to a fixed number of features, so the model's size does not
    grow with the vocabulary. Documents with the same words are held out together. The
    returned model learns from all documents. Without documents of both classes there is none.
    """
    labelled = _unlisted(classed.where("overall_class != 'neutral'")).select(
        "words", "overall_class", (F.col("overall_class") == "positive").cast("double").alias("label"),
        (F.pmod(F.xxhash64(F.array_sort("words"), F.lit(seed)), F.lit(HELD_OUT_PARTS)) == 0).alias("held_out"))
    if not all(class_sizes(labelled)):
        return None
    steps = Pipeline(stages=[HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_FEATURES, binary=True),
                             LogisticRegression(regParam=0.001, standardization=False, maxIter=30, tol=1e-4)])
    rest, held_out = labelled.where("NOT held_out"), labelled.where("held_out")
    n_held_out, accuracy = held_out.count(), None
    if n_held_out and all(class_sizes(rest)):
        right = (F.col("prediction") == F.col("label")).cast("double")
        accuracy = steps.fit(rest).transform(held_out).agg(F.avg(right)).first()[0]
    return ToneClassifier(steps.fit(labelled), accuracy, n_held_out)
