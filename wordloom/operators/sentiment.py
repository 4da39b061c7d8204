"""Lexicon sentiment: emotion counts, polarity scores and comparison weights.

Lexicons are reduced to one row per word before the join, so a word listed
twice counts once, and then broadcast, so scoring a corpus never shuffles the
token stream; per-document sums run on data already partitioned by document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import text as tx
from wordloom.operators.tokens import remove_stop_words
from wordloom.sources.lexicons import bounded_broadcast


def polarity_flags(sentiment_words: DataFrame) -> DataFrame:
    """``(word, is_positive, is_negative)`` for every word of the polarity lexicon."""
    pol = sentiment_words.where(F.col("lexicon") == "polarity")
    return pol.groupBy("word").agg(
        F.max(F.col("sentiment") == "positive").alias("is_positive"),
        F.max(F.col("sentiment") == "negative").alias("is_negative"))


# The eight basic emotions of the emotion lexicon, one column each in a profile.
EMOTIONS = ("anger", "anticipation", "disgust", "fear", "joy", "sadness", "surprise", "trust")


def emotion_flags(sentiment_words: DataFrame, emotions=EMOTIONS) -> DataFrame:
    """``(word, <emotion>...)``: one row per emotion-lexicon word with a flag per emotion."""
    lex = sentiment_words.where((F.col("lexicon") == "emotion") & F.col("sentiment").isin(*emotions))
    return lex.groupBy("word").agg(*[F.max(F.col("sentiment") == e).alias(e) for e in emotions])


def emotion_profile(tokens: DataFrame, sentiment_words: DataFrame, emotions=EMOTIONS) -> DataFrame:
    """``(doc_id, <emotion>...)``: per document, occurrences of words of every emotion.

    One row per document with at least one word, zero where an emotion has no
    word. A word of several emotions counts for each. The lexicon is reduced to
    one flag row per word and broadcast, so the token stream never fans out.
    """
    flags = bounded_broadcast(emotion_flags(sentiment_words, emotions))
    return (tokens.join(flags, "word", "left").groupBy("doc_id")
            .agg(*[F.count_if(F.coalesce(F.col(e), F.lit(False))).alias(e) for e in emotions]))


def emotion_counts(tokens: DataFrame, sentiment_words: DataFrame, emotion: str = "joy") -> DataFrame:
    """``(doc_id, n)``: occurrences of words carrying ``emotion``; documents with none absent."""
    lex = (sentiment_words.where((F.col("lexicon") == "emotion") & (F.col("sentiment") == emotion))
           .select("word").distinct())
    return (tokens.join(bounded_broadcast(lex), "word")
            .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")))


def document_sentiment(tokens: DataFrame, sentiment_words: DataFrame, *keep: str) -> DataFrame:
    """``(doc_id, *keep, positive, negative, overall_score, overall_class)`` per document.

    Stop words stay; a word with both polarities counts for both; a document with
    words but no lexicon hit is ``neutral``.
    """
    flags = bounded_broadcast(polarity_flags(sentiment_words))
    scored = tokens.join(flags, "word", "left").groupBy("doc_id", *keep).agg(
        F.count_if(F.coalesce("is_positive", F.lit(False))).alias("positive"),
        F.count_if(F.coalesce("is_negative", F.lit(False))).alias("negative"))
    score = F.col("positive") - F.col("negative")
    return scored.select(
        "doc_id", *keep, "positive", "negative", score.alias("overall_score"),
        F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
        .alias("overall_class"))


def daily_sentiment_trend(scored: DataFrame) -> DataFrame:
    """``(day, positive, negative, neutral, mean_score)`` from per-post scores with ``created_at``."""
    return (scored.where(F.col("created_at").isNotNull())
            .groupBy(tx.utc_day("created_at").alias("day"))
            .agg(F.count_if(F.col("overall_class") == "positive").alias("positive"),
                 F.count_if(F.col("overall_class") == "negative").alias("negative"),
                 F.count_if(F.col("overall_class") == "neutral").alias("neutral"),
                 F.avg(F.col("overall_score").cast("double")).alias("mean_score")))


def sentiment_by_language(scored: DataFrame) -> DataFrame:
    """``(day, lang, positive, negative, neutral, mean_score)`` per day and language code.

    ``scored`` holds per-post scores with ``created_at`` and ``lang``. The code is
    trimmed and lower-cased (``EN`` and ``en`` are one language) and a missing code
    is its own group; posts without ``created_at`` are left out.
    """
    return (scored.where(F.col("created_at").isNotNull())
            .groupBy(tx.utc_day("created_at").alias("day"), F.lower(F.trim("lang")).alias("lang"))
            .agg(F.count_if(F.col("overall_class") == "positive").alias("positive"),
                 F.count_if(F.col("overall_class") == "negative").alias("negative"),
                 F.count_if(F.col("overall_class") == "neutral").alias("neutral"),
                 F.avg(F.col("overall_score").cast("double")).alias("mean_score")))


def polarity_word_counts(tokens: DataFrame, stop_words: DataFrame, sentiment_words: DataFrame,
                         polarity: str = "negative") -> DataFrame:
    """``(word, n)``: occurrences of non-stop words that carry ``polarity``."""
    lex = (sentiment_words.where((F.col("lexicon") == "polarity") & (F.col("sentiment") == polarity))
           .select("word").distinct())
    kept = remove_stop_words(tokens, stop_words)
    return (kept.join(bounded_broadcast(lex), "word")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def sentiment_matrix(tokens: DataFrame, sentiment_words: DataFrame) -> DataFrame:
    """``(word, positive, negative)``: word-by-polarity occurrence counts, zero-filled.

    Words are counted first (a partial aggregate), then matched to the lexicon,
    so the join sees one row per distinct word.
    """
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    flags = bounded_broadcast(polarity_flags(sentiment_words))
    return counts.join(flags, "word").select(
        "word",
        F.when(F.col("is_positive"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("positive"),
        F.when(F.col("is_negative"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("negative"))


def comparison_weights(matrix: DataFrame, max_words: int = 100) -> DataFrame:
    """``(word, sentiment, weight, rank)``: each word's excess share in its strongest polarity.

    ``share_g = count_g / column total``; ``weight = max_g(share_g - mean share)``
    and ``sentiment`` is that polarity (``negative`` on a tie); the ``max_words``
    heaviest words are kept, ties to the smaller word. The matrix has at most one
    row per lexicon word, so the whole-table windows below are bounded by the
    lexicon, not the corpus.
    """
    everything = Window.partitionBy()
    tot_p = F.sum("positive").over(everything)
    tot_n = F.sum("negative").over(everything)
    sp = F.when(tot_p > 0, F.col("positive") / tot_p).otherwise(F.lit(0.0))
    sn = F.when(tot_n > 0, F.col("negative") / tot_n).otherwise(F.lit(0.0))
    shares = matrix.select("word", sp.alias("sp"), sn.alias("sn"))
    mean = (F.col("sp") + F.col("sn")) / 2
    ex_p = F.col("sp") - mean
    ex_n = F.col("sn") - mean
    weighted = shares.select(
        "word",
        F.when(ex_p > ex_n, "positive").otherwise("negative").alias("sentiment"),
        F.greatest(ex_p, ex_n).alias("weight"))
    w = Window.orderBy(F.col("weight").desc(), F.col("word"))
    return (weighted.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= max_words))
