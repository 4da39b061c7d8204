"""Likely misspellings: unknown words one edit away from a commoner dictionary word.

Two words one edit apart become equal when at most one character is deleted from each.
So every word is joined on itself and on its forms with one character left out, which
finds all pairs without comparing each unknown word with the whole dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.sources.lexicons import bounded_broadcast

MIN_CHARACTERS = 5


def _shortened(words: DataFrame, word: str, place: str, character: str) -> DataFrame:
    """``words`` with a row for each ``form``: the word itself, and without the ``character`` at ``place``."""
    left_out = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.struct(
        F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))).alias("form"),
        i.alias(place), F.substring(word, i, F.lit(1)).alias(character)))
    whole = F.struct(F.col(word).alias("form"), F.lit(None).cast("int").alias(place), F.lit(None).cast("string").alias(character))
    return words.select("*", F.inline(F.concat(F.array(whole), left_out)))


def corrections(counts: DataFrame, lemma_pairs: DataFrame) -> DataFrame:
    """``(word, n, correction, correction_n)`` for words ``(word, n)`` that look misspelt.

    A word is known if it is a word or a lemma of ``lemma_pairs``. Each unknown word goes
    with the commonest known word that occurs more often and is one edit away: a character
    inserted, deleted, replaced or swapped with its neighbour. Ties go to the smaller word.
    Only words of at least five characters, all letters, take part. ``counts`` is read twice.
    """
    dictionary = lemma_pairs.select(F.explode(F.array("word", "lemma")).alias("word")).where(F.col("word").isNotNull()).distinct()
    letters = counts.where(F.col("word").rlike(rf"\A[\p{{L}}\p{{M}}]{{{MIN_CHARACTERS},}}+\z"))
    known = letters.join(bounded_broadcast(dictionary), "word", "left_semi").select(F.col("word").alias("correction"), F.col("n").alias("correction_n"))
    # Longer words have no correction, and their forms would take space in the square of their length.
    longest = known.agg(F.max(F.length("correction"))).first()[0] or 0
    unknown = letters.where(F.length("word") <= longest + 1).join(bounded_broadcast(dictionary), "word", "left_anti")
    right = bounded_broadcast(_shortened(known, "correction", "j", "b"))
    apart = F.abs(F.col("i") - F.col("j"))
    one_edit = F.col("i").isNull() | F.col("j").isNull() | (apart == 0) | ((apart == 1) & (F.col("a") == F.col("b")))
    best = F.min(F.struct((-F.col("correction_n")).alias("rank"), "correction"))
    return (_shortened(unknown, "word", "i", "a").join(right, "form").where(one_edit & (F.col("correction_n") > F.col("n")))
            .groupBy("word", "n").agg(best.alias("best"))
            .select("word", "n", F.col("best.correction").alias("correction"), (-F.col("best.rank")).alias("correction_n")))
