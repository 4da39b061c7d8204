"""Word frequencies, top-k lists and chart data.

Corpus-wide counts are hash aggregates with a map-side partial step, so a word
that holds a third of all tokens is pre-summed in every task before the shuffle.
Top-k with ties uses ``rank() <= k``; Spark plans a partial group limit before
the exchange, so even a corpus-wide ranking moves only k rows per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import text as tx
from wordloom.operators.ordering import dense_row_number
from wordloom.operators.tokens import remove_stop_words


def bag_of_words(tokens: DataFrame, *keep: str) -> DataFrame:
    """``(doc_id, word, n)``: occurrences of each word in each document.

    ``tokens`` is ``(doc_id, word)``, or ``(doc_id, words)`` with a row for each document. The
    latter is counted row by row, so a task's memory does not grow with its documents.
    ``keep`` names columns of the documents that follow.
    """
    if "words" in tokens.columns:
        bags = tx.with_word_counts(tokens.select("doc_id", "words", *keep), "words", "bag")
        return bags.select("doc_id", F.inline_outer("bag"), *keep).where(F.col("word").isNotNull())
    return tokens.groupBy("doc_id", "word", *keep).agg(F.count(F.lit(1)).alias("n"))


def word_counts(tokens: DataFrame, word_col: str = "word") -> DataFrame:
    """``(word, n)`` over the whole corpus."""
    return tokens.groupBy(word_col).agg(F.count(F.lit(1)).alias("n"))


def top_words(tokens: DataFrame, k: int = 15) -> DataFrame:
    """``(word, n, rank)`` for words ranked ``<= k`` by corpus count; ties kept."""
    w = Window.orderBy(F.col("n").desc())
    return (word_counts(tokens).withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k))


def top_words_per_doc(tokens: DataFrame, k: int = 10) -> DataFrame:
    """``(doc_id, word, n, rank)``: each document's top ``k`` words with ties.

    Takes the same tables as ``bag_of_words``; arrays are ranked row by row too.
    """
    if "words" in tokens.columns:
        bags = tx.with_word_counts(tokens.select("doc_id", "words"), "words", "bag")
        bags = bags.select("doc_id", "bag", F.sort_array(F.transform("bag", lambda b: b["n"]), asc=False).alias("_n"))
        top = F.transform(F.filter("bag", lambda b: b["n"] >= F.coalesce(F.get("_n", F.lit(k - 1)), F.lit(0))), lambda b: F.struct(
            b["word"].alias("word"), b["n"].alias("n"), F.array_position("_n", b["n"]).cast("int").alias("rank")))
        return bags.select("doc_id", F.inline_outer(top)).where(F.col("word").isNotNull())
    w = Window.partitionBy("doc_id").orderBy(F.col("n").desc())
    return (bag_of_words(tokens).withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k))


def word_cloud_weights(tokens: DataFrame, stop_words: DataFrame, min_count: int = 1) -> DataFrame:
    """``(word, n)`` of non-stop words seen more than ``min_count`` times."""
    return word_counts(remove_stop_words(tokens, stop_words)).where(F.col("n") > min_count)


def category_order(tokens: DataFrame, k: int = 10) -> DataFrame:
    """``(word, mean_n, ord)``: one axis order of the words of every post's top ``k``.

    ``mean_n`` is the word's mean per-post count over the posts where it ranks in
    the top ``k``; ``ord`` numbers words by ascending ``mean_n`` then word.
    """
    means = (top_words_per_doc(tokens, k).groupBy("word")
             .agg(F.avg(F.col("n").cast("double")).alias("mean_n")))
    return dense_row_number(means, [F.col("mean_n").asc(), F.col("word").asc()], "ord")


def user_top_words(tokens: DataFrame, stop_words: DataFrame, k: int = 10,
                   salt_buckets: int = 32) -> DataFrame:
    """``(user_handle, word, n, rank)``: each author's top ``k`` non-stop words, ties kept.

    One author may write a large share of the corpus. Counting by (author, word)
    is a partial aggregate, so the hot author is pre-summed per task. The
    per-author ranking then runs in two steps so no task holds a whole author:
    words are salted into ``salt_buckets`` groups per author, each group keeps
    its own top ``k`` with ties (every word of the final top ``k`` is in the top
    ``k`` of its group), and only those survivors are ranked per author.
    """
    counts = (remove_stop_words(tokens, stop_words)
              .groupBy("user_handle", "word").agg(F.count(F.lit(1)).alias("n")))
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("word"), F.lit(salt_buckets)))
    w1 = Window.partitionBy("user_handle", "_salt").orderBy(F.col("n").desc())
    survivors = salted.withColumn("_r", F.rank().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("user_handle").orderBy(F.col("n").desc())
    return (survivors.withColumn("rank", F.rank().over(w2).cast("int"))
            .where(F.col("rank") <= k)
            .select("user_handle", "word", "n", "rank"))


def approx_vocabulary_size(tokens_with_lang: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(lang, distinct_words)``: HyperLogLog++ distinct counts per language and overall.

    ``lang`` is trimmed and lower-cased (null is its own group); one extra row has
    lang ``all``. Without words there are no rows. Sketches are large enough for a relative
    standard deviation of ``rsd``. They merge map-side, so memory is fixed per group, and the
    total merges the languages' sketches instead of reading the words again.
    """
    sketch_bits = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    t = tokens_with_lang.withColumn("lang", F.lower(F.trim("lang")))
    sketches = t.groupBy("lang").agg(F.hll_sketch_agg("word", F.lit(sketch_bits)).alias("_sketch"))
    overall = sketches.agg(F.hll_union_agg("_sketch").alias("_sketch")).select(F.lit("all").alias("lang"), "_sketch")
    return (sketches.unionByName(overall)
            .select("lang", F.hll_sketch_estimate("_sketch").cast("bigint").alias("distinct_words"))
            .where("distinct_words > 0"))


def approx_top_words(tokens: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words ``(word, n)``, ties broken by the smaller word.

    Counts are exact, which is within any error bound an estimate may have. Memory
    stays bounded per task: the count is a hash aggregate that pre-sums map-side
    and spills when a task's share of the vocabulary does not fit, and the top
    ``k`` is a partial group limit that keeps ``k`` rows per task before the one
    final merge.
    """
    counts = word_counts(tokens)
    w = Window.orderBy(F.col("n").desc(), F.col("word"))
    return (counts.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= k).select("word", F.col("n").cast("bigint")))


def median_by_word(documents: DataFrame, value: str) -> DataFrame:
    """``(word, posts, median)`` of ``value`` over the documents that hold each word.

    ``documents`` is ``(doc_id, words, value)`` with arrays without repeats. Equal values
    of a word are counted in every task first, so the exact median of the commonest word
    needs memory for its different values only.
    """
    values = (documents.select(F.explode("words").alias("word"), value)
              .groupBy("word", value).agg(F.count(F.lit(1)).alias("n")))
    return values.groupBy("word").agg(F.sum("n").alias("posts"), F.percentile(value, 0.5, F.col("n")).alias("median"))


def trending_words(tokens: DataFrame, period: str) -> DataFrame:
    """``(period, word, n, expected, keyness)``: how unusual each word's use is in each period.

    ``expected`` is the word's count if all periods used it alike, and ``keyness`` the
    log-likelihood ratio of its use in the period against all others, negative if the
    word is rarer than expected. A single period scores 0 throughout.
    """
    counts = tokens.groupBy(period, "word").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy(period).agg(F.sum("n").alias("size"))
    sizes = sizes.withColumn("total", F.sum("size").over(Window.partitionBy(F.lit(1))))  # a row for each period
    both = F.sum("n").over(Window.partitionBy("word")).cast("double")
    shared = counts.withColumn("both", both).join(F.broadcast(sizes), period)
    n, others = F.col("n"), F.col("both") - F.col("n")
    shared = shared.withColumn("expected", F.col("both") * F.col("size") / F.col("total"))
    elsewhere = F.when(others > 0, others * F.ln(others / (F.col("both") - F.col("expected")))).otherwise(0.0)
    keyness = F.when(F.col("size") == F.col("total"), 0.0).otherwise(2 * (n * F.ln(n / F.col("expected")) + elsewhere))
    return shared.select(period, "word", "n", "expected", F.when(n < F.col("expected"), -keyness).otherwise(keyness).alias("keyness"))
