"""The directed word-pair graph of a corpus, as edge and vertex tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.config import checkpoint_dir
from wordloom.operators.tokens import ngrams_stop_after

# Steps of PageRank that run as one job, and rounds of them after which values are scaled.
STEPS_A_JOB = 8
SCALED_ROUNDS = 6


def bigram_edges(docs: DataFrame, stop_words: DataFrame, min_count: int = 1) -> DataFrame:
    """``(first, second, n)``: stop-word-free adjacent pairs seen more than ``min_count`` times.

    The count is a partial aggregate, so a frequent pair is pre-summed per task.
    Self-loops stay.
    """
    pairs = ngrams_stop_after(docs, stop_words)
    return (pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > min_count))


def bigram_vertices(edges: DataFrame) -> DataFrame:
    """``(name, out_degree, in_degree)``: every endpoint of an edge with its degrees.

    Each edge adds one to its source's out-degree and its target's in-degree
    (a self-loop adds to both) in one aggregate over both endpoints.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("first").alias("name"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("second").alias("name"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )).alias("e"))
    return ends.groupBy(F.col("e.name").alias("name")).agg(
        F.sum("e.o").cast("bigint").alias("out_degree"),
        F.sum("e.i").cast("bigint").alias("in_degree"))


def page_rank(edges: DataFrame, damping: float = 0.85, max_error: float = 8e-4) -> DataFrame:
    """``(name, score)``: PageRank of every endpoint of weighted edges ``(first, second, n)``.

    A word passes its score on in proportion to ``n``; one without outgoing edges
    spreads it over all words. Scores are positive and sum to 1.

    Spreading scores over all words only scales them, so the steps leave it out: each word
    gets 1 and its share of what others pass on, and the sum is set to 1 at the end. Once
    no value moves by more than half of ``max_error``, each score is within ``max_error`` of
    the exact one, relative to it. A few steps run as one job, whose result is stored, so
    lineage stays short and a lost executor costs one round.
    """
    checkpoint_dir(edges.sparkSession)
    leaving = edges.groupBy("first").agg(F.sum("n").alias("out"))
    shares = edges.join(leaving, "first").select("first", "second", (damping * F.col("n") / F.col("out")).alias("share"), F.lit(False).alias("own"))
    names = edges.select(F.explode(F.array("first", "second")).alias("name")).distinct()
    # A word's link to itself without a share brings its old value along.
    shares = shares.unionByName(names.select(F.col("name").alias("first"), F.col("name").alias("second"), F.lit(0.0).alias("share"),
                                             F.lit(True).alias("own"))).checkpoint()
    values = names.select("name", F.lit(1.0).alias("value")).checkpoint()
    scale, moved, rounds = 1 / (1 - damping), 1.0, 0
    while moved > max_error / 2:
        values = values.select("name", (F.col("value") * scale).alias("value"))
        for _ in range(STEPS_A_JOB):
            passed = F.col("value") * F.col("share")
            values = (shares.join(values.select(F.col("name").alias("first"), "value"), "first").groupBy(F.col("second").alias("name"))
                      .agg((F.sum(passed) + 1).alias("value"), F.max(F.when(F.col("own"), F.col("value"))).alias("before")))
        values = values.checkpoint()
        n_names, before, total, moved = values.agg(F.count(F.lit(1)), F.sum("before"), F.sum("value"), F.max(F.abs(F.col("value") - F.col("before")))).first()
        if not n_names:
            return values.select("name", F.col("value").alias("score"))
        # Dead ends lose what they get. Setting the sum right saves steps; the last rounds converge without it.
        rounds += 1
        scale = n_names / (before - total + n_names) if rounds < SCALED_ROUNDS and before - total + n_names > 0 else 1.0
    return values.select("name", (F.col("value") / total).alias("score"))
