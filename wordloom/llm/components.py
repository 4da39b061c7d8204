"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.config import checkpoint_dir


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replace each node's links by links to the smallest node of its neighbourhood.

    ``links`` are (a, b) with a < b. With ``both_ways`` a node's larger neighbours move
    to its smallest neighbour; otherwise its smaller neighbours and itself do.
    """
    seen = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    if both_ways:
        seen = seen.unionByName(links.select(F.col("a").alias("node"), F.col("b").alias("other")))
    smallest = (seen.groupBy("node").agg(F.min("other").alias("low"))
                .select("node", F.least("node", "low").alias("low")))
    moved = seen.join(smallest, "node")
    if both_ways:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("low").alias("a"), F.col("other").alias("b"))
    else:
        moved = (moved.select(F.col("low").alias("a"), F.col("other").alias("b"))
                 .unionByName(smallest.select(F.col("low").alias("a"), F.col("node").alias("b"))))
    return moved.where(F.col("a") < F.col("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``, root being the smallest node it is connected to.

    ``links`` has columns a and b in any order; repeats, loops and no rows at all are
    allowed. Alternating steps halve the distance to the root, so the number of steps
    grows with the logarithm of the longest path. Each step's links are written to the
    checkpoint folder and survive the loss of an executor.
    """
    checkpoint_dir(links.sparkSession)
    links = (links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .where(F.col("a") < F.col("b")).distinct().checkpoint())
    before = None
    while True:
        links = _towards_smallest(_towards_smallest(links, both_ways=True), both_ways=False).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("b").alias("node"), F.col("a").alias("root"))
            .unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()))
