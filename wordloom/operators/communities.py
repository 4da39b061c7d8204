"""Circles of authors who mostly answer each other.

Authors start alone and join the neighbouring circle that most raises modularity: the
weight of the links into it, less what chance would give two circles of that size. All
authors choose at once, but a different half of them moves each round, so that neighbours
do not swap circles forever. Labels travel along links only, so a circle never joins
authors whom no chain of links connects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.config import fresh_output_dir

MAX_ROUNDS = 24


def reply_links(posts: DataFrame) -> DataFrame:
    """``(author1, author2, replies)`` for every two authors of whom one answered the other; author1 is smaller.

    ``posts`` is ``(post_id, user_handle, reply_to)`` with unique ids, and is read twice.
    """
    answered = posts.select(F.col("post_id").alias("reply_to"), F.col("user_handle").alias("other"))
    pairs = posts.where(F.col("reply_to").isNotNull()).select("reply_to", "user_handle").join(answered, "reply_to").where("user_handle != other")
    return (pairs.groupBy(F.least("user_handle", "other").alias("author1"), F.greatest("user_handle", "other").alias("author2"))
            .agg(F.count(F.lit(1)).alias("replies")))


def communities(links: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(user_handle, community, members)`` for every author with a link ``(author1, author2, replies)``.

    A community is named after its smallest author. Rounds end when nobody wants to move,
    or after ``max_rounds``. Each round's labels are stored, so a lost executor costs one round.
    They are stored as tables below the output root: a checkpoint keeps the size that Spark
    estimates for its plan, which every join multiplies, so after a dozen rounds that number
    alone would fill the driver's memory. The size of a table is that of its files.
    """
    spark = links.sparkSession
    folder = fresh_output_dir(spark, "communities")

    def stored(labels: DataFrame, name: str) -> DataFrame:
        labels.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = links.select(F.inline(F.array(
        F.struct(F.col("author1").alias("name"), F.col("author2").alias("other"), F.col("replies").alias("weight")),
        F.struct(F.col("author2").alias("name"), F.col("author1").alias("other"), F.col("replies").alias("weight")))))
    degrees = both.groupBy("name").agg(F.sum("weight").alias("degree"))
    placed = stored(degrees.select("name", "degree", F.col("name").alias("label")), "start")
    total = placed.agg(F.sum("degree")).first()[0] or 1
    for number in range(max_rounds):
        sizes = placed.groupBy("label").agg(F.sum("degree").alias("size"))
        towards = (both.join(placed.select(F.col("name").alias("other"), "label"), "other")
                   .groupBy("name", "label").agg(F.sum("weight").alias("weight")))
        own = placed.select("name", "degree", F.col("label").alias("own"))
        # The own circle is always a choice, also without a link into it.
        choices = towards.unionByName(placed.select("name", "label", F.lit(0).cast("long").alias("weight"))).groupBy("name", "label").agg(F.sum("weight").alias("weight"))
        stays = F.col("label") == F.col("own")
        others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
        # Whole numbers, so that equal gains are equal.
        gain = F.col("weight").cast("decimal(38,0)") * total - F.col("degree").cast("decimal(19,0)") * others
        best = F.min(F.struct((-gain).alias("loss"), (~stays).alias("moves"), "label"))
        chosen = (choices.join(own, "name").join(sizes, "label").groupBy("name", "degree", "own").agg(best.alias("best")))
        may_move = F.pmod(F.xxhash64("name", F.lit(number)), F.lit(2)) == 0
        placed = stored(chosen.select("name", "degree", F.when(may_move, F.col("best.label")).otherwise(F.col("own")).alias("label"),
                                      F.col("best.moves").alias("moves")), f"round-{number}")
        if placed.where("moves").isEmpty():
            break
    named = placed.groupBy("label").agg(F.min("name").alias("community"), F.count(F.lit(1)).alias("members"))
    return placed.join(named, "label").select(F.col("name").alias("user_handle"), "community", "members")
