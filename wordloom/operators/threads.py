"""Reply threads: the post that starts each conversation, and how deep every reply stands.

Replies are followed by pointer doubling: each round a post looks up where its current
target points, which doubles the distance covered, so a chain of a million replies takes
twenty rounds. Only posts that have replies themselves take part; all others ask their
parent once at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.config import checkpoint_dir, fresh_output_dir
from wordloom.sources.lexicons import bounded_broadcast


def _roots(parents: DataFrame) -> DataFrame:
    """``(post, root, depth)`` of posts ``(post, parent)``; parent is null for roots. Posts that reach no root are left out.

    Along a chain every distance occurs, so each round finishes some post until all that
    can are finished. A round that finishes none leaves only circles and what hangs below.
    """
    folder, rounds = fresh_output_dir(parents.sparkSession, "reply_roots"), []
    read = parents.sparkSession.read

    def store(rows: DataFrame) -> tuple[DataFrame, int]:
        """Write a round and return the posts that go on, with their number."""
        rounds.append(f"{folder}/round-{len(rounds)}")
        rows.write.parquet(rounds[-1])
        going = read.parquet(rounds[-1]).where(F.col("root").isNull())
        return going, going.count()

    is_root = F.col("parent").isNull()
    going, left = store(parents.select("post", F.when(is_root, F.col("post")).alias("root"), F.when(is_root, 0).otherwise(1).cast("long").alias("depth"),
                                       F.col("parent").alias("to")))
    before = left + 1
    while 0 < left < before:
        done = read.parquet(*rounds).where(F.col("root").isNotNull())
        reached = done.select(F.col("post").alias("to"), F.col("root").alias("found"), F.col("depth").alias("rest"))
        onward = going.select(F.col("post").alias("to"), F.col("to").alias("next"), F.col("depth").alias("more"))
        before = left
        going, left = store(going.join(reached, "to", "left").join(onward, "to", "left").select(
            "post", F.col("found").alias("root"), (F.col("depth") + F.coalesce("rest", "more")).alias("depth"), F.col("next").alias("to")))
    return read.parquet(*rounds).where(F.col("root").isNotNull()).select("post", "root", "depth")


def reply_threads(posts: DataFrame) -> DataFrame:
    """``(doc_id, root_id, depth, thread_size)`` for every row of ``(doc_id, reply_to)``; doc_id is unique.

    A post whose reply_to is null or not among the posts is a root with depth 0. Posts
    that answer themselves, stand in a circle of replies or hang below one have nulls.
    """
    checkpoint_dir(posts.sparkSession)
    posts = posts.select("doc_id", "reply_to").checkpoint()
    answered = (posts.where(F.col("reply_to").isNotNull()).select("reply_to").distinct()
                .join(posts.select(F.col("doc_id").alias("reply_to")), "reply_to").checkpoint())
    inner = posts.join(answered.select(F.col("reply_to").alias("doc_id")), "doc_id")
    parents = inner.join(answered.withColumn("parent", F.col("reply_to")), "reply_to", "left").select(F.col("doc_id").alias("post"), "parent")
    above = _roots(parents).select(F.col("post").alias("reply_to"), "root", F.col("depth").alias("above"))
    parent = bounded_broadcast(answered.join(above, "reply_to", "left").withColumn("answers", F.lit(True)).checkpoint())
    placed = posts.join(parent, "reply_to", "left").select(
        "doc_id", F.when(F.col("answers"), F.col("root")).otherwise(F.col("doc_id")).alias("root_id"),
        F.when(F.col("answers"), F.col("above") + 1).otherwise(0).cast("int").alias("depth")).checkpoint()
    sizes = placed.where(F.col("depth") > 0).groupBy("root_id").agg(F.count(F.lit(1)).alias("replies"))
    size = F.when(F.col("root_id").isNotNull(), F.coalesce("replies", F.lit(0).cast("long")) + 1)
    return placed.join(bounded_broadcast(sizes), "root_id", "left").select("doc_id", "root_id", "depth", size.alias("thread_size"))
