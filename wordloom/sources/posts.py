"""The post feed: its schema, reading it, and picking each post's current row.

A post may be delivered more than once (exact re-deliveries, and edits that repeat
the post_id with a later ``ingested_at``). The *current* row of a post is the one
with the greatest ``ingested_at``; rows equal in (post_id, ingested_at) are
identical, so the choice is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType(), False),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("ingested_at", T.TimestampType(), False),
    T.StructField("user_handle", T.StringType(), False),
    T.StructField("lang", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("reply_to", T.LongType(), True),
    T.StructField("retweet_count", T.IntegerType(), False),
])

POST_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet post table with the fixed post schema."""
    return spark.read.schema(POSTS_SCHEMA).parquet(path)


def current_posts(posts: DataFrame, key: str = "post_id", order: str = "ingested_at") -> DataFrame:
    """Keep the row with the greatest ``order`` value of every ``key``.

    A ranking window with an ``= 1`` filter: Spark plans a partial group limit
    before the shuffle, so repeated deliveries are cut map-side, and the result
    stays hash-partitioned by the key for the per-post work that follows.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return posts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def corpus(posts: DataFrame, *extra: str) -> DataFrame:
    """Current row per post as a document table ``(doc_id, text, *extra)``."""
    cols = ["post_id", "ingested_at", "text", *extra]
    cur = current_posts(posts.select(*dict.fromkeys(cols)))
    return cur.select(F.col("post_id").alias("doc_id"), "text", *extra)
