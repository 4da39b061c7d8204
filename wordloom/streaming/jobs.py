"""Streaming jobs over posts arriving as files in a folder.

Both jobs read the folder with ``readStream`` under the fixed post schema. Each
micro-batch is cut to its latest row per post, looks up the stored rows of only those
posts, and logs what it changes (:mod:`wordloom.streaming.versioned`): rows that are
newer than the stored ones, however late they arrive, and for word counts the words
of the new rows minus those of the rows they replace. So the tables are current after
every batch, and what a batch writes grows with the batch, not with the tables:

* ``current_state`` is the latest logged row per post, from which the clean table and
  the quarantine are taken;
* ``current_word_counts`` is the sum of the logged count changes.

When a run ends, its tables are also written once as snapshots for other readers. The
streaming checkpoint together with the idempotent batch folders make a stop and
restart resume without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions import text as tx
from wordloom.operators import ingest as ig
from wordloom.sources.posts import POST_COLUMNS, POSTS_SCHEMA, current_posts
from wordloom.streaming import versioned as vt

WORD_CHANGES_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def _run(spark: SparkSession, source_dir: str, handler, checkpoint: str, files_per_batch: int) -> None:
    stream = (spark.readStream.schema(POSTS_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def log_batch(root: str, count_words: bool = False):
    """The ``foreachBatch`` handler that logs a micro-batch's changes below ``root``."""
    def handle(delivered: DataFrame, batch_id: int) -> None:
        spark = delivered.sparkSession
        latest = current_posts(delivered.select(*POST_COLUMNS))
        logged = vt.read_committed(spark, root, "changes", POSTS_SCHEMA, before=batch_id)
        stored = current_posts(logged.join(latest.select("post_id"), "post_id", "left_semi").select(*POST_COLUMNS))
        seen = stored.select("post_id", F.col("ingested_at").alias("_seen"))
        changed = (latest.join(seen, "post_id", "left")
                   .where(F.col("_seen").isNull() | (F.col("ingested_at") > F.col("_seen"))))
        vt.write_batch(changed.select(*POST_COLUMNS), root, "changes", batch_id)
        if count_words:
            new = spark.read.schema(POSTS_SCHEMA).parquet(vt.batch_path(root, "changes", batch_id))
            old = stored.join(new.select("post_id"), "post_id", "left_semi")
            changes = hourly_word_counts(new).unionByName(hourly_word_counts(old).withColumn("n", -F.col("n")))
            changes = changes.groupBy("hour", "word").agg(F.sum("n").alias("n")).where("n != 0")
            vt.write_batch(changes, root, "word_changes", batch_id)
        vt.commit(spark, root, batch_id)
    return handle


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current row per post (with ``reason``) as of the last committed batch."""
    return ig.merge_current(None, vt.read_committed(spark, root, "changes", POSTS_SCHEMA))


def current_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(hour, word, n)`` as of the last committed batch."""
    changes = vt.read_committed(spark, root, "word_changes", WORD_CHANGES_SCHEMA)
    return changes.groupBy("hour", "word").agg(F.sum("n").alias("n")).where("n > 0")


def stream_ingest(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                  files_per_batch: int = 1) -> DataFrame:
    """Run the streaming ingest over every file now in ``source_dir``; return the clean table.

    The clean and quarantine snapshots of the run are written below ``root/snapshots``.
    """
    _run(spark, source_dir, log_batch(root), checkpoint, files_per_batch)
    state = current_state(spark, root)
    vt.write_snapshot(ig.quarantined_posts(state), root, "quarantine")
    return vt.write_snapshot(ig.clean_posts(state), root, "clean")


def hourly_word_counts(posts: DataFrame) -> DataFrame:
    """``(hour, word, n)`` over posts with created_at and text (UTC hours, stop words kept)."""
    counted = posts.where(F.col("created_at").isNotNull() & F.col("text").isNotNull())
    words = (counted.select(tx.utc_hour("created_at").alias("hour"),
                            F.explode_outer(tx.words("text")).alias("word"))
             .where(F.col("word").isNotNull()))
    return words.groupBy("hour", "word").agg(F.count(F.lit(1)).alias("n"))


def stream_word_counts(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Run the streaming hourly word count over ``source_dir``; return the count table."""
    _run(spark, source_dir, log_batch(root, count_words=True), checkpoint, files_per_batch)
    return vt.write_snapshot(current_word_counts(spark, root), root, "counts")
