"""Draw the documents most like a target text collection, by importance resampling.

Word runs are hashed to buckets. A bucket's gain is the logarithm of how much more
often the target uses it than the documents do, and a document's weight is the sum over
its runs. Random noise of the right shape (Gumbel) makes the highest scores a sample
without replacement in proportion to the weights.

The cutoff score is found without sorting all documents. Each partition reports the
median of its remaining keys. The median of these, weighted by how many keys each
stands for, has at least a quarter of all keys on either side, so every step rules
out that much. Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.config import checkpoint_dir
from wordloom.llm.texts import text_blocks, text_function, word_table
from wordloom.operators.ordering import dense_row_number

BUCKETS = 10_000
SEED = 42
#: Words whose runs are hashed at a time, which bounds the memory that a long text takes.
WORDS_AT_ONCE = 1 << 16
WORDS = word_table("0123456789abcdefghijklmnopqrstuvwxyz")
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def run_buckets(words: list[bytes]) -> Iterator[np.ndarray]:
    """The buckets of all runs of one to three words, joined by a space. A run's checksum goes on from the shorter one's."""
    for start in range(0, len(words), WORDS_AT_ONCE):
        part = words[start:start + WORDS_AT_ONCE + 2]
        following = [b" " + word for word in part[1:]]
        one = [*map(crc32, part)]
        two = [*map(crc32, following, one)]
        three = [*map(crc32, following[1:], two)]
        runs = chain.from_iterable(sums[:WORDS_AT_ONCE] for sums in (one, two, three))
        yield np.fromiter(runs, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often the texts of a one-column table use each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                for text in block:
                    for buckets in run_buckets(text.encode().translate(WORDS).split()):
                        np.add.at(total, buckets, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share of the target and of the source, both smoothed."""
    of_source, of_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * of_source / ((s + 1) * of_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(text: str, gains: np.ndarray) -> tuple[int, int, int]:
    """Words, runs of words, and the sum of the runs' gains."""
    words = text.encode().translate(WORDS).split()
    n_runs = weight = 0
    for buckets in run_buckets(words):
        n_runs += len(buckets)
        weight += int(gains[buckets].sum())
    return len(words), n_runs, weight


def _medians(lower: tuple, pivot: tuple, upper: tuple):
    """For each partition, how its keys between the bounds lie around the pivot, and the medians of both sides."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def before(keys: np.ndarray, key: tuple) -> np.ndarray:
            return (keys[0] < key[0]) | ((keys[0] == key[0]) & (keys[1] < key[1]))

        def after(keys: np.ndarray, key: tuple) -> np.ndarray:
            return (keys[0] > key[0]) | ((keys[0] == key[0]) & (keys[1] > key[1]))

        left = [np.empty((2, 0), np.int64)]
        for batch in batches:
            keys = np.stack([column.to_numpy() for column in batch.columns])
            left.append(keys[:, after(keys, lower) & before(keys, upper)])
        keys = np.concatenate(left, axis=1)
        sides = [keys[:, before(keys, pivot)], keys[:, after(keys, pivot)]]
        sizes = [side.shape[1] for side in sides]
        middles = [side[:, np.lexsort(side[::-1])[(n - 1) // 2]].tolist() if n else None for side, n in zip(sides, sizes)]
        if keys.shape[1]:
            yield pa.RecordBatch.from_pylist([{"equal": keys.shape[1] - sum(sizes), "sizes": sizes, "middles": middles}], schema=pa.schema(
                [("equal", pa.int64()), ("sizes", pa.list_(pa.int64())), ("middles", pa.list_(pa.list_(pa.int64())))]))

    return measure


def cutoff_key(keys: DataFrame, count: int) -> tuple[int, int]:
    """The ``count``-th smallest row of a table of two whole numbers; ``count`` is at least 1 and at most the number of rows."""
    lower = pivot = (LEAST, LEAST)
    upper = (MOST, MOST)
    while True:
        parts = keys.mapInArrow(_medians(lower, pivot, upper), "equal long, sizes array<long>, middles array<array<long>>").collect()
        before, equal = sum(p["sizes"][0] for p in parts), sum(p["equal"] for p in parts)
        if before < count <= before + equal:
            return pivot
        side = int(count > before)
        if side:
            count, lower = count - before - equal, pivot
        else:
            upper = pivot
        medians = sorted((tuple(p["middles"][side]), p["sizes"][side]) for p in parts if p["sizes"][side])
        half = sum(n for _, n in medians) / 2
        for pivot, n in medians:
            half -= n
            if half <= 0:
                break


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, doc_id: str = "doc_id",
             text: str = "text", target_text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_features, weight, score, rank and n_words.

    ``doc_id`` is a whole number. Of the rows with at least ``min_words`` words, so many
    in a hundred are drawn: those with the highest scores, ties to the smaller doc_id.
    ``rank`` numbers them from 1 in that order and is null for all others. A null text has
    no words and weight 0. A null doc_id comes last among equal scores. Repeated rows have
    equal scores and a rank each. Without target texts, rare runs weigh most.
    """
    checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs.select(text)), bucket_counts(target.select(target_text)))
    measure = text_function(lambda t: weigh(t, gains), n_words=pa.int64(), n_features=pa.int64(), weight=pa.int64())
    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    weighed = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), measure(text).alias("m")).select("doc_id", "m.*")
               .withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(draw))))
               .withColumns({"cost": -F.col("score"), "tie": F.coalesce("doc_id", F.lit(MOST))}).checkpoint())
    enough = F.col("n_words") >= min_words
    n_drawn = percent * weighed.where(enough).count() // 100
    columns = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]
    no_rank = F.lit(None).cast("long").alias("rank")
    if not n_drawn:
        return weighed.withColumn("rank", no_rank).select(columns)
    cost, tie = cutoff_key(weighed.where(enough).select("cost", "tie"), n_drawn)
    drawn = enough & ((F.col("cost") < cost) | ((F.col("cost") == cost) & (F.col("tie") <= tie)))
    order = [F.col(c) for c in ("cost", "tie", "n_features", "n_words")]
    ranked = dense_row_number(weighed.where(drawn), order, "rank", kind="bigint")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return ranked.select(columns).unionByName(weighed.where(~drawn).withColumn("rank", no_rank).select(columns))
