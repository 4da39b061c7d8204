"""Drop lines that many documents share, with DataFrame operations only.

Only hashes of lines are shuffled. They are dealt out by range and sorted by document
and position, so each task streams through a line's occurrences and sees which is a
document's first. The result is a small bitmap of dropped lines for each document;
texts meet it in one last join.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.config import fresh_output_dir

SPACE_CHARACTERS = " \t\n\v\f\r"
#: A line's occurrences are dealt to so many ranges, by document, so none holds all of a common line.
SALTS = 64
#: A shared line is copied so often to meet its occurrences, so none of these tasks gets all of them either.
JOIN_SALTS = 8
WORD_BITS = 64


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE_CHARACTERS)), ascii_uppercase, ascii_lowercase)


def _with_row_key(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, text, and a hash of the text, which tells apart rows that share a doc_id."""
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), content.alias("text"), F.xxhash64(content).alias("text_hash"))


def shared_line_bitmaps(docs: DataFrame, min_docs: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines to drop: doc_id, text_hash and a map from word number to 64 bits.

    A bit is set for each line whose key is found in at least ``min_docs`` documents.
    Only documents that lose a line have a row, and only words with a set bit are held.
    """
    rows = _with_row_key(docs, doc_id, text)
    lines = rows.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.withColumn("key", line_key(F.col("content"))).where(F.col("key") != "")
    occurrences = lines.select(
        F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"), "doc_id", "text_hash", "line")
    path = fresh_output_dir(docs.sparkSession, "line_hashes")
    occurrences.write.parquet(path)  # read three times below, while texts are split once
    occurrences = docs.sparkSession.read.parquet(path)
    stream = Window.partitionBy("hash", "hash2", "salt").orderBy("doc_id", "text_hash", "line")
    document = F.struct("doc_id", "text_hash")
    first = ~document.eqNullSafe(F.lag(document).over(stream))
    counts = (occurrences.repartitionByRange("hash", "hash2", "salt")
              .select("hash", "hash2", first.alias("first"))
              .groupBy("hash", "hash2").agg(F.count_if("first").alias("n_docs")))
    shared = counts.where(F.col("n_docs") >= min_docs).select(
        "hash", "hash2", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALTS - 1))).alias("part"))
    words = (occurrences.withColumn("part", (F.col("salt") % JOIN_SALTS).cast("int")).join(shared, ["hash", "hash2", "part"])
             .groupBy("doc_id", "text_hash", F.floor(F.col("line") / WORD_BITS).cast("int").alias("word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, line % {WORD_BITS}))").alias("bits")))
    return words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_shared_lines(docs: DataFrame, min_docs: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share, and two counts.

    Lines are cut at newlines and compared by ``line_key``; empty ones always stay. The
    text column holds the remaining lines, n_lines the lines before and n_dropped those
    dropped. A null or empty text is one empty line and becomes empty. Rows that share
    both doc_id and text count as one document, and each keeps its row.
    """
    dropped = shared_line_bitmaps(docs, min_docs, doc_id, text).withColumnRenamed("doc_id", "in_doc")
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(content).alias("hash"))  # callers' columns may have any name
    joined = rows.join(dropped.hint("shuffle_hash"),
                       F.col("row")[doc_id].eqNullSafe(F.col("in_doc")) & (F.col("hash") == F.col("text_hash")), "left")
    lines = F.split(F.coalesce(F.col("row")[text], F.lit("")), "\n")

    def stays(_: Column, place: Column) -> Column:
        word = F.coalesce(F.try_element_at("dropped", F.floor(place / WORD_BITS).cast("int")), F.lit(0))
        return F.getbit(word, place % WORD_BITS) == 0

    kept = joined.select("row", F.size(lines).cast("long").alias("n"),
                         F.when(F.col("dropped").isNull(), lines).otherwise(F.filter(lines, stays)).alias("kept"))
    changed = {text: F.array_join("kept", "\n"), "n_lines": F.col("n"), "n_dropped": F.col("n") - F.size("kept")}
    in_order = [changed[name].alias(name) if name in changed else F.col("row")[name].alias(name) for name in docs.columns]
    return kept.select(*in_order, *(value.alias(name) for name, value in changed.items() if name not in docs.columns))
