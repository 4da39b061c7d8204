"""SimHash fingerprints and groups of near-duplicates within a few bits.

Groups are found by multi-index hashing. Fingerprints are cut into segments, and each
segment has a table of the fingerprints by its value. Two fingerprints within the
distance are so alike in at least one segment that the small Hamming ball around one's
value holds the other's. So the values in that ball are looked up in the table, and the
complete distance of every match is checked.

Thousands of near-copies can share a segment, and comparing all that do would be
quadratic. Fingerprints in or beside such a crowded place of a table are linked through
the fingerprints one bit away from them instead, of which each has few neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.config import checkpoint_dir
from wordloom.llm.components import component_roots
from wordloom.llm.texts import text_function

SEED = 42
BITS = 64
SEGMENTS = 2
#: A place in a segment's table is crowded if more fingerprints than this have its value.
CROWD = 16
#: Tasks over which the fingerprints of a crowded place are dealt.
SPREAD = 16


def fingerprint(text: str, size: int) -> int:
    """SimHash of the text's word shingles: a bit is set if it is in over half of their hashes."""
    words = text.encode().lower().split()  # on bytes, only ASCII letters and spaces count
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)))) if len(words) > size else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def add_fingerprints(docs: DataFrame, size: int, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add each whole text's fingerprint as a signed 64-bit number; a text without words has 0."""
    return docs.withColumn(into, text_function(lambda t: (fingerprint(t, size),), bits=pa.int64())(text)["bits"])


def _signed(mask: int) -> int:
    return mask - (mask >> (BITS - 1) << BITS)


def _one_of(values: Iterable[int]) -> Column:
    """A row for each of a few numbers."""
    return F.explode(F.array([F.lit(value) for value in values]))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _table_links(places: DataFrame, ball: list[int], max_distance: int) -> DataFrame:
    """Links between fingerprints whose values in one segment's table are within the ball."""
    sought = places.select(F.col("fingerprint").alias("a"), "segment", "value", _one_of(ball).alias("change"))
    sought = sought.select("a", "segment", F.col("value").bitwiseXOR(F.col("change")).alias("value"))
    met = sought.join(places.withColumnRenamed("fingerprint", "b"), ["segment", "value"])
    return met.where((F.col("a") < F.col("b")) & (_distance("a", "b") <= max_distance)).select("a", "b")


def _crowd_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links that join all fingerprints within the distance, however many of them are alike.

    Two fingerprints one or two bits apart have a common neighbour at one bit from each,
    or are such neighbours themselves. Each is linked to the smallest one around it.
    """
    changes = [0] + [_signed(1 << bit) for bit in range(BITS)]
    around = fingerprints.select("fingerprint", _one_of(changes).alias("change"))
    around = around.select(F.col("fingerprint").bitwiseXOR(F.col("change")).alias("middle"), "fingerprint")
    if max_distance == 1:  # neighbours of one bit meet only in a middle that is one of them
        around = around.join(fingerprints.select(F.col("fingerprint").alias("middle")), "middle", "left_semi")
        met = around.select(F.col("middle").alias("a"), F.col("fingerprint").alias("b"))
    else:
        smallest = F.min("fingerprint").over(Window.partitionBy("middle"))
        met = around.select(smallest.alias("a"), F.col("fingerprint").alias("b"))
    return met.where((F.col("a") != F.col("b")) & (_distance("a", "b") <= max_distance))


def near_links(fingerprints: DataFrame, max_distance: int, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``max_distance`` bits apart, 0 to 2.

    ``fingerprints`` has one column, ``fingerprint``, without repeats.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("distances of 0, 1 and 2 bits are supported")
    width = BITS // SEGMENTS
    ball = [0] + [1 << bit for bit in range(width)] * (max_distance // SEGMENTS)
    values = [F.shiftrightunsigned("fingerprint", segment * width).bitwiseAND(F.lit((1 << width) - 1)) for segment in range(SEGMENTS)]
    places = fingerprints.select("fingerprint", F.posexplode(F.array(values)).alias("segment", "value"))
    places = places.withColumn("part", F.pmod(F.hash("fingerprint"), F.lit(SPREAD)))
    crowded = places.groupBy("segment", "value").count().where(F.col("count") > crowd)
    beside = crowded.select("segment", "value", _one_of(ball).alias("change"))
    beside = (beside.groupBy("segment", F.col("value").bitwiseXOR(F.col("change")).alias("value"))
              .agg(F.min(F.col("change") != 0).alias("only_beside"))
              .select("segment", "value", "only_beside", _one_of(range(SPREAD)).alias("part")))
    placed = places.join(beside, ["segment", "value", "part"], "left")
    quiet = placed.where(F.coalesce("only_beside", F.lit(True))).select("fingerprint", "segment", "value")
    in_crowds = placed.where(F.col("only_beside").isNotNull()).select("fingerprint").distinct()
    return _table_links(quiet, ball, max_distance).unionByName(_crowd_links(in_crowds, max_distance))


def near_duplicate_groups(docs: DataFrame, size: int, max_distance: int, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint and component_id.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and
    component_id is the smallest doc_id that links reach, itself included. Documents
    without words share fingerprint 0. A null doc_id stays null and counts only if its
    whole group has no other. Repeated rows give repeated rows.
    """
    checkpoint_dir(docs.sparkSession)
    signed = add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), size)
    signed = signed.select("doc_id", "fingerprint").checkpoint()
    firsts = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = component_roots(near_links(firsts.select("fingerprint"), max_distance))
    labelled = (firsts.join(roots, firsts["fingerprint"] == roots["node"], "left")
                .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = labelled.join(smallest, "root").select("fingerprint", "component_id")
    return signed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
