"""Judge URLs by a list of hosts and paths, however long the list is.

A URL is looked up by the ends of its host and the beginnings of its path. Most of
these are on no list, and a blocked Bloom filter says so without any exchange: all bits
of a key lie in one 64-bit block, so a lookup reads one number. Only possible hits go on
to an exact hash join with the list, which removes the false ones.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.config import checkpoint_dir

BITS_A_KEY = 16
#: Bits set for a key inside its block.
PROBES = 5
#: 8 MB. A longer list fills the filter more, which lets more false hits through to the join.
MAX_BLOCKS = 1 << 20
#: A list of more bytes is joined by a shuffle, in which common rules are dealt to so many tasks.
MAX_BROADCAST_BYTES = 32 << 20
SALTS = 64
#: Rows restored at a time, which bounds the memory that a row with countless repeats takes.
REPEATS_AT_ONCE = 100_000

AUTHORITY_AND_PATH = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, with A to Z in lower case; else an empty string."""
    return F.translate(F.coalesce(F.regexp_extract(url, AUTHORITY_AND_PATH, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment, as written; else an empty string."""
    return F.coalesce(F.regexp_extract(url, AUTHORITY_AND_PATH, 2), F.lit(""))


def _mask(*key: str) -> Column:
    """The bits of a key: five places from 0 to 63."""
    places = F.xxhash64(F.lit(1), *key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(places, 6 * i).bitwiseAND(63).cast("int"))
            for i in range(PROBES)]
    return reduce(Column.bitwiseOR, bits)


def blocked_bloom_filter(keys: DataFrame, blocks: int) -> Column:
    """The keys' filter as one array of ``blocks`` numbers, worked out when a query first needs it."""
    filled = (keys.groupBy(F.pmod(F.xxhash64(*keys.columns), F.lit(blocks)).alias("id"))
              .agg(F.bit_or(_mask(*keys.columns)).alias("bits")))
    every = keys.sparkSession.range(blocks).join(filled, "id", "left")
    in_order = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(F.transform(in_order, lambda block: block["bits"])).scalar()


def may_contain(bloom: Column, blocks: int, *key: str) -> Column:
    """False only for keys that are not in the filter."""
    block = F.get(bloom, F.pmod(F.xxhash64(*key), F.lit(blocks)).cast("int"))
    return block.bitwiseAND(_mask(*key)) == _mask(*key)


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column."""
    full = F.floor((F.col(times) - 1) / REPEATS_AT_ONCE)
    parts = rows.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), full)))
    size = F.least(F.lit(REPEATS_AT_ONCE), F.col(times) - F.col("_part") * REPEATS_AT_ONCE).cast("int")
    return parts.withColumn("_part", F.explode(F.array_repeat(F.lit(0), size))).drop("_part", times)


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule and verdict.

    ``rules`` has columns host, path and verdict. A rule fits its host and all subdomains
    where the URL's path starts with the rule's. Of several the longest wins, then the one
    with the longer host; the verdict of a rule listed twice is the later in the alphabet,
    so "block" beats "allow". ``rule`` is its host and path, or null if none fits, and the
    verdict is then ``otherwise``. A URL that is null or has no ``://`` has an empty host
    and path. Repeated rows stay repeated; no rules and no pages are allowed.
    """
    checkpoint_dir(pages.sparkSession)
    listed = (rules.select(F.translate(F.coalesce("host", F.lit("")), ascii_uppercase, ascii_lowercase).alias("rule_host"),
                           F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
              .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict")).checkpoint())
    labels, chars = F.size(F.split("rule_host", r"\.")), F.char_length("rule_path")
    about = listed.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("rule_host") + F.octet_length("rule_path")).alias("bytes"),
                       F.collect_set(F.struct(labels, chars)).alias("shapes")).first()
    blocks = min(MAX_BLOCKS, 1 + about["n"] * BITS_A_KEY // 64)
    bloom = blocked_bloom_filter(listed.select("rule_host", "rule_path"), blocks)

    parts = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    shapes = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(size).alias("chars")) for n, size in about["shapes"] or [(1, 0)]])
    keys = (parts.select("*", F.inline(shapes)).where(F.char_length("path") >= F.col("chars"))
            .select("page_id", "host", "path",
                    F.call_function("substring_index", "host", F.lit("."), -F.col("labels")).alias("rule_host"),
                    F.substring("path", F.lit(1), F.col("chars")).alias("rule_path")))
    hits = keys.where(may_contain(bloom, blocks, "rule_host", "rule_path"))
    if (about["bytes"] or 0) <= MAX_BROADCAST_BYTES:
        exact = hits.join(F.broadcast(listed), ["rule_host", "rule_path"])
    else:
        salted = listed.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        exact = (hits.withColumn("salt", F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(SALTS)).cast("int"))
                 .join(salted, ["rule_host", "rule_path", "salt"]))
    longest = F.struct((F.char_length("rule_host") + F.char_length("rule_path")).alias("length"),
                       F.char_length("rule_host").alias("host_length"), F.concat("rule_host", "rule_path").alias("rule"), "verdict")
    found = exact.select("page_id", "host", "path", F.lit(0).cast("long").alias("n"), longest.alias("found"))
    rows = parts.select("*", F.lit(1).cast("long").alias("n")).unionByName(found, allowMissingColumns=True)
    judged = rows.groupBy("page_id", "host", "path").agg(F.sum("n").alias("n"), F.max("found").alias("found"))
    return repeat_rows(judged, "n").select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                                           F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
