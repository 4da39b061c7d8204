"""Quality rules on documents, and a verdict on each host from how its documents do.

A document's own counts decide most cases. A host whose documents fail the rules
again and again is unlikely to hold good ones that slipped through, so its remaining
documents go too. Small hosts give shaky rates: each is shrunk towards the mean of
all hosts by a beta prior fitted to the hosts themselves.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.config import checkpoint_dir
from wordloom.llm.texts import text_function
from wordloom.sources.lexicons import bounded_broadcast

SPACE_CHARACTERS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: A host is rejected when this much of its documents, after shrinking, would fail.
MAX_HOST_FAILURE_RATE = 0.5
#: A document fails with more symbols than this for each character in its words.
MAX_SYMBOL_SHARE = 0.1
#: More hosts than this are joined by a shuffle instead of a broadcast; the result is the same.
MAX_BROADCAST_HOSTS = 200_000


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found at least twice, the first included."""
    windows = [*zip(*(words[k:] for k in range(size)))]
    if len(distinct := set(windows)) == len(windows):
        return 0
    seen: set[tuple[bytes, ...]] = set()
    repeated = {w for w in windows if w in seen or seen.add(w)} if len(distinct) > 1 else distinct
    count, covered = 0, 0
    for start, window in enumerate(windows):
        if window in repeated:
            count += start + size - max(start, covered)
            covered = start + size
    return count


def rule_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, duplicate lines, words in repeated windows."""
    words = text.encode().split()  # bytes split at the six ASCII space characters only
    lines = [line for line in text.split("\n") if line.strip(SPACE_CHARACTERS)]
    return (len(words), len(text) - sum(map(text.count, SPACE_CHARACTERS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


count_for_rules = text_function(rule_counts, n_words=pa.int64(), word_chars=pa.int64(), n_symbols=pa.int64(),
                                n_dup_lines=pa.int64(), n_repeat_words=pa.int64())


def base_failed(counts: str) -> Column:
    """Too few words, or more than a fifth of them in repeated windows."""
    n_words = F.col(f"{counts}.n_words")
    return (n_words < 10) | (F.col(f"{counts}.n_repeat_words") * 100 > n_words * 20)


def rule_failed(counts: str) -> Column:
    """Any rule failed: the base ones, or too many symbols. Duplicate lines alone are no fault."""
    return base_failed(counts) | (F.col(f"{counts}.n_symbols") > F.col(f"{counts}.word_chars") * MAX_SYMBOL_SHARE)


def host_verdicts(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """One row per host: documents, failures, the shrunken failure rate and ``host_kept``.

    The prior's mean and weight come from the hosts' rates by the method of moments,
    in one aggregation over the hosts. With one host, or equal rates everywhere, each
    host takes the common rate. Documents without a host form no host. The result is
    stored in the checkpoint folder, so the texts behind it are read once.
    """
    checkpoint_dir(judged.sparkSession)
    hosts = (judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
             .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("variance"),
                      F.avg(1 / F.col("n_docs")).alias("noise"))
    spread = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("variance") - spread * F.col("noise"), spread * 1e-6)
    weight = F.when(spread > 0, F.greatest(spread / between - 1, F.lit(0.0))).otherwise(0.0)
    shrunk = (F.col("n_failed") + F.col("mean") * weight) / (F.col("n_docs") + weight)
    return (hosts.crossJoin(F.broadcast(prior))  # one row
            .select("host", "n_docs", "n_failed", shrunk.alias("failure_rate"))
            .withColumn("host_kept", F.col("failure_rate") <= MAX_HOST_FAILURE_RATE).checkpoint())


def judge_counts(counted: DataFrame, hosts: DataFrame, host: str, counts: str) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that hold a document's rule counts.

    ``hosts`` comes from ``host_verdicts``. A document is kept if it passes every rule
    and its host is kept; without a host, its own rules decide. Up to a checked number
    of hosts are broadcast, so a host with most of the documents stays spread over tasks.
    """
    verdicts = bounded_broadcast(hosts.select(F.col("host").alias("_host"), F.col("host_kept").alias("_host_kept")),
                                 MAX_BROADCAST_HOSTS)
    kept = ~rule_failed(counts) & F.coalesce("_host_kept", F.lit(True))
    return (counted.join(verdicts, F.col(host) == F.col("_host"), "left")
            .withColumns({"base_failed": base_failed(counts), "kept": kept}).drop("_host", "_host_kept"))


def keep_good_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """``docs`` without the rows that their own rules or their host's record reject.

    The texts are read twice, once for the hosts and once for the verdicts, instead of
    being shuffled. A null or empty text has no words and goes. Repeated rows are judged
    alike; columns stay as they are and may have any name. An empty table gives an empty one.
    """
    counted = docs.select(F.struct(*docs.columns).alias("row"), F.col(host).alias("host"), count_for_rules(text).alias("counts"))
    judged = counted.select("host", rule_failed("counts").alias("failed"))
    return judge_counts(counted, host_verdicts(judged, "host", "failed"), "host", "counts").where("kept").select("row.*")
