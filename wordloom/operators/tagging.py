"""Sentence segmentation and lexicon-driven part-of-speech tagging.

The tagger is a model table, not a trained sequence model: each token takes the
heaviest entry of the tag lexicon for its lower case, else the longest matching
suffix rule, else a tag from its shape. Context is ignored, so accuracy is not
that of a trained tagger. All lookups are broadcast equi-joins against the token
stream (the suffix rules one join per suffix length), so tagging never shuffles
the tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import text as tx
from wordloom.sources.lexicons import bounded_broadcast

# A paragraph break: a line break, optional blanks, another line break, and any
# white space after it.
PARAGRAPH_BREAK = (r"(?U)(?:\r\n|[\n\r\u000B\f\u0085\u2028\u2029])"
                   r"[^\S\n\r\u000B\f\u0085\u2028\u2029]*"
                   r"(?:\r\n|[\n\r\u000B\f\u0085\u2028\u2029])\s*")
# A sentence ends after a run of . ! ? that white space follows.
SENTENCE_BREAK = r"(?U)(?<=[.!?])\s+"


def segment_sentences(docs: DataFrame) -> DataFrame:
    """``(doc_id, paragraph_id, sentence_id, sentence)``: numbered paragraphs and sentences.

    Paragraphs split at line-break runs holding an empty or blank line; sentences
    end after a run of ``. ! ?`` followed by white space, and the rest of a
    paragraph is its last sentence. Sentences are squished, empty ones dropped,
    and ``sentence_id`` counts from 1 over the whole post.
    """
    # As one break each, so that a single one opens no paragraph.
    unix_breaks = F.replace(F.col("text"), F.lit("\r\n"), F.lit("\n"))
    trimmed = F.regexp_replace(unix_breaks, r"(?U)^\s+|\s+$", "")
    paragraphs = F.split(trimmed, PARAGRAPH_BREAK)
    per_paragraph = F.transform(paragraphs, lambda p, i: F.transform(
        F.filter(F.transform(F.split(p, SENTENCE_BREAK), lambda s: tx.squish(s)), lambda s: s != ""),
        lambda s: F.struct((i + 1).alias("paragraph_id"), s.alias("sentence"))))
    flat = docs.where(~tx.is_blank("text")).select("doc_id", F.flatten(per_paragraph).alias("_s"))
    return flat.select("doc_id", F.posexplode_outer("_s").alias("_i", "s")).where(F.col("_i").isNotNull()).select(
        "doc_id", F.col("s.paragraph_id").cast("int").alias("paragraph_id"),
        (F.col("_i") + 1).cast("int").alias("sentence_id"), F.col("s.sentence").alias("sentence"))


def best_tags(tag_lexicon: DataFrame) -> DataFrame:
    """One entry per word: greatest weight, ties to the smallest (upos, xpos)."""
    order = F.struct((-F.col("weight")).alias("w"), "upos", "xpos")
    best = tag_lexicon.groupBy("word").agg(
        F.min_by(F.struct("lemma", "upos", "xpos"), order).alias("_t"))
    return best.select(F.col("word").alias("_lex_word"), F.col("_t.lemma").alias("_lex_lemma"),
                       F.col("_t.upos").alias("_lex_upos"), F.col("_t.xpos").alias("_lex_xpos"))


def _join_suffix_rules(tokens: DataFrame, suffix_rules: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Left-join the suffix rules to the tokens that the lexicon left untagged.

    One broadcast equi-join per suffix length: a token's last ``n`` characters
    are looked up among the rules of length ``n`` (only when the token is longer
    than ``n``). The joins run in the token stage, so the longest match needs
    no shuffle and no aggregate over the token stream. Returns the joined table
    and the upos and xpos of the longest matching suffix.
    A suffix listed twice keeps its smallest (upos, xpos).
    """
    rules = (suffix_rules.where(F.col("suffix").isNotNull() & (F.length("suffix") > 0))
             .groupBy("suffix").agg(F.min(F.struct("upos", "xpos")).alias("_t"))
             .select("suffix", F.length("suffix").alias("n"), "_t.upos", "_t.xpos"))
    rules = bounded_broadcast(rules)
    lengths = sorted((r["n"] for r in rules.select("n").distinct().collect()), reverse=True)
    untagged = F.col("_lex_word").isNull()
    upos = xpos = None
    for n in lengths:
        side = F.broadcast(rules.where(F.col("n") == n).select(
            F.col("suffix").alias(f"_suf{n}"), F.col("upos").alias(f"_suf{n}_upos"),
            F.col("xpos").alias(f"_suf{n}_xpos")))
        key = F.when(untagged & (F.length("lower_token") > n), F.substring("lower_token", -n, n))
        tokens = tokens.join(side, key == F.col(f"_suf{n}"), "left")
        matched = F.col(f"_suf{n}").isNotNull()
        upos = (upos if upos is not None else F).when(matched, F.col(f"_suf{n}_upos"))
        xpos = (xpos if xpos is not None else F).when(matched, F.col(f"_suf{n}_xpos"))
    none = F.lit(None).cast("string")
    return tokens, (upos if upos is not None else none), (xpos if xpos is not None else none)


def annotate(docs: DataFrame, tag_lexicon: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """``(doc_id, token_id, token, lower_token, lemma, upos, xpos)`` for every token.

    Tokens are words (case kept) and single non-space characters, numbered from 0.
    """
    tokens = (docs.select("doc_id", F.posexplode_outer(tx.tagger_tokens("text")).alias("token_id", "token"))
              .where(F.col("token_id").isNotNull())
              .select("doc_id", F.col("token_id").cast("int").alias("token_id"), "token",
                      F.lower("token").alias("lower_token")))
    lex = bounded_broadcast(best_tags(tag_lexicon))
    resolved = tokens.join(lex, F.col("lower_token") == F.col("_lex_word"), "left")
    resolved, suffix_upos, suffix_xpos = _join_suffix_rules(resolved, suffix_rules)
    token = F.col("token")
    shape_upos = (F.when(~token.rlike(r"[\p{L}\p{N}]"), "PUNCT").when(token.rlike(r"^\p{N}"), "NUM")
                  .when(token.rlike(r"^\p{Lu}"), "PROPN").otherwise("NOUN"))
    shape_xpos = (F.when(~token.rlike(r"[\p{L}\p{N}]"), ".").when(token.rlike(r"^\p{N}"), "CD")
                  .when(token.rlike(r"^\p{Lu}"), "NNP").otherwise("NN"))
    return resolved.select(
        "doc_id", "token_id", "token", "lower_token",
        F.coalesce("_lex_lemma", "lower_token").alias("lemma"),
        F.coalesce("_lex_upos", suffix_upos, shape_upos).alias("upos"),
        F.coalesce("_lex_xpos", suffix_xpos, shape_xpos).alias("xpos"))


def tag_frequency(annotated: DataFrame) -> DataFrame:
    """``(tag_kind, tag, freq, freq_pct)`` for ``upos`` and ``xpos``; null tags excluded.

    The tag set is small, so the share is a window over the aggregated counts.
    """
    long = annotated.select(F.explode(F.array(
        F.struct(F.lit("upos").alias("tag_kind"), F.col("upos").alias("tag")),
        F.struct(F.lit("xpos").alias("tag_kind"), F.col("xpos").alias("tag")))).alias("t"))
    counts = (long.where(F.col("t.tag").isNotNull())
              .groupBy(F.col("t.tag_kind").alias("tag_kind"), F.col("t.tag").alias("tag"))
              .agg(F.count(F.lit(1)).alias("freq")))
    total = F.sum("freq").over(Window.partitionBy("tag_kind"))
    return counts.withColumn("freq_pct", F.col("freq") * 100.0 / total)


def top_words_by_tag(annotated: DataFrame, tag: str = "ADJ", min_count: int = 1) -> DataFrame:
    """``(lower_token, n)`` of tokens tagged ``tag`` seen more than ``min_count`` times."""
    return (annotated.where(F.col("upos") == tag).groupBy("lower_token")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > min_count))
