"""Entities: gazetteer mentions, name replacement, name review and phrase tagging.

Gazetteers and name lists are lexicons and are broadcast after a size check.
Phrase tagging finds the phrases that each word begins, then compares the rest of
those phrases and picks the leftmost-longest spans. A phrase list of bounded size is
written into the plan, so all of this happens inside each document's row; a longer
list is joined to the words.

Dictionary name replacement is no privacy guarantee: ordinary words that are
names are replaced too, and unlisted names stay.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions import text as tx
from wordloom.operators.tokens import ordered_words, remove_stop_words, tokenize
from wordloom.sources.lexicons import bounded_broadcast, name_lexicon

# Most first words of phrases that are written into a plan; longer lists are joined.
MAX_INLINE_FIRST_WORDS = 1_000


def gazetteer_mentions(docs: DataFrame, countries: DataFrame) -> DataFrame:
    """Per gazetteer row: non-overlapping occurrences of its lower-case name in the posts.

    Each post's words are joined by one space, and a name counts as a literal
    substring of that string (so a short name also counts inside longer words);
    matches never span two posts. Rows with no mention are dropped.
    """
    word_strings = docs.select(F.array_join(tx.words("text"), " ").alias("_s")) \
        .where(F.length("_s") > 0)
    names = bounded_broadcast(
        countries.select("country", "iso_alpha", "iso_num", F.lower("country").alias("_name"))
        .where(F.length("_name") > 0))
    hits = word_strings.join(names, F.col("_s").contains(F.col("_name")))
    occurrences = F.floor(
        (F.length("_s") - F.length(F.replace("_s", "_name", F.lit("")))) / F.length("_name"))
    return (hits.groupBy("country", "iso_alpha", "iso_num")
            .agg(F.sum(occurrences).cast("bigint").alias("times_mentioned"))
            .where(F.col("times_mentioned") > 0))


def anonymize_names(docs: DataFrame, stop_words: DataFrame, person_names: DataFrame,
                    custom: Iterable[str] = tx.CUSTOM_STOP_WORDS) -> DataFrame:
    """``(doc_id, text_anon, nostop)``: stop-word-free text with listed names tagged."""
    kept = remove_stop_words(tokenize(docs), stop_words, custom=custom)
    names = bounded_broadcast(name_lexicon(person_names))
    tagged = (kept.join(names, kept["word"] == names["name"], "left")
              .withColumn("anon", F.coalesce("type", "word")))
    both = tagged.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "word", "anon"))).alias("_e"))
    return both.select(
        "doc_id",
        F.array_join(F.transform("_e", lambda e: e["anon"]), " ").alias("text_anon"),
        F.array_join(F.transform("_e", lambda e: e["word"]), " ").alias("nostop"))


def find_names(docs: DataFrame, person_names: DataFrame) -> DataFrame:
    """``(doc_id, pos, token)``: white-space tokens found exactly in the name list."""
    tokens = (docs.select("doc_id", F.posexplode_outer(tx.white_space_tokens("text")).alias("pos", "token"))
              .where(F.col("pos").isNotNull()))
    names = bounded_broadcast(person_names.select(F.col("name").alias("token")).distinct())
    return (tokens.join(names, "token", "left_semi")
            .select("doc_id", F.col("pos").cast("int").alias("pos"), "token"))


def phrases_by_first_word(entity_phrases: DataFrame) -> DataFrame:
    """``(term, phrases)``: each first word's phrases, longest first.

    A phrase listed with several types has the alphabetically first one.
    """
    words = F.split("phrase", " ")
    return (entity_phrases.where(F.col("phrase").isNotNull()).groupBy("phrase").agg(F.min("entity").alias("entity"))
            .select(F.struct(F.size(words).alias("n"), words.alias("words"), "entity").alias("p"))
            .groupBy(F.col("p.words")[0].alias("term"))
            .agg(F.sort_array(F.collect_list("p"), asc=False).alias("phrases")))


def _phrase_starts(docs: DataFrame, by_first_word: DataFrame) -> tuple[DataFrame, Column]:
    """``(doc_id, _t)``, and those words of ``_t`` that begin phrases, as ``(pos, phrases)``."""
    listed = by_first_word.limit(MAX_INLINE_FIRST_WORDS + 1).collect()
    if len(listed) <= MAX_INLINE_FIRST_WORDS:
        kind = by_first_word.schema["phrases"].dataType.simpleString()
        phrases = F.from_json(F.lit(json.dumps({r["term"]: [p.asDict() for p in r["phrases"]] for r in listed})), f"map<string,{kind}>")
        words = F.coalesce(tx.cased_words("text"), F.array().cast("array<string>"))
        arrays = docs.select("doc_id", F.transform(words, lambda w, i: F.struct(i.alias("pos"), w.alias("term"))).alias("_t"))
        first = F.filter("_t", lambda t: t["term"].isin([r["term"] for r in listed]))
        return arrays, F.transform(first, lambda t: F.struct(t["pos"].alias("pos"), F.try_element_at(phrases, t["term"]).alias("phrases")))
    words = docs.select("doc_id", F.posexplode_outer(tx.cased_words("text")).alias("pos", "term"))
    token = F.when(F.col("pos").isNotNull(), F.struct("pos", "term", "phrases"))
    arrays = (words.join(bounded_broadcast(by_first_word), "term", "left")
              .groupBy("doc_id").agg(F.array_sort(F.collect_list(token)).alias("_t")))
    return arrays, F.filter("_t", lambda t: t["phrases"].isNotNull())


def phrase_spans(docs: DataFrame, entity_phrases: DataFrame) -> DataFrame:
    """``(doc_id, _t, _spans)``: every document's case-kept words, and the phrases found in them.

    Scanning left to right, at each word not yet covered the matching phrase with most
    words wins. A span holds where the words before it begin (``after``), its own place
    and number of words (``pos``, ``n``) and its ``entity``. The last span of a document
    is empty and stands behind its words.
    """
    # ``_t`` stays a column beside each expression that looks into it, so Spark builds it once per document.
    arrays, starts = _phrase_starts(docs, phrases_by_first_word(entity_phrases))

    def longest_match(start):
        here = F.filter(start["phrases"], lambda p: F.transform(
            F.slice("_t", start["pos"] + 1, p["n"]), lambda t: t["term"]) == p["words"])
        return F.struct(start["pos"].alias("pos"), F.get(here, F.lit(0)).alias("p"))

    matches = F.filter(F.transform(starts, longest_match), lambda m: m["p"].isNotNull())
    nothing = F.struct(F.lit(0).alias("end"),
                       F.array().cast("array<struct<after:int,pos:int,n:int,entity:string>>").alias("spans"))

    def with_span(state, pos, n, entity):
        span = F.struct(state["end"].alias("after"), pos.alias("pos"), n.alias("n"), entity.alias("entity"))
        return F.struct((pos + n).alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(
        matches, nothing,
        lambda state, m: F.when(m["pos"] >= state["end"], with_span(state, m["pos"], m["p"]["n"], m["p"]["entity"]))
        .otherwise(state),
        lambda state: with_span(state, F.size("_t"), F.lit(0), F.lit(None).cast("string"))["spans"])
    return arrays.withColumn("_spans", spans)


def tagged_documents(docs: DataFrame, entity_phrases: DataFrame) -> DataFrame:
    """``(doc_id, tokens)``: every document's case-kept words as ``(pos, term, entity)``, in order.

    The words of a phrase get ``B-TYPE`` then ``I-TYPE``, and every other word gets ``O``.
    A document without words has an empty array.
    """
    def labelled(start, size, label):
        return F.transform(F.slice("_t", start + 1, size), lambda t, k: F.struct(
            t["pos"].alias("pos"), t["term"].alias("term"), label(k).alias("entity")))

    tokens = F.flatten(F.transform("_spans", lambda s: F.concat(
        labelled(s["after"], s["pos"] - s["after"], lambda k: F.lit("O")),
        labelled(s["pos"], s["n"], lambda k: F.concat(F.when(k == 0, "B-").otherwise("I-"), s["entity"])))))
    return phrase_spans(docs, entity_phrases).select("doc_id", tokens.alias("tokens"))


def tag_entities(docs: DataFrame, entity_phrases: DataFrame) -> DataFrame:
    """``(doc_id, pos, term, entity)`` for every token of ``tagged_documents``."""
    # A plain inline makes Spark find all tokens a second time, to leave out documents without any.
    return tagged_documents(docs, entity_phrases).select("doc_id", F.inline_outer("tokens")).where(F.col("pos").isNotNull())


def summarize_entities(tagged: DataFrame) -> DataFrame:
    """``(doc_id, summary)`` of ``tagged_documents``, as ``entity_summary`` writes it."""
    found = F.filter("tokens", lambda t: t["entity"] != "O")
    return tagged.select("doc_id", F.array_join(
        F.transform(found, lambda t: F.concat_ws("/", t["term"], t["entity"])), ", ").alias("summary"))


def entity_summary(docs: DataFrame, token_entities: DataFrame) -> DataFrame:
    """``(doc_id, summary)``: recognised tokens as ``term/entity`` joined by ``, ``.

    Every document gets a row; the summary is empty when nothing is recognised.
    """
    found = (token_entities.where(F.col("entity") != "O")
             .withColumn("word", F.concat_ws("/", "term", "entity")))
    joined = ordered_words(found, "word", "_parts").select(
        "doc_id", F.array_join("_parts", ", ").alias("summary"))
    return (docs.select("doc_id").join(joined, "doc_id", "left")
            .select("doc_id", F.coalesce("summary", F.lit("")).alias("summary")))
