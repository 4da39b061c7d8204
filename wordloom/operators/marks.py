"""What splitting a text into words loses: hashtags, mentions, links, and a word's surroundings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.tokens import word_arrays
from wordloom.sources.lexicons import bounded_broadcast, inline_stop_words

NAME = r"[\p{L}\p{M}\p{N}_]"
# A link runs to the next white space, less closing punctuation. A hashtag must hold a letter.
# Other words are matched too, each with a sign right after it, which can start nothing.
MARK_PATTERN = (
    r"(?U)(?i:https?)://[\p{L}\p{N}](?:\S*[^\s.,!?;:)])?"
    rf"|#(?={NAME}*\p{{L}}){NAME}++[#@]?|@{NAME}++[#@]?|(?:{NAME}|&)++[#@]?"
)


def hashtags_mentions_links(docs: DataFrame) -> DataFrame:
    """``(doc_id, pos, kind, value)``: every hashtag, mention and link in text order, ``pos`` from 0.

    One scan from left to right finds all three, so nothing inside a link counts by itself.
    Hashtags and mentions are lower-cased, links stay as written.
    """
    sign = F.substring("mark", 1, 1)
    marks = F.filter(F.regexp_extract_all("text", F.lit(MARK_PATTERN), 0),
                     lambda mark: mark.startswith("#") | mark.startswith("@") | mark.contains("://"))
    found = docs.select("doc_id", F.posexplode_outer(marks).alias("pos", "mark")).where(F.col("pos").isNotNull())
    kind = F.when(sign == "#", "hashtag").when(sign == "@", "mention").otherwise("link")
    value = F.when(kind == "link", F.col("mark")).otherwise(F.rtrim(F.lower("mark"), F.lit("#@")))
    return found.select("doc_id", "pos", kind.alias("kind"), value.alias("value"))


def concordance(docs: DataFrame, queries: DataFrame, width: int = 5) -> DataFrame:
    """``(query, doc_id, pos, before, after)``: each use of the query words with its neighbours.

    ``before`` and ``after`` hold up to ``width`` words, joined by a space. Contexts are cut
    from the document's own word array, so documents are never joined with themselves. Up
    to a bounded number of queries are looked up inside the array; more are joined.
    """
    wanted = queries.select(F.lower("word").alias("word")).distinct()
    inline = inline_stop_words(wanted)
    places = F.transform("words", lambda word, i: F.struct(word.alias("query"), i.alias("pos")))
    if inline is not None:
        places = F.filter(places, lambda place: place["query"].isin(inline))

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    uses = F.transform(places, lambda place: F.struct(
        place["query"].alias("query"), place["pos"].alias("pos"),
        joined(F.greatest(place["pos"] - width, F.lit(0)) + 1, F.least(place["pos"], F.lit(width))).alias("before"),
        joined(place["pos"] + 2, F.lit(width)).alias("after")))
    found = word_arrays(docs).select("doc_id", F.explode_outer(uses).alias("use")).where(F.col("use").isNotNull())
    found = found.select("use.query", "doc_id", "use.pos", "use.before", "use.after")
    return found if inline is not None else found.join(bounded_broadcast(wanted.withColumnRenamed("word", "query")), "query", "left_semi")
