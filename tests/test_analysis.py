"""Worked examples and brute-force checks for stems, entities, sentiment and tags."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from wordloom.plans import analysis_queries as aq
from tests.porter_rules import stem_words as stem_words_by_rules
from wordloom.functions.porter import stem
from wordloom.operators import entities as en
from wordloom.operators import sentiment as se
from wordloom.operators import tagging as tg
from wordloom.operators import tokens as tk
from wordloom.plans.corpus import docs as corpus_docs
from wordloom.sources.lexicons import name_lexicon

# Examples printed in Porter's 1980 paper, one or more per step.
PORTER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled",
    "motoring": "motor", "sing": "sing", "conflated": "conflat", "troubled": "troubl",
    "sized": "size", "hopping": "hop", "tanned": "tan", "falling": "fall", "hissing": "hiss",
    "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi", "sky": "sky",
    "relational": "relat", "conditional": "condit", "rational": "ration",
    "digitizer": "digit", "operator": "oper", "feudalism": "feudal",
    "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous",
    "formaliti": "formal", "sensitiviti": "sensit", "sensibiliti": "sensibl",
    "triplicate": "triplic", "formative": "form", "formalize": "formal",
    "electriciti": "electr", "electrical": "electr", "hopeful": "hope", "goodness": "good",
    "revival": "reviv", "allowance": "allow", "inference": "infer", "airliner": "airlin",
    "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens",
    "irritant": "irrit", "replacement": "replac", "adjustment": "adjust",
    "dependent": "depend", "adoption": "adopt", "homologou": "homolog",
    "communism": "commun", "activate": "activ", "angulariti": "angular",
    "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control",
    "roll": "roll", "generalizations": "gener",
}


def test_porter_published_examples():
    for word, expected in PORTER_EXAMPLES.items():
        assert stem(word) == expected, word


def test_porter_leaves_short_and_non_ascii_words():
    for word in ["a", "is", "café", "covid19", "don't", "3.50"]:
        assert stem(word) == word


def test_stemmer_agrees_with_rule_expressions_on_corpus_vocabulary(spark):
    vocab = tk.tokenize(corpus_docs(spark, tables_dir("sf0.001"))).select("word").distinct()
    extra = spark.createDataFrame([(w,) for w in [*PORTER_EXAMPLES, "yyy", "syyyzing", "bayyed"]],
                                  "word string")
    rows = stem_words_by_rules(vocab.unionByName(extra).distinct().repartition(4)).collect()
    assert len(rows) > 1000
    bad = [(r["word"], r["stem"], stem(r["word"])) for r in rows if r["stem"] != stem(r["word"])]
    assert not bad


def test_gazetteer_counts_substrings(spark):
    docs = spark.createDataFrame([(1, "A woman left Oman for Romania")], "doc_id long, text string")
    countries = spark.createDataFrame([("Oman", "OMN", 512), ("Atlantis", "ATL", 1)],
                                      "country string, iso_alpha string, iso_num int")
    rows = en.gazetteer_mentions(docs, countries).collect()
    assert [(r["country"], r["times_mentioned"]) for r in rows] == [("Oman", 3)]


def test_name_lexicon_prefers_first_names(spark):
    names = spark.createDataFrame([("Erin", "first", 1), ("Thor", "first", 1), ("Anea", "first", 1),
                                   ("Thor", "last", 1), ("Eran", "last", 1), ("THOR", "last", 2)],
                                  "name string, kind string, frequency int")
    got = {r["name"]: r["type"] for r in name_lexicon(names).collect()}
    assert got == {"erin": "[FIRST_NAME]", "thor": "[FIRST_NAME]", "anea": "[FIRST_NAME]",
                   "eran": "[LAST_NAME]"}
    docs = spark.createDataFrame([(1, "Erin met Thor and Eran")], "doc_id long, text string")
    stops = spark.createDataFrame([("and", "basic")], "word string, lexicon string")
    row = en.anonymize_names(docs, stops, names).first()
    assert row["text_anon"] == "[FIRST_NAME] met [FIRST_NAME] [LAST_NAME]"
    assert row["nostop"] == "erin met thor eran"


def test_find_names_is_exact(spark):
    docs = spark.createDataFrame([(1, "Hope. Hope hope Ward")], "doc_id long, text string")
    names = spark.createDataFrame([("Hope", "first", 1), ("Ward", "last", 1)],
                                  "name string, kind string, frequency int")
    got = [(r["pos"], r["token"]) for r in en.find_names(docs, names).orderBy("pos").collect()]
    assert got == [(1, "Hope"), (3, "Ward")]


PHRASES = [("Erin", "PER"), ("Thor", "PER"), ("Thon", "LOC"), ("Apache", "ORG"),
           ("Apache License", "MISC"), ("Apache License", "ORG")]


def test_entity_tags_take_longest_phrase(spark):
    docs = spark.createDataFrame([(1, "Erin read the Apache License"), (2, ""), (3, None)],
                                 "doc_id long, text string")
    phrases = spark.createDataFrame(PHRASES, "phrase string, entity string")
    tagged = en.tag_entities(docs, phrases)
    summary = {r["doc_id"]: r["summary"] for r in en.entity_summary(docs, tagged).collect()}
    assert summary == {1: "Erin/B-PER, Apache/B-MISC, License/I-MISC", 2: "", 3: ""}


def test_long_phrases_do_not_multiply_rows(spark):
    words = [f"w{k}" for k in range(50)]
    docs = spark.createDataFrame([(1, " ".join(["w0", *words, "w0", "w1"])), (2, None)], "doc_id long, text string")
    phrases = spark.createDataFrame([(" ".join(words), "ORG"), ("w0 w1", "LOC"), ("w1 w2 w3", "PER")],
                                    "phrase string, entity string")
    tagged = en.tagged_documents(docs, phrases)
    labels = [r["entity"] for r in en.tag_entities(docs, phrases).orderBy("pos").collect()]
    assert labels == ["O", "B-ORG", *["I-ORG"] * 49, "B-LOC", "I-LOC"]
    assert {r["doc_id"]: r["n"] for r in tagged.select("doc_id", F.size("tokens").alias("n")).collect()} == {1: 53, 2: 0}
    assert (sorted(en.summarize_entities(tagged).collect())
            == sorted(en.entity_summary(docs, en.tag_entities(docs, phrases)).collect()))


def test_entity_summary_reads_posts_once(spark):
    plan = aq.entity_summary(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("posts.parquet") == 1


def _greedy(tokens, phrases):
    longest = max(len(p.split(" ")) for p, _ in phrases)
    types = {}
    for p, e in phrases:
        types[p] = min(types.get(p, e), e)
    labels, i = ["O"] * len(tokens), 0
    while i < len(tokens):
        for n in range(min(longest, len(tokens) - i), 0, -1):
            key = " ".join(tokens[i:i + n])
            if key in types:
                labels[i:i + n] = ["B-" + types[key]] + ["I-" + types[key]] * (n - 1)
                i += n
                break
        else:
            i += 1
    return labels


def test_entity_tags_match_brute_force_on_odd_posts(spark):
    import re
    d = tables_dir("odd")
    docs = corpus_docs(spark, d)
    phrases = spark.read.parquet(os.path.join(d, "entity_phrases.parquet"))
    plist = [(r["phrase"], r["entity"]) for r in phrases.collect()]
    got = {}
    for r in en.tag_entities(docs, phrases).collect():
        got.setdefault(r["doc_id"], {})[r["pos"]] = r["entity"]
    word = re.compile(r"(?:[^\W\d_][̀-ͯ]*(?:['’.][^\W\d_][̀-ͯ]*)*|\d(?:[.,]\d)*|_)+")
    checked = hits = 0
    for r in docs.collect():
        if r["text"] is None:
            continue
        tokens = word.findall(r["text"])
        expected = _greedy(tokens, plist)
        if not tokens:
            continue
        assert [got[r["doc_id"]][i] for i in range(len(tokens))] == expected
        checked += 1
        hits += sum(1 for x in expected if x != "O")
    assert checked > 50 and hits > 0


def test_sentiment_classes_and_comparison(spark):
    docs = spark.createDataFrame([(1, "The ward is calm. The ward is good!"), (2, "COVID-19 is bad, bad news."),
                                  (4, "Ward")], "doc_id long, text string")
    lex = spark.createDataFrame([("calm", "positive", "polarity"), ("good", "positive", "polarity"),
                                 ("bad", "negative", "polarity"), ("good", "joy", "emotion")],
                                "word string, sentiment string, lexicon string")
    toks = tk.tokenize(docs)
    scored = {r["doc_id"]: (r["overall_score"], r["overall_class"]) for r in se.document_sentiment(toks, lex).collect()}
    assert scored == {1: (2, "positive"), 2: (-2, "negative"), 4: (0, "neutral")}
    weights = {r["word"]: (r["sentiment"], r["weight"])
               for r in se.comparison_weights(se.sentiment_matrix(toks, lex)).collect()}
    assert weights["bad"] == ("negative", pytest.approx(0.5))
    assert weights["calm"] == ("positive", pytest.approx(0.25))
    assert weights["good"] == ("positive", pytest.approx(0.25))
    joy = {r["doc_id"]: r["n"] for r in se.emotion_counts(toks, lex).collect()}
    assert joy == {1: 1}


def test_word_with_both_polarities_counts_twice(spark):
    docs = spark.createDataFrame([(1, "thin thin")], "doc_id long, text string")
    lex = spark.createDataFrame([("thin", "positive", "polarity"), ("thin", "negative", "polarity"),
                                 ("thin", "negative", "polarity")],
                                "word string, sentiment string, lexicon string")
    row = se.document_sentiment(tk.tokenize(docs), lex).first()
    assert (row["positive"], row["negative"], row["overall_class"]) == (2, 2, "neutral")


def test_tagger_back_off_order(spark):
    docs = spark.createDataFrame([(1, "That kindness, Oslo 42 quickly!")], "doc_id long, text string")
    lexicon = spark.createDataFrame(
        [("that", "that", "SCONJ", "IN", "_", 2), ("that", "that", "PRON", "WDT", "_", 1)],
        "word string, lemma string, upos string, xpos string, feats string, weight int")
    rules = spark.createDataFrame([("ness", "NOUN", "NN"), ("s", "NOUN", "NNS"), ("ly", "ADV", "RB")],
                                  "suffix string, upos string, xpos string")
    out = [(r["token"], r["upos"], r["xpos"], r["lemma"])
           for r in tg.annotate(docs, lexicon, rules).orderBy("token_id").collect()]
    assert out == [("That", "SCONJ", "IN", "that"), ("kindness", "NOUN", "NN", "kindness"),
                   (",", "PUNCT", ".", ","), ("Oslo", "PROPN", "NNP", "oslo"), ("42", "NUM", "CD", "42"),
                   ("quickly", "ADV", "RB", "quickly"), ("!", "PUNCT", ".", "!")]
    freq = tg.tag_frequency(tg.annotate(docs, lexicon, rules))
    sums = freq.groupBy("tag_kind").agg(F.sum("freq_pct").alias("s")).collect()
    assert all(r["s"] == pytest.approx(100.0) for r in sums)


def test_tagger_suffix_must_be_shorter_than_token(spark):
    docs = spark.createDataFrame([(1, "ly fly ness Sadness")], "doc_id long, text string")
    lexicon = spark.createDataFrame([], "word string, lemma string, upos string, xpos string, "
                                        "feats string, weight int")
    rules = spark.createDataFrame([("ly", "ADV", "RB"), ("ness", "NOUN", "NN"), ("ness", "ADJ", "JJ"),
                                   ("s", "NOUN", "NNS")], "suffix string, upos string, xpos string")
    out = [(r["token"], r["upos"], r["xpos"])
           for r in tg.annotate(docs, lexicon, rules).orderBy("token_id").collect()]
    assert out == [("ly", "NOUN", "NN"), ("fly", "ADV", "RB"), ("ness", "NOUN", "NNS"),
                   ("Sadness", "ADJ", "JJ")]


def test_segment_sentences(spark):
    text = "  First one. Second!! third?\n \nNew para e.g. here\n\n\n  last  "
    docs = spark.createDataFrame([(1, text), (2, "   "), (3, None)], "doc_id long, text string")
    out = [(r["paragraph_id"], r["sentence_id"], r["sentence"])
           for r in tg.segment_sentences(docs).orderBy("sentence_id").collect()]
    assert out == [(1, 1, "First one."), (1, 2, "Second!!"), (1, 3, "third?"),
                   (2, 4, "New para e.g."), (2, 5, "here"), (3, 6, "last")]


def test_stem_tokens_query_matches_brute_force_on_odd_posts(spark):
    d = tables_dir("odd")
    got = {(r["doc_id"], r["pos"]): (r["word"], r["stem"]) for r in aq.stem_tokens(spark, d).collect()}
    stops = {r["word"] for r in spark.read.parquet(os.path.join(d, "stop_words.parquet")).collect()}
    toks = tk.tokenize(corpus_docs(spark, d)).collect()
    expected = {(r["doc_id"], r["pos"]): (r["word"], stem(r["word"])) for r in toks if r["word"] not in stops}
    assert got == expected and len(got) > 1000


def test_a_single_windows_line_break_opens_no_paragraph(spark):
    docs = spark.createDataFrame([(1, "one line\r\nsecond line\r\n \r\nnew one. Last")], "doc_id long, text string")
    found = tg.segment_sentences(docs).orderBy("sentence_id").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 1, "one line second line"), (2, 2, "new one."), (2, 3, "Last")]


def test_days_and_hours_are_utc_in_any_session(spark):
    from wordloom.streaming.jobs import hourly_word_counts
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        posts = spark.sql("""SELECT timestamp'2026-03-01 20:40:00Z' AS created_at, 'late' AS text, 'en' AS lang,
                             'positive' AS overall_class, 1 AS overall_score""")
        days = [frame.select(F.col("day").cast("string")).first()[0] for frame in
                (se.daily_sentiment_trend(posts), se.sentiment_by_language(posts))]
        hour = hourly_word_counts(posts).select(F.unix_seconds("hour") % 86400).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == ["2026-03-01"] * 2 and hour == 20 * 3600


def test_stemmed_documents_keep_their_order(spark):
    from wordloom.operators import morphology as mo
    docs = spark.createDataFrame([(1, "The running ponies, the ponies hopping!"), (2, "the")], "doc_id long, text string")
    stops = spark.createDataFrame([("the",)], "word string")
    assert [tuple(r) for r in mo.stem_documents(docs, stops).collect()] == [(1, "run poni poni hop")]
