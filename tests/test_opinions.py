"""Telling words, opinions of entities, spelling, themes and circles of authors, on rows made up here."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F
from wordloom.operators import communities, opinions, spelling
from wordloom.operators.tokens import tokenize
from wordloom.plans.corpus import table
from wordloom.sources.posts import POSTS_SCHEMA


def lexicon(spark, **words):
    rows = [(w, "polarity", s) for w, sentiments in words.items() for s in sentiments.split()]
    return spark.createDataFrame([*rows, ("table", "emotion", "joy")], "word string, lexicon string, sentiment string")


def documents(spark, texts):
    return spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")


def test_swapped_labels_swap_the_keywords(spark):
    texts = ["good sun table", "good sun sun", "bad rain", "bad rain sun", "good bad fog", "rain", None, ""]
    stops = spark.createDataFrame([("table",)], "word string")

    def found(**words):
        classed = opinions.classed_words(tokenize(documents(spark, texts)), lexicon(spark, **words)).checkpoint()
        return {r["word"]: tuple(r)[1:] for r in opinions.class_keywords(classed, stops).collect()}

    one, other = found(good="positive", bad="negative"), found(good="negative", bad="positive")
    assert {w: (p, q, listed) for w, (p, q, _, listed) in one.items()} == {
        "good": (2, 0, True), "bad": (0, 2, True), "sun": (2, 1, False), "rain": (0, 2, False)}
    assert other == {w: (q, p, pytest.approx(-score), listed) for w, (p, q, score, listed) in one.items()}
    assert one["rain"][2] < 0 < one["sun"][2]


def test_names_have_no_tone(spark):
    texts = ["Hope Good met Ann. GOOD day for Ann and Ann! Nobody good here.", "good day for Ann and Ann!\n\nAnn Lee is odd, bad, bad", "ann is good", None, "Ann"]
    phrases = spark.createDataFrame([("Hope Good", "PER"), ("Hope", "ORG"), ("Ann", "PER"), ("Ann", "LOC"), ("Ann Lee", "PER"), (None, "PER")],
                                    "phrase string, entity string")
    words = lexicon(spark, good="positive", hope="positive", bad="negative", odd="positive negative")
    found = opinions.entity_sentiment(documents(spark, texts), phrases, words).collect()
    assert {r["phrase"]: tuple(r)[1:] for r in found} == {
        "Hope Good": ("PER", 1, 0, 0, None), "Ann": ("LOC", 4, 2, 0, 1.0), "Ann Lee": ("PER", 1, 1, 3, -0.5)}


def one_edit_away(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
            | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1})


def brute_corrections(counts, known):
    usable = {w: n for w, n in counts.items() if len(w) >= 5 and all(c.isalpha() or c in "́̈" for c in w)}
    letters, found = {c for w in usable for c in w}, {}
    for w, n in usable.items():
        if w not in known and len(w) < 1000:
            near = [(-usable[c], c) for c in one_edit_away(w, letters) & known & usable.keys() if usable[c] > n]
            if near:
                found[w] = (n, min(near)[1], -min(near)[0])
    return found


def test_corrections_match_all_single_edits(spark):
    draw = random.Random(2)
    words = {"".join(draw.choice("abé\U0001d4d0́") for _ in range(draw.randrange(4, 8))) for _ in range(900)}
    counts = {w: draw.randrange(1, 9) for w in sorted(words)} | {"a" * 60_000: 1, "abcde": 3, "abced": 2, "abdce": 3, "abc12": 1, "ab.cde": 1}
    known = {w for w in sorted(words) if draw.random() < 0.3} | {"abcde"}
    pairs = spark.createDataFrame([(w, None) if i % 2 else ("x", w) for i, w in enumerate(sorted(known))], "word string, lemma string")
    given = spark.createDataFrame([*counts.items()], "word string, n long")
    found = {r["word"]: tuple(r)[1:] for r in spelling.corrections(given, pairs).collect()}
    assert found == brute_corrections(counts, known | {"x"}) and found["abced"] == (2, "abcde", 3) and len(found) >= 50
    assert spelling.corrections(given.limit(0), pairs).count() == 0


def test_markers_decide_the_tone(spark):
    draw = random.Random(6)
    common = [f"w{i}" for i in range(200)]
    texts = [" ".join(["good", "up", *draw.sample(common, 8)]) for _ in range(1000)]
    texts += [" ".join(["bad", "down", *draw.sample(common, 8)]) for _ in range(3000)]
    asked = ["up", "down", "up w1 w2 w3 new", "down w1 w2 w3 new", "up w1 w2 w3 new"]
    words = lexicon(spark, good="positive", bad="negative")
    classed = opinions.classed_words(tokenize(documents(spark, texts + asked + ["good bad", None])), words).checkpoint()
    classifier = opinions.train_tone_classifier(classed)
    assert classifier.accuracy == 1 and 200 < classifier.held_out < 600
    found = [tuple(r) for r in classifier.classify(opinions.unclassed_documents(classed)).orderBy("doc_id").collect()]
    assert [(i, c) for i, _, c in found] == [*zip(range(4000, 4005), ["positive", "negative", "positive", "negative", "positive"])]
    assert found[2][1] == found[4][1] and all((p >= 0.5) == (c == "positive") for _, p, c in found)
    assert opinions.train_tone_classifier(classed.where("overall_class != 'negative'")) is None


def write_posts(spark, folder, rows):
    """Posts of (created_at, user_handle, text, reply_to), numbered from 0, and an empty stop list."""
    at = datetime.datetime(2026, 5, 1)
    full = [(i, day, at, user, "en", text, reply_to, 0) for i, (day, user, text, reply_to) in enumerate(rows)]
    spark.createDataFrame(full, POSTS_SCHEMA).write.parquet(f"{folder}/posts.parquet")
    spark.createDataFrame([], "word string, lexicon string").write.parquet(f"{folder}/stop_words.parquet")


@pytest.mark.parametrize("groups,size", [(2, 10), (20, 10), (5, 23)])
def test_groups_that_answer_each_other(spark, groups, size):
    names = [f"@{i:04d}" for i in range(groups * size)]
    random.Random(groups).shuffle(names)
    members = [names[g * size:(g + 1) * size] for g in range(groups)]
    links = [(min(a, b), max(a, b), 2) for own in members for i, a in enumerate(own) for b in own[:i]]
    links += [(min(a[0], b[1]), max(a[0], b[1]), 1) for a, b in zip(members, members[1:])]
    found = communities.communities(spark.createDataFrame(links, "author1 string, author2 string, replies long")).collect()
    assert {r["user_handle"]: (r["community"], r["members"]) for r in found} == {a: (min(own), size) for own in members for a in own}


def test_size_estimate_of_circles_stays_small_over_rounds(spark):
    chance = random.Random(5)
    pairs = {tuple(sorted(chance.sample(range(300), 2))) for _ in range(600)}
    links = spark.createDataFrame([(f"a{i:03d}", f"a{j:03d}", 1) for i, j in pairs], "author1 string, author2 string, replies long")
    plan = communities.communities(links, max_rounds=3)._jdf.queryExecution().optimizedPlan()
    assert plan.stats().sizeInBytes() < 1 << 60


def test_links_between_authors(spark):
    posts = spark.createDataFrame([(1, "b", None), (2, "a", 1), (3, "b", 2), (4, "a", 2), (5, "c", 99), (6, "c", 1)], "post_id long, user_handle string, reply_to long")
    assert sorted(map(tuple, communities.reply_links(posts).collect())) == [("a", "b", 2), ("b", "c", 1)]
    assert communities.communities(communities.reply_links(posts.limit(0))).count() == 0
