"""Word centrality, threads, associations, searches and trends, against brute force on rows made up here."""

from __future__ import annotations

import datetime
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from wordloom.operators import  frequency, graph, marks, threads
from wordloom.operators.tokens import word_arrays
from wordloom.plans import model_queries
from wordloom.plans.corpus import docs, table
from wordloom.sources.csv_corpus import read_corpus_csv, write_corpus_csv


def documents(spark, texts):
    return spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")


def exact_page_rank(edges):
    names = sorted({w for a, b, _ in edges for w in (a, b)})
    place, out = {w: i for i, w in enumerate(names)}, Counter()
    for a, _, n in edges:
        out[a] += n
    moves = np.zeros((len(names), len(names)))
    for a, b, n in edges:
        moves[place[b], place[a]] += n / out[a]
    moves[:, [i for i, w in enumerate(names) if w not in out]] = 1 / len(names)
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))))


def test_page_rank_with_loops_and_dead_ends(spark):
    draw = random.Random(4)
    random_edges = {(f"w{draw.randrange(40)}", f"w{int(draw.random() ** 3 * 60)}"): draw.randrange(2, 50) for _ in range(200)}
    for edges in ([("a", "a", 3), ("a", "b", 1), ("c", "a", 2), ("d", "d", 5), ("e", "f", 2), ("f", "e", 2)],
                  [(a, b, n) for (a, b), n in random_edges.items()], [("a", "b", 2)]):
        found = {r["name"]: r["score"] for r in graph.page_rank(spark.createDataFrame(edges, "first string, second string, n long")).collect()}
        assert found == pytest.approx(exact_page_rank(edges), rel=1e-3)
        assert sum(found.values()) == pytest.approx(1)
    assert graph.page_rank(spark.createDataFrame([], "first string, second string, n long")).count() == 0


def test_long_chains_and_circles_of_replies(spark):
    chain = [(i, i - 1 if i else None) for i in range(5000)]
    circle = [(10_000, 10_002), (10_001, 10_000), (10_002, 10_001), (10_003, 10_002), (10_004, 10_003), (10_005, 10_005), (10_006, 10_005)]
    others = [(20_000, 77_777), (20_001, 20_000), (20_002, 20_000), (20_003, None)]
    posts = spark.createDataFrame(chain + circle + others, "doc_id long, reply_to long")
    found = {r[0]: tuple(r)[1:] for r in threads.reply_threads(posts).collect()}
    assert found == ({i: (0, i, 5000) for i in range(5000)} | {i: (None, None, None) for i, _ in circle}
                     | {20_000: (20_000, 0, 3), 20_001: (20_000, 1, 3), 20_002: (20_000, 1, 3), 20_003: (20_003, 0, 1)})
    assert threads.reply_threads(posts.limit(0)).count() == 0


def brute_search(d, spark, k):
    vectors = {r["word"]: np.array(r["vector"]) for r in model_queries.word_vectors(spark, d)[0].collect()}
    posts = {}
    for r in word_arrays(docs(spark, d)).collect():
        known = [vectors[w] for w in r["words"] or [] if w in vectors]
        if known and np.linalg.norm(mean := np.mean(known, axis=0)) > 0:
            posts[r["doc_id"]] = mean / np.linalg.norm(mean)
    queries = {r["word"] for r in table(spark, d, "query_words").collect()} & vectors.keys()
    return {q: {i: float(v @ vectors[q] / np.linalg.norm(vectors[q])) for i, v in posts.items()} for q in queries if np.linalg.norm(vectors[q]) > 0}


def test_medians_of_even_numbers_of_posts(spark):
    posts = [(i, ["all"] + (["odd"] if i % 2 else []) + (["one"] if i == 3 else []), i * i) for i in range(1, 11)]
    found = frequency.median_by_word(spark.createDataFrame(posts, "doc_id long, words array<string>, shares int"), "shares").collect()
    assert {r["word"]: (r["posts"], r["median"]) for r in found} == {"all": (10, 30.5), "odd": (5, 25.0), "one": (1, 9.0)}


def test_a_single_week_has_no_trends(spark):
    week = datetime.date(2026, 3, 2)
    tokens = spark.createDataFrame([(week, w) for w in "a a b c c c".split()], "week date, word string")
    assert {r["word"]: (r["n"], r["expected"], r["keyness"]) for r in frequency.trending_words(tokens, "week").collect()} == {
        "a": (2, 2.0, 0.0), "b": (1, 1.0, 0.0), "c": (3, 3.0, 0.0)}


def brute_marks(text):
    """Read from left to right, one character at a time."""
    name, found, i = re.compile(r"[^\W]|[\u0300-\u036f]"), [], 0
    while i < len(text):
        free = not i or not (name.match(text[i - 1]) or text[i - 1] == "&")
        run = re.match(r"[@#]((?:\w|[\u0300-\u036f])+)", text[i:])
        link = re.match(r"(?i:https?)://[^\W_]\S*", text[i:])
        if free and link:
            value = link[0].rstrip(".,!?;:)")
            found.append(("link", value))
        elif free and run and (text[i] == "@" or any(c.isalpha() for c in run[1])):
            value = run[0]
            found.append(("hashtag" if text[i] == "#" else "mention", value.lower()))
        else:
            value = " "
        i += len(value)
    return found


def test_marks_never_overlap(spark):
    texts = ["see http://a.com/#top@me, #COVID-19 @Bob!", "x#no &#39; #39 #3a ##b @@c a@b.c", "HTTPS://é.fr/(x). http://... http://a", "#a#b @c@d #e_", "(#É) #e\u0301a",
             "http://a\u00a0#b", None, "", "#" + "x" * 60_000 + " @y", "http://" + "a." * 30_000 + " #z", "#\U0001d4d0b \U0001d4d0#b"]
    found = defaultdict(list)
    for r in marks.hashtags_mentions_links(documents(spark, texts)).orderBy("doc_id", "pos").collect():
        assert r["pos"] == len(found[r["doc_id"]])
        found[r["doc_id"]].append((r["kind"], r["value"]))
    assert found == {i: own for i, text in enumerate(texts) if (own := brute_marks(text or ""))}


@pytest.mark.parametrize("inline", [True, False])
def test_contexts_may_hold_the_query_again(spark, monkeypatch, inline):
    if not inline:
        monkeypatch.setattr(marks, "inline_stop_words", lambda words: None)
    queries = spark.createDataFrame([("Mask",), ("mask",), ("b",), ("absent",)], "word string")
    found = marks.concordance(documents(spark, ["a mask B, c d e f mask", None, "mask"]), queries).orderBy("doc_id", "pos").collect()
    assert [tuple(r) for r in found] == [("mask", 0, 1, "a", "b c d e f"), ("b", 0, 2, "a mask", "c d e f mask"),
                                         ("mask", 0, 7, "b c d e f", ""), ("mask", 2, 0, "", "")]


def test_csv_export_ignores_a_limit_on_records_per_file(spark, scratch):
    texts = [f'line {i}\n"quoted", ' for i in range(100)]
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 30)
    try:
        write_corpus_csv(documents(spark, texts).coalesce(1), f"{scratch}/csv")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert [r["text"] for r in read_corpus_csv(spark, f"{scratch}/csv").orderBy("doc_id").collect()] == texts
