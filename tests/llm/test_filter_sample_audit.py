"""URL rules, importance resampling and the source audit, against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import tables_dir
from tests.llm.rows import ODD, prose, table
from wordloom.llm import importance, queries, source_audit, url_filter


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def brute_verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
        host, slash, path = rest.partition("/")
        host, path = lower(host), slash + path
    fitting = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


URLS = ["http://a.com/en/x", "https://EXAMPLE.com/en/", "https://x.example.com/en/1?q=/es/", "http://www.example.com/en/", "http://example.com", None, "",
        "net/es/", "http://b.net/es/#fr", "http://net/fr/", "http://notnet/es/", "http://b.net/ES/", "a://b://com/", "http://com?x/", "http://" + "a." * 9000 + "com/",
        "http://é.com/ü", "http://a.com:80/", "http://.com/", "line\nhttp://a.com/\n/x", "http://a.com/" + "y" * 50_000] + ["http://a.com/same"] * 3


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")


def judged(spark, urls, rules, **settings):
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string").withColumnsRenamed({"url": "rule", "page_id": "host"})
    found = url_filter.judge_urls(pages, rules, "host", "rule", **settings)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    return [tuple(r)[1:] for r in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("broadcast", [True, False])
def test_url_verdicts(spark, rules, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", -1)
    assert judged(spark, URLS, rules) == [brute_verdict(url, queries.URL_RULES) for url in URLS]


def test_long_url_lists(spark):
    listed = [(f"h{i}.org", f"/{i % 7}", "block") for i in range(3000)] + [("h1.org", "/1", "allow"), ("org", "", "allow"), (None, None, "block")]
    urls = [f"http://{'x.' * (i % 3)}h{i * 3}.org/{i % 9}/" for i in range(2000)] + URLS
    known = [(h or "", p or "", v) for h, p, v in listed]
    assert judged(spark, urls, spark.createDataFrame(listed, "host string, path string, verdict string")) == [brute_verdict(u, known) for u in urls]


def test_filter_stops_most_absent_keys(spark):
    keys = spark.range(5000).select(url_filter.F.col("id").cast("string").alias("k"))
    bloom = url_filter.blocked_bloom_filter(keys, 1250)
    probed = spark.range(20_000).select("id", url_filter.F.col("id").cast("string").alias("k"))
    passed = [r["id"] for r in probed.where(url_filter.may_contain(bloom, 1250, "k")).collect()]
    assert {*range(5000)} <= {*passed} and len(passed) < 5000 + 15_000 * 0.03


def test_no_urls_or_rules(spark, rules):
    assert judged(spark, [], rules) == []
    assert judged(spark, ["http://a.com/en/", None], rules.limit(0), otherwise="block") == [("a.com", "/en/", None, "block"), ("", "", None, "block")]


def test_repeated_urls_stay_repeated(spark, rules, monkeypatch):
    monkeypatch.setattr(url_filter, "REPEATS_AT_ONCE", 3)
    pages = spark.createDataFrame([(1, "http://a.com/")] * 10 + [(None, None)] * 2, "page_id long, url string")
    assert Counter(r["page_id"] for r in url_filter.judge_urls(pages, rules).collect()) == {1: 10, None: 2}


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    return words, [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_sample(ids, texts, targets, percent, min_words):
    of_docs, of_target = (Counter(f for t in part for f in features(t)[1]) for part in (texts, targets))
    s_all, t_all = of_docs.total() + 10_000, of_target.total() + 10_000
    rows = []
    for i, text in zip(ids, texts):
        words, own = features(text)
        weight = sum(math.floor(1000 * math.log((of_target[f] + 1) * s_all / ((of_docs[f] + 1) * t_all))) for f in own)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("words_at_once", [1, 2, 7, 200])
def test_buckets_of_long_texts(monkeypatch, words_at_once):
    monkeypatch.setattr(importance, "WORDS_AT_ONCE", words_at_once)
    for text in [*filter(None, ODD), prose(1, 150)]:
        found = importance.run_buckets(text.encode().translate(importance.WORDS).split())
        assert Counter(int(b) for part in found for b in part) == Counter(features(text)[1])


@pytest.mark.parametrize("percent", [0, 5, 40, 100])
def test_importance_sample(spark, percent):
    texts = ODD + [prose(i, 5 + 3 * i) for i in range(60)]
    targets = [prose(i, 200) for i in range(70, 75)] + [None, ""]
    found = importance.resample(table(spark, texts), table(spark, targets), percent, 20)
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == brute_sample(range(len(texts)), texts, targets, percent, 20)


def test_sample_of_repeated_rows_and_empty_tables(spark):
    docs = table(spark, [(i, prose(1, 40), "en", "a", 1, "own", "own") for i in [7] * 30 + [None] * 30])
    ranks = sorted((r["rank"], r["doc_id"]) for r in importance.resample(docs, docs, 50, 20).collect() if r["rank"])
    assert [rank for rank, _ in ranks] == [*range(1, 31)] and len({i for _, i in ranks}) == 1
    assert importance.resample(docs.limit(0), docs).count() == 0
    assert importance.resample(docs, docs.limit(0)).count() == 60


def test_cutoff_key_is_exact(spark):
    rows = sorted((i * 7919 % 101 - 50, i % 13) for i in range(3000))
    keys = spark.createDataFrame(rows, "a long, b long").repartition(7)
    assert [importance.cutoff_key(keys, n) for n in (1, 2, 1500, 2999, 3000)] == [rows[n - 1] for n in (1, 2, 1500, 2999, 3000)]


def brute_audit(rows, min_docs, top=10):
    """``rows`` are (lang, source, text)."""
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        terms = [lower(t) for t in terms]
        counts[lang, source].update(terms)
        in_docs[lang].update({*terms})
        groups[lang].add(source)
    found = []
    for lang, sources in groups.items():
        kept = sorted((t for t, n in in_docs[lang].items() if n >= min_docs), key=str.encode)
        of = {s: [counts[lang, s][t] for t in kept] for s in sources}
        whole = [*map(sum, zip(*of.values()))]

        def shares(own):
            return [1 + 10 ** 9 * (c + 2) // (sum(own) + 2 * len(kept)) for c in own]

        p, q_all = {s: shares(own) for s, own in of.items()}, shares(whole)
        for s in sources:
            pairs = {o: sum((x - y) ** 2 // (x + y) for x, y in zip(p[s], p[o])) for o in sources - {s}}
            terms = {t: (x - y) ** 2 // (x + y) for t, c, x, y in zip(kept, of[s], p[s], q_all) if c and x > y}
            for part, values, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:last]
                found += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(found)


def test_small_blocks_give_the_same_frequencies(monkeypatch):
    texts = [prose(i, 40) for i in range(12)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 12), pa.array(["a", "b"] * 6), pa.array(texts)], ["lang", "source", "text"])

    def frequencies():
        runs = pa.Table.from_batches(source_audit.posting_runs(iter([batch, batch])))
        merged = source_audit.merge_runs(2)(iter(runs.sort_by([("lang", "ascending"), ("term", "ascending")]).to_batches(7)))
        return runs.num_rows, {r["term"]: dict(zip(r["sources"], r["counts"])) for part in merged for r in part.to_pylist()}

    n, whole = frequencies()
    monkeypatch.setattr(source_audit, "BLOCK_POSTINGS", 30)
    n_small, same = frequencies()
    assert n_small > n and same == whole


def test_terms_that_go_on_in_the_next_batches_stay_whole(monkeypatch):
    monkeypatch.setattr(source_audit, "BATCHES_AT_ONCE", 3)
    terms = sorted(f"{i * 7919 % 1000003}x" for i in range(50_000))
    runs = pa.table([["en"] * 100_000, [t for t in terms for _ in "ab"], ["a", "b"] * 50_000, [1] * 100_000, [1] * 100_000], schema=source_audit._RUNS)
    merged = [term for part in source_audit.merge_runs(2)(iter(runs.to_batches(999))) for term in part.column("term").to_pylist()]
    assert sorted(merged) == terms


def test_corrections_in_small_steps(monkeypatch):
    language = source_audit.Language({"a": 9, "b": 4, "c": 0}, 3)
    postings = np.array([0, 0, 1, 2]), np.array([0, 1, 0, 1]), np.array([5, 1, 4, 3])

    def total():
        return sum((Counter({(int(a), int(b)): int(v)}) if v > 0 else Counter() for part in language.corrections(*postings) for a, b, v in zip(*part)), Counter())

    whole = total()
    monkeypatch.setattr(source_audit, "CELLS_AT_ONCE", 1)
    assert whole and total() == whole


@pytest.mark.parametrize("min_docs", [1, 4, 99])
def test_source_audit(spark, min_docs):
    texts = ODD + [re.sub(r"\d", "", prose(i, 60)) for i in range(60)] + ["Été ÉTÉ été"] * 5
    given = [(i, t, (None, "en", "de")[i % 3], (None, "a", "b", "c", "ü")[i % 5], 1, "own", "own") for i, t in enumerate(texts)]
    given += [(1, "word", "xx", "only", 1, "own", "own"), (1, None, "yy", "a", 1, "", ""), (1, "", "yy", "b", 1, "", "")]
    found = source_audit.source_divergence(table(spark, given).repartition(3), min_docs)
    assert sorted(map(tuple, found.collect())) == brute_audit([(r[2], r[3], r[1]) for r in given], min_docs)


def test_audit_of_no_rows(spark):
    assert source_audit.source_divergence(table(spark, ["x"]).limit(0), 1).count() == 0


def test_shares_of_very_large_counts():
    for count, size in ((0, 2), (10 ** 12, 3 * 10 ** 12 + 5), (10 ** 15 - 2, 10 ** 15)):
        assert source_audit.share(count, size) == 1 + 10 ** 9 * (count + 2) // size


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_queries(spark, name):
    folder = tables_dir(name)
    docs = queries.documents(spark, folder).orderBy("doc_id").collect()
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    found = queries.judged_pages(spark, folder).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((r["page_id"], *brute_verdict(r["url"], queries.URL_RULES))) for r in pages)
    targets = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    sample = queries.benchmark_like_documents(spark, folder).orderBy("doc_id").collect()
    assert [tuple(r) for r in sample] == brute_sample([r["doc_id"] for r in docs], [r["text"] for r in docs], targets, 5, 20)
    audit = queries.source_differences(spark, folder).collect()
    assert sorted(map(tuple, audit)) == brute_audit([(r["lang"], r["source"], r["text"]) for r in docs], 10)
