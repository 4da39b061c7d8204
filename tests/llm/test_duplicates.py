"""Near-duplicates, shared lines and repeated passages against brute force on small tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
import xxhash

from tests.llm.rows import ODD, prose, table
from wordloom.llm import components, line_dedup, simhash, substring_dedup


def brute_fingerprint(text):
    words = text.encode().lower().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_roots(n, linked):
    root = [*range(n)]
    for _ in range(n):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicate_groups(spark):
    base = prose(5, 900)
    texts = ODD + [base] * 3 + [f"{base} more{i}" for i in range(25)] + [prose(i, 40) for i in range(5)]
    prints = [brute_fingerprint(t or "") for t in texts]
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    roots = brute_roots(len(texts), linked)
    found = simhash.near_duplicate_groups(table(spark, texts), 3, 2).collect()
    assert sorted((r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in found) == [
        (i, prints[i], roots[i]) for i in range(len(texts))]


@pytest.mark.parametrize("distance, crowd", [(0, 16), (1, 16), (2, 16), (1, 2), (2, 2), (2, 0), (2, 10 ** 6)])
def test_links_join_exactly_the_near_fingerprints(spark, distance, crowd):
    draw = random.Random(distance)
    values = {draw.getrandbits(64) for _ in range(5)}
    for _ in range(3):
        values |= {v ^ 1 << draw.randrange(64) for v in values for _ in range(3)}
    signed = sorted(v - (v >> 63 << 64) for v in values)
    linked = [(a, b) for a in range(len(signed)) for b in range(a) if ((signed[a] ^ signed[b]) % (1 << 64)).bit_count() <= distance]
    roots = brute_roots(len(signed), linked)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance, crowd)
    found = {r["node"]: r["root"] for r in components.component_roots(links).collect()}
    assert [found.get(v, v) for v in signed] == [signed[r] for r in roots]


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(60)] + [(100, 100), (101, 100)]
    found = {r["node"]: r["root"] for r in components.component_roots(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


SPACE = " \t\n\v\f\r"


def brute_lines(texts, least):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
    counts = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} - {""})
    return [[line for line in (t or "").split("\n") if counts[key(line)] < least] for t in texts]


def test_shared_lines(spark):
    texts = ODD + ["Menu\n" + prose(i, 30) + "\n mENU\t\nÉnd\nend" for i in range(4)] + ["\n".join(f"l{i}" for i in range(200)) + "\nmenu"] * 2
    texts += ["\n".join(f"l{i}" for i in range(60, 199))]
    found = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(table(spark, texts), 3).collect()}
    for i, lines in enumerate(brute_lines(texts, 3)):
        n = len((texts[i] or "").split("\n"))
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(lines), n, n - len(lines))


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    given = [(1, "a\nb", None, None, None, None, None), (1, "b\nc\na", None, None, None, None, None),
             (None, "a", None, None, None, None, None), (None, "a", None, None, None, None, None)]
    found = line_dedup.drop_shared_lines(table(spark, given), 3).collect()
    assert sorted(r["text"] for r in found) == ["", "", "b", "b\nc"]


def brute_repeats(texts, window):
    words = [(t or "").encode().split() for t in texts]
    first = defaultdict(lambda: 1 << 60)
    for d, own in enumerate(words):
        for p in range(len(own) - window + 1):
            first[tuple(own[p:p + window])] = min(d, first[tuple(own[p:p + window])])
    kept = []
    for d, own in enumerate(words):
        gone = {p + k for p in range(len(own) - window + 1) if first[tuple(own[p:p + window])] < d for k in range(window)}
        kept.append(b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    return kept


@pytest.mark.parametrize("window", [20, 50])
def test_repeated_passages(spark, window):
    shared, other = prose(1, 120), prose(2, 55)
    texts = ODD + [prose(3, 90) + shared, shared + prose(4, 30), other + " x " + shared[30:], prose(5, 10) + other, other[:-9] + " y",
                   shared, shared, "ab " * 700 + "end", "x y " * 300 + shared[:400], "start " + "x y " * 90 + "z", "a b c " * 70, "b c a " * 50]
    found = {r["doc_id"]: r for r in substring_dedup.remove_repeats(table(spark, texts), window).collect()}
    for i, kept in enumerate(brute_repeats(texts, window)):
        n = len((texts[i] or "").encode().split())
        assert (found[i]["kept_text"], found[i]["n_words"], found[i]["n_removed"]) == (kept, n, n - len(kept.split(" ")) * bool(kept)), i


def test_no_rows(spark):
    empty = table(spark, ["x"]).where("doc_id < 0")
    assert simhash.near_duplicate_groups(empty, 3, 2).count() == 0
    assert line_dedup.drop_shared_lines(empty, 2).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0
