"""Each query over whole tables, against brute force on the same rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from tests.conftest import tables_dir
from tests.llm.test_duplicates import brute_fingerprint, brute_lines, brute_repeats, brute_roots
from tests.llm.test_rules_and_private_data import brute_counts, brute_spans
from wordloom.llm import queries
from wordloom.llm.tokenizer_files import tokenizer_path


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    """A tables folder and its documents by ascending doc_id."""
    folder = tables_dir(request.param)
    rows = queries.documents(spark, folder).select("doc_id", "text").orderBy("doc_id").collect()
    return folder, [r["doc_id"] for r in rows], [r["text"] or "" for r in rows]


def result(frame):
    return [tuple(r) for r in frame.orderBy("doc_id").collect()]


def test_document_quality(spark, case):
    folder, ids, texts = case
    for row, doc_id, text in zip(result(queries.document_quality(spark, folder)), ids, texts, strict=True):
        counts = brute_counts(text)
        failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        assert row[:7] == (doc_id, *counts, failed)
        assert not (failed and row[7])


def test_private_data_spans(spark, case):
    folder, ids, texts = case
    for row, doc_id, text in zip(result(queries.private_data_spans(spark, folder)), ids, texts, strict=True):
        spans = brute_spans(text)
        counts = [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        listed = [":".join(map(str, s)) for s in spans]
        assert row[:6] == (doc_id, *counts, digest(",".join(listed)))
        assert {*listed} <= {*row[6].split(","), ""}


def test_encoded_documents(spark, case):
    folder, ids, texts = case
    library = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    encoded = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert result(queries.encoded_documents(spark, folder)) == [
        (i, len(e), digest(" ".join(map(str, e))), digest(library.decode(e, skip_special_tokens=False))) for i, e in zip(ids, encoded)]


def test_near_duplicate_documents(spark, case):
    folder, ids, texts = case
    prints = [*map(brute_fingerprint, texts)]
    linked = [(a, b) for a in range(len(ids)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    roots = brute_roots(len(ids), linked) if len(ids) < 300 else None
    found = result(queries.near_duplicate_documents(spark, folder))
    assert [r[:2] for r in found] == [(i, f"{p:016x}") for i, p in zip(ids, prints)]
    groups = {r[0]: r[2] for r in found}
    assert all(groups[ids[a]] == groups[ids[b]] for a, b in linked)
    assert roots is None or [r[2] for r in found] == [ids[r] for r in roots]


def test_repeated_passages(spark, case):
    folder, ids, texts = case
    kept = brute_repeats(texts, queries.REPEAT_WINDOW_WORDS)
    for row, doc_id, text, rest in zip(result(queries.repeated_passages(spark, folder)), ids, texts, kept, strict=True):
        n = len(text.encode().split())
        assert row == (doc_id, n, n - len(rest.encode().split()), digest(rest))


def test_shared_lines(spark, case):
    folder, ids, texts = case
    kept = brute_lines(texts, queries.MIN_SHARED_LINE_DOCS)
    assert result(queries.shared_lines(spark, folder)) == [
        (i, text.count("\n") + 1, text.count("\n") + 1 - len(lines), digest("\n".join(lines))) for i, text, lines in zip(ids, texts, kept)]


def test_document_tokens(spark, case):
    folder, ids, texts = case
    library = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    sizes = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [r[:4] for r in result(queries.document_tokens(spark, folder))] == [
        (i, len(t.encode()), n, n > queries.TOKEN_LIMIT) for i, t, n in zip(ids, texts, sizes)]
