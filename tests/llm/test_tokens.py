"""Encoding, decoding and counting tokens agree with the tokenizers library on whole texts."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD, prose, table
from wordloom.llm.bpe import decode_ids, encode_texts
from wordloom.llm.token_counts import add_token_ends, bytes_within, counter, token_count, tokens_before
from wordloom.llm.tokenizer_files import read_tokenizer, tokenizer_path

TEXTS = ODD + [prose(s, 300) for s in range(5)] + ["don't WE'LL 12³ ½ --==== !!", "naïve café " * 40]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_round_trip(spark, name):
    library = Tokenizer.from_file(tokenizer_path(name))
    encoded = encode_texts(table(spark, TEXTS), tokenizer_path(name))
    found = {r["doc_id"]: r for r in decode_ids(encoded, tokenizer_path(name)).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["token_ids"] == ids
        if name.startswith("word"):
            assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_plain_character_between_letters(name):
    library, encoder = Tokenizer.from_file(tokenizer_path(name)), read_tokenizer(tokenizer_path(name))
    for text in (f"a{chr(c)}b {chr(c)}x" for c in range(0x250)):
        shown = library.normalizer.normalize_str(text) if library.normalizer else text
        pieces = [piece for piece, _ in library.pre_tokenizer.pre_tokenize_str(shown)]
        assert [encoder.shown(piece) for piece in encoder.pieces(text)] == pieces, text


def test_one_column_answers_every_budget(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library, budgets = Tokenizer.from_file(path), [0, 1, 20, 333, 10 ** 6]
    answers = [bytes_within("token_ends", budget).alias(f"b{budget}") for budget in budgets]
    counted = add_token_ends(table(spark, TEXTS), path)
    for r in counted.select("text", token_count("token_ends").alias("n"), tokens_before("token_ends", 50).alias("first"), *answers).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        sizes = [len(library.id_to_token(i)) for i in ids]
        assert r["n"] == len(ids)
        assert [r[f"b{budget}"] for budget in budgets] == [sum(sizes[:budget]) for budget in budgets]
        assert r["first"] == sum(sum(sizes[:k + 1]) <= 50 for k in range(len(sizes)))


def test_every_prefix_has_its_count():
    path = tokenizer_path("byte_bpe_50k.json")
    library, word = Tokenizer.from_file(path), " uncharacteristically"
    counts, _ = counter(path).prefixes(word)
    assert counts[2:] == [len(library.encode(word[:k], add_special_tokens=False).ids) for k in range(2, len(word) + 1)]


def test_no_rows(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    empty = table(spark, ["x"]).where("doc_id < 0")
    assert decode_ids(encode_texts(empty, path), path).count() == 0
    assert add_token_ends(empty, path).count() == 0
