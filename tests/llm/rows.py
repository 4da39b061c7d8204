"""Small document tables for the tests of this folder. All texts are made up here."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, hash string"


def rows(texts, source="a"):
    """Documents with the given texts, and columns whose names operators use themselves."""
    return [(i, t, "en", source, len(t or ""), "own", "own") for i, t in enumerate(texts)]


def table(spark, texts_or_rows):
    given = [*texts_or_rows]
    return spark.createDataFrame(given if given and isinstance(given[0], tuple) else rows(given), SCHEMA)


ODD = [None, "", " ", "\n\n", "one", "É à ß x\x1cy\x85z", "日本語 テスト ΑΣ σας", "a" * 5000, "ab " * 900, "x y " * 400,
       "tie tie", "tie tie", "🙂 🙂🙂 é İ ŉ", "tab\tand\vvertical\r\nline", "<|endoftext|> <|startoftext|>"]


def prose(seed: int, n_words: int) -> str:
    """Invented words with common ones among them, in lines."""
    draw = random.Random(seed)
    words = [draw.choice(["the", "of"] + 3 * [draw.choice("bcdfg") + draw.choice("aeiou") + str(draw.randrange(90))]) for _ in range(n_words)]
    return "".join(w + draw.choice("     \n") for w in words)
