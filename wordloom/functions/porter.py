"""The Porter (1980) suffix-stripping stemmer.

M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980, steps
1a to 5b. :func:`stem` reduces one word; :func:`stem_column` applies it to a
column in Arrow batches. Use it on a table of distinct words and join the stems
back: a vocabulary is far smaller than the corpus it comes from.

Words shorter than three letters, or holding any character outside a-z, are
left unchanged.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ELIGIBLE = re.compile(r"[a-z]{3,}")

# Rules of steps 2 to 4 as (suffix, replacement). Within a step only the longest
# matching suffix is a candidate; the step's condition decides whether it applies.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
]
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _forms(word: str) -> str:
    """Consonant/vowel form: ``v`` for a, e, i, o, u and for y after a consonant."""
    out = []
    for ch in word:
        if ch in "aeiou" or (ch == "y" and out and out[-1] == "c"):
            out.append("v")
        else:
            out.append("c")
    return "".join(out)


def _measure(form: str) -> int:
    """m in [C](VC)^m[V]: the number of vowel-run to consonant-run changes."""
    return sum(1 for i in range(1, len(form)) if form[i - 1] == "v" and form[i] == "c")


def _has_vowel(form: str) -> bool:
    return "v" in form


def _double_consonant(word: str, form: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and form[-1] == "c"


def _cvc(word: str, form: str) -> bool:
    return len(word) >= 3 and form[-3:] == "cvc" and word[-1] not in "wxy"


def _longest(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _apply_rules(word: str, rules: list[tuple[str, str]], min_m: int) -> str:
    table = dict(rules)
    suffix = _longest(word, table)
    if suffix is None:
        return word
    stem = word[: len(word) - len(suffix)]
    return stem + table[suffix] if _measure(_forms(stem)) > min_m else word


def stem(word: str) -> str:
    """The Porter stem of one lower-case word."""
    if word is None or not _ELIGIBLE.fullmatch(word):
        return word
    w = word
    # Step 1a.
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b.
    removed = False
    if w.endswith("eed"):
        if _measure(_forms(w[:-3])) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(_forms(w[:-2])):
        w, removed = w[:-2], True
    elif w.endswith("ing") and _has_vowel(_forms(w[:-3])):
        w, removed = w[:-3], True
    if removed:
        form = _forms(w)
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_consonant(w, form) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(form) == 1 and _cvc(w, form):
            w += "e"
    # Step 1c.
    if w.endswith("y") and _has_vowel(_forms(w[:-1])):
        w = w[:-1] + "i"
    # Steps 2 and 3.
    w = _apply_rules(w, STEP2_RULES, 0)
    w = _apply_rules(w, STEP3_RULES, 0)
    # Step 4.
    suffix = _longest(w, STEP4_SUFFIXES)
    if suffix is not None:
        stem_part = w[: len(w) - len(suffix)]
        ok = _measure(_forms(stem_part)) > 1
        if suffix == "ion":
            ok = ok and stem_part[-1:] in ("s", "t")
        if ok:
            w = stem_part
    # Step 5a.
    if w.endswith("e"):
        stem_part = w[:-1]
        form = _forms(stem_part)
        m = _measure(form)
        if m > 1 or (m == 1 and not _cvc(stem_part, form)):
            w = stem_part
    # Step 5b.
    form = _forms(w)
    if _measure(form) > 1 and _double_consonant(w, form) and w.endswith("l"):
        w = w[:-1]
    return w


# Ship this module's code with the function, so Python workers need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _stem_batch(words: pd.Series) -> pd.Series:
    return words.map({word: stem(word) for word in words.dropna().unique()})


def stem_column(word: str | Column) -> Column:
    """Column of Porter stems, computed in Arrow batches."""
    return _stem_batch(F.col(word) if isinstance(word, str) else word)
