"""An independent Porter (1980) stemmer written as Spark SQL column rules.

The library stems with a per-word function; this second implementation, built
only from SQL expressions, checks it word by word over a whole vocabulary.

M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980. Steps
1a to 5b are applied one projection per step, so every rule stays a built-in
expression. A word's consonant/vowel form (``c``/``v`` per letter, where ``y``
is a vowel only after a consonant) is computed with one ``aggregate`` over its
letters; the form of a stem is the prefix of the word's form, because a letter's
class depends only on the letters before it.

Words shorter than three letters, or holding any character outside a-z, are
left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rules as (suffix, replacement); within a step the longest matching suffix is
# the only candidate, and the step's condition decides whether it applies.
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

_W = "_pw"
_CV = "_pcv"


def _cv_expr(word: str) -> str:
    return (f"aggregate(split({word}, ''), '', (acc, ch) -> concat(acc, "
            f"CASE WHEN ch IN ('a','e','i','o','u') THEN 'v' "
            f"WHEN ch = 'y' AND acc <> '' AND substring(acc, -1, 1) = 'c' THEN 'v' "
            f"ELSE 'c' END))")


def _stem_len(suffix: str) -> str:
    return f"(length({_W}) - {len(suffix)})"


def _m(length: str) -> str:
    return f"regexp_count(substring({_CV}, 1, {length}), 'v+c+')"


def _has_vowel(length: str) -> str:
    return f"(instr(substring({_CV}, 1, {length}), 'v') > 0)"


def _double_c(length: str) -> str:
    return (f"({length} >= 2 AND substring({_W}, {length}, 1) = substring({_W}, {length} - 1, 1) "
            f"AND substring({_CV}, {length}, 1) = 'c')")


def _cvc(length: str) -> str:
    return (f"({length} >= 3 AND substring({_CV}, {length} - 2, 3) = 'cvc' "
            f"AND substring({_W}, {length}, 1) NOT IN ('w', 'x', 'y'))")


def _replace(suffix: str, repl: str) -> str:
    return f"concat(substring({_W}, 1, {_stem_len(suffix)}), '{repl}')"


def _longest_first(rules: list[tuple[str, str]], cond) -> str:
    """CASE over the rules, longest suffix first; ``cond(stem_len)`` gates each."""
    parts = []
    for suffix, repl in sorted(rules, key=lambda r: -len(r[0])):
        parts.append(f"WHEN endswith({_W}, '{suffix}') THEN "
                     f"CASE WHEN {cond(_stem_len(suffix), suffix)} THEN {_replace(suffix, repl)} "
                     f"ELSE {_W} END")
    return "CASE " + " ".join(parts) + f" ELSE {_W} END"


def _with_cv(df: DataFrame) -> DataFrame:
    return df.withColumn(_CV, F.expr(_cv_expr(_W)))


def _step(df: DataFrame, expr: str) -> DataFrame:
    return _with_cv(df).withColumn(_W, F.expr(expr))


def stem_words(df: DataFrame, word_col: str = "word", out: str = "stem") -> DataFrame:
    """Add ``out``: the Porter stem of ``word_col``."""
    eligible = F.col(word_col).rlike("^[a-z]{3,}$")
    df = df.withColumn(_W, F.col(word_col))

    # Step 1a: sses -> ss, ies -> i, ss -> ss, s -> ''.
    df = df.withColumn(_W, F.expr(
        f"CASE WHEN endswith({_W}, 'sses') OR endswith({_W}, 'ies') "
        f"THEN substring({_W}, 1, length({_W}) - 2) "
        f"WHEN endswith({_W}, 'ss') THEN {_W} "
        f"WHEN endswith({_W}, 's') THEN substring({_W}, 1, length({_W}) - 1) ELSE {_W} END"))

    # Step 1b: (m>0) eed -> ee; (*v*) ed -> ''; (*v*) ing -> ''; then the clean-up.
    df = _with_cv(df)
    df = df.withColumn("_p1b", F.expr(
        f"CASE WHEN endswith({_W}, 'eed') THEN false "
        f"WHEN endswith({_W}, 'ed') AND {_has_vowel(_stem_len('ed'))} THEN true "
        f"WHEN endswith({_W}, 'ing') AND {_has_vowel(_stem_len('ing'))} THEN true "
        f"ELSE false END"))
    df = df.withColumn(_W, F.expr(
        f"CASE WHEN endswith({_W}, 'eed') THEN "
        f"CASE WHEN {_m(_stem_len('eed'))} > 0 THEN substring({_W}, 1, length({_W}) - 1) ELSE {_W} END "
        f"WHEN _p1b AND endswith({_W}, 'ed') THEN substring({_W}, 1, length({_W}) - 2) "
        f"WHEN _p1b AND endswith({_W}, 'ing') THEN substring({_W}, 1, length({_W}) - 3) "
        f"ELSE {_W} END"))
    df = _with_cv(df)
    n = f"length({_W})"
    df = df.withColumn(_W, F.expr(
        f"CASE WHEN NOT _p1b THEN {_W} "
        f"WHEN endswith({_W}, 'at') OR endswith({_W}, 'bl') OR endswith({_W}, 'iz') THEN concat({_W}, 'e') "
        f"WHEN {_double_c(n)} AND substring({_W}, -1, 1) NOT IN ('l', 's', 'z') "
        f"THEN substring({_W}, 1, {n} - 1) "
        f"WHEN {_m(n)} = 1 AND {_cvc(n)} THEN concat({_W}, 'e') "
        f"ELSE {_W} END")).drop("_p1b")

    # Step 1c: (*v*) y -> i.
    df = _step(df,
               f"CASE WHEN endswith({_W}, 'y') AND {_has_vowel(_stem_len('y'))} "
               f"THEN concat(substring({_W}, 1, length({_W}) - 1), 'i') ELSE {_W} END")

    # Steps 2 and 3: (m>0) suffix -> replacement.
    df = _step(df, _longest_first(STEP2_RULES, lambda L, s: f"{_m(L)} > 0"))
    df = _step(df, _longest_first(STEP3_RULES, lambda L, s: f"{_m(L)} > 0"))

    # Step 4: (m>1) suffix -> ''; ion needs a stem ending in s or t.
    def cond4(L: str, s: str) -> str:
        base = f"{_m(L)} > 1"
        if s == "ion":
            base += f" AND substring({_W}, {L}, 1) IN ('s', 't')"
        return base
    df = _step(df, _longest_first([(s, "") for s in STEP4_SUFFIXES], cond4))

    # Step 5a: (m>1) e -> ''; (m=1 and not *o) e -> ''.
    L = _stem_len("e")
    df = _step(df,
               f"CASE WHEN endswith({_W}, 'e') AND ({_m(L)} > 1 OR ({_m(L)} = 1 AND NOT {_cvc(L)})) "
               f"THEN substring({_W}, 1, {L}) ELSE {_W} END")

    # Step 5b: (m>1 and *d and *L) -> single letter.
    n = f"length({_W})"
    df = _step(df,
               f"CASE WHEN {_m(n)} > 1 AND {_double_c(n)} AND endswith({_W}, 'l') "
               f"THEN substring({_W}, 1, {n} - 1) ELSE {_W} END")

    return (df.withColumn(out, F.when(eligible, F.col(_W)).otherwise(F.col(word_col)))
            .drop(_W, _CV))
