"""Column expressions for text: white space, case, words and counts.

All of these are built-in Spark SQL expressions, so they run inside whole-stage
code generation (or as JVM-side higher-order functions) and never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word: a letter run that may hold apostrophes or full stops between letters
# (don't, t.co), a number that may hold . or , between digits (3.50), or an
# underscore; units may follow one another with no separator. The quantifiers
# are possessive so that a 60,000-letter token cannot overflow the regex stack.
WORD_PATTERN = r"(?:\p{L}\p{M}*+(?:['’.]\p{L}\p{M}*+)*+|\p{N}(?:[.,]\p{N})*+|_)++"

# The same word, or else any single character that is not white space: the
# tokens of the part-of-speech tagger, where punctuation marks are tokens too.
TAGGER_TOKEN_PATTERN = r"(?U)" + WORD_PATTERN + r"|\S"

# Unicode white space (space, tab, line breaks, no-break space, other spaces).
WHITE_SPACE_RUN = r"(?U)\s+"

# Custom stop words the corpus jobs add to the base stop list.
CUSTOM_STOP_WORDS = ("coronavirus", "covid")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(text: str | Column) -> Column:
    """Trim and make every inner run of Unicode white space one space."""
    return F.trim(F.regexp_replace(col(text), WHITE_SPACE_RUN, " "))


def is_blank(text: str | Column) -> Column:
    """True when text is null or holds only Unicode white space."""
    t = col(text)
    return t.isNull() | (F.regexp_replace(t, WHITE_SPACE_RUN, "") == "")


def words(text: str | Column) -> Column:
    """Array of the words of the lower-cased text, in order (null for null text)."""
    return F.regexp_extract_all(F.lower(col(text)), F.lit(WORD_PATTERN), 0)


def cased_words(text: str | Column) -> Column:
    """Array of the words of the text with case kept."""
    return F.regexp_extract_all(col(text), F.lit(WORD_PATTERN), 0)


def tagger_tokens(text: str | Column) -> Column:
    """Array of words and single non-space characters of the text, case kept."""
    return F.regexp_extract_all(col(text), F.lit(TAGGER_TOKEN_PATTERN), 0)


def white_space_tokens(text: str | Column) -> Column:
    """Array of the maximal non-white-space runs of the text."""
    t = col(text)
    return F.filter(F.split(t, WHITE_SPACE_RUN), lambda x: x != "")


def word_count(text: str | Column) -> Column:
    """Number of non-white-space runs."""
    return F.regexp_count(col(text), F.lit(r"(?U)\S+")).cast("bigint")


def eos_count(text: str | Column) -> Column:
    """Sentence ends: one of . ! ? followed by a character that is none of them.

    A final mark is not counted, while abbreviations and decimals are.
    """
    return F.regexp_count(col(text), F.lit(r"[.!?][^.!?]")).cast("bigint")


def lexical_diversity(lower_squished: str | Column) -> Column:
    """Distinct / total of the single-space-separated pieces (empty text is 1.0)."""
    pieces = F.split(col(lower_squished), " ")
    return F.try_divide(F.size(F.array_distinct(pieces)).cast("double"), F.size(pieces).cast("double"))


def bigrams(tokens: str | Column) -> Column:
    """Array of struct(pos, first, second) for adjacent pairs of an array of words."""
    arr = col(tokens)
    n_pairs = F.greatest(F.size(arr) - 1, F.lit(0))
    return F.zip_with(
        F.slice(arr, 1, n_pairs),
        F.slice(arr, 2, n_pairs),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")),
    )


def with_word_counts(df: DataFrame, words: str, out: str, word_name: str = "word") -> DataFrame:
    """Replace the array column ``words`` by ``out``: its different words, each with its number ``n``.

    A row's words are sorted and counted within the row, so memory is that of one row. Columns
    that several expressions look into are selected first, so Spark works them out once.
    """
    others = [F.col(c) for c in df.columns if c != words]
    placed = F.transform("_sorted", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    first = F.filter(placed, lambda p: (p["at"] == 0) | (F.get("_sorted", p["at"] - 1) != p["word"]))
    counts = F.transform("_first", lambda p, k: F.struct(
        p["word"].alias(word_name), (F.coalesce(F.get("_first", k + 1)["at"], F.col("_size")) - p["at"]).cast("bigint").alias("n")))
    return (df.select(*others, F.array_sort(words).alias("_sorted"))
            .select(*others, first.alias("_first"), F.size("_sorted").alias("_size"))
            .select(*others, counts.alias(out)))


def utc_day(time) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(time)) / 86400).cast("int"))


def utc_hour(time) -> Column:
    """A timestamp cut to its UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(time)) / 3600) * 3600)
