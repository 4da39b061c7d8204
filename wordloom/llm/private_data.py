"""Find personal data by anchors: one automaton pass, then local parsers.

An Aho-Corasick automaton finds the few places where personal data can be: at-signs,
digits joined by a dot, digits next to digits, a plus before a digit, web schemes and
words that name secrets or accounts. A parser for each kind expands its anchor to the
boundaries of the address or account number and validates it. Text without anchors
is read once, by compiled code.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.texts import text_function

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login_url", "secret", "iban")

DIGITS = "0123456789"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(\.[0-9]+)*")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
DIGIT_RUN = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN_URL = re.compile(r"[a-z]+://[^\s/@:]+:[^\s/@]+@[^\s/]+")
LETTER_RUN = re.compile(r"[a-z_]+", re.IGNORECASE)
SECRET = re.compile(r"""[a-z_]++["']?\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9_+/=-]{16,})""", re.IGNORECASE)
#: Passwords are shorter than keys and hold other signs; a full stop or bracket after one is not part of it.
PASSWORD = re.compile(r"""[a-z_]++["']?\s{0,3}[:=]\s{0,3}["']?([^\s"'<>,;]{5,}[^\s"'<>,;.:?)\]}])""", re.IGNORECASE)
ACCOUNT_HEAD = re.compile(r"[A-Z]{2}[0-9]{2}")
#: Accounts of countries that are not in ``ACCOUNT_LENGTHS``.
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

SCHEMES = ("http://", "https://", "ftp://")
SECRET_CUES = ("token", "password", "passwd", "secret", "api_key", "apikey", "access_key")
PASSWORD_CUES = ("password", "passwd")
ACCOUNT_CUES = ("IBAN",)
#: An account begins at most so many characters after its cue or the account before it.
ACCOUNT_REACH = 49
#: Letters and digits of an account number, by country.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """The automaton over all anchors; each gives its kind and length."""
    cues = [("email", "@")]
    cues += [("ip", f"{a}.{b}") for a, b in product(DIGITS, DIGITS)]
    cues += [("card", a + between + b) for a, between, b in product(DIGITS, ("", " ", "-"), DIGITS)]
    cues += [("phone", f"+{a}") for a in DIGITS]
    cues += [("login_url", scheme) for scheme in SCHEMES]
    cues += [("secret", form) for cue in SECRET_CUES for form in (cue, cue.upper(), cue.capitalize())]
    cues += [("iban", cue) for cue in ACCOUNT_CUES]
    automaton = ahocorasick.Automaton()
    for kind, cue in cues:
        automaton.add_word(cue, (kind, len(cue)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(map(int, digits[-1::-2])) % 10 == -sum(int(doubled[int(d)]) for d in digits[-2::-2]) % 10


def passes_iban(account: str) -> bool:
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


@lru_cache(maxsize=None)
def account_pattern(country: str) -> re.Pattern:
    """Accounts of a country's own length, written together or in groups of four."""
    length = ACCOUNT_LENGTHS.get(country)
    if length is None:
        return IBAN
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}(?![A-Za-z0-9])")


def accounts_after(text: str, cue_end: int, start: int) -> tuple[list[tuple[int, int]], int]:
    """Start and end of all valid accounts of a list that follows a cue, and where the search ended.

    ``start`` is the cue's end, or where the search after an earlier cue ended if that is later.
    """
    found, until = [], cue_end + ACCOUNT_REACH
    while head := ACCOUNT_HEAD.search(text, start, until + 3):
        account = account_pattern(head[0][:2]).match(text, head.start())
        start = head.start() + 1
        if account:
            until = account.end() + ACCOUNT_REACH
            if passes_iban(account[0]):
                found.append(account.span())
                start = account.end()
    return found, start


def private_spans(text: str) -> list[Span]:
    """(kind, start, end) in code points, end exclusive, by start and then by kind.

    Matches of one kind do not overlap; a candidate that fails its check is dropped
    whole. Spans of different kinds may overlap.
    """
    spans: list[Span] = []
    done = dict.fromkeys(KINDS, 0)  # for each kind, the end of what was already parsed
    searched = 0  # the end of the last search for accounts
    tried = {SECRET: 0, PASSWORD: 0}  # for each pattern, the end of the last run of letters before which it was tried
    for last, (kind, length) in anchors().iter(text):
        start, parsed = last + 1 - length, done[kind]
        if start < parsed:
            continue
        if kind == "email":
            while start > parsed and text[start - 1] in LOCAL_PART:
                start -= 1
            if start <= last - 1 and (found := DOMAIN.match(text, last)):
                spans.append((kind, start, found.end()))
                done[kind] = found.end()
        elif kind == "card":
            found = DIGIT_RUN.match(text, start)
            done[kind] = found.end()
            digits = found[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((kind, start, found.end()))
        elif kind == "ip":
            while start > parsed and text[start - 1] in DIGITS:
                start -= 1
            done[kind] = end = DOTTED.match(text, start).end()
            spans += [(kind, *found.span()) for found in IP.finditer(text, start, end)
                      if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split("."))]
        elif kind == "phone":
            if found := PHONE.match(text, start):
                done[kind] = found.end()
                if 10 <= sum(map(found[0].count, DIGITS)) <= 15:
                    spans.append((kind, start, found.end()))
        elif kind == "login_url":
            if found := LOGIN_URL.match(text, start):
                done[kind] = found.end()
                spans.append((kind, start, found.end()))
        elif kind == "secret":
            pattern = PASSWORD if text[start:last + 1].lower() in PASSWORD_CUES else SECRET
            if start < tried[pattern]:
                continue  # what follows the run decides, so its other cues fail like the first
            tried[pattern] = LETTER_RUN.match(text, start).end()
            if (found := pattern.match(text, start)) and any(map(str.isdigit, found[1])):
                done[kind] = found.end()
                spans.append((kind, *found.span(1)))
        else:
            found, searched = accounts_after(text, last + 1, max(last + 1, searched))
            spans += [(kind, *account) for account in found]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def add_private_spans(docs: DataFrame, text: str = "text", into: str = "private_spans") -> DataFrame:
    """Add an array of (kind, start, end) for the personal data in each whole text.

    Positions are code points, the end exclusive. A null or empty text has an empty
    array; repeated rows and all other columns stay.
    """
    find = text_function(lambda t: ([dict(zip(("kind", "start", "end"), span)) for span in private_spans(t)],),
                         spans=pa.list_(_SPAN))
    return docs.withColumn(into, find(text)["spans"])


def spans_as_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
