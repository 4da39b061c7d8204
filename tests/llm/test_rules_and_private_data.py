"""Quality rules and personal data against plain brute-force versions."""

from __future__ import annotations

import random
import re
import time

from tests.llm.rows import ODD, prose, table
from wordloom.llm import private_data, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = text.split("\n")
    duplicates = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)


def test_rule_counts():
    loops = ["a b c d e f a b c d e g", "x x x x x x x x", "w\nw\n\n \nw", "a b c d e " * 3 + "f"]
    for text in [t or "" for t in ODD if len(t or "") < 3000] + loops + [prose(1, 200) + prose(1, 60)]:
        assert quality_rules.rule_counts(text) == brute_counts(text)


def test_a_bad_host_takes_its_documents_along(spark):
    good, bad = [prose(i, 60) for i in range(40)], ["spam " * 40] * 38
    given = [(i, t, "en", "good", 0, "", "") for i, t in enumerate(good)]
    given += [(100 + i, t, "en", "bad", 0, "", "") for i, t in enumerate(bad + good[:2])]
    given += [(200, good[3], "en", None, 0, "", ""), (201, None, None, None, None, None, None), (202, bad[0], "en", "new", 0, "", "")]
    kept = quality_rules.keep_good_documents(table(spark, given))
    assert kept.columns == table(spark, given).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(40), 200]


def test_one_host_and_no_rows(spark):
    docs = table(spark, [prose(1, 50), prose(2, 50), ""])
    assert quality_rules.keep_good_documents(docs).count() == 2
    assert quality_rules.keep_good_documents(docs.where("doc_id < 0")).count() == 0


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def brute_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 14, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, *m.span()))
    order = ["email", "ip", "card", "phone"]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def test_spans_match_plain_patterns():
    """Random strings over the characters that matter, most of them broken on purpose."""
    draw = random.Random(3)
    texts = ["".join(draw.choices("0123456789" * 2 + "..--@@++  ()ab_%é\n", k=draw.randrange(60))) for _ in range(20000)]
    texts += ["4111 1111 1111 1111, +1 (555) 010-9999", "x@y.com.z@w.org a@b@c.de", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "4111111111111111" * 3]
    for text in texts:
        assert [s for s in private_data.private_spans(text) if s[0] in ("email", "ip", "card", "phone")] == brute_spans(text), text


def test_cued_kinds_and_table(spark):
    """The key, the account and the login are invented."""
    text = 'é token = "0a1b2c3d4e5f60718293" IBAN GB82 WEST 1234 5698 7654 32 at https://me:pw@host/x'
    found = {r["doc_id"]: r["private_spans"] for r in private_data.add_private_spans(table(spark, [text, None, "", "plain"])).collect()}
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found[0]] == [
        ("secret", "0a1b2c3d4e5f60718293"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("login_url", "https://me:pw@host")]
    assert found[1] == found[2] == found[3] == []


def test_lists_of_accounts_and_short_passwords():
    """The accounts are published examples or mistyped on purpose; the passwords are invented."""
    for text, expected in {
            "IBAN ES91 2100 0418 4502 0005 1332 BIC CAIXESBB": ["ES91 2100 0418 4502 0005 1332"],
            "IBAN: DE89 3704 0044 0532 0130 00, GB82 WEST 1234 5698 7654 33, GB82WEST12345698765432 and NO93 8601 1117 947.":
                ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"],
            "IBAN " + "x" * 60 + " DE89370400440532013000": [],
            "password: hunter2024.": ["hunter2024"], "PASSWD='p4ss!w%rd'": ["p4ss!w%rd"], "password: forgotten, token: hunter2024": [],
            "password = secret_key token=0a1b2c3d4e5f60718293": ["0a1b2c3d4e5f60718293"]}.items():
        assert [text[a:b] for kind, a, b in private_data.private_spans(text) if kind in ("iban", "secret")] == expected, text


def test_long_runs_of_cues_take_linear_time():
    """Texts of a megabyte made of cues; the key, the password and the account at their ends are invented or published examples."""
    for cue, end, found in (("token", "=0a1b2c3d4e5f60718293", "0a1b2c3d4e5f60718293"), ("Password", ": hunter2024", "hunter2024"),
                            ("IBAN AB12 ", "IBAN GB82WEST12345698765432", "GB82WEST12345698765432"), ("a@", "b.org", "a@b.org"),
                            ("http://", "me:pw@host", "http://me:pw@host"), ("+1", "(555) 010-9999", "+1(555) 010-9999")):
        text = cue * (1_000_000 // len(cue)) + end
        started = time.process_time()
        spans = private_data.private_spans(text)
        assert time.process_time() - started < 20, cue
        assert [text[a:b] for _, a, b in spans] == [found], cue
