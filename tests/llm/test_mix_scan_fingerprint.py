"""Source mixing, licence scans and order-sensitive fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.rows import ODD, prose, table
from wordloom.llm import license_scan, order_minhash


def test_notices_are_found_wherever_they_stand(spark):
    notices = [*license_scan.NOTICES.items()]
    texts = [f"{prose(i, 11 * i)}\n{text.upper()}\n{prose(i, 30)}" for i, (_, text) in enumerate(notices)] + ODD + [prose(7, 3000)]
    found = {r["doc_id"]: r["notices"] for r in license_scan.add_notices(table(spark, texts)).collect()}
    for i, (name, _) in enumerate(notices):
        assert any(m["notice"] == name and m["containment"] == 1 for m in found[i]), name
    assert not any(found[i] for i in range(len(notices), len(texts)))


def test_short_notices_are_found_in_long_texts(spark):
    notices = {"two": "Some rights", "three": "All rights reserved.", "four": "Free for any use"}
    texts = [f"{prose(1, 300)} (c) all RIGHTS reserved, some rights\n{prose(2, 50)}", "All rights reserved", "free for any", "for any use free"]
    found = [r["notices"] for r in license_scan.add_notices(table(spark, texts), notices).orderBy("doc_id").collect()]
    assert [[tuple(m) for m in own] for own in found] == [
        [("three", 1, 301, 303), ("two", 1, 304, 305)], [("three", 1, 0, 2)], [], []]
    assert [m["notice"] for m in license_scan.NoticeIndex(license_scan.NOTICES, {}).find(texts[0])] == ["all-rights-reserved"]


def plain_shingles(text):
    words = re.findall(r"[a-z0-9]+(?:[.-][a-z0-9]+)*", text.lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_altered_notices_are_found_as_containment_says():
    """Every template with a few words replaced, against the share of its word runs that are left."""
    templates = license_scan.NOTICES | license_scan.LICENSE_TEXTS
    index, draw = license_scan.NoticeIndex(templates, {}), random.Random(5)
    due = found = 0
    for name, text in templates.items():
        for altered_words in (0, 1, 2, 4):
            words = text.split()
            for place in draw.sample([*range(len(words))], min(altered_words, len(words) // 20)):
                words[place] = "altered"
            given = f"{prose(1, draw.randrange(400))} {' '.join(words)} {prose(2, 300)}"
            there, matches = plain_shingles(given), index.find(given)
            share = {n: len(own & there) / len(own) for n, t in templates.items() if (own := plain_shingles(t))}
            assert all(m["notice"] not in share or share[m["notice"]] >= m["containment"] - 1e-9 for m in matches), name
            assert all(m["containment"] >= 0.8 for m in matches)
            due += share.get(name, 1) >= 0.8
            found += share.get(name, 1) >= 0.8 and any(m["notice"] == name for m in matches)
    assert due > 100 and found >= 0.9 * due, (found, due)


def test_each_notice_is_listed_once_also_far_into_a_long_text():
    index = license_scan.NoticeIndex(license_scan.NOTICES | license_scan.LICENSE_TEXTS, license_scan.SHORT_FORMS)
    filler = prose(3, 16_370)
    for name in ("mit-text", "bsd-3-clause-text", "bsd-2-clause-text", "zlib-text"):
        text = f"{filler} {license_scan.LICENSE_TEXTS[name]} {filler} Released under the MIT License. {filler}"
        assert [m["notice"] for m in index.find(text)] == [name, "mit"]
    for text, licence in {"Released under MIT": "mit", "this is MIT licensed": "mit", "It is GPLv3": "gpl-3.0"}.items():
        assert [m["notice"].split("/")[0] for m in index.find(text)] == [licence]


def test_usual_wordings_name_their_own_licence():
    """The sentences are written for this test."""
    index = license_scan.NoticeIndex(license_scan.NOTICES, license_scan.SHORT_FORMS)
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of "\
          "the License, or (at your option) any later version."
    for text, licence in {
            "This project is licensed under the MIT License": "mit",
            "This work is licensed under the GNU General Public License, version 2": "gpl-2.0",
            "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
            "This program is free software: " + gnu.format("General Public License", 2): "gpl-2.0",
            "This program is free software: " + gnu.format("Lesser General Public License", 3): "lgpl-3.0",
            "This program is free software: " + gnu.format("Affero General Public License", 3): "agpl-3.0",
            "distributed under the terms of the GNU Lesser General Public License v2.1": "lgpl-2.1",
            "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc-4.0",
            "licensed under the Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd-4.0",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
            "SPDX-License-Identifier: AGPL-3.0-or-later": "agpl-3.0", "dedicated to the public under CC0": "cc0-1.0",
            "This is free and unencumbered software released into the public domain.": "unlicense"}.items():
        found = {m["notice"].split("/")[0] for m in index.find(f"{prose(1, 90)} {text} {prose(2, 90)}")}
        names = {licence, f"{licence}-header", f"{licence}-permission"}
        if licence.startswith("gpl"):
            names |= {"gpl", "gpl-header"}
        if "GNU Lesser" in text or "GNU Affero" in text:
            names.add(licence.partition("-")[0])
        assert found & {licence, f"{licence}-header", f"{licence}-permission"} and found <= names, (text, found)


def shared_places(a, b):
    a, b = map(order_minhash.order_minhash, (a, b))
    return sum(a[i:i + 8] == b[i:i + 8] for i in range(0, len(a), 8)) / order_minhash.PLACES


def test_fingerprints_follow_edits_and_order():
    texts = [prose(seed, 400) for seed in range(12)]
    edited = sum(shared_places(t, t[: len(t) * 9 // 10] + texts[0][: len(t) // 10]) for t in texts[1:]) / 11
    turned = sum(shared_places(t, t[len(t) // 2:] + t[: len(t) // 2]) for t in texts[1:]) / 11
    other = sum(shared_places(t, texts[0]) for t in texts[1:]) / 11
    assert edited > turned + 0.1 > other + 0.4


def test_long_texts_are_read_in_blocks():
    text = prose(1, 9000)
    assert len(text) > 2 * order_minhash.BLOCK and shared_places(text, text[:-200] + "x" * 200) > 0.8


def test_fingerprints_of_a_table(spark):
    texts = ODD + [prose(1, 50)] * 2
    marks = {r["doc_id"]: r["fingerprint"] for r in order_minhash.add_order_minhash(table(spark, texts)).collect()}
    assert marks == {i: order_minhash.order_minhash(t or "") for i, t in enumerate(texts)}
    pairs = spark.createDataFrame([(marks[15], marks[16]), ("", ""), ("", marks[15]), (marks[4], marks[15])], "a string, b string")
    assert [r[0] for r in pairs.select(order_minhash.likeness("a", "b")).collect()] == [1, 1, 0, 0]
