"""Find licence notices inside documents by MinHash bands, then by exact containment.

A document's word shingles are cut into overlapping windows, so that a notice of a
given length lies whole in one of them. Windows that share a MinHash band with a
notice retrieve it. The number of bands follows from the least similarity that such a
window can have, so a notice is missed with a probability of at most ``MISS``. Each
notice retrieved is then checked: enough of its own shingles must stand in the window,
and its version numbers must be the same.
Short notices, of which no shingle may be missing, are looked up as phrases.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from wordloom.llm.license_texts import LICENSE_TEXTS
from wordloom.llm.license_wording import NOTICES, SHORT_FORMS
from wordloom.llm.texts import text_function

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Words of a long text that are hashed at once; a power of two, as window sizes are.
BLOCK_WORDS = 1 << 14
#: Highest probability that a notice's own window shares no band with it.
MISS = 1e-4
#: Words keep inner dots and hyphens, as in version numbers; case and other punctuation are ignored.
WORD = re.compile(rb"[a-z0-9\x80-\xff]+(?:[.-][a-z0-9\x80-\xff]+)*")
VERSION = re.compile(rb"v[0-9]+(?:\.[0-9]+)*|[0-9]+(?:\.[0-9]+)+")
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_LOW_BITS = np.uint64((1 << 20) - 1)


def word_hashes(text: str) -> np.ndarray:
    return np.array([*map(xxhash.xxh64_intdigest, WORD.findall(text.encode().lower()))], np.uint64)


def telling_pairs(text: str) -> np.ndarray:
    """Hashes of the word pairs that tell a notice from those of other licences.

    These are versions with the word before them, and "GNU" with the word after it, as in
    "GNU Lesser".
    """
    words = WORD.findall(text.encode().lower())
    telling = [a == b"gnu" or a in (b"version", b"v") and b[:1].isdigit() or bool(VERSION.fullmatch(b)) for a, b in zip(words, words[1:])]
    return shingles(word_hashes(text), 2)[np.array(telling, bool)]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words in order; fewer words have none."""
    n, hashes = max(0, len(words) - size + 1), np.uint64(0)
    for k in range(size):
        hashes = hashes * _FACTOR + words[k:k + n]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(32))


def in_bands(hashes: np.ndarray, bands: int) -> np.ndarray:
    """One row per band: the hashes under the band's own hash function."""
    salts = np.arange(bands, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019)
    salted = (hashes ^ salts[:, None]) * _FACTOR
    return salted ^ (salted >> np.uint64(31))


def window_minima(banded: np.ndarray, step: int) -> np.ndarray:
    """The smallest hash of each window of two steps, a window at every step."""
    low = banded if step == 1 else np.minimum.reduceat(banded, np.arange(0, banded.shape[1], step), axis=1)
    return np.minimum(low, np.concatenate([low[:, 1:], low[:, -1:]], axis=1))


def possible_hashes(values: np.ndarray) -> np.ndarray:
    """A table over the low bits of hashes that rules out most others."""
    possible = np.zeros(1 << 20, bool)
    possible[values & _LOW_BITS] = True
    return possible


def outermost(matches: Iterable[dict]) -> list[dict]:
    """The matches in text order, without those inside another; of equal places, the best match stays."""
    kept: list[dict] = []
    for match in sorted(matches, key=lambda m: (m["first_word"], -m["last_word"], -m["containment"], m["notice"])):
        if not kept or match["last_word"] > kept[-1]["last_word"]:
            kept.append(match)
    return kept


class NoticeIndex:
    """Phrases by their number of words, and band tables over longer notices, one for each size of window.

    A notice of which no shingle may be missing is looked up as a phrase, and so are all
    short forms. Of the short forms that begin at one word, the longest counts.
    """

    def __init__(self, notices: Mapping[str, str], short_forms: Mapping[str, str]):
        self.notices: dict[str, np.ndarray] = {}
        self.telling = {name: telling_pairs(text) for name, text in notices.items()}
        self.phrases: dict[int, dict[int, list[tuple[str, bool]]]] = {}
        self.tables: dict[int, tuple[int, np.ndarray, np.ndarray, list[str]]] = {}
        by_step: dict[int, list[str]] = {}
        for name, text, short in [(*n, False) for n in notices.items()] + [(*f, True) for f in short_forms.items()]:
            words = word_hashes(text)
            own = np.unique(shingles(words, SHINGLE_WORDS))
            if short or math.ceil(MIN_CONTAINMENT * len(own)) == len(own):
                if len(words):
                    whole = int(shingles(words, len(words))[0])
                    self.phrases.setdefault(len(words), {}).setdefault(whole, []).append((name, short))
            else:
                self.notices[name] = own
                by_step.setdefault(1 << (len(own) - 1).bit_length(), []).append(name)
        self.possible = {size: possible_hashes(np.array([*phrases], np.uint64)) for size, phrases in self.phrases.items()}
        for step, names in by_step.items():
            shared = [math.ceil(MIN_CONTAINMENT * len(self.notices[name])) for name in names]
            least = min(s / (2 * step + len(self.notices[name]) - s) for s, name in zip(shared, names))
            bands = math.ceil(math.log(MISS) / math.log(1 - least))
            values = np.array([in_bands(self.notices[name], bands).min(axis=1) for name in names])
            self.tables[step] = bands, possible_hashes(values), values, names

    def find(self, text: str) -> list[dict]:
        """Notices in a text, each with its containment and the places of its first and last word found."""
        words = word_hashes(text)
        best: dict[tuple[str, int], dict] = {}
        for size, phrases in sorted(self.phrases.items()):
            hashes = shingles(words, size)
            for start in np.flatnonzero(self.possible[size][hashes & _LOW_BITS]).tolist():
                for name, short in phrases.get(int(hashes[start]), ()):
                    best["" if short else name, start] = {"notice": name, "containment": 1.0, "first_word": start,
                                                          "last_word": start + size - 1}
        hashes = shingles(words, SHINGLE_WORDS)
        if len(hashes) and self.tables:
            self._find_long(words, hashes, best)
        return outermost(best.values())

    def _find_long(self, words: np.ndarray, hashes: np.ndarray, best: dict[tuple[str, int], dict]) -> None:
        """Add the longer notices; a long text is hashed in blocks, each with the words that its last windows reach."""
        most, reach = max(bands for bands, *_ in self.tables.values()), max(self.tables)
        block = max(BLOCK_WORDS, reach)
        for begin in range(0, len(hashes), block):
            banded = in_bands(hashes[begin:begin + block + reach], most)
            for step, (bands, possible, values, names) in self.tables.items():
                low = window_minima(banded[:bands], step)[:, :block // step]
                for window in np.flatnonzero(possible[low & _LOW_BITS].any(axis=0)):
                    for k in np.flatnonzero((values == low[:, window]).any(axis=1)):
                        match = self._verified(names[k], words, hashes, begin + int(window) * step, 2 * step)
                        if match:
                            known = best.setdefault((names[k], match["first_word"]), match)
                            if known["last_word"] < match["last_word"]:
                                known.update(match)

    def _verified(self, name: str, words: np.ndarray, hashes: np.ndarray, start: int, size: int) -> dict | None:
        """The notice's match in a window, if enough of its shingles and its telling pairs are there."""
        own = self.notices[name]
        present = np.isin(hashes[start:start + size], own)
        n_found = len(np.unique(hashes[start:start + size][present]))
        if n_found < MIN_CONTAINMENT * len(own):
            return None
        places = np.flatnonzero(present) + start
        around = len(own) - n_found + 1  # the notice's other words, and one put in between
        passage = words[max(0, places[0] - around):places[-1] + SHINGLE_WORDS + around]
        if not np.isin(self.telling[name], shingles(passage, 2)).all():
            return None
        return {"notice": name, "containment": n_found / len(own), "first_word": int(places[0]),
                "last_word": int(places[-1]) + SHINGLE_WORDS - 1}


@lru_cache(maxsize=4)
def _index(wording: str) -> NoticeIndex:
    return NoticeIndex(*json.loads(wording))


_MATCH = pa.struct([("notice", pa.string()), ("containment", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())])


def add_notices(docs: DataFrame, notices: Mapping[str, str] | None = None, text: str = "text", into: str = "notices") -> DataFrame:
    """Add an array of the licence notices found in each whole text, in text order.

    ``notices`` maps names to wordings; it travels with the tasks and is meant for the
    hundreds of licences in use. Without it, ``LICENSE_TEXTS``, ``NOTICES`` and ``SHORT_FORMS``
    are sought. A notice inside a longer one is not listed again. A null or empty text has an
    empty array. Repeated rows and all other columns stay.
    """
    given = json.dumps((NOTICES | LICENSE_TEXTS, SHORT_FORMS) if notices is None else (dict(notices), {}))  # a string keeps its hash, which every text looks up
    find = text_function(lambda t: (_index(given).find(t),), found=pa.list_(_MATCH))
    return docs.withColumn(into, find(text)["found"])
