"""Read byte-pair vocabularies and split texts into the pieces that they encode one by one."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

from tokenizers import Tokenizer

#: Texts made only of these code points are split here; the library splits all others.
PLAIN_END = 0x250
_BEYOND_PLAIN = re.compile(f"[^\\x00-{chr(PLAIN_END - 1)}]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _of_kind(kind: str) -> str:
    """The plain code points of a Unicode major category, escaped for a character class."""
    return "".join(re.escape(chr(c)) for c in range(PLAIN_END) if unicodedata.category(chr(c))[0] == kind)


LETTERS, NUMBERS, SPACES = _of_kind("L"), _of_kind("N"), r"\t-\r \x85\xa0"
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
#: Words of the lower-case vocabulary: digits one by one, white space dropped.
WORD_PIECES = re.compile(f"{_CONTRACTIONS}|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
#: Pieces of the byte-level vocabulary: they hold the space before them and cover the whole text.
BYTE_PIECES = re.compile(f"{_CONTRACTIONS}| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
                         f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")


class TokenizerFile:
    """A byte-pair tokenizer file: vocabulary, merges in order, and its text splitter."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._lower_case = content["normalizer"] is not None
        self._library = Tokenizer.from_file(path)
        self._bytes = byte_characters()

    def parts(self, text: str) -> list[str]:
        """The text cut at special tokens, which stand at the odd places."""
        return self._special.split(text) if self.special else [text]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text without special tokens, in plain characters or, if it has others, as ``shown``."""
        if not _BEYOND_PLAIN.search(text):
            plain = unicodedata.normalize("NFC", text).lower() if self._lower_case else text
            if not _BEYOND_PLAIN.search(plain):  # some capitals are plain, but not in lower case
                return (WORD_PIECES if self._lower_case else BYTE_PIECES).findall(plain)
        normalizer = self._library.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [self.unshown(piece) for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def shown(self, piece: str) -> str:
        """One printable character for each byte of the piece, as vocabularies write bytes."""
        return "".join(map(self._bytes.__getitem__, piece.encode()))

    def unshown(self, piece: str) -> str:
        return bytes(map(self._bytes.index, piece)).decode()


def byte_characters() -> str:
    """The printable character that stands for each byte: itself if printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


@lru_cache(maxsize=4)
def read_tokenizer(path: str) -> TokenizerFile:
    """Read once per worker process."""
    return TokenizerFile(path)
