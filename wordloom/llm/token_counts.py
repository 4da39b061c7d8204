"""Exact token counts of every prefix of a text, without encoding it again for each.

Byte-pair encoding has an optimal substructure: the encoding of a prefix is the
encoding of a shorter prefix plus one last token, and exactly one last token is
possible. Going through the prefixes of a piece in order, the last token is the one
that the merges leave standing beside the last token of the prefix before it. The
prefixes that end with a token are kept for the whole text, and answer every question
about budgets and cuts.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.texts import text_function
from wordloom.llm.tokenizer_files import read_tokenizer

#: Pieces and token pairs that a worker keeps; when full, it starts anew.
PIECES_KEPT = 300_000
#: How the size of a token in bytes is stored: in 16 bits.
TOKEN_SIZE = "H"
_NEVER = 1 << 62


class PrefixCounter(dict):
    """Maps pieces to the sizes of their tokens in bytes; unseen pieces are cut on first use."""

    def __init__(self, path: str):
        super().__init__()
        self.file = read_tokenizer(path)
        self.rank = {a + b: rank for rank, (a, b) in enumerate(self.file.merges)}
        self.halves = {a + b: (a, b) for a, b in self.file.merges}
        if len(self.rank) != len(self.file.merges):
            raise ValueError("two merges make the same token")
        #: Every token as itself, and every other beginning of a token as an empty string.
        self.begins = {token[:end]: "" for token in self.file.vocabulary for end in range(1, len(token))}
        self.begins |= {token: token for token in self.file.vocabulary}
        self.beside: dict[tuple[str, str], bool] = {}

    def stands(self, left: str, right: str) -> bool:
        """Whether encoding the two tokens' joined bytes gives back these two tokens.

        The merges that made them are undone, latest first. At no moment may a pair
        across the border have been the next to merge.
        """
        left_until = right_until = _NEVER  # ranks of the merges that use up the two symbols at the border
        while True:
            across = self.rank.get(left + right)
            if across is not None and self.halves[left + right] == (left, right) and across < left_until and across <= right_until:
                return False
            made_left, made_right = self.rank.get(left, -1), self.rank.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left_until, left = made_left, self.halves[left][1]
            else:
                right_until, right = made_right, self.halves[right][0]

    def prefixes(self, piece: str) -> tuple[list[int], list[int]]:
        """For every prefix of a piece, in bytes: its token count and the start of its last token."""
        shown, begins, beside = self.file.shown(piece), self.begins, self.beside
        if len(beside) > PIECES_KEPT:
            beside.clear()
        size = len(shown)
        counts, starts, last = [0] * (size + 1), [0] * (size + 1), [""] * (size + 1)
        for start in range(size):
            left, count = last[start], counts[start] + 1
            for end in range(start + 1, size + 1):
                token = begins.get(shown[start:end])
                if token is None:
                    break
                if not token or last[end]:
                    continue
                if start:
                    fits = beside.get((left, token))
                    if fits is None:
                        fits = beside[left, token] = self.stands(left, token)
                    if not fits:
                        continue
                counts[end], starts[end], last[end] = count, start, token
        return counts, starts

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECES_KEPT:
            self.clear()
        starts = self.prefixes(piece)[1]
        sizes, end = [], len(starts) - 1
        while end:
            sizes.append(end - starts[end])
            end = starts[end]
        stored = self[piece] = array(TOKEN_SIZE, reversed(sizes)).tobytes()
        return stored

    def token_ends(self, text: str) -> np.ndarray:
        """For each number of tokens from 1 on, the bytes that so many first tokens of the text cover."""
        sizes: list[bytes] = []
        for k, part in enumerate(self.file.parts(text)):
            if k % 2:
                sizes.append(array(TOKEN_SIZE, [len(part.encode())]).tobytes())
            elif part:
                sizes += map(self.__getitem__, self.file.pieces(part))
        return np.cumsum(np.frombuffer(b"".join(sizes), TOKEN_SIZE), dtype=np.int32)


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """Kept by each worker process from task to task."""
    return PrefixCounter(path)


def add_token_ends(docs: DataFrame, path: str, text: str = "text", into: str = "token_ends") -> DataFrame:
    """Add the token counts of each whole text's prefixes, as an array of ends in bytes.

    Its k-th number is the length in bytes of the prefix that has k tokens. Stored once, the
    array answers any budget: see ``token_count``, ``bytes_within`` and ``tokens_before``.
    ``path`` is a byte-level tokenizer file that every worker can read. A null or empty text
    has an empty array; repeated rows and all other columns stay.
    """
    ends = text_function(lambda t: (counter(path).token_ends(t),), ends=pa.list_(pa.int32()))
    return docs.withColumn(into, ends(text)["ends"])


def token_count(token_ends: Column | str) -> Column:
    """Tokens of the whole text."""
    return F.size(token_ends).cast("long")


def bytes_within(token_ends: Column | str, budget: int) -> Column:
    """Length in bytes of the longest prefix of at most ``budget`` tokens, where such a budget cuts the text."""
    if budget < 1:
        return F.lit(0).cast("long")
    last = F.least(F.size(token_ends), F.lit(budget))
    return F.coalesce(F.get(token_ends, last - 1), F.lit(0)).cast("long")


def tokens_before(token_ends: Column | str, n_bytes: Column | int) -> Column:
    """Whole tokens within the first ``n_bytes`` bytes of the text."""
    limit = n_bytes if isinstance(n_bytes, Column) else F.lit(n_bytes)
    return F.size(F.filter(token_ends, lambda end: end <= limit)).cast("long")
