"""Order MinHash fingerprints: signatures that follow edit distance, not just shared content.

A text's overlapping k-mers are numbered by occurrence, so repeats count. Each of the
signature's hash functions selects the two smallest k-mers, keeps them in text order
and hashes the pair. Two signatures agree in a place if both texts have the same
k-mers there in the same order, so moved passages lower the likeness as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.texts import text_function

K = 8
PLACES = 32
DIGITS_A_PLACE = 8
#: K-mers handled at a time, which bounds the memory that a long text takes.
BLOCK = 1 << 14
_U32, _U64 = np.uint32, np.uint64
_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 32, PLACES, dtype=_U32) | _U32(1)
_OFFSETS = np.random.default_rng(11).integers(0, 1 << 32, PLACES, dtype=_U32)
_PRIME = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U64(32))


def numbered_kmers(text: str) -> np.ndarray:
    """A 32-bit hash of each k-mer and the number of times it came before; a short text is one k-mer."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), _U32).astype(_U64)
    n = max(1, len(codes) - K + 1)
    hashes = np.zeros(n, _U64)
    for code in range(min(K, len(codes))):
        hashes = hashes * _U64(_PRIME) + codes[code:code + n] + _U64(1)
    hashes = _mixed(hashes)
    # Sorting hash and place together puts equal k-mers side by side in text order.
    place_bits = _U64(n.bit_length())
    ordered = np.sort((hashes >> place_bits << place_bits) | np.arange(n, dtype=_U64))
    keys = ordered >> place_bits
    repeats = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    if len(repeats):
        run_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        earlier = repeats - run_starts[np.searchsorted(run_starts, repeats, "right") - 1]
        places = (ordered[repeats] & ((_U64(1) << place_bits) - _U64(1))).astype(np.int64)
        hashes[places] = _mixed(hashes[places] + earlier.astype(_U64) * _U64(_PRIME))
    return (hashes >> _U64(32)).astype(_U32)


def order_minhash(text: str) -> str:
    """The signature as hex digits, eight for each place; empty for an empty text."""
    if not text:
        return ""
    kmers = numbered_kmers(text)
    rows = np.arange(PLACES)
    best = np.full((2, PLACES), 0xFFFFFFFF, _U32)
    place = np.full((2, PLACES), -1)
    for start in range(0, len(kmers), BLOCK):
        ranks = kmers[start:start + BLOCK] ^ _OFFSETS[:, None]
        ranks *= _MULTIPLIERS[:, None]
        ranks ^= ranks >> _U32(15)
        ranks *= _U32(0x2C1B3C6D)
        for _ in range(2):  # the two smallest of the block, each held against the best so far
            at = ranks.argmin(axis=1)
            low, low_place = ranks[rows, at], at + start
            ranks[rows, at] = 0xFFFFFFFF
            for i in range(2):
                better = (low < best[i]) | (place[i] < 0)
                best[i], low = np.where(better, low, best[i]), np.where(better, best[i], low)
                place[i], low_place = np.where(better, low_place, place[i]), np.where(better, place[i], low_place)
            if len(kmers) == 1:
                break
    place[1] = np.where(place[1] < 0, place[0], place[1])
    first, second = kmers[place.min(axis=0)].astype(_U64), kmers[place.max(axis=0)].astype(_U64)
    pairs = _mixed((first << _U64(32) | second) * _U64(_PRIME))
    return (pairs >> _U64(32)).astype(">u4").tobytes().hex()


def add_order_minhash(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the signature of each whole text.

    Equal texts have equal signatures. A null or empty text has an empty one. Repeated
    rows and all other columns stay.
    """
    return docs.withColumn(into, text_function(lambda t: (order_minhash(t),), signature=pa.string())(text)["signature"])


def likeness(a: str, b: str) -> Column:
    """Share of places in which two signatures agree, from 0 to 1; two empty ones are alike."""
    starts = F.array([F.lit(1 + i * DIGITS_A_PLACE) for i in range(PLACES)])

    def part(signature: str, start: Column) -> Column:
        return F.substring(F.col(signature), start, F.lit(DIGITS_A_PLACE))

    agreeing = F.size(F.filter(starts, lambda start: part(a, start) == part(b, start)))
    return (F.when(F.col(a) == F.col(b), 1.0).when((F.col(a) == "") | (F.col(b) == ""), 0.0)
            .otherwise(agreeing / PLACES))
