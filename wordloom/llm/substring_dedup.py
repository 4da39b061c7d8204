"""Remove long passages that repeat across documents, found by recompression.

Recompression parses a text from its own content. Each round names runs of equal
symbols and pairs of neighbours; a name is a hash of what it stands for, so equal
runs and pairs have one name in every task without any exchange. A passage therefore
gets the same symbols in every document, except near its ends, and each symbol knows
the words that settle it (its support). A window of words can only repeat elsewhere
if every symbol whose support it holds is shared. That leaves few windows, which are
compared by their own hashes.

What is shuffled is what belongs to one document: symbols that no other document has,
and windows that it is the first to have. Both come from plain minimum aggregations,
summed up in each task before the exchange, so a passage that every third document
holds is no heavier than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.texts import TEXTS_AT_ONCE

ROUNDS = 5
#: Symbols of fewer words are common by chance and say little.
MIN_SYMBOL_WORDS = 4
_PAIR, _RUN, _SIDE, _WINDOW, _CHECK = (
    np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0x9FB21C651E98DF25, 0xA0761D6478BD642F))
_FAR = 1 << 40


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _SIDE
    return x ^ (x >> np.uint64(29))


class Symbols:
    """Symbols of several texts in a row: names, first and last word, and support, all ends exclusive.

    Walls stand between the texts. A wall's support has no bounds, nor has that of any
    symbol which depends on one, and such symbols join no others.
    """

    def __init__(self, words: np.ndarray, walls: np.ndarray):
        n = len(words)
        self.name, self.start, self.end = words, np.arange(n), np.arange(1, n + 1)
        self.low, self.high = np.where(walls, -_FAR, self.start), np.where(walls, _FAR, self.end)

    def _replace(self, first: np.ndarray, last: np.ndarray, name: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Each new symbol takes the old ones from ``first`` to ``last``; walls keep their places."""
        walls = (self.low[first] == -_FAR) & (self.high[last] == _FAR)
        self.low, self.high = np.where(walls, -_FAR, low), np.where(walls, _FAR, high)
        self.name, self.start, self.end = name, self.start[first], self.end[last]

    def name_runs(self) -> None:
        """One symbol for each longest run of equal ones; where a run ends depends on its neighbours."""
        first = np.flatnonzero(np.append(True, self.name[1:] != self.name[:-1]))
        last = np.append(first[1:], len(self.name)) - 1
        length, name = last - first + 1, self.name[first]
        name = np.where(length > 1, _mixed(name * _RUN + length.astype(np.uint64)), name)
        self._replace(first, last, name, np.append(-_FAR, self.low)[first], np.append(self.high, _FAR)[last + 1])

    def name_pairs(self, round_number: int) -> None:
        """One symbol for each left-hand symbol followed by a right-hand one, sides drawn by name."""
        is_right = (_mixed(self.name ^ np.uint64(round_number)) >> np.uint64(63)).astype(bool)
        bounded = self.high - self.low < _FAR
        joins = np.append(~is_right[:-1] & is_right[1:] & bounded[:-1] & bounded[1:], False)  # with the next symbol
        first = np.flatnonzero(~np.append(False, joins[:-1]))
        pair = joins[first]
        last, right_hand = first + pair, is_right[first]
        name = np.where(pair, _mixed(self.name[first] * _PAIR + self.name[last]), self.name[first])
        low = np.where(pair | ~right_hand, self.low[first], np.append(-_FAR, self.low)[first])
        high = np.where(pair | right_hand, self.high[last], np.append(self.high, _FAR)[last + 1])
        self._replace(first, last, name, low, high)


class Block:
    """Several texts parsed together, and their windows of ``window`` words."""

    def __init__(self, texts: list[str], window: int):
        self.window, self.words = window, [text.encode().split() for text in texts]  # bytes split at ASCII space
        sizes = np.array([len(own) + 1 for own in self.words])  # with the wall after each text
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        self.hashes = np.array([h for own in self.words for h in (*map(xxhash.xxh64_intdigest, own), 0)], np.uint64)
        walls = self.ends - 1
        self.hashes[walls] = _mixed(walls.astype(np.uint64) + _RUN)
        symbols = Symbols(self.hashes, np.isin(np.arange(len(self.hashes)), walls))
        for round_number in range(ROUNDS):
            symbols.name_runs()
            symbols.name_pairs(round_number)
        telling = (symbols.end - symbols.start >= MIN_SYMBOL_WORDS) & (symbols.high - symbols.low <= window)
        self.names, low, high = symbols.name[telling], symbols.low[telling], symbols.high[telling]
        text = self.text_at(low)
        # The first and last window that hold each symbol's support; short texts have none.
        self.first, self.last = np.maximum(high - window, self.begins[text]), np.minimum(low, self.ends[text] - 1 - window)
        whole = self.first <= self.last
        self.names, self.first, self.last = self.names[whole], self.first[whole], self.last[whole]

    def text_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, places, "right")

    def windows_without(self, symbols: np.ndarray | slice) -> np.ndarray:
        """Starts of all windows that hold none of the given symbols."""
        change = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(change, self.first[symbols], 1)
        np.add.at(change, self.last[symbols] + 1, -1)
        starts = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        return starts[starts + self.window < self.ends[self.text_at(starts)]]

    def window_hashes(self, starts: np.ndarray, factor: np.uint64 = _WINDOW) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for k in range(self.window):
            hashes = (hashes ^ (hashes >> np.uint64(31))) * factor + self.hashes[starts + k]
        return _mixed(hashes)

    def telling_names(self) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and the texts they are in; a window that holds no symbol stands for itself."""
        bare = self.windows_without(slice(None))
        return np.append(self.names, self.window_hashes(bare)), np.append(self.text_at(self.first), self.text_at(bare))

    def open_windows(self, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows that hold no symbol known from one document alone."""
        starts = self.windows_without(np.isin(self.names, alone))
        hashes = self.window_hashes(starts)
        shared = ~np.isin(hashes, alone)
        return starts[shared], hashes[shared]

    def without(self, starts: np.ndarray) -> list[tuple[int, int, str]]:
        """Per text: its words, those in the given windows, and the others joined by spaces."""
        change = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + self.window, -1)
        stays = np.cumsum(change) == 0
        results = []
        for begin, words in zip(self.begins.tolist(), self.words):
            own = stays[begin:begin + len(words)]
            kept = words if own.all() else [words[k] for k in np.flatnonzero(own)]
            results.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return results


def _numbers(lists: pa.Array) -> np.ndarray:
    """All numbers of an Arrow column of lists."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _are_named(batch: pa.RecordBatch) -> np.ndarray:
    """Whether each row has a doc_id."""
    return batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)


def _in_text(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """One number for a hash and the text that has it."""
    return _mixed(hashes + texts.astype(np.uint64) * _RUN)


def _map_blocks(rows: DataFrame, function, schema: str) -> DataFrame:
    """Apply a function that takes an Arrow batch and returns columns, a few hundred rows at a time."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                yield pa.RecordBatch.from_arrays(function(batch.slice(start, TEXTS_AT_ONCE)), names)

    return rows.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and kept_text.

    A word goes if a window of ``window`` consecutive words that covers it also starts in
    a document with a smaller doc_id. The other words stay, joined by one space. Words are
    cut at ASCII white space. Rows with equal doc_ids are one document, whose own repeats
    stay. Rows without a doc_id, and null, empty or shorter texts, lose nothing.

    Windows of different documents are equal if two 64-bit hashes of their words are.
    """
    def symbols_of(batch: pa.RecordBatch) -> list[pa.Array]:
        names, texts = Block(batch["text"].to_pylist(), window).telling_names()
        return [pa.array(names.view(np.int64)), batch["doc_id"].take(pa.array(texts))]

    def windows_of(batch: pa.RecordBatch) -> list[pa.Array]:
        block = Block(batch["text"].to_pylist(), window)
        starts, hashes = block.open_windows(_numbers(batch["alone"]))
        texts = block.text_at(starts)
        named = _are_named(batch)[texts]
        checks = block.window_hashes(starts[named], _CHECK)
        return [pa.array(hashes[named].view(np.int64)), pa.array(checks.view(np.int64)), batch["doc_id"].take(pa.array(texts[named]))]

    def keep(batch: pa.RecordBatch) -> list[pa.Array]:
        block = Block(batch["text"].to_pylist(), window)
        starts, hashes = block.open_windows(_numbers(batch["alone"]))
        texts, first_in = block.text_at(starts), np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(batch["first"]), 0))
        repeats = _are_named(batch)[texts] & ~np.isin(_in_text(hashes, texts), _in_text(_numbers(batch["first"]), first_in))
        n_words, n_removed, kept = zip(*block.without(starts[repeats]))
        return [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    symbols = _map_blocks(rows.where("doc_id IS NOT NULL"), symbols_of, "name long, owner long")
    alone = (symbols.groupBy("name").agg(F.min("owner").alias("owner"), F.max("owner").alias("last")).where("owner = last")
             .groupBy("owner").agg(F.collect_list("name").alias("alone")))
    known = rows.join(alone.hint("shuffle_hash"), F.col("doc_id") == F.col("owner"), "left").select("doc_id", "text", "alone")
    # Both passes over the texts read the same exchange, so they are shuffled once.
    windows = _map_blocks(known, windows_of, "hash long, check long, owner long")
    firsts = (windows.groupBy("hash", "check").agg(F.min("owner").alias("owner"))
              .groupBy("owner").agg(F.collect_list("hash").alias("first")))
    judged = known.join(firsts.hint("shuffle_hash"), F.col("doc_id") == F.col("owner"), "left").select("doc_id", "text", "alone", "first")
    return _map_blocks(judged, keep, "doc_id long, n_words long, n_removed long, kept_text string")
