"""Byte-pair encoding and decoding of whole texts, merging with a segment tree.

A piece's symbols stand in a row. A segment tree over the merge ranks of adjacent
pairs has the lowest rank at its root, the leftmost one on ties. Each merge changes
three leaves, so a piece of n symbols takes n log n steps, however long it is.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.texts import TEXTS_AT_ONCE, text_blocks
from wordloom.llm.tokenizer_files import byte_characters, read_tokenizer

#: Pieces whose ids a worker keeps; when full, it starts anew.
PIECES_KEPT = 400_000
_NO_PAIR = 1 << 62


class PairMerger:
    """Encodes pieces, each once, and puts texts together from the ids that it keeps.

    ``numbers`` numbers the pieces in the order of their first use. Piece k has the
    ``sizes[k]`` token ids from ``starts[k]`` on in ``kept``.
    """

    def __init__(self, path: str):
        self.file = read_tokenizer(path)
        ids = self.file.vocabulary
        tokens = {i: token for token, i in (*ids.items(), *self.file.special.items())}
        self.base = max(tokens) + 1
        self.tokens = pa.array(map(tokens.get, range(self.base)), pa.string())
        pairs = np.array([ids[a] * self.base + ids[b] for a, b in self.file.merges])
        self.rank_of_pair = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank_of_pair]
        self.merged = np.array([ids[a + b] for a, b in self.file.merges])
        shown = byte_characters()
        self.byte_ids = np.array([ids[c] for c in shown])
        self.last_byte_ids = np.array([ids[c + self.file.word_end] for c in shown])
        self.forget()

    def forget(self) -> None:
        """Keep the special tokens only; their keys are their ids, so no piece equals one."""
        self.numbers: defaultdict[str | int, int] = defaultdict(count().__next__)
        self.kept = np.array([*self.file.special.values()], np.int32)
        self.sizes = np.ones(len(self.kept), np.int64)
        self.starts = np.array([*map(self.numbers.__getitem__, self.kept.tolist())], np.int64)

    def merge_unseen(self) -> None:
        """Merge the pieces numbered since the last call, one numpy row and one segment tree for each."""
        n_unseen = len(self.numbers) - len(self.sizes)
        if not n_unseen:
            return
        encoded = [piece.encode() for piece in islice(reversed(self.numbers), n_unseen)][::-1]
        lengths = np.array([*map(len, encoded)], np.int64)
        widths = np.maximum(2, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
        content = np.frombuffer(b"".join(encoded), np.uint8)
        first_bytes = np.cumsum(lengths) - lengths
        sizes, starts, kept, n_kept = np.zeros_like(lengths), np.zeros_like(lengths), [self.kept], len(self.kept)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            places = np.arange(width + 1)
            inside = places < lengths[rows, None]
            symbols = np.full(inside.shape, -1)
            symbols[inside] = self.byte_ids[content[(first_bytes[rows, None] + places)[inside]]]
            last = lengths[rows] - 1
            symbols[np.arange(len(rows)), last] = self.last_byte_ids[content[first_bytes[rows] + last]]
            self.merge(symbols)
            left = symbols >= 0
            sizes[rows] = left.sum(axis=1)
            starts[rows] = n_kept + np.cumsum(sizes[rows]) - sizes[rows]
            kept.append(symbols[left].astype(np.int32))
            n_kept += len(kept[-1])
        self.kept = np.concatenate(kept)
        self.sizes, self.starts = np.append(self.sizes, sizes), np.append(self.starts, starts)

    def leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """rank * width + place of each pair, so the smallest is the leftmost of the lowest rank."""
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = (self.pairs[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.rank_of_pair[at] * width + place, _NO_PAIR)

    def merge(self, symbols: np.ndarray) -> None:
        """In each row, merge the leftmost pair of the lowest rank until none is left.

        A row has a power of two of places and one more; unused places hold -1, as do
        those whose symbol was merged into one on its left.
        """
        n, width = symbols.shape[0], symbols.shape[1] - 1
        places = np.arange(width)
        tree = np.full((n, 2 * width), _NO_PAIR)
        tree[:, width:] = self.leaf(symbols[:, :-1], symbols[:, 1:], places, width)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = tree[:, 2 * level:4 * level].reshape(n, level, 2).min(axis=2)
        before = np.tile(np.arange(-1, width), (n, 1))
        after = np.tile(np.arange(1, width + 2), (n, 1))
        rows = np.flatnonzero(tree[:, 1] != _NO_PAIR)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], width)
            right = after[rows, left]
            following, previous = after[rows, right], before[rows, left]
            symbols[rows, left] = self.merged[rank]
            symbols[rows, right] = -1
            after[rows, left] = following
            before[rows, np.minimum(following, width)] = left
            following = np.minimum(following, width)
            # Before the first place stands the spare one, which never holds a symbol.
            nodes = np.stack([right, left, np.where(previous < 0, width - 1, previous)])
            leaves = np.stack([np.full(len(rows), _NO_PAIR),
                               self.leaf(symbols[rows, left], symbols[rows, following], left, width),
                               self.leaf(symbols[rows, previous], symbols[rows, left], previous, width)])
            leaves[2] = np.where(previous < 0, tree[rows, 2 * width - 1], leaves[2])
            nodes += width
            for node, leaf in zip(nodes[::-1], leaves[::-1]):
                tree[rows, node] = leaf
            level = width
            while level > 1:
                nodes >>= 1
                level //= 2
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] != _NO_PAIR]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        if len(self.numbers) > PIECES_KEPT:
            self.forget()
        number, n_pieces = self.numbers.__getitem__, [0]
        found: list[int] = []
        for text in texts:
            for k, part in enumerate(self.file.parts(text)):
                found += map(number, [self.file.special[part]] if k % 2 else self.file.pieces(part))
            n_pieces.append(len(found))
        self.merge_unseen()
        pieces = np.array(found, np.int64)
        sizes = self.sizes[pieces]
        ends = np.cumsum(np.append(0, sizes))
        ids = self.kept[np.repeat(self.starts[pieces] - ends[:-1], sizes) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[n_pieces], pa.int32()), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The tokens of each list as the vocabulary writes them, joined by spaces."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), " ")


@lru_cache(maxsize=2)
def merger(path: str) -> PairMerger:
    """Kept by each worker process from task to task."""
    return PairMerger(path)


def encode_texts(docs: DataFrame, path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array; a null or empty text has none.

    Repeated rows stay, and every other column is kept. ``into`` replaces a column
    of that name. ``path`` is a tokenizer file that every worker can read.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(merger(path).encode, text_blocks(texts))])

    return docs.withColumn(into, encode(text))


def decode_ids(docs: DataFrame, path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that an array of token ids decodes to; null or empty ids give an empty text.

    The vocabulary's own spelling is kept, with a space between tokens, so encoding
    can be checked token by token. An id outside the vocabulary is an error.
    """
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        blocks = (column.slice(start, TEXTS_AT_ONCE) for start in range(0, len(column), TEXTS_AT_ONCE))
        return pa.concat_arrays([pa.array([], pa.string()), *map(merger(path).decode, blocks)])

    return docs.withColumn(into, decode(ids))
