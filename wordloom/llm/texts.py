"""Run a plain function over every text of a column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

TEXTS_AT_ONCE = 256


def text_blocks(column: pa.Array) -> Iterator[list[str]]:
    """The strings of an Arrow column, a few hundred at a time in memory; null is empty."""
    for start in range(0, len(column), TEXTS_AT_ONCE):
        yield [text or "" for text in column.slice(start, TEXTS_AT_ONCE).to_pylist()]


def text_function(function: Callable[[str], tuple], **fields: pa.DataType):
    """A Spark function that maps a text column to a struct.

    ``function`` gets each whole text and returns one value for each of ``fields``.
    Spark sends only the text column to Python; other columns stay in the JVM.
    """
    @F.arrow_udf(from_arrow_type(pa.struct([*fields.items()])))
    def run(texts: pa.Array) -> pa.Array:
        rows = [function(text) for block in text_blocks(texts) for text in block]
        columns = zip(*rows) if rows else [()] * len(fields)
        return pa.StructArray.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, fields.values())], list(fields))

    return run


def word_table(kept: str) -> bytes:
    """For ``bytes.translate``: A to Z become lower case, other ASCII characters than ``kept`` spaces."""
    return bytes(b if b >= 128 or chr(b) in kept else 32 for b in bytes(range(256)).lower())
