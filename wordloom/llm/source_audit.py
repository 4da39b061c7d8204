"""How far the sources of each language differ in their words, and by which words.

The corpus is indexed in a single pass. Each task counts terms in memory until a block is
full and then hands on a run of postings sorted by term. Runs meet in shards by the hash
of the term, where sorting merges them and one pass adds up equal neighbours. Of the two
shares compared for a pair of sources, most belong to terms that one or both lack. So every
pair starts from the value it would have without any term, and the postings are read once
more as a stream of corrections to it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.config import checkpoint_dir
from wordloom.llm.texts import text_blocks, word_table

#: Postings that a task holds before it hands on a run.
BLOCK_POSTINGS = 1_000_000
ROWS_AT_ONCE, BATCHES_AT_ONCE = 10_000, 20
#: Corrections worked out at a time.
CELLS_AT_ONCE = 1_000_000
TOP_TERMS = 10
TERMS = word_table("abcdefghijklmnopqrstuvwxyz")

_RUNS = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("n", pa.int64()), ("n_docs", pa.int64())])


def posting_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, in runs sorted by term."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def run() -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[], [], [], [], []]
        for (lang, source), (n, n_docs) in counts.items():
            for column, values in zip(columns, ([lang] * len(n), n, [source] * len(n), n.values(), map(n_docs.__getitem__, n))):
                column.extend(values)
        counts.clear()
        table = pa.table([pa.array(c, t) for c, t in zip(columns, _RUNS.types)], schema=_RUNS)
        yield from table.sort_by([("lang", "ascending"), ("term", "ascending")]).to_batches(ROWS_AT_ONCE)

    held = 0
    for batch in batches:
        groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for block in text_blocks(batch.column("text")):
            for text, group in zip(block, groups):
                n, n_docs = counts[group]
                terms, before = text.encode().translate(TERMS).split(), len(n)
                n.update(terms)
                n_docs.update({*terms})
                held += len(n) - before
                if held >= BLOCK_POSTINGS:
                    yield from run()
                    held = 0
    yield from run()


def merge_runs(min_docs: int):
    """Add up the postings of each term in sorted runs; terms of fewer documents are left out."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _RUNS.empty_table()  # the last term, whose postings may go on
        while True:
            part = [*islice(batches, BATCHES_AT_ONCE)]
            read = pa.concat_tables([held, pa.Table.from_batches(part, _RUNS)])
            postings = read.group_by(["lang", "term", "source"], use_threads=False).aggregate(
                [("n", "sum"), ("n_docs", "sum")]).rename_columns(_RUNS.names)
            if part and len(read):  # groups may come in another order than the rows
                lang, term = read.column("lang")[-1], read.column("term")[-1]
                last = pc.and_(pc.equal(postings.column("term"), term), pc.equal(postings.column("lang"), lang))
                held, postings = postings.filter(last), postings.filter(pc.invert(last))
            terms = postings.group_by(["lang", "term"], use_threads=False).aggregate([("source", "list"), ("n", "list"), ("n_docs", "sum")])
            common = terms.filter(pc.greater_equal(terms.column("n_docs_sum"), min_docs)).drop_columns("n_docs_sum")
            yield from common.rename_columns(["lang", "term", "sources", "counts"]).to_batches()
            if not part:
                break

    return merge


def term_frequencies(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, sources, counts) of each language's terms in at least ``min_docs`` of its documents.

    ``docs`` has columns lang, source and text without nulls in the first two.
    """
    runs = docs.select("lang", "source", "text").mapInArrow(posting_runs, "lang string, term string, source string, n long, n_docs long")
    return (runs.repartition("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(merge_runs(min_docs), "lang string, term string, sources array<string>, counts array<long>"))


def share(count, size):
    """1 plus the billionths that ``count`` + 2 is of ``size``, rounded down, in steps that stay within 64 bits."""
    whole, rest = 0, count + 2
    for _ in range(3):
        whole, rest = whole * 1000 + rest * 1000 // size, rest * 1000 % size
    return whole + 1


def difference(p, q):
    return (p - q) ** 2 // (p + q)


class Language:
    """A language's sources with the sizes that their shares are taken of."""

    def __init__(self, sources: dict[str, int], n_terms: int):
        self.sources = np.array([*sources], object)
        self.place = {source: i for i, source in enumerate(sources)}
        self.sizes = np.array([*sources.values()], np.int64) + 2 * n_terms
        self.size = int(sum(sources.values())) + 2 * n_terms
        self.lacking = share(np.zeros(len(sources), np.int64), self.sizes) if n_terms else None

    def postings(self, batch: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Term number, source number and count of every posting; those of a term stand together."""
        sizes = batch.column("sources").combine_chunks().value_lengths().to_numpy()
        sources = map(self.place.__getitem__, batch.column("sources").combine_chunks().flatten().to_pylist())
        return (np.repeat(np.arange(len(sizes)), sizes), np.fromiter(sources, np.int64),
                batch.column("counts").combine_chunks().flatten().to_numpy())

    def corrections(self, term: np.ndarray, source: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """What the postings add to pairs of sources beyond the value of terms that both lack: (a, b, value)."""
        p, lacking = share(count, self.sizes[source]), self.lacking
        once, times = np.unique(np.stack([source, p]), axis=1, return_counts=True)
        others = np.arange(len(lacking))
        step = max(1, CELLS_AT_ONCE // len(lacking))
        for start in range(0, len(times), step):  # terms of a that b lacks
            a, p_a = once[:, start:start + step, None]
            value = (difference(p_a, lacking) - difference(lacking[a], lacking)) * times[start:start + step, None]
            yield np.broadcast_to(a, value.shape).ravel(), np.broadcast_to(others, value.shape).ravel(), value.ravel()
        for gap in range(1, int(np.bincount(term).max())):  # terms of both: replaces the two corrections above
            i = np.flatnonzero(term[gap:] == term[:-gap])
            a, b, p_a, p_b = source[i], source[i + gap], p[i], p[i + gap]
            yield a, b, (difference(p_a, p_b) - difference(p_a, lacking[b]) - difference(lacking[a], p_b)
                         + difference(lacking[a], lacking[b]))


def _by_language(languages: dict[str, Language], rows):
    """Apply ``rows`` to each language's part of every batch of term frequencies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for lang in table.column("lang").unique().to_pylist():
                part = table.filter(pc.equal(table.column("lang"), lang))
                for source, item, value in rows(languages[lang], part):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(value), pa.string()), pa.array(source, pa.string()), pa.array(item, pa.string()),
                         pa.array(value, pa.int64())], ["lang", "source", "item", "value"])

    return run


def _pair_rows(language: Language, frequencies: pa.Table) -> Iterator[tuple]:
    n = len(language.sources)
    for a, b, value in language.corrections(*language.postings(frequencies)):
        pairs, place = np.unique(np.concatenate([a * n + b, b * n + a]), return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, np.concatenate([value, value]))
        yield language.sources[pairs // n], language.sources[pairs % n], total


def _term_rows(language: Language, frequencies: pa.Table) -> Iterator[tuple]:
    term, source, count = language.postings(frequencies)
    in_language = np.zeros(len(frequencies), np.int64)
    np.add.at(in_language, term, count)
    p, q = share(count, language.sizes[source]), share(in_language, language.size)[term]
    more = p > q
    yield language.sources[source[more]], frequencies.column("term").to_numpy()[term[more]], difference(p, q)[more]


def source_divergence(docs: DataFrame, min_docs: int, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Per language and source: how far each other source is (part "pair") and its most telling terms ("term").

    Columns are lang, source, part, item, value and rank. A term counts for a language if at
    least ``min_docs`` of its documents hold it. A source's share of a term is its count there
    plus 2, of all counts plus 2 for each term, in whole billionths. Two shares p and q differ
    by (p - q)² / (p + q), rounded down. A pair's value is the sum over all terms; a term's is
    taken against the whole language, for terms that the source uses more, and the first ten
    stay. Ranks go down by value, then up by item. Null texts, languages and sources count as
    empty strings, and repeated rows as documents of their own. Sources without terms have
    pairs too. An empty table gives no rows.

    The driver holds a number for each source of a language. The result has a row for each
    pair of them, so their number is bounded by what a report can hold.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    frequencies = term_frequencies(rows, min_docs).checkpoint()
    n_terms = {r["lang"]: r["count"] for r in frequencies.groupBy("lang").count().collect()}
    counts = frequencies.select("lang", F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("n"))))
    sizes: dict[str, dict[str, int]] = defaultdict(dict)
    every = rows.select("lang", "source", F.lit(0).cast("long").alias("n")).distinct()
    for r in every.unionByName(counts).groupBy("lang", "source").agg(F.sum("n").alias("n")).collect():
        sizes[r["lang"]][r["source"]] = r["n"]
    languages = {name: Language(of_sources, n_terms.get(name, 0)) for name, of_sources in sizes.items()}

    def described(part: str, found: DataFrame) -> DataFrame:
        order: list[Column] = [F.desc("value"), F.col("item")]
        rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    columns = "lang string, source string, item string, value long"
    shares = docs.sparkSession.createDataFrame(
        [(name, s, n_terms.get(name, 0), int(language.lacking[i]) if name in n_terms else 1)
         for name, language in languages.items() for i, s in enumerate(language.sources)],
        "lang string, source string, n_terms long, p long")
    others = shares.select("lang", F.col("source").alias("item"), F.col("p").alias("q"))
    without_terms = (shares.join(others, "lang").where(F.col("source") != F.col("item"))
                     .select("lang", "source", "item", F.expr("n_terms * ((p - q) * (p - q) div (p + q))").alias("value")))
    pairs = (frequencies.mapInArrow(_by_language(languages, _pair_rows), columns).where(F.col("source") != F.col("item"))
             .unionByName(without_terms).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    terms = described("term", frequencies.mapInArrow(_by_language(languages, _term_rows), columns)).where(F.col("rank") <= TOP_TERMS)
    return described("pair", pairs).unionByName(terms)
