"""Document-term matrices: cleaning, counts, weights, summaries and sparse rows.

Counts live as long triplets ``(doc, term, n)``; the sparse row form (one row
per document with sorted index and value arrays) is made by a group by document,
and term ids are dense ranks of the terms in binary order, numbered without a
one-task sort (see :mod:`wordloom.operators.ordering`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import text as tx
from wordloom.operators.ordering import dense_row_number
from wordloom.operators.weighting import tf_idf

# Most stop words compiled into one whole-word deletion pattern; longer lists take several.
MAX_PATTERN_WORDS = 50_000

_NOT_WORD_BEFORE = r"(?<![\p{L}\p{N}_])"
_NOT_WORD_AFTER = r"(?![\p{L}\p{N}_])"


# Stands for a deleted word until all patterns have run, so no new word forms around it.
_DELETED = "\u0000"


def stop_word_patterns(stop_words: DataFrame, max_words: int = MAX_PATTERN_WORDS) -> list[str]:
    """Patterns matching any stop word that stands as a whole word, case exact.

    Alternatives run in descending binary order, so of two words where one is a
    prefix of the other (``i'm`` and ``i``) the longer is tried first. The stop
    list is a bounded lexicon; it is read once to compile the pattern.
    """
    words = sorted((r["word"] for r in stop_words.select("word").distinct().collect() if r["word"]), reverse=True)
    patterns = []
    for start in range(0, len(words), max_words):
        alternatives = "|".join(rf"\Q{word}\E" for word in words[start:start + max_words])
        patterns.append(f"{_NOT_WORD_BEFORE}(?:{alternatives}){_NOT_WORD_AFTER}")
    return patterns


def clean_text(text, patterns: list[str]):
    """The cleaning steps in order: delete stop words, lower-case, delete punctuation."""
    c = tx.col(text)
    if len(patterns) == 1:
        c = F.regexp_replace(c, patterns[0], "")
    elif patterns:
        for pattern in patterns:
            c = F.regexp_replace(c, pattern, _DELETED)
        c = F.replace(c, F.lit(_DELETED), F.lit(""))
    c = F.lower(c)
    return F.regexp_replace(c, r"\p{P}", "")


def clean_corpus(docs: DataFrame, stop_words: DataFrame, max_words: int = MAX_PATTERN_WORDS) -> DataFrame:
    """``(doc_id, clean_text)``: the text prepared for a document-term matrix."""
    patterns = stop_word_patterns(stop_words, max_words)
    return docs.select("doc_id", clean_text("text", patterns).alias("clean_text"))


def document_term_matrix(docs: DataFrame, stop_words: DataFrame, min_chars: int = 3, totals: bool = False) -> DataFrame:
    """``(doc_id, term, n)``: white-space pieces of the cleaned text of ``min_chars`` or more.

    ``docs`` has a row for each document. Terms are counted row by row, so a task's memory
    does not grow with its documents. ``totals`` adds the document's number of terms, ``doc_total``.
    """
    terms = F.filter(tx.white_space_tokens("clean_text"), lambda t: F.length(t) >= min_chars)
    bags = tx.with_word_counts(clean_corpus(docs, stop_words).select("doc_id", terms.alias("terms")), "terms", "bag", "term")
    total = [F.aggregate("bag", F.lit(0).cast("bigint"), lambda n, b: n + b["n"]).alias("doc_total")] if totals else []
    return bags.select("doc_id", F.inline_outer("bag"), *total).where(F.col("term").isNotNull())


def dtm_tf_idf(counts: DataFrame, n_docs: int | Column) -> DataFrame:
    """``(doc_id, term, tf_idf)``: row-normalised tf times log2(N / df)."""
    return (tf_idf(counts, n_docs, term_col="term", log_base=2.0)
            .select("doc_id", "term", "tf_idf"))


def top_terms_per_doc(weights: DataFrame, k: int = 10, value_col: str = "tf_idf") -> DataFrame:
    """``(doc_id, term, <value_col>, rank)``: each document's ``k`` heaviest terms, ties kept.

    The ranking window is per document. The weights are dealt out by document first, so
    no task sorts the many rows of a common term.
    """
    w = Window.partitionBy("doc_id").orderBy(F.col(value_col).desc())
    return (weights.repartition("doc_id").withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("doc_id", "term", value_col, "rank"))


def dtm_summary(counts: DataFrame, n_docs: int | Column) -> DataFrame:
    """One row: documents, terms, non-zero and zero cells, sparsity and longest term.

    ``n_docs`` is the number of matrix rows: a number or a one-value column.
    """
    n = (n_docs if isinstance(n_docs, Column) else F.lit(n_docs)).cast("bigint")
    agg = counts.agg(F.count_distinct("term").alias("terms"),
                     F.count_if(F.col("n") > 0).alias("non_zero"),
                     F.max(F.length("term")).alias("max_term_length"))
    cells = n * F.col("terms")
    return agg.select(
        n.alias("documents"),
        F.col("terms").cast("bigint"),
        F.col("non_zero").cast("bigint"),
        (cells - F.col("non_zero")).cast("bigint").alias("zero"),
        F.when(cells > 0, (cells - F.col("non_zero")) / cells).otherwise(F.lit(0.0)).alias("sparsity"),
        F.coalesce(F.col("max_term_length"), F.lit(0)).cast("int").alias("max_term_length"))


def dtm_sample(counts: DataFrame, k_docs: int = 10, k_terms: int = 10) -> DataFrame:
    """Dense zero-filled block of the heaviest documents by the heaviest terms.

    Both top lists are partial-limit rankings. The block is built by an equi join
    on the term rank (each chosen document is paired with ranks 1..k_terms), and
    the at most ``k_docs * k_terms`` cells are looked up with a broadcast join.
    """
    top_docs = (counts.groupBy("doc_id").agg(F.sum("n").alias("_t"))
                .withColumn("_r", F.row_number().over(Window.orderBy(F.col("_t").desc(), "doc_id")))
                .where(F.col("_r") <= k_docs).select("doc_id"))
    top_terms = (counts.groupBy("term").agg(F.sum("n").alias("_t"))
                 .withColumn("_j", F.row_number().over(Window.orderBy(F.col("_t").desc(), "term")))
                 .where(F.col("_j") <= k_terms).select("term", "_j"))
    grid = (top_docs.select("doc_id", F.explode(F.sequence(F.lit(1), F.lit(k_terms))).alias("_j"))
            .join(top_terms, "_j").select("doc_id", "term"))
    cells = counts.join(F.broadcast(grid), ["doc_id", "term"]).select("doc_id", "term", "n")
    return (grid.join(cells, ["doc_id", "term"], "left")
            .select("doc_id", "term", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def term_vocabulary(cells: DataFrame, term_col: str = "term") -> DataFrame:
    """``(term_id, term)``: distinct terms numbered from 0 in ascending binary order."""
    terms = cells.select(F.col(term_col).alias("term")).distinct()
    return dense_row_number(terms, [F.col("term").asc()], "term_id", start=0).select("term_id", "term")


def first_terms(cells: DataFrame, k: int = 10, term_col: str = "term") -> DataFrame:
    """The ``k`` first vocabulary entries ``(term_id, term)`` without numbering all terms."""
    terms = cells.select(F.col(term_col).alias("term")).distinct()
    w = Window.orderBy("term")  # over k rows
    return (terms.orderBy("term").limit(k)
            .select((F.row_number().over(w) - 1).cast("int").alias("term_id"), "term"))


def cast_dtm(cells: DataFrame, vocab: DataFrame, doc_col: str = "document",
             term_col: str = "term", value_col: str = "count") -> DataFrame:
    """Sparse rows ``(document, size, indices, values)`` from long cells and a vocabulary.

    Zero and null values are left out; a row's indices ascend.
    """
    size = vocab.count()
    kept = cells.where(F.col(value_col).isNotNull() & (F.col(value_col) != 0))
    ided = kept.join(vocab.withColumnRenamed("term", term_col), term_col)
    entries = F.array_sort(F.collect_list(F.struct(F.col("term_id"), F.col(value_col).cast("double").alias("v"))))
    rows = ided.groupBy(doc_col).agg(entries.alias("_e"))
    return rows.select(
        F.col(doc_col).alias("document"),
        F.lit(size).cast("int").alias("size"),
        F.transform("_e", lambda e: e["term_id"]).alias("indices"),
        F.transform("_e", lambda e: e["v"]).alias("values"))


def tidy_dtm(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(document, term, count)``: one row per non-zero cell of sparse rows."""
    cells = rows.select("document", F.inline(F.arrays_zip(
        F.col("indices").alias("term_id"), F.col("values").alias("count"))))
    return (cells.where(F.col("count") != 0).join(vocab, "term_id")
            .select("document", "term", "count"))

