"""Ingest and streaming: current rows, quarantine, idempotent reruns, restarts, CSV."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from wordloom.operators import ingest as ig
from wordloom.plans import jobs
from wordloom.sources.csv_corpus import read_corpus_csv, write_corpus_csv
from wordloom.sources.posts import POSTS_SCHEMA
from wordloom.streaming import jobs as sj

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def post(pid, hours, text, created=T0, lang=" EN "):
    return (pid, created, T0 + dt.timedelta(hours=hours), "@a", lang, text, None, 0)


# Made-up deliveries: an edit, an exact re-delivery, a late row, blank text,
# a no-break-space-only text and a missing creation time.
ROWS = [
    post(1, 0, "first version"), post(1, 1, "second version [edited]"), post(1, 1, "second version [edited]"),
    post(2, 5, "late but fine", created=T0 - dt.timedelta(days=4)),
    post(3, 0, "valid at first"), post(3, 2, "   "),
    post(4, 0, "  "), post(5, 0, "no time", created=None), post(6, 0, None),
]


def test_batch_ingest_current_rows(spark, scratch):
    raw = spark.createDataFrame(ROWS, POSTS_SCHEMA)
    clean = jobs.run_ingest(spark, raw, f"{scratch}/a")
    got = {r["post_id"]: (r["text"], r["lang"]) for r in clean.collect()}
    assert got == {1: ("second version [edited]", "en"), 2: ("late but fine", "en")}
    quarantine = {r["post_id"]: r["reason"] for r in spark.read.parquet(f"{scratch}/a/quarantine").collect()}
    assert quarantine == {3: "blank text", 4: "blank text", 5: "missing created_at", 6: "missing text"}


def test_rerun_and_append_equal_one_run(spark, scratch):
    raw = spark.createDataFrame(ROWS, POSTS_SCHEMA)
    once = sorted(jobs.run_ingest(spark, raw, f"{scratch}/once").collect())
    first = spark.createDataFrame(ROWS[:4], POSTS_SCHEMA)
    rest = spark.createDataFrame(ROWS[4:], POSTS_SCHEMA)
    jobs.run_ingest(spark, first, f"{scratch}/s1")
    appended = jobs.run_ingest(spark, rest, f"{scratch}/s2", previous_state=f"{scratch}/s1/state")
    rerun = jobs.run_ingest(spark, rest, f"{scratch}/s3", previous_state=f"{scratch}/s2/state")
    assert sorted(appended.collect()) == once
    assert sorted(rerun.collect()) == once


def _write_files(spark, rows, folder, parts):
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_ingest_survives_restart(spark, scratch):
    src, root, ckpt = f"{scratch}/in", f"{scratch}/tables", f"{scratch}/ckpt"
    late_first = list(reversed(ROWS))
    _write_files(spark, late_first[:5], src, 2)
    sj.stream_ingest(spark, src, root, ckpt)
    _write_files(spark, late_first[5:], src, 2)
    clean = sj.stream_ingest(spark, src, root, ckpt)
    batch = jobs.run_ingest(spark, spark.createDataFrame(ROWS, POSTS_SCHEMA), f"{scratch}/batch")
    assert sorted(clean.collect()) == sorted(batch.collect())


def test_stream_word_counts_correct_edits_and_late_posts(spark, scratch):
    src, root, ckpt = f"{scratch}/in", f"{scratch}/tables", f"{scratch}/ckpt"
    _write_files(spark, ROWS[:3], src, 3)
    sj.stream_word_counts(spark, src, root, ckpt)
    _write_files(spark, ROWS[3:], src, 2)
    counts = sj.stream_word_counts(spark, src, root, ckpt)
    got = {(r["hour"], r["word"]): r["n"] for r in counts.collect()}
    current = ig.merge_current(None, spark.createDataFrame(ROWS, POSTS_SCHEMA))
    expected = {(r["hour"], r["word"]): r["n"] for r in sj.hourly_word_counts(current).collect()}
    assert got == expected
    assert ("first" not in {w for _, w in got}) and got[(T0, "second")] == 1


def test_corpus_csv_round_trip(spark, scratch):
    # Made-up texts with quotes, line breaks, tabs, padding and non-ASCII letters.
    rows = [(1, 'He said "hi", then left'), (2, "line one\nline two\r\nthree"), (3, "\tpadded  "),
            (4, ""), (5, None), (6, "naïve café — ok"), (1, 'He said "hi", then left')]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    write_corpus_csv(df, f"{scratch}/csv", files=3)
    back = read_corpus_csv(spark, f"{scratch}/csv")
    expected = [(i, None if t == "" else t) for i, t in rows]
    assert sorted((tuple(r) for r in back.collect()), key=repr) == sorted(expected, key=repr)


def test_read_corpus_csv_on_odd_posts(spark):
    out = jobs.read_corpus_csv(spark, tables_dir("odd"))
    posts = spark.read.parquet(os.path.join(tables_dir("odd"), "posts.parquet"))
    expected = posts.select(F.col("post_id").alias("doc_id"),
                            F.when(F.col("text") == "", None).otherwise(F.col("text")).alias("text"))
    assert sorted(out.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_stream_logs_only_rows_newer_than_the_stored_one(spark, scratch):
    src, root, ckpt = f"{scratch}/in", f"{scratch}/tables", f"{scratch}/ckpt"
    newest = [post(7, 9, "newest"), post(8, 1, "only one")]
    # One post delivered many times in a single batch, every row older than the
    # stored one: the batch logs nothing for it.
    repeated = [post(7, h, f"draft {h}") for h in range(9)]
    _write_files(spark, newest, src, 1)
    sj.stream_ingest(spark, src, root, ckpt)
    _write_files(spark, repeated, src, 1)
    clean = sj.stream_ingest(spark, src, root, ckpt)
    assert {(r["post_id"], r["text"]) for r in clean.collect()} == {(7, "newest"), (8, "only one")}
    logged = spark.read.parquet(f"{root}/changes")
    assert logged.where(F.col("batch") == 0).count() == 2
    assert logged.where(F.col("batch") == 1).count() == 0
    again = sj.stream_ingest(spark, src, root, ckpt)
    assert sorted(again.collect()) == sorted(clean.collect())


def test_tables_are_current_after_every_batch(spark, scratch):
    """Batches handed to the handler one by one, the second of them twice, as after a restart."""
    handle = sj.log_batch(scratch, count_words=True)
    batches = [ROWS[:1] + ROWS[4:5], ROWS[1:4], ROWS[:1] + ROWS[5:]]
    texts = [{"first version", "valid at first"}, {"second version [edited]", "late but fine", "valid at first"},
             {"second version [edited]", "late but fine"}]
    for batch_id, (rows, expected) in enumerate(zip(batches, texts)):
        for _ in range(2 if batch_id == 1 else 1):
            handle(spark.createDataFrame(rows, POSTS_SCHEMA), batch_id)
        state = sj.current_state(spark, scratch)
        assert {r["text"] for r in ig.clean_posts(state).collect()} == expected
        counts = sj.current_word_counts(spark, scratch)
        assert sorted(counts.collect()) == sorted(sj.hourly_word_counts(state).collect())


def test_csv_tells_null_from_empty_text(spark, scratch):
    write_corpus_csv(spark.createDataFrame([(1, None), (2, ""), (3, 'a "b"')], "doc_id long, text string").coalesce(1), f"{scratch}/csv")
    lines = [r["value"] for r in spark.read.text(f"{scratch}/csv").collect()]
    assert lines == ["doc_id,text", "1,", '2,""', '3,"a ""b"""']
