"""Post ingest: keep each post's current row, validate it, split clean from quarantine.

The state of an ingest is the table of current rows, one per post_id, valid or
not. A new delivery merges into it by "greatest ingested_at wins", which is
associative and idempotent: re-merging the same rows changes nothing, and
merging batches one by one equals one merge over all rows. Clean and quarantine
tables are the two halves of that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions import text as tx
from wordloom.sources.posts import POST_COLUMNS, current_posts


def with_reason(posts: DataFrame) -> DataFrame:
    """Add ``reason``: why a current row is invalid, or null when it is valid."""
    reason = (F.when(F.col("created_at").isNull(), F.lit("missing created_at"))
              .when(F.col("text").isNull(), F.lit("missing text"))
              .when(tx.is_blank("text"), F.lit("blank text")))
    return posts.withColumn("reason", reason)


def merge_current(state: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """Current row per post_id of ``state`` plus newly ``delivered`` rows, with ``reason``."""
    rows = delivered.select(*POST_COLUMNS)
    if state is not None:
        rows = state.select(*POST_COLUMNS).unionByName(rows)
    return with_reason(current_posts(rows))


def clean_posts(state: DataFrame) -> DataFrame:
    """Valid current rows, with ``lang`` trimmed and lower-cased."""
    return (state.where(F.col("reason").isNull())
            .withColumn("lang", F.lower(F.trim("lang")))
            .select(*POST_COLUMNS))


def quarantined_posts(state: DataFrame) -> DataFrame:
    """Invalid current rows with their ``reason``."""
    return state.where(F.col("reason").isNotNull()).select(*POST_COLUMNS, "reason")
