"""Writing job results as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordloom.config import checkpoint_dir


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Re-reading the written files cuts the lineage, so later steps and callers
    start from stored data instead of recomputing the plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed in the session's shared checkpoint folder.

    For an intermediate table that a query reads more than once (counts that
    TF-IDF reads for term frequencies, document frequencies and the document
    count): the text is tokenised once instead of once per read, and a lost
    executor re-reads the stored table instead of re-running the tokeniser.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
