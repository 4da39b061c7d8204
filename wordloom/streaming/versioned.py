"""Batch-numbered change logs written by streaming micro-batches.

Each micro-batch writes what it changed to ``<root>/<name>/batch=<id>`` and then
appends its id to a ``commits`` table. When a batch is replayed after a restart
it rewrites exactly the same folder, so nothing is lost and nothing counted
twice. Readers take the committed batches only (partition pruning on ``batch``),
so a batch caught half-written by a failure is never read.

Writing costs the size of the batch, never the size of the table; the current
table is a merge over the log, materialised as a snapshot when a run ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def _commits_path(root: str) -> str:
    return f"{root}/commits"


def last_committed(spark: SparkSession, root: str) -> int | None:
    """Highest committed batch id, or None before the first commit.

    Only a commit table that does not exist yet counts as none; a damaged one is an error.
    """
    try:
        commits = spark.read.parquet(_commits_path(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.agg(F.max("version")).first()[0]


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write one micro-batch's rows of log ``name`` (overwriting a replayed batch)."""
    df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))


def commit(spark: SparkSession, root: str, batch_id: int) -> None:
    (spark.createDataFrame([(batch_id,)], "version bigint")
     .write.mode("append").parquet(_commits_path(root)))


def read_committed(spark: SparkSession, root: str, name: str, schema: T.StructType,
                   before: int | None = None) -> DataFrame:
    """Rows of every committed batch of log ``name`` (with ``schema``; empty before any commit).

    With ``before``, only batches with a smaller id, so a replayed batch sees what it saw at first.
    """
    last = last_committed(spark, root)
    if last is not None and before is not None:
        last = min(last, before - 1) if before else None
    if last is None:
        return spark.createDataFrame([], schema)
    logged = T.StructType(schema.fields + [T.StructField("batch", T.LongType(), True)])
    return (spark.read.schema(logged).option("basePath", f"{root}/{name}").parquet(f"{root}/{name}")
            .where(F.col("batch") <= last).drop("batch"))


def write_snapshot(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as a new snapshot ``name`` of the last committed batch and return it.

    Every run writes a folder of its own, so a reader of an earlier snapshot is
    never disturbed.
    """
    spark = df.sparkSession
    last = last_committed(spark, root)
    path = f"{root}/snapshots/{name}/at={-1 if last is None else last}/run-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
