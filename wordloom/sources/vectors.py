"""Reading a headerless word-vector file that is stored one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_vector_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a Parquet table of lines, ``line_no`` in file order.

    ``line_no`` is ``(file name, row index in file)``, so the first line of a
    repeated word is well defined however the files are split into tasks.
    """
    df = spark.read.parquet(path)
    return df.select(F.struct(F.col("_metadata.file_name").alias("file"),
                              F.col("_metadata.row_index").alias("row")).alias("line_no"), "line")
