"""CSV export and import of a document table.

The export quotes every text field and doubles inner quotes, keeps newlines,
tabs and surrounding spaces, and writes null text as an empty unquoted field.
The import reads multi-line records with a fixed schema. A multi-line CSV file
cannot be split, so each file is one read task; the export writes several files
so the import still runs in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORPUS_CSV_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType(), True),
    T.StructField("text", T.StringType(), True),
])

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_corpus_csv(docs: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``(doc_id, text)`` as headered UTF-8 CSV files below ``path``.

    One file per partition, so their number grows with the data, or ``files``. Spark's
    CSV writer quotes either every field or only those that need it; here every text is
    quoted and a null is not, so records are built as lines. A partition's first record
    carries the header, so a partition is written as one file whatever the session says.
    """
    out = docs.select("doc_id", "text")
    if files:
        out = out.repartition(files)
    quoted = F.concat(F.lit('"'), F.replace("text", F.lit('"'), F.lit('""')), F.lit('"'))
    record = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(","), F.coalesce(quoted, F.lit("")))
    in_partition = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    header = F.when(in_partition == 0, "doc_id,text\n").otherwise("")
    out.select(F.concat(header, record).alias("value")).write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered corpus CSV with multi-line quoted text into ``(doc_id, text)``.

    Empty fields, quoted or not, read as null.
    """
    raw = (spark.read.schema(CORPUS_CSV_SCHEMA).options(**_CSV_OPTIONS)
           .option("mode", "FAILFAST").csv(path))
    return raw.select("doc_id", F.nullif(F.col("text"), F.lit("")).alias("text"))
