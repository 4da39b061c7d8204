"""Dense, repeatable row numbers over a total order, without a one-task sort.

A global ``row_number()`` window moves every row into one task. Instead the
rows are range-partitioned on the order, sorted inside each partition and tagged
with ``monotonically_increasing_id`` (partition index in the high bits, row index
in the low bits). The tagged table is checkpointed so both passes see the same
rows, the row count of every partition is summed into offsets (one row per
partition, so the offsets table is bounded by the partition count and may be
broadcast), and each row's number is its partition's offset plus its index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.config import checkpoint_dir

_ROW_BITS = 33


def dense_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                     start: int = 1, kind: str = "int") -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... following ``order`` with no gaps.

    ``order`` must be a total order (break ties in it) for the numbers to repeat.
    ``kind`` is the numbers' type; tables beyond two billion rows need ``bigint``.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright("_mid", _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = F.broadcast(offsets.fillna(0, ["_offset"]))
    local_index = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (tagged.withColumn("_part", part)
            .join(offsets, "_part")
            .withColumn(name, (F.col("_offset") + local_index + F.lit(start)).cast(kind))
            .drop("_mid", "_part", "_offset"))
