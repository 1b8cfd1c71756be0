"""Global positions without a single-partition window.

``positions`` numbers rows 0, 1, 2, ... in a total order, optionally restarting
per group. Rows are range-partitioned and sorted (a distributed sort); each
partition counts its rows per group, a small table of cumulative offsets is
built from those counts and broadcast, and each row's position is its offset
plus its index within the partition. No task ever holds more than its own
range, however large the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def positions(df: DataFrame, order: list[Column], group: str | None = None,
              out: str = "position") -> DataFrame:
    """Add ``out``: the 0-based position of each row by ``order`` (which must be a
    total order), counted within ``group`` when given."""
    keys = ([F.col(group)] if group else []) + list(order)
    gcol = F.col(group) if group else F.lit(0)
    tagged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumns({"_pid": F.spark_partition_id(),
                            "_local": F.monotonically_increasing_id()
                            .bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))})
              .withColumn("_g", gcol)
              .persist())
    counts = tagged.groupBy("_pid", "_g").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.select("_pid", "_g", "_before", "_first")), ["_pid", "_g"])
    return joined.withColumn(out, (F.col("_before") + F.col("_local") - F.col("_first")).cast("long")).drop(
        "_pid", "_local", "_g", "_before", "_first")
