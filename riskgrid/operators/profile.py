"""Data profiles: null counts, value counts, distinct values, summaries and histograms.

Each profile is one or two aggregates over the whole table; per-column
profiles use ``unpivot`` so that a wide table needs a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.functions.text import literal_contains
from riskgrid.operators.ordering import positions
from riskgrid.operators.util import broadcast_if_small, scalar


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: the table's row count and the column's null count."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                            for i, c in enumerate(cols)])).alias("_c"), F.col("_rows").alias("rows"),
    ).select("table_name", "_c.column_name", "rows", "_c.nulls")


def _long_values(df: DataFrame, columns) -> DataFrame:
    """(column_name, value) for every row and listed column, values as text."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_c")).select("_c.column_name", "_c.value")


def value_counts(df: DataFrame, columns) -> DataFrame:
    """Per column and non-null value: count, share of non-null rows, and rank by count
    (descending, ties by value). Ranks come from a distributed sort, since free text can
    have as many values as rows."""
    counts = (_long_values(df, columns).filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    totals = F.broadcast(counts.groupBy("column_name").agg(F.sum("n").alias("_total")))  # one row per column
    ranked = positions(counts, [F.col("n").desc(), F.col("value")], group="column_name", out="_at")
    return ranked.join(totals, "column_name").select(
        "column_name", "value", "n", (F.col("n") / F.col("_total")).alias("share"),
        (F.col("_at") + 1).cast("int").alias("rank"))


def distinct_values(df: DataFrame, columns) -> DataFrame:
    """Per column and distinct value (null included): the number of distinct non-null values."""
    distinct = _long_values(df, columns).distinct()
    totals = F.broadcast(distinct.groupBy("column_name").agg(F.count("value").alias("n_distinct")))  # one row per column
    return distinct.join(totals, "column_name").select("column_name", "value", "n_distinct")


def search_values(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Distinct values of ``column`` containing ``pattern`` literally, with row counts."""
    return (df.filter(literal_contains(F.col(column), pattern))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))


def group_medians(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """(group, out): the exact median of the non-null ``value`` of each group, the mean
    of the two middle values when the count is even.

    No group is held by one task: rows are range-partitioned and sorted by (group,
    value, row tag), so one large group, or one value repeated many times, spreads
    over many partitions; each row gets its position within its group from
    per-partition offsets, and only the one or two middle rows are kept.
    """
    vals = (df.select(group, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
            .withColumn("_tag", F.monotonically_increasing_id()))
    ranked = positions(vals, [F.col("_v"), F.col("_tag")], group=group, out="_pos")
    counts = vals.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    lo, hi = F.floor((F.col("_n") - 1) / 2), F.ceil((F.col("_n") - 1) / 2)
    middle = (ranked.join(broadcast_if_small(counts), group)
              .filter((F.col("_pos") == lo) | (F.col("_pos") == hi)))
    return middle.groupBy(group).agg(F.avg("_v").alias(out))


def summary_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, min, max, mean, population deviation and exact median."""
    stats = df.groupBy(group).agg(
        F.count(value).alias("n"), F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"), F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("std"))
    return stats.join(group_medians(df, group, value), group, "left").select(
        group, "n", "min", "max", "mean", "std", "median")


def histogram(df: DataFrame, value: str, edges=None, bins: int = 10) -> DataFrame:
    """Counts per bin: lower <= v < upper, the last bin closed; values outside ignored.

    Without ``edges``, ``bins`` equal-width bins span the minimum to maximum.
    """
    if edges is None:
        row = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
        lo, hi = row["lo"], row["hi"]
        if lo is None:
            edges = []
        elif hi == lo:
            edges = [float(lo), float(hi)]
        else:
            edges = [lo + (hi - lo) * i / bins for i in range(bins)] + [float(hi)]
    edges = [float(e) for e in edges]
    if len(edges) < 2:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, n bigint")
    v = F.col(value)
    idx = None
    last = len(edges) - 2
    for i in range(len(edges) - 1):
        cond = (v >= edges[i]) & ((v <= edges[i + 1]) if i == last else (v < edges[i + 1]))
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
    counts = df.select(idx.alias("bin")).filter(F.col("bin").isNotNull()).groupBy("bin").count()
    spark = df.sparkSession
    bounds = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)],
                                   "bin int, lower double, upper double")
    return (bounds.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("n")))
