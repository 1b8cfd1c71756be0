"""Positional operators: dense indexes, chronological splits and seeded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.operators.ordering import positions

_MASK53 = (1 << 53) - 1


def dense_index(keys: DataFrame, key: str) -> DataFrame:
    """Consecutive 0-based positions for the distinct values of ``key``, ascending."""
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    return positions(distinct, [F.col(key)]).select(key, F.col("position").cast("int"))


def chronological_split(rows: DataFrame, order: list[str], fraction: float = 0.25) -> DataFrame:
    """Mark the last floor(n * fraction) rows in ``order`` as 'validation', the rest 'training'."""
    n = rows.count()
    held = int(n * fraction)
    pos = positions(rows, [F.col(c) for c in order])
    return pos.withColumn("part", F.when(F.col("position") >= n - held, F.lit("validation"))
                          .otherwise(F.lit("training"))).drop("position")


def uniform(seed: int, *cols) -> F.Column:
    """A deterministic uniform number in [0, 1) from a seed and column values."""
    return (F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(_MASK53)).cast("double")
            / float(1 << 53))


def sample_keys(candidates: DataFrame, key: str, k: int, replace: bool = False,
                seed: int = 0) -> DataFrame:
    """Exactly k keys (all of them if fewer) without replacement, or k independent
    uniform draws with replacement; rows are (draw 1..k, key). Same seed, same rows."""
    distinct = candidates.select(key).distinct()
    if not replace:
        chosen = distinct.withColumn("_u", uniform(seed, F.col(key))).orderBy("_u", key).limit(k)
        return positions(chosen, [F.col("_u"), F.col(key)]).select(
            (F.col("position") + 1).cast("int").alias("draw"), key)
    indexed = dense_index(distinct, key)
    n = indexed.count()
    if n == 0:
        return distinct.select(F.lit(None).cast("int").alias("draw"), key).limit(0)
    spark = candidates.sparkSession
    draws = spark.range(1, k + 1).select(F.col("id").cast("int").alias("draw"))
    draws = draws.withColumn("position", F.floor(uniform(seed, F.col("draw")) * n).cast("int"))
    return draws.join(indexed, "position").select("draw", key)
