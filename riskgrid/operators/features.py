"""Training frames for the tract forecasters.

A history/target row per tract becomes one row per target cell, so one pooled
model covers every cell (MLlib has no multi-output estimator). Per-tract
summaries are computed once per tract row before the cells are expanded, so
each cell's features are plain array lookups.

Features of target cell c (month m = c div w, position p = c mod w, where w
is the number of cells per month):
  lag24, lag12  the same month and position 24 and 12 months earlier
  hist_mean     mean of the tract's 24 history months
  month_mean    tract mean of calendar month m over both history years
  pos_mean      tract mean of position p over the 24 history months
  cell_mean     mean training target of cell c over the other training tracts
  month, pos    the cell's coordinates
  trend24, trend12  only at hour-of-week grain: the trend values of the months
                24 and 12 months earlier, which the history carries at its end
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.operators.cube import grain_of

SCALE = 1000.0
FEATURES = ("lag24", "lag12", "hist_mean", "month_mean", "pos_mean", "cell_mean", "month", "pos")


def features_of(grain: str) -> tuple[str, ...]:
    """The input columns of a grain's models."""
    return FEATURES + ("trend24", "trend12") if grain == "hour_of_week" else FEATURES


def _mean_of(arr, start, length):
    return F.aggregate(F.slice(arr, start, length), F.lit(0.0), lambda a, v: a + v) / length


def cell_rows(rows: DataFrame, grain: str, scale: float = SCALE) -> DataFrame:
    """(tract_geoid, first_year, cell, label?, features...) from history/target rows.

    Values are multiplied by ``scale``; ``label`` is null when a row has no target.
    """
    w = grain_of(grain).cells_per_month
    h = F.col("history")
    per_tract = rows.select(
        "tract_geoid", "first_year", "history",
        (F.col("target") if "target" in rows.columns else F.lit(None).cast("array<double>")).alias("target"),
        _mean_of(h, 1, 24 * w).alias("hist_mean"),
        F.transform(F.sequence(F.lit(0), F.lit(11)), lambda m: (
            _mean_of(h, m * w + 1, w) + _mean_of(h, (m + 12) * w + 1, w)) / 2).alias("_mm"),
        F.transform(F.sequence(F.lit(0), F.lit(w - 1)), lambda p: F.aggregate(
            F.sequence(F.lit(0), F.lit(23)), F.lit(0.0),
            lambda a, k: a + F.element_at(h, k * w + p + 1)) / 24).alias("_pm"),
    )
    cells = per_tract.select("*", F.explode(F.sequence(F.lit(0), F.lit(12 * w - 1))).alias("cell"))
    m = F.floor(F.col("cell") / w).cast("int")
    p = (F.col("cell") % w).cast("int")
    trend = [F.element_at(h, 24 * w + m + 1 + ahead).alias(name) for name, ahead in (("trend24", 0), ("trend12", 12))
             if name in features_of(grain)]
    return cells.select(
        "tract_geoid", "first_year", F.col("cell").cast("int").alias("cell"),
        (F.try_element_at("target", F.col("cell") + 1) * scale).alias("label"),
        (F.element_at(h, m * w + p + 1) * scale).alias("lag24"),
        (F.element_at(h, (m + 12) * w + p + 1) * scale).alias("lag12"),
        (F.col("hist_mean") * scale).alias("hist_mean"),
        (F.element_at("_mm", m + 1) * scale).alias("month_mean"),
        (F.element_at("_pm", p + 1) * scale).alias("pos_mean"),
        m.cast("double").alias("month"), p.cast("double").alias("pos"), *trend,
    )


def with_cell_means(train_cells: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """Attach ``cell_mean``, the mean training label of the cell, to the training frame and others.

    A training row's mean leaves out its own label; otherwise the feature would tell the
    model part of what it has to predict. A cell without other labels gets 0.
    """
    sums = F.broadcast(train_cells.groupBy("cell").agg(  # one row per target cell: bounded by the grain
        F.sum("label").alias("_sum"), F.count("label").alias("_n")))
    own = F.coalesce("label", F.lit(0.0)), F.when(F.col("label").isNotNull(), 1).otherwise(0)

    def attach(df: DataFrame, label, n) -> DataFrame:
        rest = F.col("_n") - n
        mean = F.when(rest > 0, (F.col("_sum") - label) / rest).otherwise(0.0)
        return df.join(sums, "cell", "left").withColumn("cell_mean", F.coalesce(mean, F.lit(0.0))).drop("_sum", "_n")

    return [attach(train_cells, *own), *(attach(df, F.lit(0.0), F.lit(0)) for df in others)]
