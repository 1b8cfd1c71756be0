"""How many tasks a fit uses, and how many fits run at once."""

import time

from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from riskgrid.operators import forecast
from riskgrid.operators.features import FEATURES
from riskgrid.plans import models


def test_a_fit_reads_all_rows_in_few_tasks(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(DecisionTreeRegressor, "_fit", lambda self, rows: seen.append(rows) or _Zero())
    cores = spark.sparkContext.defaultParallelism
    train = spark.range(0, 1000, 1, 20 * cores).select(F.col("id").cast("double").alias("label"), *[
        F.col("id").cast("double").alias(f) for f in FEATURES])
    forecast.fit("tree", "dow", train)
    assert seen[0].rdd.getNumPartitions() == cores and seen[0].count() == 1000
    monkeypatch.setattr(forecast, "ROWS_PER_FIT_TASK", 1000 // (2 * cores))
    assert cores < forecast.in_few_tasks(train).rdd.getNumPartitions() < 20 * cores


class _Zero(forecast.PipelineModel):
    """A stand-in for a fitted model: predicts 0."""

    def __init__(self):
        super().__init__([])

    def transform(self, rows, params=None):
        return rows.withColumn("prediction", F.lit(0.0))


def test_a_grid_search_keeps_the_rows_of_one_forest_at_a_time(spark, small_dir, monkeypatch):
    running, most, tasks = [], [], set()

    def fit(self, rows, params=None):
        running.append(params)
        tasks.add(rows.rdd.getNumPartitions())
        time.sleep(0.05)  # time for another fit to start
        most.append(len(running))
        running.pop()
        return _Zero()

    monkeypatch.setattr(RandomForestRegressor, "fit", fit)
    rows = models.grid_search(spark, small_dir).collect()
    assert len(rows) == 15 and len({r.mean_mse for r in rows}) == 1
    assert len(most) == 45 and max(most) == 1 and max(tasks) <= spark.sparkContext.defaultParallelism
