"""Every forecaster beats predicting each cell's mean training target."""

import os

import pytest
from pyspark.sql import functions as F

from riskgrid.operators import cube, forecast
from riskgrid.plans.context import RiskData

CASES = [(name, "dow") for name in forecast.MODEL_NAMES]
CASES += [("forest", grain) for grain in ("hour", "dow_class", "hour_class")]


@pytest.fixture(scope="module")
def frames(spark, data_dir):
    d, made = RiskData.of(spark, os.path.join(data_dir, "sf0.01")), {}

    def of(grain):
        if grain not in made:
            made[grain] = forecast.frames(*(cube.history_target(d.incidents, d.areas, None, grain, year)
                                            for year in (2015, 2016)), grain)
        return made[grain]

    return of


def _error(rows):
    return rows.agg(F.avg((F.col("actual") - F.col("prediction")) ** 2)).first()[0]


@pytest.mark.parametrize("name,grain", CASES)
def test_error_is_below_that_of_each_cells_training_mean(frames, name, grain):
    train, test = frames(grain)
    means = train.groupBy("cell").agg((F.avg("label") / forecast.SCALE).alias("prediction"))
    plain = test.select("cell", (F.col("label") / forecast.SCALE).alias("actual")).join(means, "cell")
    assert _error(forecast.predict(forecast.fit(name, grain, train), test)) < _error(plain)


def test_hour_of_week_forest_reads_trends_and_beats_the_training_mean(frames):
    train, test = frames("hour_of_week")
    model = forecast.fit("forest", "hour_of_week", train)
    assert {"trend24", "trend12"} <= {name for name, _, _ in forecast.feature_ranking(model)}
    mean = train.agg(F.avg("label")).first()[0] / forecast.SCALE
    found = forecast.predict(model, test, clamp=True)
    assert _error(found) < _error(found.withColumn("prediction", F.lit(mean)))
