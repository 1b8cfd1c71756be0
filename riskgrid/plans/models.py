"""Named forecasting jobs: fit on the 2015 window, score on the 2016 window, and
publish next year's forecast from the latest two years.

Windows: training history 2015-2016 with target 2017; test history 2016-2017
with target 2018; the forecast applies the fitted models to 2018-2019 to
predict 2020. All cells of every populated tract are used.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.operators import blend, cube, forecast, metrics, neighbours
from riskgrid.operators.features import SCALE, cell_rows, features_of, with_cell_means
from riskgrid.operators.ordering import positions
from riskgrid.operators.sampling import uniform
from riskgrid.operators.util import explode_rows
from riskgrid.plans.context import RiskData
from riskgrid.plans.jobs import publish_forecasts
from riskgrid.sources.store import ObjectStore

TRAIN_YEAR, TEST_YEAR, LATEST_YEAR = 2015, 2016, 2018
FORECAST_YEAR = LATEST_YEAR + 2


def _windows(spark: SparkSession, root: str, grain: str, city_code: str | None = None):
    d = RiskData.of(spark, root)
    train = cube.history_target(d.incidents, d.areas, city_code, grain, TRAIN_YEAR).persist()
    test = cube.history_target(d.incidents, d.areas, city_code, grain, TEST_YEAR).persist()
    return d, train, test


def _forecast_job(name: str, spark: SparkSession, root: str, grain: str = "dow") -> DataFrame:
    _, train, test = _windows(spark, root, grain)
    preds, _ = forecast.forecast(name, grain, train, test)
    return preds


def forest_forecast(spark: SparkSession, root: str, grain: str = "dow", save: bool = True) -> DataFrame:
    """Random-forest forecast of every test cell; the model and test metrics are saved."""
    _, train, test = _windows(spark, root, grain)
    preds, model = forecast.forecast("forest", grain, train, test)
    if save:
        store = ObjectStore.of(spark, root)
        store.save_model(f"forest_{grain}", model)
        store.save_frame(f"forest_{grain}_metrics", metrics.regression_metrics(preds))
    return preds


def boosted_forecast(spark, root, grain="dow"):
    """Gradient-boosted trees (library defaults) for every test cell."""
    return _forecast_job("boosted", spark, root, grain)


def linear_forecast(spark, root, grain="dow"):
    """Ordinary least squares with intercept for every test cell."""
    return _forecast_job("linear", spark, root, grain)


def ridge_forecast(spark, root, grain="dow"):
    """Ridge (alpha 1 on scaled values) for every test cell."""
    return _forecast_job("ridge", spark, root, grain)


def lasso_forecast(spark, root, grain="dow"):
    """Lasso (alpha 1) for every test cell."""
    return _forecast_job("lasso", spark, root, grain)


def elastic_net_forecast(spark, root, grain="dow"):
    """Elastic net (alpha 1, L1 ratio 0.5) for every test cell."""
    return _forecast_job("elastic_net", spark, root, grain)


def robust_forecast(spark, root, grain="dow"):
    """Huber-loss linear fit for every test cell."""
    return _forecast_job("robust", spark, root, grain)


def tree_forecast(spark, root, grain="dow"):
    """One unpruned regression tree for every test cell."""
    return _forecast_job("tree", spark, root, grain)


def occurrence_classifier(spark: SparkSession, root: str, grain: str = "dow") -> DataFrame:
    """Whether each test tract and cell will see any incident."""
    _, train_rows, test_rows = _windows(spark, root, grain)
    train, test = forecast.frames(train_rows, test_rows, grain)
    out, _ = forecast.occurrence(grain, train, test)
    return out


def two_stage_forecast(spark: SparkSession, root: str, grain: str = "dow") -> DataFrame:
    """Occurrence, then a forest on positive cells; predicted-empty cells are exactly 0."""
    _, train_rows, test_rows = _windows(spark, root, grain)
    train, test = forecast.frames(train_rows, test_rows, grain)
    return forecast.two_stage(grain, train, test)


def neighbour_forecast(spark: SparkSession, root: str, grain: str = "dow") -> DataFrame:
    """Mean training target of the five training tracts with the nearest history."""
    _, train, test = _windows(spark, root, grain)
    return neighbours.neighbour_forecast(train, test)


def neighbour_forecast_approx(spark: SparkSession, root: str, grain: str = "dow") -> DataFrame:
    """Neighbour forecast for many tracts: each is compared with about 2 sqrt(n) others."""
    _, train, test = _windows(spark, root, grain)
    return neighbours.neighbour_forecast(train, test, approximate=True)


def hour_of_week_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Twelve months of 168 hour-of-week values per test tract, non-negative."""
    _, train_rows, test_rows = _windows(spark, root, "hour_of_week")
    train, test = forecast.frames(train_rows, test_rows, "hour_of_week")
    model = forecast.fit("forest", "hour_of_week", train)
    p = forecast.predict(model, test, clamp=True)
    return p.select("tract_geoid", F.floor(F.col("cell") / 168).cast("int").alias("month_offset"),
                    (F.col("cell") % 168).cast("int").alias("slot"), "actual", "prediction")


def grid_search(spark: SparkSession, root: str, grain: str = "dow", folds: int = 3) -> DataFrame:
    """Cross-validated MSE of forests over 80/100/120 trees and depth 2-6, folds by tract.

    Each fold's features are built from the other folds' labels only.
    """
    _, train_rows, _ = _windows(spark, root, grain)
    cells = cell_rows(train_rows, grain).withColumn(
        "fold", F.pmod(F.xxhash64("tract_geoid"), F.lit(folds)).cast("int")).persist()
    rf = forecast.estimator("forest", grain)
    grid = (ParamGridBuilder().addGrid(rf.numTrees, [80, 100, 120])
            .addGrid(rf.maxDepth, [2, 3, 4, 5, 6]).build())
    evaluator = RegressionEvaluator(metricName="mse", labelCol="label")
    errors = [0.0] * len(grid)
    for fold in range(folds):
        train, held_out = with_cell_means(cells.filter(F.col("fold") != fold), cells.filter(F.col("fold") == fold))
        train, held_out = (forecast.assembler(grain).transform(df).persist() for df in (train, held_out))
        few, few_held_out = forecast.in_few_tasks(train), forecast.in_few_tasks(held_out)
        # One after the other: a forest keeps its rows with a count per tree, and several such copies would not fit into memory.
        for i, params in enumerate(grid):
            errors[i] += evaluator.evaluate(rf.fit(few, params).transform(few_held_out)) / folds
        train.unpersist(), held_out.unpersist()
    cells.unpersist()
    rows = [(int(pm[rf.numTrees]), int(pm[rf.maxDepth]), float(m) / SCALE ** 2) for pm, m in zip(grid, errors)]
    rows.sort(key=lambda r: (r[2], r[0], r[1]))
    ranked = [(t, dpt, m, i + 1) for i, (t, dpt, m) in enumerate(rows)]
    return spark.createDataFrame(ranked, "trees int, depth int, mean_mse double, rank int")


def model_leaderboard(spark: SparkSession, root: str, grain: str = "dow") -> DataFrame:
    """MSE, RMSE and MAE of every candidate forecaster on the test window, ranked."""
    _, train_rows, test_rows = _windows(spark, root, grain)
    train, test = forecast.frames(train_rows, test_rows, grain)
    results = []
    for name in forecast.MODEL_NAMES:
        preds = forecast.predict(forecast.fit(name, grain, train), test)
        results.append((name, preds))
    nn = neighbours.neighbour_forecast(train_rows, test_rows)
    actual = test.select("tract_geoid", "cell", (F.col("label") / SCALE).alias("actual"))
    results.append(("neighbour", nn.join(actual, ["tract_geoid", "cell"])))
    rows = []
    for name, preds in results:
        m = preds.agg(F.avg((F.col("actual") - F.col("prediction")) ** 2).alias("mse"),
                      F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mae")).first()
        rows.append((name, float(m["mse"]), float(m["mse"]) ** 0.5, float(m["mae"])))
    rows.sort(key=lambda r: (r[1], r[0]))
    return spark.createDataFrame([(n, mse, rmse, mae, i + 1) for i, (n, mse, rmse, mae) in enumerate(rows)],
                                 "model string, mse double, rmse double, mae double, rank int")


# ---------------------------------------------------------------------------
# Blends and published forecasts
# ---------------------------------------------------------------------------
def _fit_grain(d: RiskData, grain: str, name: str = "forest"):
    train_rows = cube.history_target(d.incidents, d.areas, None, grain, TRAIN_YEAR).persist()
    test_rows = cube.history_target(d.incidents, d.areas, None, grain, TEST_YEAR).persist()
    latest_rows = cube.history_target(d.incidents, d.areas, None, grain, LATEST_YEAR).persist()
    train, test, latest = with_cell_means(cell_rows(train_rows, grain), cell_rows(test_rows, grain),
                                          cell_rows(latest_rows, grain))
    model = forecast.fit(name, grain, train.persist())
    return model, test, latest, latest_rows


def fixed_blend(spark: SparkSession, root: str) -> DataFrame:
    """Weekday and hourly forest forecasts of the test year blended 7:24 per hour-of-week cell."""
    d = RiskData.of(spark, root)
    mw, tw, _, _ = _fit_grain(d, "dow")
    mh, th, _, _ = _fit_grain(d, "hour")
    vec = blend.fixed_blend_vectors(forecast.predict(mw, tw), forecast.predict(mh, th))
    return blend.blend_cells(vec)


def _with_incidents(latest_rows: DataFrame) -> DataFrame:
    """Tracts whose latest two years hold at least one incident."""
    return latest_rows.filter(F.exists("history", lambda v: v > 0)).select("tract_geoid")


def forest_forecast_publish(spark: SparkSession, root: str, save: bool = True) -> DataFrame:
    """Next year's blended forecast per tract, published onto a new area-table snapshot."""
    d = RiskData.of(spark, root)
    mw, tw, lw, rows_w = _fit_grain(d, "dow")
    mh, th, lh, _ = _fit_grain(d, "hour")
    vec = blend.fixed_blend_vectors(forecast.predict(mw, lw, clamp=True), forecast.predict(mh, lh, clamp=True))
    out = (vec.join(_with_incidents(rows_w), "tract_geoid")
           .select("tract_geoid", F.lit(FORECAST_YEAR).alias("year"), F.lit(1).alias("month"),
                   F.transform("forecast", lambda v: F.greatest(v, F.lit(0.0))).alias("forecast")))
    if save:
        store = ObjectStore.of(spark, root)
        store.save_model("forest_dow", mw)
        store.save_model("forest_hour", mh)
        store.save_frame("cells_dow", tw)
        store.save_frame("cells_hour", th)
        store.save_frame("metrics_dow", metrics.regression_metrics(forecast.predict(mw, tw)))
        store.save_frame("metrics_hour", metrics.regression_metrics(forecast.predict(mh, th)))
        store.save_frame("forest_forecast", out)
        out = store.load_frame("forest_forecast")
        publish_forecasts(spark, root, out)
    return out


def _class_inputs(d: RiskData):
    mw, tw, lw, rows_w = _fit_grain(d, "dow_class")
    mh, th, lh, _ = _fit_grain(d, "hour_class")
    ww, wh = metrics.agreement(forecast.predict(mw, tw)), metrics.agreement(forecast.predict(mh, th))
    return mw, mh, lw, lh, ww, wh, rows_w


def accuracy_blend(spark: SparkSession, root: str) -> DataFrame:
    """Class forecasts of the next year blended per cell by test-year agreement."""
    d = RiskData.of(spark, root)
    mw, mh, lw, lh, ww, wh, _ = _class_inputs(d)
    vec = blend.accuracy_blend_vectors(forecast.predict(mw, lw), forecast.predict(mh, lh), ww, wh)
    return blend.blend_cells(vec, classes=True)


def class_forecast_publish(spark: SparkSession, root: str, save: bool = True) -> DataFrame:
    """Next year's class forecast per tract (12,096 values), published to the area table."""
    d = RiskData.of(spark, root)
    mw, mh, lw, lh, ww, wh, rows_w = _class_inputs(d)
    vec = blend.accuracy_blend_vectors(forecast.predict(mw, lw, clamp=True),
                                       forecast.predict(mh, lh, clamp=True), ww, wh)
    tracts = cube.populated_areas(d.areas).select("tract_geoid")
    out = vec.join(tracts, "tract_geoid").select(
        "tract_geoid", F.lit(FORECAST_YEAR).alias("year"), F.lit(1).alias("month"),
        F.transform("forecast", lambda v: F.greatest(v, F.lit(0.0))).alias("forecast"))
    if save:
        store = ObjectStore.of(spark, root)
        store.save_model("forest_dow_class", mw)
        store.save_model("forest_hour_class", mh)
        store.save_frame("weights", _weight_rows(ww, wh))
        store.save_frame("class_forecast", out)
        out = store.load_frame("class_forecast")
        publish_forecasts(spark, root, out)
    return out


def _weight_rows(dow: DataFrame, hour: DataFrame) -> DataFrame:
    """Both grains' blend weights, one row per tract and cell."""
    return dow.withColumn("grain", F.lit("dow_class")).unionByName(hour.withColumn("grain", F.lit("hour_class")))


def forecast_next_year(spark: SparkSession, root: str) -> DataFrame:
    """Saved weekday and hourly forests applied, unchanged, to the latest two years.

    The models are those that ``forest_forecast`` saved; it is run only for a grain that has none yet.
    """
    d, store = RiskData.of(spark, root), ObjectStore.of(spark, root)
    preds = {}
    for grain in ("dow", "hour"):
        if not store.has(f"forest_{grain}"):
            forest_forecast(spark, root, grain)
        train_rows = cube.history_target(d.incidents, d.areas, None, grain, TRAIN_YEAR)
        latest_rows = cube.history_target(d.incidents, d.areas, None, grain, LATEST_YEAR)
        _, latest = with_cell_means(cell_rows(train_rows, grain), cell_rows(latest_rows, grain))
        preds[grain] = forecast.predict(store.load_model(f"forest_{grain}"), latest)
    return blend.blend_cells(blend.fixed_blend_vectors(preds["dow"], preds["hour"]))


# ---------------------------------------------------------------------------
# Evaluation
# ---------------------------------------------------------------------------
def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Errors and mean per-cell R-squared of the forest's test forecast."""
    return metrics.regression_metrics(forest_forecast(spark, root, save=False))


def agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per-cell agreement between the forest's test forecast and the actuals."""
    return metrics.agreement(forest_forecast(spark, root, save=False))


def percent_error(spark: SparkSession, root: str) -> DataFrame:
    """Signed mean percentage error of the forest's test forecast."""
    return metrics.percent_error(forest_forecast(spark, root, save=False))


def subset_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of test tracts whose every occurrence label is predicted right."""
    return metrics.subset_accuracy(occurrence_classifier(spark, root))


def mean_baseline(spark: SparkSession, root: str, grain: str = "dow") -> DataFrame:
    """Spread and MAE of predicting the training targets' mean for the test targets."""
    _, train, test = _windows(spark, root, grain)
    tv = train.select(F.explode("target").alias("value"))
    vv = test.select(F.explode("target").alias("value"))
    return metrics.mean_baseline(tv, vv)


def feature_ranking(spark: SparkSession, root: str, grain: str = "dow") -> DataFrame:
    """Input features of the fitted forest ranked by importance."""
    _, train_rows, test_rows = _windows(spark, root, grain)
    train, _ = forecast.frames(train_rows, test_rows, grain)
    rows = forecast.feature_ranking(forecast.fit("forest", grain, train))
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def permutation_importance(spark: SparkSession, root: str, grain: str = "dow", seed: int = 11) -> DataFrame:
    """Rise in test MSE when each feature's values are shuffled across test rows once."""
    _, train_rows, test_rows = _windows(spark, root, grain)
    train, test = forecast.frames(train_rows, test_rows, grain)
    model = forecast.fit("forest", grain, train)
    base = forecast.mean_squared(forecast.predict(model, test))
    keyed = positions(test, [F.col("tract_geoid"), F.col("cell")], out="_k").persist()
    rows = []
    for f in features_of(grain):
        order = uniform(seed, F.lit(f), F.col("tract_geoid"), F.col("cell"))
        donors = positions(keyed.select("_k", F.col(f).alias("_v"), order.alias("_u")),
                           [F.col("_u"), F.col("_k")], out="_s")
        shuffled = keyed.join(donors.select(F.col("_s").alias("_k"), "_v"), "_k").withColumn(f, F.col("_v"))
        mse = forecast.mean_squared(forecast.predict(model, shuffled.drop("_v", "_k")))
        rows.append((f, float(mse - base)))
    return spark.createDataFrame(rows, "feature string, increase double")


def period_means(spark: SparkSession, root: str, grain: str = "dow") -> DataFrame:
    """Per tract: mean training history, training target, test target and forecast."""
    _, train, test = _windows(spark, root, grain)
    preds, _ = forecast.forecast("forest", grain, train, test)
    mean = lambda c: F.aggregate(c, F.lit(0.0), lambda a, v: a + v) / F.size(c)
    t = train.select("tract_geoid", mean(F.col("history")).alias("train_history_mean"),
                     mean(F.col("target")).alias("train_target_mean"))
    s = test.select("tract_geoid", mean(F.col("target")).alias("test_target_mean"))
    f = preds.groupBy("tract_geoid").agg(F.avg("prediction").alias("forecast_mean"))
    return (t.join(s, "tract_geoid", "full").join(f, "tract_geoid", "full")
            .select("tract_geoid", "train_history_mean", "train_target_mean", "test_target_mean", "forecast_mean"))


def save_and_load(spark: SparkSession, root: str, run_name: str = "default") -> DataFrame:
    """Save training rows, blend weights and a fitted forest under a run name, load them
    back, and report whether each round trip is identical. A rerun replaces them by name."""
    d, store = RiskData.of(spark, root), ObjectStore.of(spark, root)
    _, train_rows, test_rows = _windows(spark, root, "dow")
    train, test = forecast.frames(train_rows, test_rows, "dow")
    model = forecast.fit("forest", "dow", train)
    weights = _weight_rows(*_class_inputs(d)[4:6]).persist()
    out = []
    for name, frame in (("history_target", train_rows), ("weights", weights)):
        store.save_frame(f"{run_name}/{name}", frame)
        back = store.load_frame(f"{run_name}/{name}")
        same = frame.exceptAll(back).limit(1).count() == 0 and back.exceptAll(frame).limit(1).count() == 0
        out.append((name, frame.count(), back.count(), same))
    store.save_model(f"{run_name}/forest_dow", model)
    before = forecast.predict(model, test).select("tract_geoid", "cell", F.col("prediction").alias("p1"))
    after = forecast.predict(store.load_model(f"{run_name}/forest_dow"), test).select(
        "tract_geoid", "cell", F.col("prediction").alias("p2"))
    differ = before.join(after, ["tract_geoid", "cell"], "full").filter(~F.col("p1").eqNullSafe(F.col("p2")))
    out.append(("forest_dow", before.count(), after.count(), differ.limit(1).count() == 0))
    weights.unpersist()
    return spark.createDataFrame(out, "name string, rows_written bigint, rows_read bigint, identical boolean")


def hourly_regression(spark: SparkSession, root: str, train_years=(2015, 2017),
                      test_years=(2018, 2018)) -> DataFrame:
    """Hourly risk from tract id and epoch seconds with linear, forest and boosted models.

    The linear model reads every hour as it is. The trees are grown on the same hours, merged
    by ``forecast.merged_rows``; a leaf holds at least 0.4 % of the hours.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

    from riskgrid.functions.timeparse import epoch_seconds
    d = RiskData.of(spark, root)
    series = cube.hourly_series(d.incidents, d.areas, None, {"train": train_years, "test": test_years})
    frame = series.select("range", "tract_geoid", "datetime", F.col("risk").alias("label"),
                          F.col("tract_geoid").cast("double").alias("tract"),
                          epoch_seconds(F.col("datetime")).cast("double").alias("seconds"))
    train, test = (frame.filter(F.col("range") == name) for name in ("train", "test"))
    bins, merged = forecast.merged_rows(train, ["tract", "seconds"])
    # Every boosting step runs several jobs over these rows: few tasks keep them short.
    merged = merged.coalesce(spark.sparkContext.defaultParallelism).persist()
    plain = VectorAssembler(inputCols=["tract", "seconds"], outputCol="features")
    binned = VectorAssembler(inputCols=bins.getOutputCols(), outputCol="features")
    models = {
        "linear": ([plain], train, LinearRegression(regParam=0.0)),
        "forest": ([bins, binned], merged, RandomForestRegressor(
            numTrees=100, minWeightFractionPerNode=0.004, weightCol="weight", seed=forecast.SEED)),
        "boosted": ([bins, binned], merged, GBTRegressor(
            maxIter=50, maxDepth=2, stepSize=0.05, weightCol="weight", seed=forecast.SEED)),
    }
    out = None
    for name, (stages, rows, estimator) in models.items():
        model = estimator.fit(stages[-1].transform(rows))
        pred = PipelineModel([*stages, model]).transform(test).select(
            F.lit(name).alias("model"), "tract_geoid", "datetime", F.col("label").alias("actual"), "prediction")
        out = pred if out is None else out.unionByName(pred)
    merged.unpersist()
    return out


# ---------------------------------------------------------------------------
# Per-tract time-series models
# ---------------------------------------------------------------------------
def _monthly_series(d: RiskData, first_year: int = 2014, last_year: int = 2019) -> DataFrame:
    vec = cube.dense_vectors(d.incidents, d.areas, None, first_year, last_year - first_year + 1,
                             cube.grain_of("dow"))
    per_month = F.transform(F.sequence(F.lit(0), F.lit(12 * (last_year - first_year + 1) - 1)),
                            lambda m: F.aggregate(F.slice("values", m * 7 + 1, 7), F.lit(0.0), lambda a, v: a + v))
    return explode_rows(vec, ["tract_geoid"], per_month, "y", pos="t").select(
        "tract_geoid", F.col("t").cast("int"), "y")


def seasonal_arima_by_block(spark: SparkSession, root: str) -> DataFrame:
    """Per tract, the lowest-AIC seasonal ARIMA order over 0/1 orders and its coefficients.

    The search runs once; its result, with the orders that failed and why, is saved as
    ``seasonal_arima`` in the model store.
    """
    from riskgrid.operators import series
    store = ObjectStore.of(spark, root)
    store.save_frame("seasonal_arima", series.seasonal_arima_search(_monthly_series(RiskData.of(spark, root))))
    return store.load_frame("seasonal_arima").filter("error is null").drop("error")


def residual_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Residual moments, quartiles and autocorrelations of each tract's best fit."""
    from riskgrid.operators import series
    d = RiskData.of(spark, root)
    return series.residual_diagnostics(series.seasonal_arima_fitted(_monthly_series(d)))


def trend_season_by_block(spark: SparkSession, root: str, year: int = 2017) -> DataFrame:
    """Per tract: trend, daily and weekly seasonality fitted to one year of hourly risk,
    extended 8,784 hours ahead with 95% intervals."""
    from riskgrid.operators import series
    d = RiskData.of(spark, root)
    hourly = cube.hourly_series(d.incidents, d.areas, None, {"train": (year, year)})
    return series.trend_season(hourly.select("tract_geoid", F.col("datetime").alias("ds"), F.col("risk").alias("y")))


def spectral_similarity(spark: SparkSession, root: str, year_a: int = 2018, year_b: int = 2019) -> DataFrame:
    """Per tract: mean and deviation of the cross-spectrum of two years' hour-of-week risk."""
    from riskgrid.operators import series
    d = RiskData.of(spark, root)
    g = cube.grain_of("hour_of_week")
    a = cube.dense_vectors(d.incidents, d.areas, None, year_a, 1, g)
    b = cube.dense_vectors(d.incidents, d.areas, None, year_b, 1, g)
    return series.spectral_similarity(a, b)
