"""Year-ahead forecasters on the pooled cell frame, with MLlib estimators.

Every forecaster trains on the training window's cells (history 2 years,
target the third) and predicts the test window's cells. Predictions are
returned unscaled, one row per test tract and target cell.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.operators.features import SCALE, cell_rows, features_of, with_cell_means
from riskgrid.operators.util import scalar

SEED = 42
# Forest size and depth per grain.
FOREST_SETTINGS = {"dow": (100, 5), "hour": (120, 4), "day": (120, 4), "hour_of_week": (100, 5),
                   "dow_class": (100, 3), "hour_class": (100, 3)}
LINEAR_MODELS = ("linear", "ridge", "lasso", "elastic_net", "robust")
MODEL_NAMES = ("forest", "boosted", "linear", "ridge", "lasso", "elastic_net", "robust", "tree")
ALPHA, L1_RATIO = 1.0, 0.5


def estimator(name: str, grain: str, train: DataFrame | None = None, seed: int = SEED,
              label: str = "label"):
    """The MLlib regressor for model ``name``.

    Penalised linear models express their penalties on MLlib's scale: with
    unstandardised features, an L1 weight a*r stays a*r and an L2 weight
    a*(1 - r) is multiplied by the label's population deviation; ridge's
    sum-of-squares objective becomes regParam = a * sigma_y / n.
    """
    if name == "forest":
        trees, depth = FOREST_SETTINGS[grain]
        # Hour-of-week cells are nearly all zero: small leaves and like trees would learn single incidents.
        leaf, features = (50, "onethird") if grain == "hour_of_week" else (1, "all")
        return RandomForestRegressor(numTrees=trees, maxDepth=depth, featureSubsetStrategy=features,
                                     minInstancesPerNode=leaf, seed=seed, labelCol=label)
    if name == "boosted":
        return GBTRegressor(seed=seed, labelCol=label)
    if name == "tree":
        return DecisionTreeRegressor(maxDepth=30, seed=seed, labelCol=label)
    if name == "robust":
        return LinearRegression(loss="huber", epsilon=1.35, regParam=0.0, labelCol=label)
    if name == "linear":
        return LinearRegression(regParam=0.0, solver="normal", labelCol=label)
    if name in ("ridge", "lasso", "elastic_net"):
        stats = train.agg(F.stddev_pop(label).alias("s"), F.count(F.lit(1)).alias("n")).first()
        sigma = float(stats["s"] or 0.0) or 1.0
        n = int(stats["n"] or 1)
        if name == "ridge":
            return LinearRegression(regParam=ALPHA * sigma / n, elasticNetParam=0.0,
                                    standardization=False, labelCol=label)
        ratio = 1.0 if name == "lasso" else L1_RATIO
        l1, l2 = ALPHA * ratio, ALPHA * (1 - ratio) * sigma
        return LinearRegression(regParam=l1 + l2, elasticNetParam=l1 / (l1 + l2),
                                standardization=False, labelCol=label)
    raise ValueError(f"unknown model {name!r}")


def assembler(grain: str) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features_of(grain)), outputCol="features", handleInvalid="keep")


def frames(train_rows: DataFrame, test_rows: DataFrame, grain: str) -> tuple[DataFrame, DataFrame]:
    """Cell frames of the training and test windows, with cell means attached."""
    train, test = with_cell_means(cell_rows(train_rows, grain), cell_rows(test_rows, grain))
    return train.persist(), test.persist()


ROWS_PER_FIT_TASK = 1_000_000


def in_few_tasks(rows: DataFrame) -> DataFrame:
    """``rows`` in about one partition per core, with more only where they would pass ``ROWS_PER_FIT_TASK`` rows.

    A fit reads its rows in many passes. In each, every partition sends the statistics of all
    nodes that are being split, however few rows it has.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, -(-rows.count() // ROWS_PER_FIT_TASK)))


def fit(name: str, grain: str, train: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit model ``name`` on a training cell frame, best a persisted one."""
    train = in_few_tasks(train)
    return Pipeline(stages=[assembler(grain), estimator(name, grain, train, seed)]).fit(train)


def predict(model: PipelineModel, cells: DataFrame, clamp: bool = False) -> DataFrame:
    """(tract_geoid, cell, actual, prediction), unscaled; ``clamp`` floors at 0."""
    out = model.transform(cells)
    pred = F.col("prediction") / SCALE
    if clamp:
        pred = F.greatest(pred, F.lit(0.0))
    return out.select("tract_geoid", "cell", (F.col("label") / SCALE).alias("actual"), pred.alias("prediction"))


def forecast(name: str, grain: str, train_rows: DataFrame, test_rows: DataFrame,
             seed: int = SEED) -> tuple[DataFrame, PipelineModel]:
    """Fit on the training window and predict every test cell."""
    train, test = frames(train_rows, test_rows, grain)
    model = fit(name, grain, train, seed)
    return predict(model, test), model


# ---------------------------------------------------------------------------
# Long frames with few features
# ---------------------------------------------------------------------------
TREE_BINS = 32  # MLlib's trees split a feature at no more places than these bins have edges
BAGGING_UNITS = 128


def merged_rows(rows: DataFrame, features: list[str], label: str = "label") -> tuple[Bucketizer, DataFrame]:
    """``rows`` for tree models: the binning of ``features``, and one row per bins and label with its ``weight``.

    A tree sees only a row's bins, so like rows count as one with their number as weight.
    A forest draws whole rows for each tree; to keep its draws even, the like rows are
    merged into up to ``BAGGING_UNITS`` rows instead of one.
    """
    names = [f"{f}_bin" for f in features]
    bins = QuantileDiscretizer(numBucketsArray=[TREE_BINS] * len(features), inputCols=features, outputCols=names).fit(rows)
    unit = F.pmod(F.xxhash64(*features), F.lit(BAGGING_UNITS))
    return bins, (bins.transform(rows).groupBy(*names, label, unit.alias("_unit"))
                  .agg(F.count(F.lit(1)).cast("double").alias("weight")).drop("_unit"))


# ---------------------------------------------------------------------------
# Occurrence
# ---------------------------------------------------------------------------
def occurrence(grain: str, train: DataFrame, test: DataFrame, seed: int = SEED, trees: int = 100):
    """Random-forest occurrence classifier on cells; cells never positive in any
    training target are predicted 0, as a per-cell classifier trained on all-zero
    labels would. Returns rows (tract_geoid, cell, actual, predicted, probability)."""
    train = train.withColumn("occ", (F.col("label") != 0).cast("double"))
    never = F.broadcast(train.groupBy("cell").agg(F.max("occ").alias("_any")))
    clf = RandomForestClassifier(numTrees=trees, maxDepth=5, seed=seed, labelCol="occ")
    model = Pipeline(stages=[assembler(grain), clf]).fit(train)
    out = model.transform(test).join(never, "cell", "left")
    p1 = vector_to_array("probability")[1]
    allowed = F.coalesce(F.col("_any"), F.lit(0.0)) > 0
    return out.select(
        "tract_geoid", "cell", (F.col("label") != 0).cast("int").alias("actual"),
        F.when(allowed, F.col("prediction")).otherwise(0.0).cast("int").alias("predicted"),
        F.when(allowed, p1).otherwise(0.0).alias("probability")), model


def two_stage(grain: str, train: DataFrame, test: DataFrame, seed: int = SEED) -> DataFrame:
    """Occurrence first; a forest trained on positive training cells predicts the rest.
    Cells predicted not to occur get exactly 0."""
    occ, _ = occurrence(grain, train, test, seed)
    positive = train.filter(F.col("label") > 0)
    reg = fit("forest", grain, positive, seed)
    pred = predict(reg, test)
    return pred.join(occ.select("tract_geoid", "cell", "predicted"), ["tract_geoid", "cell"]).select(
        "tract_geoid", "cell", "actual",
        F.when(F.col("predicted") == 1, F.col("prediction")).otherwise(F.lit(0.0)).alias("prediction"))


def feature_ranking(model: PipelineModel) -> list[tuple[str, float, int]]:
    """(feature, importance, rank) of a fitted forest or linear pipeline."""
    est = model.stages[-1]
    if hasattr(est, "featureImportances"):
        values = est.featureImportances.toArray().tolist()
    else:
        values = [abs(v) for v in est.coefficients.toArray().tolist()]
    ranked = sorted(zip(model.stages[0].getInputCols(), values), key=lambda t: (-t[1], t[0]))
    return [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)]


def mean_squared(df: DataFrame, actual: str = "actual", prediction: str = "prediction") -> float:
    return scalar(df.agg(F.avg((F.col(actual) - F.col(prediction)) ** 2).alias("m")), "m")
