"""Tree models on merged rows."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from riskgrid.operators import forecast


def test_a_tree_on_merged_rows_predicts_as_on_all_rows(spark):
    hours = spark.range(20_000).select(
        (F.col("id") % 8).cast("double").alias("tract"), (F.floor(F.col("id") / 8) % 25).cast("double").alias("seconds"))
    rows = hours.withColumn("label", F.when((F.col("tract") > 5) & (F.col("seconds") > 11), F.col("seconds")).otherwise(0.0))
    bins, merged = forecast.merged_rows(rows, ["tract", "seconds"])
    total = merged.agg(F.count("*"), F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first()
    assert total[0] < 20_000 and total[1] == 20_000 and total[2] == rows.agg(F.sum("label")).first()[0]

    def predicted(train, test, inputs, **weights):
        to_vector = VectorAssembler(inputCols=inputs, outputCol="features")
        model = DecisionTreeRegressor(maxDepth=4, **weights).fit(to_vector.transform(train))
        return {(r.tract, r.seconds): round(r.prediction, 9)
                for r in model.transform(to_vector.transform(test)).select("tract", "seconds", "prediction").distinct().collect()}

    want = predicted(rows, rows, ["tract", "seconds"])
    assert len(want) == 200 and len(set(want.values())) > 3
    assert predicted(merged, bins.transform(rows), bins.getOutputCols(), weightCol="weight") == want
