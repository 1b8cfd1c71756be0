import pytest
from pyspark.sql import functions as F

from riskgrid.functions import geometry as G


def test_geojson_polygon_and_multipolygon(spark):
    rows = [("Polygon", "[[[0, 0], [1, 0], [1, 1], [0, 0]], [[0.2, 0.1], [0.5, 0.1], [0.5, 0.2], [0.2, 0.1]]]"),
            ("MultiPolygon", "[[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]")]
    df = spark.createDataFrame(rows, "t string, c string").select(
        G.geojson_multipolygon(F.col("t"), F.col("c")).alias("s"))
    df = df.select("s", F.size("s").alias("n"), G.hole_count(F.col("s")).alias("h"), *G.bounding_box(F.col("s")).values())
    a, b = df.collect()
    assert (a["n"], a["h"], b["n"], b["h"]) == (1, 1, 2, 0)
    assert list(b)[3:] == [0.0, 6.0, 0.0, 6.0]


def test_wkt_round_trip(spark):
    wkt = "MULTIPOLYGON (((1 2, 3 4, 5 6, 1 2), (1.5 2, 2 2.5, 1.5 2)), ((-87.8 41.7, -87.79 41.7, -87.8 41.71, -87.8 41.7)))"
    df = spark.createDataFrame([(wkt,)], "w string").select(G.wkt_multipolygon(F.col("w")).alias("s"))
    shape = df.first()["s"]
    assert shape[0][1] == [[1.5, 2.0], [2.0, 2.5], [1.5, 2.0]]
    back = df.select(G.wkt_multipolygon(G.multipolygon_wkt(F.col("s"))).alias("s2")).first()["s2"]
    assert back == shape


def test_reprojection_origin(spark):
    df = spark.createDataFrame([([[[[6561666.667, 1640416.667]]]],)], "s array<array<array<array<double>>>>")
    lon, lat = df.select(G.reproject_shape(F.col("s")).alias("p")).first()["p"][0][0][0]
    assert lon == pytest.approx(-118.0, abs=1e-7)
    assert lat == pytest.approx(33.5, abs=1e-7)


def test_close_rings(spark):
    df = spark.createDataFrame([([[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0]]]],)], "s array<array<array<array<double>>>>")
    ring = df.select(G.close_rings(F.col("s")).alias("c")).first()["c"][0][0]
    assert ring[-1] == ring[0] and len(ring) == 4
