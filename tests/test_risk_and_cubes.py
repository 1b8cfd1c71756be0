import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskgrid.functions.timeparse import with_calendar_parts
from riskgrid.operators import cube, risk
from riskgrid.plans.context import RiskData

AREA_SCHEMA = "tract_geoid long, city_code string, population int"
INC_SCHEMA = "incident_id long, city_code string, tract_geoid long, severity int, ppo string, violence string, datetime timestamp_ntz"


def _incidents(spark, rows):
    return with_calendar_parts(spark.createDataFrame(rows, INC_SCHEMA))


def test_severity_risk_example(spark):
    areas = spark.createDataFrame([(1, "A", 1000), (2, "A", 0), (3, "B", 50)], AREA_SCHEMA)
    t = dt.datetime(2016, 3, 7, 10, 15)
    inc = _incidents(spark, [(1, "A", 1, 3, "PERSONAL", "VIOLENT", t), (2, "A", 1, 2, "OTHER", "NON_VIOLENT", t),
                             (3, "A", 2, 4, "OTHER", "NON_VIOLENT", t), (4, "B", 3, 1, "OTHER", "NON_VIOLENT", t)])
    rows = risk.severity_risk(inc, areas, "A", 2016, 2016).collect()
    assert len(rows) == 1 and rows[0]["risk"] == pytest.approx(0.005)
    assert (rows[0]["dow"], rows[0]["hour"], rows[0]["month"]) == (0, 10, 3)
    norm = risk.normalised_risk(inc, areas, "A", 2016, 2016, "dow").collect()
    assert norm[0]["value"] == pytest.approx(0.005 / 0.02)  # tract 3 holds 1/50 = 0.02
    rates = {(r["tract_geoid"], r["year"]): r["rate"] for r in risk.block_year_rate(inc, areas).collect()}
    assert rates[(1, 2016)] == pytest.approx(0.002) and rates[(1, 2015)] == 0 and (2, 2016) not in rates
    city = {(r["city_code"], r["year"]): r["rate"] for r in risk.city_year_rate(inc, areas).collect()}
    assert city[("A", 2016)] == pytest.approx(2 / 1000) and city[("A", 2017)] == 0


def test_relative_change(spark):
    areas = spark.createDataFrame([(1, "A", 1), (2, "A", 1), (3, "A", 1)], AREA_SCHEMA)
    rows = []
    k = 0
    for tract, (n_old, n_new) in {1: (4, 3), 2: (0, 1), 3: (0, 0)}.items():
        for year, n in ((2014, n_old), (2015, n_new)):
            for _ in range(n):
                k += 1
                rows.append((k, "A", tract, 1, "OTHER", "NON_VIOLENT", dt.datetime(year, 1, 1)))
    got = {r["tract_geoid"]: r["change"] for r in risk.relative_change(_incidents(spark, rows), areas, 2014, 2015).collect()}
    assert got[1] == pytest.approx(0.25) and got[2] == float("inf") and got[3] is None


def test_hourly_spine_and_cube_totals(spark):
    areas = spark.createDataFrame([(1, "A", 1), (2, "A", 10)], AREA_SCHEMA)
    inc = _incidents(spark, [(1, "A", 1, 1, "OTHER", "NON_VIOLENT", dt.datetime(2016, 5, 1, 10, 0)),
                             (2, "A", 1, 2, "OTHER", "NON_VIOLENT", dt.datetime(2016, 5, 1, 10, 30)),
                             (3, "A", 2, 3, "PERSONAL", "VIOLENT", dt.datetime(2016, 12, 31, 23, 59))])
    spine = cube.hourly_spine(inc, areas, "A", 2016, 2016)
    assert spine.filter("tract_geoid = 1").count() == 8784
    got = {r["datetime"]: r["risk"] for r in spine.filter("tract_geoid = 1").collect()}
    assert got[dt.datetime(2016, 5, 1, 10)] == pytest.approx(3.0) and got[dt.datetime(2016, 5, 1, 11)] == 0
    for grain in ("dow", "day", "hour", "hour_of_week", "dow_class", "hour_class"):
        c = cube.dense_cube(inc, areas, "A", 2016, 2016, grain)
        g = cube.grain_of(grain)
        assert c.count() == 2 * 12 * g.cells_per_month
        assert c.agg(F.sum("risk")).first()[0] == pytest.approx(3.0 + 0.3)


def test_history_target_shape(spark):
    areas = spark.createDataFrame([(1, "A", 1)], AREA_SCHEMA)
    inc = _incidents(spark, [(1, "A", 1, 2, "OTHER", "NON_VIOLENT", dt.datetime(2017, 1, 2, 5))])
    row = cube.history_target(inc, areas, "A", "dow", 2015).first()
    assert len(row["history"]) == 168 and len(row["target"]) == 84
    assert row["target"][0] == 2.0 and sum(row["history"]) == 0
    how = cube.history_target(inc, areas, "A", "hour_of_week", 2015).first()
    assert len(how["history"]) == 24 * 168 + 24 and how["history"][-24] == pytest.approx(12 * 2015 / 24000)
    with pytest.raises(ValueError):
        cube.history_target(inc, areas, "A", "dow", 2015, 2016)


def test_suppress_outliers_examples(spark):
    for zeros, kept in ((300, True), (1000, False)):
        df = spark.createDataFrame([(0.0,)] * zeros + [(1.0,)], "risk double")
        row = cube.suppress_outliers(df).filter("zeroed or risk > 0").collect()
        assert (len(row) == 1 and row[0]["risk"] == 1.0) if kept else (row[0]["risk"] == 0.0 and row[0]["zeroed"])


@pytest.mark.parametrize("grain", ["dow", "day", "hour_class"])
def test_zero_cells_are_counted_as_in_the_dense_cube(spark, small_dir, grain):
    d = RiskData.of(spark, small_dir)
    scope = (d.incidents, d.areas, "CB", 2015, 2017)
    dense = cube.dense_cube(*scope, grain).groupBy("tract_geoid").agg(
        F.count_if(F.col("risk") != 0).alias("nonzero"), F.count("*").alias("cells"))
    found = cube.nonzero_cells(*scope, grain)
    assert found.filter("empty != (nonzero = 0)").count() == 0
    assert sorted(found.drop("empty").collect()) == sorted(dense.collect())
    total = cube.sparsity(*scope, grain).first()
    assert (total.cells, total.positive) == tuple(dense.agg(F.sum("cells"), F.sum("nonzero")).first())
