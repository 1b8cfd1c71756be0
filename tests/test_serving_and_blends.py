import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskgrid.operators import  serving


def test_trailing_window():
    assert serving.trailing_window(dt.date(2019, 5, 15)) == (2018, 4)
    assert serving.trailing_window(dt.date(2019, 1, 15)) == (2017, 12)


def test_pack_hex_example_and_round_trip(spark):
    df = spark.createDataFrame([(1, [1.0, 0.5])], "tract_geoid long, v array<double>")
    assert df.select(serving.pack_hex(F.col("v"))).first()[0] == "000000000000f03f000000000000e03f"
    values = [float(i) / 7 for i in range(serving.CELLS)]
    f = spark.createDataFrame([(5, 2019, 1, values), (6, 2019, 1, None)], "tract_geoid long, year int, month int, forecast array<double>")
    cells = serving.unpack_forecast(serving.pack_forecast(f))
    got = cells.orderBy("month_offset", "dow", "hour").collect()
    assert len(got) == serving.CELLS and [r["value"] for r in got] == values
    assert (got[-1]["month_offset"], got[-1]["dow"], got[-1]["hour"]) == (11, 6, 23)


def test_publish_updates_matching_rows_only(spark):
    areas = spark.createDataFrame([(1, [9.0], 2010, 1), (2, None, None, None)],
                                  "tract_geoid long, prediction array<double>, year int, month int")
    upd = spark.createDataFrame([(2, [1.0], 2020, 1), (3, [2.0], 2020, 1)],
                                "tract_geoid long, forecast array<double>, year int, month int")
    got = {r["tract_geoid"]: (r["prediction"], r["year"]) for r in serving.publish(areas, upd).collect()}
    assert got == {1: ([9.0], 2010), 2: ([1.0], 2020)}
    dup = upd.unionByName(upd)
    with pytest.raises(serving.DuplicateKeys):
        serving.publish(areas, dup)
