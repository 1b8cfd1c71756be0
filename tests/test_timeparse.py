import datetime as dt

from pyspark.sql import functions as F

from riskgrid.functions.timeparse import (
    calendar_parts, epoch_seconds, parse_date_hhmm, parse_typed_datetime, parse_us_date,
)


def test_typed_datetime(spark):
    rows = [("01/01/2014 05:54:00 PM",), ("01/01/2014 12:05:00 AM",), ("12/31/2019 12:00:00 PM",),
            ("",), ("2017-05-03T10:00:00",), ("02/30/2018 01:00:00 AM",), (None,), ("13/01/2018 01:00:00 AM",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_typed_datetime(F.col("s"))).collect()]
    assert got[:3] == [dt.datetime(2014, 1, 1, 17, 54), dt.datetime(2014, 1, 1, 0, 5), dt.datetime(2019, 12, 31, 12)]
    assert got[3:] == [None] * 5


def test_date_plus_hhmm_and_parts(spark):
    rows = [("01/01/2018", 45), ("01/01/2018", 2359), ("01/01/2018", 2400), ("01/01/2018", 1260),
            ("02/29/2016", 1200), ("02/29/2017", 1200)]
    df = spark.createDataFrame(rows, "d string, t int").select(parse_date_hhmm(F.col("d"), F.col("t")).alias("ts"))
    parts = calendar_parts(F.col("ts"))
    got = df.select("ts", parts["hour"], parts["dow"], parts["day"], parts["days_in_month"]).collect()
    assert got[0][0] == dt.datetime(2018, 1, 1, 0, 45) and got[0][1] == 0 and got[0][2] == 0
    assert got[1][0] == dt.datetime(2018, 1, 1, 23, 59)
    assert got[2][0] is None and got[3][0] is None
    assert got[4][0] == dt.datetime(2016, 2, 29, 12) and got[4][4] == 29 and got[4][3] == 28
    assert got[5][0] is None


def test_us_date_and_epoch(spark):
    df = spark.createDataFrame([("04/30/2019",), ("4/30/2019",)], "d string")
    assert [r[0] for r in df.select(parse_us_date(F.col("d"))).collect()] == [dt.date(2019, 4, 30), None]
    ts = spark.createDataFrame([(dt.datetime(1970, 1, 2, 1, 0, 1),)], "t timestamp_ntz")
    assert ts.select(epoch_seconds(F.col("t"))).first()[0] == 86400 + 3601
