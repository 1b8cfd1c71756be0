from pyspark.sql import functions as F

from riskgrid.functions import rules as R
from riskgrid.functions.text import address_prefix, pad_block_code


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_severity_by_type_cases(spark):
    rows = [("BATTERY", "AGGRAVATED"), ("BATTERY", "AGGRAVATED DOMESTIC"), ("THEFT", "POCKET-PICKING"),
            ("THEFT", "FROM BUILDING"), ("RITUALISM", "ANY"), ("THEFT ", "POCKET-PICKING"),
            ("theft", "POCKET-PICKING"), ("HOMICIDE", "FIRST DEGREE"), ("OTHER OFFENSE", "VOILENT OFFENDER")]
    got = _one(spark, rows, "t string, d string", R.severity_by_type(F.col("t"), F.col("d")))
    assert got == [100, 50, 50, 20, None, None, None, 100, 100]


def test_severity_by_text_cases(spark):
    rows = [("VEHICLE - STOLEN",), ("BURGLARY FROM VEHICLE",), ("THEFT, PERSON",),
            ("ASSAULT WITH DEADLY WEAPON",), ("OTHER ASSAULT",), ("UNHEARD OF",),
            ("VEHICLE, THROWING OBJECT AT",), ("VEHICLE PARKED",), ("DOCUMENT WORTHLESS ($200 & UNDER)",)]
    df = spark.createDataFrame(rows, "d string")
    got = df.select(R.severity_by_text(F.col("d")), R.matched_rule(F.col("d"), R.SEVERITY_BY_TEXT).isNull()).collect()
    assert [r[0] for r in got] == [50, 20, 100, 50, 100, 20, 100, 20, 20]
    # 'VEHICLE PARKED' falls through every rule; so does 'UNHEARD OF'
    assert [r[1] for r in got] == [False, False, False, False, False, True, False, True, False]


def test_premise_category_cases(spark):
    rows = [("PARKING LOT",), ("WAREHOUSE",), (None,), ("SIDEWALK",), ("APARTMENT",), ("APARTMENT HALL",),
            ("CTA TRAIN",), ("SOMEWHERE",)]
    got = _one(spark, rows, "p string", R.premise_category(F.col("p")))
    assert got == ["OUTDOOR_PUBLIC_OPENSPACE", "INDOOR_RESIDENTIAL_HOME", "OTHER", "OUTDOOR_PUBLIC_SIDEWALK",
                   "INDOOR_RESIDENTIAL_APT", "OTHER", "OUTDOOR_PUBLIC_TRANSIT", "OTHER"]


def test_address_prefix_and_padding(spark):
    rows = [("043XX S ELM ST",), ("0000X W OAK ST",), ("ELM ST",), ("  001xx n birch rd ",), ("X MAIN",),
            ("12XXX ST",)]
    got = _one(spark, rows, "a string", address_prefix(F.col("a")))
    assert got == ["043", "0000", None, None, "", None]
    pads = _one(spark, [("1001",), ("101",), ("11",)], "c string", pad_block_code(F.col("c")))
    assert pads == ["01001", "00101", "0011"]
