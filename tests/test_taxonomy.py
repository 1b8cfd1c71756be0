from riskgrid.operators import taxonomy as X

OFFENCES = [  # (category, severity, ppo, violence, alias, listed_order)
    ("CRIMINAL SEXUAL ASSAULT", 3, "PERSONAL", "VIOLENT", "CRIM SEXUAL ASSAULT", 1),
    ("STALKING", 2, "PERSONAL", "NON_VIOLENT", "STALKING", 2),
    ("ARSON", 3, "PROPERTY", "VIOLENT", "ARSON", 3),
    ("ROBBERY", 3, "PROPERTY", "NON_VIOLENT", "ROBBERY", 4),
    ("OBSCENITY", 1, "PERSONAL", "NON_VIOLENT", "OBSCENITY", 5),
    ("THEFT", 2, "PROPERTY", "NON_VIOLENT", "STALKING", 6),
    ("OTHER OFFENSE", 1, "OTHER", "NON_VIOLENT", "OTHER OFFENSE", 7),
]
PREMISES = [  # (key1, key2, key3, locgroup, alias, listed_order)
    ("OUTDOOR", "PUBLIC", "STREET", "STREET", "SIDEWALK", 1),
    ("OUTDOOR", "PRIVATE", "NONCOMMERCIAL", "PERSONAL_VEHICLE", "AUTO", 2),
    ("INDOOR", "COMMERCIAL", "OFFICE", "OTHER", "OFFICE", 3),
    ("OTHER", "OTHER", "OTHER", "OTHER", "OTHER", 4),
]
OSCHEMA = "category string, severity int, ppo string, violence string, alias string, listed_order int"
PSCHEMA = "key1 string, key2 string, key3 string, locgroup string, alias string, listed_order int"


def _tax(spark):
    return X.Taxonomy(spark.createDataFrame(OFFENCES, OSCHEMA), spark.createDataFrame(PREMISES, PSCHEMA))


def test_offence_classification(spark):
    raw = spark.createDataFrame([("CRIM SEXUAL ASSAULT",), ("STALKING",), ("unknown",), (None,), ("ARSON",),
                                 ("ROBBERY",), ("OBSCENITY",), ("ARSON ",)], "raw string")
    got = {r["raw"]: (r["category"], r["severity"], r["ppo"], r["violence"])
           for r in _tax(spark).classify_offence(raw, "raw").collect()}
    assert got["CRIM SEXUAL ASSAULT"] == ("CRIMINAL SEXUAL ASSAULT", 3, "PERSONAL", "VIOLENT")
    assert got["STALKING"][0] == "THEFT"
    assert got["unknown"] == got[None] == got["ARSON "] == ("OTHER OFFENSE", 1, "OTHER", "NON_VIOLENT")
    assert got["ARSON"][2:] == ("PROPERTY", "VIOLENT")
    assert got["ROBBERY"][2:] == ("PROPERTY", "NON_VIOLENT")
    assert got["OBSCENITY"][2:] == ("PERSONAL", "NON_VIOLENT")


def test_premise_classification(spark):
    raw = spark.createDataFrame([("SIDEWALK",), ("AUTO",), ("OFFICE",), (None,), ("sidewalk",)], "raw string")
    got = {r["raw"]: (r["key3"], r["locgroup"]) for r in _tax(spark).classify_premise(raw, "raw").collect()}
    assert got == {"SIDEWALK": ("STREET", "STREET"), "AUTO": ("NONCOMMERCIAL", "PERSONAL_VEHICLE"),
                   "OFFICE": ("OFFICE", "OTHER"), None: ("OTHER", "OTHER"), "sidewalk": ("OTHER", "OTHER")}


def test_alias_table_reports_clash(spark):
    rows = {r["alias"]: r for r in X.alias_table(spark.createDataFrame(OFFENCES, OSCHEMA)).collect()}
    assert rows["STALKING"]["category"] == "THEFT" and rows["STALKING"]["clash"]
    assert rows["STALKING"]["overridden"] == ["STALKING"]
    assert not rows["ARSON"]["clash"] and rows["ARSON"]["overridden"] == []


def test_dimension_rows(spark):
    dims = X.dimension_rows(spark.createDataFrame(OFFENCES, OSCHEMA), spark.createDataFrame(PREMISES, PSCHEMA))
    kinds = sorted((r["kind"], r["name"]) for r in dims.collect())
    assert ("offence", "OTHER OFFENSE") in kinds and ("premise", "OTHER") in kinds
    assert len([k for k in kinds if k[0] == "offence"]) == 7  # seven distinct categories
