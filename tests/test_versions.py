"""Latest version per record: the latest stamp wins, ties resolve the same way every time."""

import datetime as dt

from riskgrid.plans import ingest
from riskgrid.sources.tables import RAW_SCHEMAS


def _typed(spark, rows):
    full = [(rid, None, d, None, None, p, None, loc, None, None, None, None, lat, lon, upd)
            for rid, d, p, loc, lat, lon, upd in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["typed_feed"])


def test_latest_typed_version_and_ties(spark):
    t1, t2 = dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1)
    rows = [
        (1, "01/01/2019 10:00:00 AM", "THEFT", "STREET", 41.7, -87.7, t1),
        (1, "01/02/2019 10:00:00 AM", "ROBBERY", "STREET", 41.7, -87.7, t2),   # later stamp wins
        (2, "01/03/2019 10:00:00 AM", "BATTERY", None, 41.7, -87.7, t2),
        (2, "01/03/2019 10:00:00 AM", "BATTERY", "SIDEWALK", 41.7, -87.7, t2),  # tie: a value beats null
        (3, "01/04/2019 10:00:00 AM", "ARSON", "ALLEY", 41.7, -87.7, t1),
        (3, "01/04/2019 10:00:00 AM", "ASSAULT", "ALLEY", 41.7, -87.7, t1),     # tie: larger value wins
        (4, "01/05/2019 10:00:00 AM", "THEFT", "STREET", 41.7, -87.7, t1),
        (4, "01/05/2019 10:00:00 AM", "THEFT", "STREET", 41.7, -87.7, t1),      # exact repeat
    ]
    want = {1: "ROBBERY", 2: "SIDEWALK", 3: "ASSAULT", 4: "THEFT"}
    for order in (rows, rows[::-1]):
        for parts in (1, 3):
            df = _typed(spark, order).repartition(parts)
            got = {r["record_id"]: r for r in ingest.latest_typed_versions(df).collect()}
            assert sorted(got) == [1, 2, 3, 4]
            assert got[1]["primary_type"] == want[1]
            assert got[2]["location_description"] == want[2]
            assert got[3]["primary_type"] == want[3]
            assert got[4]["primary_type"] == want[4]


def test_versions_are_shuffled_before_they_are_sorted(spark):
    df = _typed(spark, [(1, "01/01/2019 10:00:00 AM", "THEFT", "STREET", 41.7, -87.7, dt.datetime(2019, 1, 1))])
    plan = ingest.latest_typed_versions(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(record_id") == 1
    assert "Sort" not in plan.split("Exchange hashpartitioning(record_id")[1]
