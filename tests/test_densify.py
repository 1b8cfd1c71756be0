"""densify: sparse sorted entries to a filled array, checked against a plain loop."""

import random

from pyspark.sql import functions as F

from riskgrid.operators.util import densify, sorted_entries


def _expected(entries, width, fill):
    out = [fill] * width
    for i, v in entries:
        out[i] = v
    return out


def test_densify_matches_loop(spark):
    rng = random.Random(7)
    width = 50
    rows, want = [], {}
    for key in range(30):
        k = rng.choice([0, 1, 2, 5, width])  # includes empty and completely full keys
        idx = sorted(rng.sample(range(width), k))
        if key == 3:
            idx = [0, width - 1]  # first and last positions
        entries = [(i, float(rng.randint(1, 9))) for i in idx]
        want[key] = entries
        rows += [(key, i, v) for i, v in entries]
    df = spark.createDataFrame(rows, "k int, i int, v double") if rows else None
    per_key = sorted_entries(df, "k", "i", "v")
    keys = spark.createDataFrame([(k,) for k in want], "k int")
    joined = keys.join(per_key, "k", "left")
    for fill in (0.0, None):
        got = {r["k"]: r["d"] for r in joined.select("k", densify(F.col("_e"), width, fill=fill).alias("d")).collect()}
        for key, entries in want.items():
            assert got[key] == _expected(entries, width, fill), key


def test_densify_of_null_entries_is_all_fill(spark):
    df = spark.createDataFrame([(1,)], "k int").withColumn(
        "_e", F.lit(None).cast("array<struct<_i:int,_v:double>>"))
    assert df.select(densify(F.col("_e"), 4).alias("d")).first()["d"] == [0.0] * 4


def test_explode_rows_matches_inner_explode(spark):
    from riskgrid.operators.util import explode_rows
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, []), (3, None), (4, [5.0])], "k int, a array<double>")
    got = sorted(tuple(r) for r in explode_rows(df, ["k"], F.col("a"), "v", pos="i").collect())
    want = sorted(tuple(r) for r in df.select("k", F.posexplode("a").alias("i", "v")).collect())
    assert got == want == [(1, 0, 1.0), (1, 1, 2.0), (4, 0, 5.0)]
    assert sorted(tuple(r) for r in explode_rows(df, ["k"], F.col("a"), "v").collect()) == [(1, 1.0), (1, 2.0), (4, 5.0)]


def test_broadcast_hint_respects_rows_and_byte_budget(spark):
    from riskgrid.operators.util import MAX_BROADCAST_BYTES, broadcast_if_small
    df = spark.range(10)
    hinted = lambda d: "strategy=broadcast" in d._jdf.queryExecution().analyzed().toString()
    assert hinted(broadcast_if_small(df))
    assert not hinted(broadcast_if_small(df, max_rows=9))
    assert hinted(broadcast_if_small(df, row_bytes=MAX_BROADCAST_BYTES // 10))
    assert not hinted(broadcast_if_small(df, row_bytes=MAX_BROADCAST_BYTES // 9))
