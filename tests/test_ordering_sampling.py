import pytest
from pyspark.sql import functions as F

from riskgrid.operators import sampling
from riskgrid.operators.ordering import positions


def test_positions_match_brute_force(spark):
    data = [(i % 3, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(data, "g int, v int, k int").repartition(7)
    got = {(r["g"], r["k"]): r["p"] for r in positions(df, [F.col("v"), F.col("k")], group="g", out="p").collect()}
    for g in range(3):
        rows = sorted((v, k) for gg, v, k in data if gg == g)
        for pos, (v, k) in enumerate(rows):
            assert got[(g, k)] == pos


def test_chronological_split_example(spark):
    df = spark.createDataFrame([(i, i * 1.0) for i in range(10)], "t int, v double")
    out = sampling.chronological_split(df, ["t"], 0.25)
    parts = {r["t"]: r["part"] for r in out.collect()}
    assert [parts[i] for i in range(10)] == ["training"] * 8 + ["validation"] * 2


def test_dense_index_and_samples(spark):
    keys = spark.createDataFrame([(k,) for k in (50, 10, 30, 10, None)], "k long")
    assert {r["k"]: r["position"] for r in sampling.dense_index(keys, "k").collect()} == {10: 0, 30: 1, 50: 2}
    cands = spark.createDataFrame([(k,) for k in range(40)], "k long")
    a = sampling.sample_keys(cands, "k", 5, seed=1).collect()
    b = sampling.sample_keys(cands, "k", 5, seed=1).collect()
    assert a == b and len({r["k"] for r in a}) == 5 and [r["draw"] for r in a] == [1, 2, 3, 4, 5]
    assert len(sampling.sample_keys(cands, "k", 100, seed=1).collect()) == 40
    w = sampling.sample_keys(cands, "k", 60, replace=True, seed=2).collect()
    assert len(w) == 60 and len({r["k"] for r in w}) < 60


def test_group_medians_match_a_plain_median(spark):
    import random
    import statistics

    from riskgrid.operators.profile import group_medians
    rng = random.Random(5)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 7), ("d", 40), ("e", 41)):
        rows += [(g, float(rng.randint(0, 5))) for _ in range(n)]  # many repeated values
    rows += [("b", None), ("f", None)]  # nulls are ignored; an all-null group has no median
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    got = {r["g"]: r["median"] for r in group_medians(df, "g", "v").collect()}
    want = {}
    for g in "abcde":
        want[g] = statistics.median([v for k, v in rows if k == g and v is not None])
    assert got == want
