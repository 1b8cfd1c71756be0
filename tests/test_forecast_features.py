"""Features that must not know what they predict, and neighbours for outlying tracts."""

import pytest

from riskgrid.operators.features import with_cell_means


def test_cell_mean_leaves_out_the_own_label(spark):
    train = spark.createDataFrame([(1, 0, 3.0), (2, 0, 5.0), (3, 0, 10.0), (1, 1, 7.0)],
                                  "tract_geoid long, cell int, label double")
    test = spark.createDataFrame([(9, 0, 100.0), (9, 1, None), (9, 2, 1.0)], "tract_geoid long, cell int, label double")
    with_train, with_test = with_cell_means(train, test)
    assert {(r.tract_geoid, r.cell): r.cell_mean for r in with_train.collect()} == {
        (1, 0): 7.5, (2, 0): 6.5, (3, 0): 4.0, (1, 1): 0.0}
    assert {r.cell: r.cell_mean for r in with_test.collect()} == {0: pytest.approx(6.0), 1: 7.0, 2: 0.0}
