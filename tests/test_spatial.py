import random

from pyspark.sql import functions as F

from riskgrid.operators.spatial import AreaIndex, locate_points, strictly_contains

SQUARE_WITH_HOLE = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
                     [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]]
HOLE_FILLER = [[[[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]]
SHAPE = "array<array<array<array<double>>>>"


def _areas(spark, shapes):
    return spark.createDataFrame([("C", i, s) for i, s in shapes], f"city_code string, tract_geoid long, shape {SHAPE}")


def test_square_with_hole(spark):
    areas = _areas(spark, [(7, SQUARE_WITH_HOLE)])
    pts = spark.createDataFrame([(1, "C", 3.0, 3.0), (2, "C", 1.5, 1.5), (3, "C", 0.0, 2.0), (4, "C", 5.0, 5.0),
                                 (5, "C", 1.0, 1.5), (6, "C", None, 1.0), (7, "D", 3.0, 3.0)],
                                "id int, city_code string, x double, y double")
    got = {r["id"]: r["tract_geoid"] for r in locate_points(pts, areas).collect()}
    assert got == {1: 7, 2: None, 3: None, 4: None, 5: None, 6: None, 7: None}


def test_hole_filled_by_other_area_and_lowest_id(spark):
    areas = _areas(spark, [(7, SQUARE_WITH_HOLE), (9, HOLE_FILLER), (3, HOLE_FILLER)])
    pts = spark.createDataFrame([(1, "C", 1.5, 1.5), (2, "C", 3.0, 0.5)], "id int, city_code string, x double, y double")
    got = {r["id"]: r["tract_geoid"] for r in locate_points(pts, areas).collect()}
    assert got == {1: 3, 2: 7}
    index = AreaIndex(areas)
    multi = sorted(r["tract_geoid"] for r in index.matches(pts).filter("id = 1").collect())
    assert multi == [3, 9]


def _brute(px, py, shape):
    def inside(ring):
        c = False
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                c = not c
        return c

    def on(ring):
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1) == 0 and min(x1, x2) <= px <= max(x1, x2) \
                    and min(y1, y2) <= py <= max(y1, y2):
                return True
        return False
    for poly in shape:
        if inside(poly[0]) and not on(poly[0]) and not any(inside(h) or on(h) for h in poly[1:]):
            return True
    return False


def test_grid_join_equals_brute_force(spark):
    rnd = random.Random(3)
    shapes = []
    for i in range(12):
        cx, cy = rnd.uniform(0, 10), rnd.uniform(0, 10)
        ring = [[cx + rnd.uniform(0.5, 3) * c, cy + rnd.uniform(0.5, 3) * s]
                for c, s in ((1, 0), (0.7, 0.7), (0, 1), (-0.7, 0.7), (-1, 0), (-0.7, -0.7), (0, -1), (0.7, -0.7))]
        ring.append(ring[0])
        shapes.append((100 + i, [[ring]]))
    areas = _areas(spark, shapes)
    pts = [(k, "C", round(rnd.uniform(-1, 12), 2), round(rnd.uniform(-1, 12), 2)) for k in range(600)]
    pts += [(1000, "C", shapes[0][1][0][0][0][0], shapes[0][1][0][0][0][1])]  # a vertex: never contained
    df = spark.createDataFrame(pts, "id int, city_code string, x double, y double")
    got = {r["id"]: r["tract_geoid"] for r in locate_points(df, areas, cell_size=0.7).collect()}
    for k, _, x, y in pts:
        want = min((i for i, s in shapes if _brute(x, y, s)), default=None)
        assert got[k] == want, (k, x, y)


def test_strictly_contains_column(spark):
    df = spark.createDataFrame([(SQUARE_WITH_HOLE, 3.0, 3.0), (SQUARE_WITH_HOLE, 4.0, 2.0)], f"s {SHAPE}, x double, y double")
    assert [r[0] for r in df.select(strictly_contains(F.col("s"), F.col("x"), F.col("y"))).collect()] == [True, False]


def test_grid_join_on_cell_borders_equals_brute_force(spark):
    # Shapes and points on an integer lattice with cell side 1: edges, vertices and
    # points all lie on cell borders, where per-cell edge pruning could go wrong.
    outer = [[0.0, 0.0], [6.0, 0.0], [6.0, 5.0], [3.0, 7.0], [0.0, 5.0], [0.0, 0.0]]
    hole = [[2.0, 2.0], [4.0, 2.0], [4.0, 4.0], [2.0, 4.0], [2.0, 2.0]]
    diamond = [[3.0, 1.0], [5.0, 3.0], [3.0, 5.0], [1.0, 3.0], [3.0, 1.0]]
    shapes = [(1, [[outer, hole]]), (2, [[diamond]]), (3, [[[[6.0, 0.0], [9.0, 0.0], [9.0, 3.0], [6.0, 3.0], [6.0, 0.0]]]])]
    areas = _areas(spark, shapes)
    pts = [(i * 100 + j, "C", i / 2, j / 2) for i in range(-1, 20) for j in range(-1, 16)]
    df = spark.createDataFrame(pts, "id int, city_code string, x double, y double")
    got = {r["id"]: r["tract_geoid"] for r in locate_points(df, areas, cell_size=1.0).collect()}
    for k, _, x, y in pts:
        want = min((i for i, s in shapes if _brute(x, y, s)), default=None)
        assert got[k] == want, (k, x, y)


def test_index_past_the_broadcast_bound_joins_by_shuffle(spark):
    shapes = [(1, SQUARE_WITH_HOLE), (2, HOLE_FILLER)]
    areas = _areas(spark, shapes)
    pts = spark.createDataFrame([(1, "C", 3.0, 3.0), (2, "C", 1.5, 1.5), (3, "C", 9.0, 9.0)],
                                "id int, city_code string, x double, y double")
    small = AreaIndex(areas, cell_size=1.0)
    large = AreaIndex(areas, cell_size=1.0, max_broadcast_edges=1)
    # Past the bound the index carries no broadcast hint (Spark may still broadcast
    # it by its own measured-size threshold).
    hinted = lambda index: "strategy=broadcast" in index.cells._jdf.queryExecution().analyzed().toString()
    assert hinted(small) and not hinted(large)
    for index in (small, large):
        assert {r["id"]: r["tract_geoid"] for r in index.locate(pts).collect()} == {1: 1, 2: 2, 3: None}


def test_cells_inside_an_area_carry_no_edges(spark):
    """A square with a hole: the grid tells inner, outer and border cells apart."""
    square, hole = ([[a, a], [b, a], [b, b], [a, b], [a, a]] for a, b in ((0.0, 10.0), (4.0, 6.0)))
    areas = spark.createDataFrame([(1, "A", [[square, hole]])],
                                  "tract_geoid long, city_code string, shape array<array<array<array<double>>>>")
    index = AreaIndex(areas, cell_size=1.0)
    cells = {(r["_cx"], r["_cy"]): r["_cands"][0] for r in index.cells.collect()}
    assert cells[2, 2].whole and not cells[2, 2].edges
    assert not cells[0, 5].whole and cells[0, 5].edges
    assert all(not cells[c].whole for c in [(3, 4), (4, 4), (6, 5)])
    assert sum(c.whole for c in cells.values()) == 8 * 8 - 4 * 4


def test_parts_far_apart_do_not_coarsen_the_grid(spark):
    """One area has two small parts at opposite ends of the map: the grid stays as fine as for the others."""
    def square(x, y, side=1.0):
        return [[[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]]
    shapes = [(i, [square(float(i), 0.0)]) for i in range(1, 9)] + [(9, [square(0.0, 5.0), square(900.0, 5.0), square(0.5, 5.5)])]
    index = AreaIndex(_areas(spark, shapes))
    assert index.cell_size == 1 / 8
    cells = index.cells.collect()
    assert len(cells) < 1500 and all(len({c["id"] for c in r["_cands"]}) == len(r["_cands"]) for r in cells)
    pts = spark.createDataFrame([(1, "C", 0.3, 5.3), (2, "C", 900.3, 5.3), (3, "C", 450.0, 5.3), (4, "C", 1.4, 6.2), (5, "C", 3.5, 0.5)],
                                "id int, city_code string, x double, y double")
    assert {r["id"]: r["tract_geoid"] for r in index.locate(pts).collect()} == {1: 9, 2: 9, 3: None, 4: 9, 5: 3}


def test_many_areas_still_fit_a_grid_for_broadcast(spark, monkeypatch):
    monkeypatch.setattr("riskgrid.operators.spatial.MAX_CELLS", 400)
    shapes = [(10 * i + j, [[[[i + a, j + b] for a, b in ((0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0))]]])
              for i in range(10) for j in range(10)]
    index = AreaIndex(_areas(spark, shapes))
    assert index.cells.count() <= 400
    pts = spark.createDataFrame([(10 * i + j, "C", i + 0.3, j + 0.7) for i in range(10) for j in range(10)],
                                "id int, city_code string, x double, y double")
    assert all(r["id"] == r["tract_geoid"] for r in index.locate(pts).collect())
