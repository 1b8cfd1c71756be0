"""Point-in-polygon location as a grid equi-join.

Spark has no spatial join, and a plain theta join plans a nested loop. The
bounding box of each of an area's polygons is cut into square grid cells, so that
parts which lie far apart cost no more than parts side by side; each point falls in exactly
one cell; points and cells meet in an equi-join on (group, cell_x, cell_y).
Per cell, candidate areas are held as one array sorted by area id, so the join
yields exactly one row per point, and the exact test picks the lowest id that
strictly contains the point. The candidate table is broadcast when its size
allows, so the (large, possibly skewed) point side is never shuffled; past the
bound it becomes a shuffle join that adaptive execution splits on hot cells.

Containment is even-odd ray casting over every ring, without division: a
point is inside an outline when it crosses an odd number of its edges, not on
any of them, and not inside or on any of the polygon's holes. Edges are built
once per area, and each cell keeps only the edges that can matter to a point
in it: those overlapping the cell's row band and not wholly to its left (the
ray runs to the right). The test per point therefore reads a few edges
instead of every vertex of every candidate. A cell that no edge of an area touches
lies inside or outside it whole: inside, its points need no test, and outside the
area is no candidate there. Cells are a fraction of an area, so most are of that kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.functions.geometry import bounding_box
from riskgrid.operators.util import broadcast_if_small, explode_rows

# Candidate cells above this count, or edges (4 doubles each) above this total,
# are joined by shuffle instead of broadcast.
MAX_BROADCAST_CELLS = 1_000_000
MAX_BROADCAST_EDGES = 4_000_000
# Upper bound on grid cells per polygon; larger polygons get a coarser grid.
MAX_CELLS_PER_POLYGON = 4096
# Grid cells along the side of a median polygon.
CELLS_PER_SIDE = 8
# With many areas the grid gets coarser, so that it has about this many cells and can be broadcast.
MAX_CELLS = MAX_BROADCAST_CELLS // 2


def _edges(ring: Column) -> Column:
    n = F.size(ring)
    return F.zip_with(
        F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1),
        lambda a, b: F.struct(a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")),
    )


def _crosses(e, px: Column, py: Column) -> Column:
    d = (e["x2"] - e["x1"]) * (py - e["y1"]) - (px - e["x1"]) * (e["y2"] - e["y1"])
    straddles = (e["y1"] > py) != (e["y2"] > py)
    return straddles & (d * (e["y2"] - e["y1"]) > 0)


def _on_edge(e, px: Column, py: Column) -> Column:
    d = (e["x2"] - e["x1"]) * (py - e["y1"]) - (px - e["x1"]) * (e["y2"] - e["y1"])
    return ((d == 0) & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
            & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))


def _count_crossings(edges: Column, px: Column, py: Column) -> Column:
    return F.aggregate(edges, F.lit(0), lambda n, e: n + F.when(_crosses(e, px, py), 1).otherwise(0))


def _inside_edges(edges: Column, px: Column, py: Column) -> Column:
    return _count_crossings(edges, px, py) % 2 == 1


def _on_edges(edges: Column, px: Column, py: Column) -> Column:
    return F.exists(edges, lambda e: _on_edge(e, px, py))


def shape_edges(shape: Column) -> Column:
    """A multipolygon as polygon -> ring -> array of edges (x1, y1, x2, y2)."""
    return F.transform(shape, lambda poly: F.transform(poly, _edges))


def contains_by_edges(polygons: Column, px: Column, py: Column) -> Column:
    """True when (px, py) is strictly inside one of ``polygons`` (polygon -> ring ->
    edges, as from ``shape_edges``): inside its outline, off its edges, and neither
    inside nor on any of its holes."""
    def polygon(rings):
        outline = F.element_at(rings, 1)
        holes = F.filter(rings, lambda ring, i: i > 0)
        return (_inside_edges(outline, px, py) & ~_on_edges(outline, px, py)
                & ~F.exists(holes, lambda h: _inside_edges(h, px, py) | _on_edges(h, px, py)))
    return F.exists(polygons, polygon)


def strictly_contains(shape: Column, px: Column, py: Column) -> Column:
    """True when the multipolygon strictly contains (px, py): inside an outline,
    off its edges, and neither inside nor on any hole of that polygon."""
    return contains_by_edges(shape_edges(shape), px, py)


def edges_near_cell(polygons: Column, x0: Column, y0: Column, y1: Column, margin: Column) -> Column:
    """Keep, in every ring, the edges that can decide containment for a point in
    the cell [x0, .) x [y0, y1]: a crossed edge straddles the point's row and lies
    partly to its right, and an edge through the point meets the cell. ``margin``
    widens the band against rounding at cell borders."""
    def keep(e):
        return ((F.greatest(e["y1"], e["y2"]) >= y0 - margin) & (F.least(e["y1"], e["y2"]) <= y1 + margin)
                & (F.greatest(e["x1"], e["x2"]) >= x0 - margin))
    return F.transform(polygons, lambda poly: F.transform(poly, lambda ring: F.filter(ring, keep)))


def with_bounding_box(areas: DataFrame, shape: str = "shape") -> DataFrame:
    """Add min_x, max_x, min_y, max_y unless present."""
    if "min_x" in areas.columns:
        return areas
    return areas.withColumns(bounding_box(F.col(shape)))


def polygon_boxes(shape: Column) -> Column:
    """The bounding boxes (x0, x1, y0, y1) of a multipolygon's polygons."""
    def box(polygon):
        outline = F.try_element_at(polygon, F.lit(1))
        xs, ys = F.transform(outline, lambda p: p[0]), F.transform(outline, lambda p: p[1])
        return F.struct(F.array_min(xs).alias("x0"), F.array_max(xs).alias("x1"),
                        F.array_min(ys).alias("y0"), F.array_max(ys).alias("y1"))
    return F.filter(F.transform(shape, box), lambda b: b["x0"].isNotNull() & b["y0"].isNotNull())


def choose_cell_size(areas: DataFrame) -> float | None:
    """Grid cell side as a fraction of the median polygon extent (one small aggregate)."""
    w, h = F.col("_b.x1") - F.col("_b.x0"), F.col("_b.y1") - F.col("_b.y0")
    row = areas.select(F.explode(polygon_boxes(F.col("shape"))).alias("_b")).agg(
        F.percentile_approx(F.greatest(w, h), 0.5).alias("m"), F.max(F.greatest(w, h)).alias("mx"),
        F.count(F.lit(1)).alias("n"), F.sum(w + h).alias("sides"), F.sum(w * h).alias("surface")).first()
    if row is None or row["m"] is None:
        return None
    size = float(row["m"]) if row["m"] > 0 else float(row["mx"] or 1.0)
    if size <= 0:
        size = 1.0
    size /= CELLS_PER_SIDE
    # A w x h polygon has about (w / size + 1) * (h / size + 1) cells: keep their sum within MAX_CELLS.
    room = max(MAX_CELLS - row["n"], row["n"])
    size = max(size, (row["sides"] + (row["sides"] ** 2 + 4 * room * row["surface"]) ** 0.5) / (2 * room))
    # Keep the largest polygon within MAX_CELLS_PER_POLYGON cells.
    if row["mx"] and (row["mx"] / size + 1) ** 2 > MAX_CELLS_PER_POLYGON:
        size = float(row["mx"]) / (MAX_CELLS_PER_POLYGON ** 0.5 - 1)
    return size


def area_cells(areas: DataFrame, group: str, area_id: str, cell_size: float) -> DataFrame:
    """One row per (group, cell) with the candidate areas of that cell, sorted by id;
    each candidate carries its box and only the edges near that cell, or no edges and
    ``whole`` where it covers the cell."""
    def cells(low, high):
        return F.floor(low / cell_size), F.floor(high / cell_size)

    def covers(box):
        return (F.col("_cx").between(*cells(box["x0"], box["x1"])) & F.col("_cy").between(*cells(box["y0"], box["y1"])))

    exploded = (
        areas.select(F.col(group).alias("_grp"), F.col(area_id).alias("_aid"), shape_edges(F.col("shape")).alias("_edges"),
                     polygon_boxes(F.col("shape")).alias("_boxes"), "min_x", "max_x", "min_y", "max_y")
        .select("*", F.posexplode("_boxes").alias("_k", "_b"))
        .select("*", F.explode(F.sequence(*cells(F.col("_b.x0"), F.col("_b.x1")))).alias("_cx"))
        .select("*", F.explode(F.sequence(*cells(F.col("_b.y0"), F.col("_b.y1")))).alias("_cy"))
        # A cell that several polygons of an area reach is taken once, at the first of them.
        .filter((F.col("_k") == 0) | ~F.exists(F.slice("_boxes", F.lit(1), F.col("_k")), covers))
        .drop("_boxes", "_k", "_b")
    )
    size, margin = F.lit(float(cell_size)), F.lit(float(cell_size) * 1e-6)
    x0, y0 = F.col("_cx") * size, F.col("_cy") * size
    near = edges_near_cell(F.col("_edges"), x0, y0, y0 + size, margin)
    touched = F.exists(F.flatten(F.flatten("_near")), lambda e: F.least(e["x1"], e["x2"]) <= x0 + size + margin)
    tested = (exploded.withColumn("_near", near).withColumn("_touched", touched)
              .withColumn("_whole", ~F.col("_touched") & contains_by_edges(F.col("_near"), x0 + size / 2, y0 + size / 2))
              .filter("_touched or _whole"))
    edges = F.when(F.col("_whole"), F.slice("_near", 1, 0)).otherwise(F.col("_near"))
    return tested.groupBy("_grp", "_cx", "_cy").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("_aid").alias("id"), "min_x", "max_x", "min_y", "max_y", F.col("_whole").alias("whole"),
            edges.alias("edges")))).alias("_cands"))


class AreaIndex:
    """Grid index of areas for repeated point location.

    Built once per set of areas: the cell size is chosen, the candidate table
    is materialised (persisted) and one aggregate measures its rows and the
    edges it carries. An index within ``MAX_BROADCAST_CELLS`` rows and
    ``MAX_BROADCAST_EDGES`` edges is broadcast; a larger one is joined by
    shuffle on the cell key.
    """

    def __init__(self, areas: DataFrame, *, group: str = "city_code", area_id: str = "tract_geoid",
                 cell_size: float | None = None, max_broadcast_cells: int = MAX_BROADCAST_CELLS,
                 max_broadcast_edges: int = MAX_BROADCAST_EDGES):
        bbox_cols = [c for c in ("min_x", "max_x", "min_y", "max_y") if c in areas.columns]
        areas = with_bounding_box(areas.select(group, area_id, "shape", *bbox_cols))
        self.area_id = area_id
        self.cell_size = cell_size or choose_cell_size(areas)
        self.cells = None
        if self.cell_size is not None:
            cells = area_cells(areas, group, area_id, self.cell_size).persist()
            edges = F.aggregate("_cands", F.lit(0).cast("long"),
                                lambda n, c: n + F.size(F.flatten(F.flatten(c["edges"]))))
            size = cells.agg(F.count(F.lit(1)).alias("rows"), F.sum(edges).alias("edges")).first()
            small = size["rows"] <= max_broadcast_cells and (size["edges"] or 0) <= max_broadcast_edges
            self.cells = F.broadcast(cells) if small else cells

    def locate(self, points: DataFrame, *, x: str = "x", y: str = "y", group: str = "city_code",
               out: str | None = None, keep_unplaced: bool = True) -> DataFrame:
        """Add column ``out``: lowest id of the same-group areas strictly containing (x, y).

        With ``keep_unplaced`` a point inside no area keeps its row with a null
        ``out``; without it such a point is dropped. The id comes out of a
        generator (``explode``), so a later filter on ``out`` reads the computed
        value instead of re-running the containment test.
        """
        out = out or self.area_id
        if self.cells is None:
            located = points.withColumn(out, F.lit(None).cast("long"))
            return located if keep_unplaced else located.filter(F.lit(False))
        size = self.cell_size
        px, py = F.col(x), F.col(y)
        keyed = points.withColumns({
            "_grp": F.col(group), "_cx": F.floor(px / size), "_cy": F.floor(py / size)})
        joined = keyed.join(self.cells, ["_grp", "_cx", "_cy"], "left" if keep_unplaced else "inner")
        hit = F.filter(F.col("_cands"), lambda c: c["whole"] | (
            px.between(c["min_x"], c["max_x"]) & py.between(c["min_y"], c["max_y"])
            & contains_by_edges(c["edges"], px, py)))
        first = F.slice(F.transform(hit, lambda c: c["id"]), 1, 1)
        kept = [F.col(c) for c in points.columns if c != out]
        # The containment test (lambda functions, interpreted) is a projection of
        # its own, so the generator and the operators after it keep generated code.
        # An outer explode plus a filter, unlike an inner explode, makes the
        # optimizer add no inferred filter that would repeat the test.
        tested = joined.select(*kept, first.alias("_hit"))
        located = tested.select(*kept, F.explode_outer("_hit").alias(out))
        return located if keep_unplaced else located.filter(F.col(out).isNotNull())

    def matches(self, points: DataFrame, *, x: str = "x", y: str = "y", group: str = "city_code",
                out: str | None = None) -> DataFrame:
        """One row per point and area of its group that strictly contains it (a point
        inside two areas appears twice; a point inside none does not appear)."""
        out = out or self.area_id
        if self.cells is None:
            return points.withColumn(out, F.lit(None).cast("string")).limit(0)
        size = self.cell_size
        px, py = F.col(x), F.col(y)
        keyed = points.withColumns({
            "_grp": F.col(group), "_cx": F.floor(px / size), "_cy": F.floor(py / size)})
        joined = keyed.join(self.cells, ["_grp", "_cx", "_cy"], "inner")
        hit = F.filter(F.col("_cands"), lambda c: c["whole"] | (
            px.between(c["min_x"], c["max_x"]) & py.between(c["min_y"], c["max_y"])
            & contains_by_edges(c["edges"], px, py)))
        kept = [c for c in points.columns if c != out]
        return explode_rows(joined, kept, F.transform(hit, lambda c: c["id"]), out)


def locate_points(points: DataFrame, areas: DataFrame, *, x: str = "x", y: str = "y",
                  point_group: str = "city_code", area_group: str = "city_code",
                  area_id: str = "tract_geoid", out: str | None = None,
                  cell_size: float | None = None) -> DataFrame:
    """Add column ``out`` (default ``area_id``): the lowest id of the areas in the same
    group that strictly contain (x, y); null when none does or a coordinate is null.

    ``areas`` needs ``area_id``, ``area_group`` and a ``shape`` multipolygon.
    """
    index = AreaIndex(areas, group=area_group, area_id=area_id, cell_size=cell_size)
    return index.locate(points, x=x, y=y, group=point_group, out=out)
