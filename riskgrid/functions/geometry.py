"""Boundary geometry as nested arrays: parsing, boxes, WKT text and reprojection.

A multipolygon is ``array<array<array<array<double>>>>``: polygon, ring,
vertex, [x, y]. The first ring of a polygon is its outline, later rings are
holes. All functions are column expressions over whole tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"


def close_rings(shape: Column) -> Column:
    """Append the first vertex to any ring whose last vertex differs from it."""
    return F.transform(shape, lambda poly: F.transform(poly, lambda ring: F.when(
        F.element_at(ring, -1) == F.element_at(ring, 1), ring
    ).otherwise(F.concat(ring, F.array(F.element_at(ring, 1))))))


def geojson_multipolygon(geometry_type: Column, coordinates: Column) -> Column:
    """GeoJSON coordinate text of a Polygon or MultiPolygon as a multipolygon.

    A Polygon becomes a one-polygon multipolygon; vertex order and values are kept.
    """
    return (
        F.when(geometry_type == "Polygon", F.array(F.from_json(coordinates, POLYGON_TYPE)))
        .when(geometry_type == "MultiPolygon", F.from_json(coordinates, MULTIPOLYGON_TYPE))
    )


def wkt_multipolygon(wkt: Column) -> Column:
    """WKT 'MULTIPOLYGON (((x y, ...), (hole ...)), ((...)))' as a multipolygon array."""
    body = F.regexp_replace(F.trim(wkt), r"^MULTIPOLYGON\s*\(\s*\(\s*\(\s*", "")
    body = F.regexp_replace(body, r"\s*\)\s*\)\s*\)$", "")
    polygons = F.split(body, r"\s*\)\s*\)\s*,\s*\(\s*\(\s*")
    return F.transform(polygons, lambda poly: F.transform(
        F.split(poly, r"\s*\)\s*,\s*\(\s*"),
        lambda ring: F.transform(
            F.split(ring, r"\s*,\s*"),
            lambda vertex: F.transform(F.split(F.trim(vertex), r"\s+"), lambda c: c.cast("double")),
        ),
    ))


def vertices(shape: Column) -> Column:
    """All vertices of a multipolygon as one array of [x, y]."""
    return F.flatten(F.flatten(shape))


def bounding_box(shape: Column) -> dict[str, Column]:
    """min_x, max_x, min_y, max_y over all vertices."""
    v = vertices(shape)
    xs = F.transform(v, lambda p: p[0])
    ys = F.transform(v, lambda p: p[1])
    return {"min_x": F.array_min(xs), "max_x": F.array_max(xs),
            "min_y": F.array_min(ys), "max_y": F.array_max(ys)}


def _num(c: Column) -> Column:
    return c.cast("string")


def multipolygon_wkt(shape: Column) -> Column:
    """WKT text of a multipolygon; every polygon and hole in order."""
    def ring_text(ring):
        return F.concat(F.lit("("), F.array_join(
            F.transform(ring, lambda p: F.concat(_num(p[0]), F.lit(" "), _num(p[1]))), ", "), F.lit(")"))

    def poly_text(poly):
        return F.concat(F.lit("("), F.array_join(F.transform(poly, ring_text), ", "), F.lit(")"))

    return F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(shape, poly_text), ", "), F.lit(")"))


def hole_count(shape: Column) -> Column:
    return F.aggregate(shape, F.lit(0), lambda acc, poly: acc + F.size(poly) - 1)


# ---------------------------------------------------------------------------
# Inverse Lambert conformal conic with two standard parallels on an ellipsoid
# (Snyder, Map Projections: A Working Manual, 1987, eqs. 15-1 to 15-11, 7-9).
# ---------------------------------------------------------------------------
class LambertConic:
    """Parameters of a two-parallel Lambert conformal conic projection."""

    def __init__(self, a: float, inv_f: float, lat1: float, lat2: float, lat0: float, lon0: float,
                 false_easting: float, false_northing: float, unit: float = 1.0):
        f = 1.0 / inv_f
        self.e = math.sqrt(2 * f - f * f)
        self.a, self.lon0 = a, math.radians(lon0)
        self.fe, self.fn, self.unit = false_easting, false_northing, unit
        p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        self.n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        self.F = m1 / (self.n * t1 ** self.n)
        self.rho0 = a * self.F * t0 ** self.n

    def _m(self, phi):
        return math.cos(phi) / math.sqrt(1 - (self.e * math.sin(phi)) ** 2)

    def _t(self, phi):
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)

    def inverse(self, x: Column, y: Column, iterations: int = 8) -> tuple[Column, Column]:
        """Projected (x, y) in ``unit`` metres to (longitude, latitude) in degrees."""
        n, e = self.n, self.e
        dx = x * self.unit - self.fe
        dy = self.rho0 - (y * self.unit - self.fn)
        sign = 1.0 if n > 0 else -1.0
        rho = F.sqrt(dx * dx + dy * dy) * sign
        t = F.pow(rho / (self.a * self.F), 1.0 / n)
        theta = F.atan2(dx * sign, dy * sign)
        lon = theta / n + self.lon0
        phi = F.lit(math.pi / 2) - 2 * F.atan(t)
        for _ in range(iterations):
            es = F.sin(phi) * e
            phi = F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - es) / (1 + es), e / 2))
        return F.degrees(lon), F.degrees(phi)


# City CB's state-plane projection: GRS 1980 (a = 6378137, 1/f = 298.257222101),
# standard parallels 34°02′ N and 35°28′ N, origin 33.5° N 118° W, false easting
# 2,000,000 m and northing 500,000 m, coordinates in US survey feet (1200/3937 m).
STATE_PLANE_FEET = LambertConic(
    a=6378137.0, inv_f=298.257222101, lat1=34 + 2 / 60, lat2=35 + 28 / 60, lat0=33.5, lon0=-118.0,
    false_easting=2_000_000.0, false_northing=500_000.0, unit=1200.0 / 3937.0,
)


def reproject_shape(shape: Column, projection: LambertConic = STATE_PLANE_FEET) -> Column:
    """Every vertex of a projected multipolygon converted to [longitude, latitude]."""
    def vertex(p):
        lon, lat = projection.inverse(p[0], p[1])
        return F.array(lon, lat)
    return F.transform(shape, lambda poly: F.transform(poly, lambda ring: F.transform(ring, vertex)))
