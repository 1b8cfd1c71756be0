"""Places of feed records, found by testing every area in plain Python."""

import json
import re
from collections import Counter, defaultdict

from riskgrid.plans import insights


def inside(rings, x, y):
    """Strictly inside the first ring and outside the others, edges excluded everywhere."""

    def test(ring):
        hit = False
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            side = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
            if side == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return None
            hit ^= (y1 > y) != (y2 > y) and side * (y2 - y1) > 0
        return hit

    return test(rings[0]) is True and all(test(hole) is False for hole in rings[1:])


def lowest_area(areas, x, y):
    return min((i for i, polygons in areas if any(inside(p, x, y) for p in polygons)), default=None)


def test_tract_codes_by_where_their_records_lie(spark, small_dir):
    bounds = spark.read.parquet(f"{small_dir}/tract_bounds.parquet").filter("city_code = 'CA'").collect()
    shapes = {r.tract_geoid: json.loads(r.coordinates) for r in bounds}
    areas = [(r.tract_geoid, shapes[r.tract_geoid] if r.geometry_type == "MultiPolygon" else [shapes[r.tract_geoid]])
             for r in bounds]
    codes = {r.tract_geoid: int(r.tractce10) for r in bounds}
    records = defaultdict(set)
    for r in spark.read.parquet(f"{small_dir}/typed_feed.parquet").collect():
        known = r.longitude is not None and r.latitude is not None
        tract = lowest_area(areas, r.longitude, r.latitude) if known else None
        records[r.census_tract, tract].add(r.record_id)
    totals = Counter()
    for (code, _), own in records.items():
        totals[code] += len(own)
    got = {(r.census_tract, r.tract_geoid): (r.n, round(r.share, 9), r.same_code)
           for r in insights.tract_crosswalk(spark, small_dir).collect()}
    assert got == {(code, tract): (len(own), round(len(own) / totals[code], 9),
                                   None if code is None or tract is None else codes[tract] == code)
                   for (code, tract), own in records.items()}


def test_census_blocks_of_scored_records(spark, small_dir):
    areas = []
    for r in spark.read.parquet(f"{small_dir}/block_geoms.parquet").collect():
        polygons = re.findall(r"\(\((.*?)\)\)", r.the_geom[r.the_geom.index("(") + 1:])
        areas.append((r.geoid10, [[[tuple(map(float, v.split())) for v in ring.split(",")]
                                   for ring in re.split(r"\)\s*,\s*\(", p.strip("()"))] for p in polygons]))
    people = defaultdict(int)
    for r in spark.read.parquet(f"{small_dir}/census_pop.parquet").collect():
        people[r.census_block_full] = max(people[r.census_block_full], r.total_population)
    points = {r.record_id: (r.longitude, r.latitude)
              for r in spark.read.parquet(f"{small_dir}/typed_feed.parquet").collect()}
    rows = insights.place_in_census_blocks(spark, small_dir).collect()
    assert rows and sum(r.geoid10 is None for r in rows) < len(rows)
    for r in rows[:400]:
        block = lowest_area(areas, *points[r.record_id])
        assert (r.geoid10, r.population) == (block, people.get(block))


def test_power_trial_ranks_every_power(spark, small_dir):
    rows = {r.power: r for r in insights.power_map_trial(spark, small_dir, powers=(1, 2)).collect()}
    assert sorted(r.rank for r in rows.values()) == [1, 2] and rows[1].n == rows[2].n > 0
    assert all(abs(r.rmse ** 2 - r.mse) < 1e-12 for r in rows.values())
