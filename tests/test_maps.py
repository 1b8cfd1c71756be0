"""Map layers read back from their files, forecasts by ZIP area, hotspots and balanced hours, worked out in plain Python."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from riskgrid.operators import cube, serving
from riskgrid.operators.hotspots import hotspots, shared_edges
from riskgrid.plans import maps
from riskgrid.plans.context import RiskData
from riskgrid.sources.files import read_geojson
from riskgrid.sources.store import ObjectStore
from tests.test_insights import lowest_area


def test_map_files_agree_with_the_rows(spark, small_dir):
    maps.forecast_map(spark, small_dir)
    rows = maps.forecast_map(spark, small_dir).collect()  # the second run replaces the files of the first
    want = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.year, r.month)):
        want[r.tract_geoid].append(r.intensity)
    bounds = {r.tract_geoid: r for r in spark.read.parquet(f"{small_dir}/tract_bounds.parquet").collect()}
    folder = ObjectStore.of(spark, small_dir).latest_path("forecast_map")
    files = spark.sparkContext.wholeTextFiles(f"{folder}/city_code=*").collect()
    assert len(files) == len({r.city_code for r in rows})
    found = {}
    for path, text in files:
        layer = json.loads(text)
        assert layer["type"] == "FeatureCollection"
        for f in layer["features"]:
            tract = bounds[f["properties"]["tract_geoid"]]
            assert f"city_code={tract.city_code}/" in path
            assert f["geometry"] == {"type": tract.geometry_type, "coordinates": json.loads(tract.coordinates)}
            found[tract.tract_geoid] = f["properties"]["intensity"]
    assert found == want and len(found) == len(bounds)
    assert read_geojson(spark, folder).count() == len(bounds)


def _rings(coordinates, kind):
    return coordinates if kind == "MultiPolygon" else [coordinates]


def test_zip_forecasts_weigh_tracts_by_residents(spark, small_dir):
    def read(name):
        return spark.read.parquet(f"{small_dir}/{name}.parquet").collect()

    zips = [(r.zcta5ce10, _rings(json.loads(r.coordinates), r.geometry_type)) for r in read("zip_areas")]
    people, shares = defaultdict(int), defaultdict(Counter)
    for r in read("census_pop"):
        people[r.census_block_full] = max(people[r.census_block_full], r.total_population)
    for r in read("block_geoms"):
        xs, ys = zip(*[map(float, pair.split()) for pair in re.findall(r"[-\d.]+ [-\d.]+", r.the_geom)])
        area = lowest_area(zips, (min(xs) + max(xs)) / 2, (min(ys) + max(ys)) / 2)
        shares[area][r.geoid10 // 10000] += people[r.geoid10]
    d = RiskData.of(spark, small_dir)
    tracts = {r.tract_geoid: r.forecast for r in serving.seasonal_naive(d.incidents, d.areas, maps.PUBLISHED).collect()}
    rows = maps.zip_forecast(spark, small_dir).collect()
    assert {r.zipcode for r in rows} == {z for z, _ in zips}
    for r in rows:
        total = sum(shares[r.zipcode].values())
        assert r.residents == total
        if total:
            assert r.forecast == pytest.approx([sum(n * tracts[t][i] for t, n in shares[r.zipcode].items() if t in tracts)
                                                / total for i in range(serving.CELLS)])
        else:
            assert r.forecast is None


def _square(x, y):
    return [[[[float(a), float(b)] for a, b in ((x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y))]]]


def test_hotspots_on_a_grid(spark):
    risks = {(x, y): 9.0 if x < 2 and y < 2 or x > 7 and y > 7 else 1.0 for x in range(10) for y in range(10)}
    areas = spark.createDataFrame([(10 * x + y, "A", _square(x, y), v) for (x, y), v in risks.items()],
                                  "tract_geoid long, city_code string, shape array<array<array<array<double>>>>, risk double")
    assert shared_edges(areas).count() == 4 * 10 * 9  # corners do not count
    rows = {r.tract_geoid: r for r in hotspots(areas).collect()}
    assert (rows[0].neighbours, rows[5].neighbours, rows[55].neighbours) == (2, 3, 4)
    # Beside a corner of four high areas, the score is (13 - 5 * 1.64) / (2.17 * 2.19) = 1.01.
    assert rows[0].hotspot_id == rows[11].hotspot_id == 0 and rows[99].hotspot_id == rows[88].hotspot_id == 88
    assert not rows[55].hot and rows[55].hotspot_id is None
    flat = hotspots(areas.drop("risk").selectExpr("*", "1.0D as risk")).collect()
    assert len(flat) == 100 and all(r.z is None and not r.hot for r in flat)


def test_balanced_hours_keep_the_smaller_class_whole(spark):
    areas = spark.createDataFrame([(1, "A", 10), (2, "A", 10), (3, "A", 0), (4, "B", 5)],
                                  "tract_geoid long, city_code string, population int")
    start = dt.datetime(2016, 1, 1)
    seen = [(1 + i % 4, "ABAB"[i % 4] if i % 4 == 3 else "A", start + dt.timedelta(minutes=37 * i), 1 + i % 3) for i in range(2000)]
    incidents = spark.createDataFrame([(*r, r[2].year) for r in seen],
                                      "tract_geoid long, city_code string, datetime timestamp_ntz, severity int, year int")
    want = {}
    for tract, city, at, severity in seen:
        if tract < 3 and city == "A":
            key = (tract, at.replace(minute=0))
            want[key] = max(want.get(key, 0), severity)
    rows = cube.balanced_hours(incidents, areas, "A", 2016, 2016, seed=1).collect()
    busy, empty = ({(r.tract_geoid, r.datetime): r for r in rows if r.label == label} for label in (1, 0))
    assert {k: r.severity for k, r in busy.items()} == want
    assert len(empty) == len(want) == len(rows) / 2 and not set(empty) & set(want)
    assert sum(r.weight for r in rows) == pytest.approx(2 * 366 * 24)
    assert {t for t, _ in empty} == {1, 2} and len({at.month for _, at in empty}) == 12
    again = cube.balanced_hours(incidents, areas, "A", 2016, 2016, seed=1).collect()
    other = cube.balanced_hours(incidents, areas, "A", 2016, 2016, seed=2).collect()
    assert sorted(again) == sorted(rows) != sorted(other)
    assert cube.balanced_hours(incidents.limit(0), areas, "A", 2016, 2016, seed=1).count() == 0
