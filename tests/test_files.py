"""CSV and GeoJSON files: text comes through unchanged, broken input is caught."""

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from riskgrid.sources import files

TEXTS = ["plain", "a,b", 'say "so"', '"', '""', "back\\slash", 'end\\', '\\"', "two\nlines", "\r\nfirst", "tab\t", "  outer  ",
         "", None, "null", "#no comment", "é 世界 🙂", " ", ",", "'"]


def test_text_survives_a_csv_file(spark, tmp_path):
    schema = T.StructType.fromDDL("id long, text string, more string, x double, yes boolean, at timestamp_ntz")
    rows = [(i, text, TEXTS[-i - 1], i / 3 or None, i % 2 == 0, dt.datetime(2019, 1, 2, 3, 4, 5, i)) for i, text in enumerate(TEXTS)]
    files.write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    found = files.read_csv(spark, str(tmp_path / "csv"), schema).collect()
    assert sorted(map(tuple, found)) == [(*row, None) for row in rows]


def test_broken_rows_are_kept_aside_and_other_headers_refused(spark, tmp_path):
    schema = T.StructType.fromDDL("id long, text string")
    (tmp_path / "a.csv").write_text('id,text\n1,good\nnot a number,bad\n3,too,many\n4,"fine, too"\n')
    rows = files.read_csv(spark, str(tmp_path / "a.csv"), schema).collect()
    assert {(r.id, r.text) for r in rows if r[files.BROKEN] is None} == {(1, "good"), (4, "fine, too")}
    assert {r[files.BROKEN] for r in rows} - {None} == {"not a number,bad", "3,too,many"}
    (tmp_path / "b.csv").write_text("id,other\n1,good\n")
    with pytest.raises(Exception, match="(?i)header"):
        files.read_csv(spark, str(tmp_path / "b.csv"), schema).collect()


def test_features_of_any_depth(spark, tmp_path):
    ring = [[0, 0], [0.1234567890123, 1], [1e-7, 5], [0, 0]]
    shapes = {"1": ("Polygon", [ring]), "2": ("MultiPolygon", [[ring], [ring, ring]])}
    collection = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"name": k}, "geometry": {"type": kind, "coordinates": shape}}
        for k, (kind, shape) in shapes.items()]}
    (tmp_path / "a.json").write_text(json.dumps(collection, indent=1))
    rows = files.read_geojson(spark, str(tmp_path / "a.json")).collect()
    assert {r.properties["name"]: (r.geometry_type, json.loads(r.coordinates)) for r in rows} == shapes
    (tmp_path / "b.json").write_text('{"type": "Feature"}')
    with pytest.raises(files.NotAFeatureCollection):
        files.read_geojson(spark, str(tmp_path / "b.json"))
