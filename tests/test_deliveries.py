"""Loading from made-up raw files: generated ids, appended cities and rows left out."""

import json

import pytest

from riskgrid.operators.taxonomy import Taxonomy
from riskgrid.plans.deliveries import load_files
from riskgrid.sources.store import ObjectStore
from riskgrid.sources.tables import RAW_SCHEMAS

SQUARE = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]


@pytest.fixture()
def files(tmp_path):
    """One square tract per city, and feeds with a good, an unplaced and a broken row."""
    typed = {"record_id": "7", "date_text": "03/07/2016 10:15:00 AM", "primary_type": "THEFT", "latitude": "1.5",
             "longitude": "2.5", "arrest": "true", "description": '"a, ""b"""', "updated_on": "2016-03-08T00:00:00"}
    text = {"report_no": "7", "date_reported": "03/08/2016", "date_occurred": "03/07/2016", "time_occurred": "45",
            "crime_code_description": "THEFT", "location_text": '"(1.5, 2.5)"'}
    feeds = {"CA": ("typed_feed", typed, {"record_id": "8", "latitude": "9"}, {"record_id": "none"}),
             "CB": ("text_feed", text, {"report_no": "8", "location_text": '"(0, 0)"'}, {"report_no": "none"})}
    out = {}, {}
    for i, (city, (name, row, *changes)) in enumerate(feeds.items()):
        names = RAW_SCHEMAS[name].names
        lines = [",".join((row | change).get(c, "") for c in names) for change in ({}, *changes)]
        (tmp_path / f"{city}.csv").write_text("\n".join([",".join(names), *lines]))
        tract = {"type": "Feature", "properties": {"tract_geoid": i + 1, "tractce10": "000100"},
                 "geometry": {"type": "Polygon", "coordinates": [SQUARE]}}
        (tmp_path / f"{city}.json").write_text(json.dumps({"type": "FeatureCollection", "features": [tract]}))
        out[0][city], out[1][city] = str(tmp_path / f"{city}.csv"), str(tmp_path / f"{city}.json")
    return out


def test_cities_are_appended_and_rows_left_out_have_a_reason(spark, files, tmp_path):
    offences = spark.createDataFrame([("THEFT", 2, "PROPERTY", "NON_VIOLENT", "THEFT", 1),
                                      ("OTHER OFFENSE", 1, "OTHER", "NON_VIOLENT", "OTHER", 2)], RAW_SCHEMAS["offense_aliases"])
    premises = spark.createDataFrame([("OTHER", "OTHER", "OTHER", "OTHER", "OTHER", 1)], RAW_SCHEMAS["premise_aliases"])
    store, taxonomy = ObjectStore(spark, str(tmp_path / "store")), Taxonomy(offences, premises)
    feeds, boundaries = files
    first = load_files(spark, {"CA": feeds["CA"]}, boundaries, taxonomy, store).collect()
    both = load_files(spark, {"CB": feeds["CB"]}, boundaries, taxonomy, store).orderBy("id").collect()
    assert [(r.source_id, r.city_code, r.tract_geoid, r.category, r.hour) for r in both] == [
        (7, "CA", 1, "THEFT", 10), (7, "CB", 2, "THEFT", 0)]
    assert both[0] == first[0] and 0 < both[0].id < both[1].id
    left_out = store.load_appended("quarantine").collect()
    assert sorted((r.city_code, r.source_id or 0, r.reason) for r in left_out) == [
        ("CA", 0, "broken_row"), ("CA", 8, "unplaced"), ("CB", 0, "broken_row"), ("CB", 8, "missing_location")]
