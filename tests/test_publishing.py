"""Written tables: forecasts on area rows, whole-city reloads, quarantine and named objects."""

import shutil

import pytest
from pyspark.sql import functions as F

from riskgrid.operators.serving import DuplicateKeys
from riskgrid.plans import jobs
from riskgrid.plans.context import RiskData
from riskgrid.sources.store import ObjectStore


@pytest.fixture()
def tables(small_dir, tmp_path):
    """A copy of the small tables that a test may change."""
    for name in ("typed_feed", "text_feed", "tract_bounds", "census_pop", "zip_areas", "city_registry",
                 "offense_aliases", "premise_aliases"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_publishing_keeps_shapes_and_other_forecasts(spark, tables):
    tracts = [r[0] for r in RiskData.of(spark, tables).areas.select("tract_geoid").orderBy("tract_geoid").limit(3).collect()]

    def forecast(tract, value):
        return spark.createDataFrame([(tract, 2020, 1, [value])], "tract_geoid long, year int, month int, forecast array<double>")

    jobs.publish_forecasts(spark, tables, forecast(tracts[0], 1.0))
    jobs.publish_forecasts(spark, tables, forecast(tracts[1], 2.0))
    rows = {r.tract_geoid: r for r in jobs.published_areas(spark, tables).collect()}
    assert [rows[t].prediction for t in tracts] == [[1.0], [2.0], None]
    assert all(r["shape"] for r in rows.values())
    with pytest.raises(DuplicateKeys):
        jobs.publish_forecasts(spark, tables, forecast(tracts[0], 1.0).union(forecast(tracts[0], 3.0)))


def test_lookup_by_tract_and_city(spark, tables):
    every = jobs.forecast_lookup(spark, tables).collect()
    assert len(every) == RiskData.of(spark, tables).areas.count()
    one = next(r for r in every if r.forecast)
    assert jobs.forecast_lookup(spark, tables, tract_geoid=one.tract_geoid).collect() == [one]
    city = jobs.forecast_lookup(spark, tables, city_code=one.city_code).collect()
    assert {r.city_code for r in city} == {one.city_code} and len(city) < len(every)
    assert jobs.forecast_lookup(spark, tables, tract_geoid=-1).count() == 0
    assert jobs.forecast_lookup(spark, tables, city_code=one.city_code.lower()).count() == 0


def test_quarantine_holds_the_rows_left_out(spark, tables):
    d = RiskData.of(spark, tables)
    versions = d.tables.typed_feed.select("record_id").distinct().count()
    left_out = d.quarantine.filter("city_code = 'CA'")
    assert left_out.filter("reason is null").count() == 0
    assert jobs.load_typed_feed(spark, tables).count() + left_out.count() == versions


def test_saved_tables_of_the_load_jobs(spark, tables):
    store = ObjectStore.of(spark, tables)
    assert jobs.load_boundaries(spark, tables).count() == store.load_frame("boundaries").count() > 0
    assert store.has("unmatched_census_blocks") and not store.has("nothing")
    assert jobs.load_zip_areas(spark, tables, zip_codes=[]).count() == 0 == store.load_frame("zip_area").count()
