"""Loading what cities deliver: raw files at first, later deliveries of changed records after.

``load_files`` fills a growing incident table with ids of its own from CSV feeds and
GeoJSON boundaries. ``first_load`` and ``take_delivery`` keep an incident table and the
published forecasts up to date: a delivery rewrites only the city-years and the
forecasts that its records change, and ends where a reload of everything would.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.operators import serving
from riskgrid.operators.spatial import AreaIndex
from riskgrid.operators.taxonomy import Taxonomy
from riskgrid.operators.util import broadcast_if_small
from riskgrid.plans import ingest
from riskgrid.sources.files import BROKEN, read_csv, read_geojson
from riskgrid.sources.store import ObjectStore
from riskgrid.sources.tables import RAW_SCHEMAS

REASON_BROKEN = "broken_row"
# City, its feed's declared schema, and how its rows become incidents; in loading order.
FEEDS = (("CA", "typed_feed", ingest.typed_candidates), ("CB", "text_feed", ingest.text_candidates))


# ---------------------------------------------------------------------------
# Raw files
# ---------------------------------------------------------------------------
def tracts_from_geojson(spark: SparkSession, path: str, city_code: str) -> DataFrame:
    """One city's tract boundaries from its feature collection, laid out as the raw boundary table."""
    return read_geojson(spark, path).select(
        F.col("properties.tract_geoid").cast("long").alias("tract_geoid"), F.lit(city_code).alias("city_code"),
        F.col("properties.tractce10").alias("tractce10"), "geometry_type", "coordinates")


def with_new_ids(rows: DataFrame, above: int, id_col: str = "id") -> DataFrame:
    """``rows`` with a generated id greater than ``above``; every task has a range of ids of its own."""
    return rows.withColumn(id_col, F.monotonically_increasing_id() + F.lit(above + 1))


def load_files(spark: SparkSession, feeds: dict[str, str], boundaries: dict[str, str], taxonomy: Taxonomy,
               store: ObjectStore) -> DataFrame:
    """Load cities from their raw files and return the incident table ``store`` then has.

    ``feeds`` and ``boundaries`` hold each city's CSV and GeoJSON path. Each city is appended
    with ids above all stored ones; rows and ids of other cities stay. ``area`` and
    ``quarantine`` grow alike. Rows that do not fit the declared schema, and records without
    a usable time or place, go to ``quarantine`` with a ``reason``.
    """
    for city, name, candidates in FEEDS:
        if city not in feeds:
            continue
        areas = ingest.parse_areas(tracts_from_geojson(spark, boundaries[city], city))
        store.append_frame("area", areas)
        schema = RAW_SCHEMAS[name]
        # Text is parsed once, with all its columns, or broken rows would go unnoticed.
        store.save_frame(f"raw/{city}", read_csv(spark, feeds[city], schema))
        rows = store.load_frame(f"raw/{city}")
        broken = rows.filter(F.col(BROKEN).isNotNull())
        good = rows.filter(F.col(BROKEN).isNull()).select(*schema.names)
        resolved = ingest.resolve_candidates(candidates(good, city), taxonomy, AreaIndex(areas))
        # Written once: incidents and rows left out come from the same pass over the files.
        store.save_frame(f"resolved/{city}", ingest.incident_rows(resolved, with_reason=True))
        resolved = store.load_frame(f"resolved/{city}")
        left_out = resolved.filter("reason is not null").select(
            "city_code", F.col("incident_id").alias("source_id"), F.lit(None).cast("string").alias("row"), "reason")
        store.append_frame("quarantine", left_out.unionByName(broken.select(
            F.lit(city).alias("city_code"), F.lit(None).cast("long").alias("source_id"), F.col(BROKEN).alias("row"),
            F.lit(REASON_BROKEN).alias("reason"))))
        stored = store.load_appended("incident")
        above = 0 if stored is None else stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        incidents = ingest.incident_rows(resolved).withColumnRenamed("incident_id", "source_id")
        store.append_frame("incident", with_new_ids(incidents, above).select("id", *incidents.columns), ("year",))
    columns = ["id", "source_id", *ingest.INCIDENT_COLUMNS[1:]]
    return store.load_appended("incident").select(*columns)


# ---------------------------------------------------------------------------
# Later deliveries
# ---------------------------------------------------------------------------
_TABLE = "incident"
_KEY = ["city_code", "incident_id"]
# What orders the versions of one record, named as in the stored rows.
_VERSION = ("date_text", "offence_raw", "premise_raw", "y", "x", "updated_on")
_STORED = (*ingest.INCIDENT_COLUMNS, "date_text", "offence_raw", "premise_raw", "updated_on", "reason")


def _typed_rows(feed: DataFrame, taxonomy: Taxonomy, index: AreaIndex) -> DataFrame:
    """The latest version of each record, usable or with a reason, with the values that order versions."""
    candidates = ingest.typed_candidates(feed, keep=("date_text",))
    return ingest.resolve_candidates(candidates, taxonomy, index).select(*_STORED)


def _member(city: str, year: int | None) -> str:
    return f"{_TABLE}/{city}-{year or 'unknown'}"


def _stored_rows(store: ObjectStore) -> DataFrame:
    return reduce(DataFrame.unionByName, [store.load_frame(f"{_TABLE}/{m}") for m in store.members(_TABLE)])


def incident_table(store: ObjectStore) -> DataFrame:
    """The usable incidents after the first load and all deliveries taken in."""
    return _stored_rows(store).filter("reason is null").select(*ingest.INCIDENT_COLUMNS)


def first_load(typed_feed: DataFrame, text_feed: DataFrame, areas: DataFrame, taxonomy: Taxonomy, index: AreaIndex,
               store: ObjectStore, as_of: dt.date) -> None:
    """Fill an empty ``store`` with both feeds' incidents by city and year, and publish the forecasts for ``as_of``."""
    if store.members(_TABLE):
        raise ValueError("the store has incidents already")
    text = ingest.resolve_candidates(ingest.text_candidates(text_feed), taxonomy, index).withColumn(
        "date_text", F.lit(None).cast("string"))
    store.save_frame("load", _typed_rows(typed_feed, taxonomy, index).unionByName(text.select(*_STORED)),
                     ("city_code", "year"))
    rows = store.load_frame("load").select(*_STORED)
    for city, year in rows.select("city_code", "year").distinct().collect():
        store.save_frame(_member(city, year), rows.filter((F.col("city_code") == city) & F.col("year").eqNullSafe(year)))
    store.save_frame("area", serving.publish(areas, serving.seasonal_naive(incident_table(store), areas, as_of)))


def take_delivery(feed: DataFrame, taxonomy: Taxonomy, index: AreaIndex, store: ObjectStore, as_of: dt.date) -> DataFrame:
    """Take in late, new and revised records of the typed feed, and republish the forecasts they change.

    A record replaces its stored version if it is a later one. Only city-years that lose or
    gain a row are written anew, and only the forecasts of their records' tracts are computed
    again. Returned is one row per tract whose forecast changes: ``old_mean`` and
    ``new_mean`` of its cells (null without a forecast) and ``changed_cells``, a missing
    forecast counting as zeros. Taking in a delivery again changes nothing, and completes one
    that was cut short: the forecasts are published before the incidents are replaced.
    """
    new = _typed_rows(feed, taxonomy, index)
    stored = _stored_rows(store)
    old = stored.join(broadcast_if_small(new.select(*_KEY)), _KEY, "left_semi").select(
        *_KEY, F.struct(*_VERSION, "tract_geoid", "year").alias("old"))
    later = (ingest.version_order(F.col("updated_on"), _VERSION)
             > ingest.version_order(F.col("old.updated_on"), [f"old.{c}" for c in _VERSION]))
    store.save_frame("change", new.join(old, _KEY, "left").filter(F.col("old").isNull() | later))
    change = store.load_frame("change")
    rows = change.drop("old").dropDuplicates(_KEY)
    replaced = broadcast_if_small(rows.select(*_KEY))

    def touched(column: str) -> DataFrame:
        return (change.select(*_KEY[:1], column).unionByName(
            change.filter("old is not null").select(*_KEY[:1], f"old.{column}")).distinct())

    tracts = broadcast_if_small(touched("tract_geoid").filter("tract_geoid is not null").select("tract_geoid"))
    present = (stored.join(replaced, _KEY, "left_anti").unionByName(rows).filter("reason is null")
               .join(tracts, "tract_geoid", "left_semi"))
    before = store.load_frame("area")
    forecasts = tracts.join(serving.seasonal_naive(present, before, as_of), "tract_geoid", "left")
    store.save_frame("area", serving.publish(before, forecasts))
    after = store.load_frame("area")

    for city, year in touched("year").collect():
        member = _member(city, year)
        own = rows.filter((F.col("city_code") == city) & F.col("year").eqNullSafe(year))
        if store.has(member):
            own = own.unionByName(store.load_frame(member).join(replaced, _KEY, "left_anti"))
        store.save_frame(member, own)
    return changed_forecasts(before, after)


def changed_forecasts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tracts whose published forecast differs between two versions of the area table."""
    both = before.select("tract_geoid", F.col("prediction").alias("_old")).join(
        after.select("tract_geoid", F.col("prediction").alias("_new")), "tract_geoid")
    zeros = F.array_repeat(F.lit(0.0), serving.CELLS)
    differs = F.zip_with(F.coalesce("_old", zeros), F.coalesce("_new", zeros), lambda a, b: a != b)

    def mean(cells: str) -> Column:
        return F.aggregate(cells, F.lit(0.0), lambda total, v: total + v) / F.size(cells)

    return (both.filter(~F.col("_old").eqNullSafe(F.col("_new")))
            .select("tract_geoid", mean("_old").alias("old_mean"), mean("_new").alias("new_mean"),
                    F.size(F.filter(differs, lambda d: d)).alias("changed_cells")))
