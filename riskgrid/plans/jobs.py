"""Named jobs over a folder of raw tables.

Each job is a function ``(spark, root) -> DataFrame`` that reads the raw
tables under ``root`` and returns its result lazily. Defaults cover the
whole tables: every city and every year the feeds hold. Parameters can be
overridden by keyword for narrower runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.functions import geometry as G
from riskgrid.functions import rules as R
from riskgrid.functions.text import address_prefix as prefix_of
from riskgrid.functions.text import pad_block_code
from riskgrid.functions.timeparse import calendar_parts, parse_date_hhmm, parse_typed_datetime
from riskgrid.operators import cube, profile, risk, sampling, serving, taxonomy
from riskgrid.operators.spatial import AreaIndex
from riskgrid.operators.util import broadcast_if_small
from riskgrid.plans import ingest
from riskgrid.plans.context import RiskData
from riskgrid.sources.store import ObjectStore

FIRST_YEAR, LAST_YEAR = risk.FIRST_YEAR, risk.LAST_YEAR
# The forecast is made as of this date: its trailing year is the feeds' last year.
DEFAULT_AS_OF = dt.date(LAST_YEAR + 1, 2, 1)


def _data(spark: SparkSession, root: str) -> RiskData:
    return RiskData.of(spark, root)


def _saved(store: ObjectStore, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the store's table ``name`` and return the written table."""
    store.save_frame(name, rows)
    return store.load_frame(name)


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------
def load_typed_feed(spark: SparkSession, root: str) -> DataFrame:
    """City CA's incidents: latest version per record, classified and placed in a tract.

    The rows come from the written incident table; those left out are in the quarantine table.
    """
    return _data(spark, root).incidents.filter(F.col("city_code") == "CA")


def load_text_feed(spark: SparkSession, root: str) -> DataFrame:
    """City CB's incidents from the free-text feed, as written to the incident table."""
    return _data(spark, root).incidents.filter(F.col("city_code") == "CB")


def load_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """The area table: tract multipolygon, bounding box and resident count.

    It is written as ``boundaries``, and the census blocks that match no tract as
    ``unmatched_census_blocks``.
    """
    d, store = _data(spark, root), ObjectStore.of(spark, root)
    store.save_frame("unmatched_census_blocks",
                     ingest.unmatched_census_blocks(d.tables.tract_bounds, d.tables.census_pop))
    return _saved(store, "boundaries", d.areas)


def load_zip_areas(spark: SparkSession, root: str, city_code: str | None = None,
                   zip_codes: list[str] | None = None) -> DataFrame:
    """ZIP areas of a city on an allow list (exact text; None keeps all of them), written as ``zip_area``."""
    return _saved(ObjectStore.of(spark, root), "zip_area", zip_area_rows(_data(spark, root), city_code, zip_codes))


def zip_area_rows(d: RiskData, city_code: str | None = None, zip_codes: list[str] | None = None) -> DataFrame:
    z = d.tables.zip_areas
    if city_code is not None:
        z = z.filter(F.col("city_code") == city_code)
    if zip_codes is not None:
        z = z.filter(F.col("zcta5ce10").isin(list(zip_codes))) if zip_codes else z.limit(0)
    return z.select(F.col("zcta5ce10").alias("zipcode"), "city_code",
                    G.close_rings(G.geojson_multipolygon(F.col("geometry_type"), F.col("coordinates")))
                    .alias("shape"))


def seed_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Offence and premise dimension rows built from the alias lists, written as ``dimension``."""
    t = _data(spark, root).tables
    return _saved(ObjectStore.of(spark, root), "dimension",
                  taxonomy.dimension_rows(t.offense_aliases, t.premise_aliases))


def point_in_polygon(spark: SparkSession, root: str) -> DataFrame:
    """Tract strictly containing each advice request's point (lowest id; null if none)."""
    d = _data(spark, root)
    return locate_requests(d).select("request_id", "tract_geoid")


def locate_requests(d: RiskData) -> DataFrame:
    """Advice requests with the tract (of any city) strictly containing their point."""
    index = d.any_city_index
    req = d.tables.advice_requests.select(
        "request_id", "kind", "start_date", "end_date",
        F.col("location.x").alias("x"), F.col("location.y").alias("y"), F.lit(0).alias("_any"))
    return index.locate(req, group="_any").drop("_any")


def event_time(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds' time text as timestamps with calendar parts, one row per raw row."""
    t = _data(spark, root).tables
    typed = t.typed_feed.select(F.lit("typed").alias("source"), F.col("record_id").alias("id"),
                                parse_typed_datetime(F.col("date_text")).alias("datetime"))
    text = t.text_feed.select(F.lit("text").alias("source"), F.col("report_no").alias("id"),
                              parse_date_hhmm(F.col("date_occurred"), F.col("time_occurred"))
                              .alias("datetime"))
    rows = typed.unionByName(text)
    parts = calendar_parts(F.col("datetime"))
    return rows.select("source", "id", "datetime", *[parts[k].alias(k) for k in
                       ("hour", "dow", "month", "year", "day", "days_in_month")])


def zip_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and summed severity strictly inside each ZIP area, over all years."""
    d = _data(spark, root)
    zips = zip_area_rows(d)
    index = AreaIndex(zips, group="city_code", area_id="zipcode")
    hits = (index.matches(d.incidents.select("city_code", "x", "y", "severity"), out="zipcode")
            .groupBy("zipcode").agg(F.count(F.lit(1)).alias("incidents"),
                                    F.sum("severity").cast("long").alias("severity_sum")))
    return (zips.select("zipcode", "city_code").join(hits, "zipcode", "left")
            .select("zipcode", "city_code", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
                    F.coalesce("severity_sum", F.lit(0)).cast("long").alias("severity_sum")))


# ---------------------------------------------------------------------------
# Risk
# ---------------------------------------------------------------------------
def severity_risk(spark: SparkSession, root: str, city_code: str | None = None,
                  start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """Severity per resident by tract, year, month, weekday and hour."""
    d = _data(spark, root)
    return risk.severity_risk(d.incidents, d.areas, city_code, start_year, end_year)


def timestamp_risk(spark: SparkSession, root: str, city_code: str | None = None,
                   start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """Severity per resident by tract and exact incident time."""
    d = _data(spark, root)
    return risk.timestamp_risk(d.incidents, d.areas, city_code, start_year, end_year)


def count_rate(spark: SparkSession, root: str, city_code: str | None = None,
               start_year: int | None = None, end_year: int | None = None, grain: str = "dow",
               split: bool = True) -> DataFrame:
    """Incidents per resident by tract, month and slot, split by offence class."""
    d = _data(spark, root)
    return risk.count_rate(d.incidents, d.areas, city_code, start_year, end_year, grain, split)


def normalised_risk(spark: SparkSession, root: str, city_code: str | None = None,
                    start_year: int | None = None, end_year: int | None = None,
                    grain: str = "hour_of_week") -> DataFrame:
    """Cell risk over the largest cell risk anywhere, at hour-of-week grain."""
    d = _data(spark, root)
    return risk.normalised_risk(d.incidents, d.areas, city_code, start_year, end_year, grain)


def block_year_rate(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per resident by tract and year, 0 for quiet years."""
    d = _data(spark, root)
    return risk.block_year_rate(d.incidents, d.areas)


def city_year_rate(spark: SparkSession, root: str) -> DataFrame:
    """Incidents in populated tracts over city population, by city and year."""
    d = _data(spark, root)
    return risk.city_year_rate(d.incidents, d.areas)


def relative_change(spark: SparkSession, root: str, old_year: int = FIRST_YEAR,
                    new_year: int = LAST_YEAR) -> DataFrame:
    """Relative fall of each tract's yearly rate between two years."""
    d = _data(spark, root)
    return risk.relative_change(d.incidents, d.areas, old_year, new_year)


# ---------------------------------------------------------------------------
# Cubes and series
# ---------------------------------------------------------------------------
def dense_cube(spark: SparkSession, root: str, city_code: str | None = None,
               start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR, grain: str = "dow") -> DataFrame:
    """Zero-filled risk per tract, year, month and slot."""
    d = _data(spark, root)
    return cube.dense_cube(d.incidents, d.areas, city_code, start_year, end_year, grain)


def sparsity(spark: SparkSession, root: str, city_code: str | None = None,
             start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR,
             grains=("dow", "hour", "hour_of_week")) -> DataFrame:
    """Cells, positive cells and empty tracts of the dense cube, per grain."""
    d = _data(spark, root)
    out = None
    for g in grains:
        part = cube.sparsity(d.incidents, d.areas, city_code, start_year, end_year, g)
        out = part if out is None else out.unionByName(part)
    return out


def nonzero_cells(spark: SparkSession, root: str, city_code: str | None = None,
                  start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR, grain: str = "dow") -> DataFrame:
    """Non-zero cells per tract series and whether a tract has none."""
    d = _data(spark, root)
    return cube.nonzero_cells(d.incidents, d.areas, city_code, start_year, end_year, grain)


def history_target(spark: SparkSession, root: str, city_code: str | None = None, grain: str = "dow",
                   first_years=(2015, 2016, 2017)) -> DataFrame:
    """Training rows (two years of history, one of target) for each three-year window."""
    d = _data(spark, root)
    out = None
    for y in first_years:
        part = cube.history_target(d.incidents, d.areas, city_code, grain, y)
        out = part if out is None else out.unionByName(part)
    return out


def cube_correlation(spark: SparkSession, root: str, city_code: str | None = None,
                     grain: str = "hour_of_week", year_a: int = LAST_YEAR - 1,
                     year_b: int = LAST_YEAR) -> DataFrame:
    """Pearson correlation of two consecutive years' dense cubes."""
    d = _data(spark, root)
    return cube.cube_correlation(d.incidents, d.areas, city_code, grain, year_a, year_b)


def hourly_spine(spark: SparkSession, root: str, city_code: str | None = None,
                 start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR) -> DataFrame:
    """Every tract and hour with summed risk, zeros where no incident falls."""
    d = _data(spark, root)
    return cube.hourly_spine(d.incidents, d.areas, city_code, start_year, end_year)


def hourly_series(spark: SparkSession, root: str, city_code: str | None = None,
                  train: tuple[int, int] = (2015, 2017), test: tuple[int, int] = (2018, 2018)) -> DataFrame:
    """Cleaned, gap-free hourly risk for a training and a test range."""
    d = _data(spark, root)
    return cube.hourly_series(d.incidents, d.areas, city_code, {"train": train, "test": test})


def suppress_outliers(spark: SparkSession, root: str, city_code: str | None = None,
                      start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """Timestamp risks zeroed at or above twenty population deviations."""
    d = _data(spark, root)
    return cube.suppress_outliers(risk.timestamp_risk(d.incidents, d.areas, city_code, start_year, end_year))


# ---------------------------------------------------------------------------
# Serving
# ---------------------------------------------------------------------------
def seasonal_naive_publish(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing-year forecast per tract, published onto the stored area table."""
    store = ObjectStore.of(spark, root)
    forecasts = _saved(store, "seasonal_naive", _seasonal_naive(spark, root, as_of))
    publish_forecasts(spark, root, forecasts)
    return forecasts


def _seasonal_naive(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    d = _data(spark, root)
    return serving.seasonal_naive(d.incidents, d.areas, as_of)


def published_areas(spark: SparkSession, root: str) -> DataFrame:
    """The area table with the forecasts published so far, null where a tract has none."""
    areas, store = _data(spark, root).areas, ObjectStore.of(spark, root)
    if not store.has("area"):
        return serving.with_prediction_columns(areas)
    earlier = store.load_frame("area").select("tract_geoid", "prediction", "year", "month")
    return areas.join(earlier, "tract_geoid", "left")


def publish_forecasts(spark: SparkSession, root: str, forecasts: DataFrame) -> None:
    """Set the forecasts on their area rows and save the table; other rows keep what they have."""
    ObjectStore.of(spark, root).save_frame("area", serving.publish(published_areas(spark, root), forecasts))


def forecast_lookup(spark: SparkSession, root: str, tract_geoid: int | None = None, city_code: str | None = None,
                    as_of: dt.date = dt.date(2018, 12, 15)) -> DataFrame:
    """The forecast published for a date: that of one tract, of a city's tracts, or of all.

    The first lookup of a date publishes it onto an area table of its own; later ones
    only read that table. Tracts without a forecast have nulls.
    """
    store, d = ObjectStore.of(spark, root), _data(spark, root)
    name = f"area-{as_of}-{d.version[:16]}"
    if not store.has(name):
        store.save_frame(name, serving.publish(d.areas, _seasonal_naive(spark, root, as_of)))
    rows = store.load_frame(name)
    if tract_geoid is not None:
        rows = rows.filter(F.col("tract_geoid") == tract_geoid)
    if city_code is not None:
        rows = rows.filter(F.col("city_code") == city_code)
    return rows.select("city_code", "tract_geoid", "year", "month", F.col("prediction").alias("forecast"))


def pack_forecast(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Serving rows: each tract's forecast as hexadecimal little-endian float64."""
    return serving.pack_forecast(_seasonal_naive(spark, root, as_of))


def unpack_forecast(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Serving rows decoded back into forecast cells."""
    return serving.unpack_forecast(pack_forecast(spark, root, as_of))


def monthly_totals(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each tract's published forecast rolled up to twelve monthly sums."""
    return serving.monthly_totals(_seasonal_naive(spark, root, as_of))


# ---------------------------------------------------------------------------
# Profiles
# ---------------------------------------------------------------------------
def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and nulls per column of both raw feeds."""
    t = _data(spark, root).tables
    return profile.null_profile(t.typed_feed, "typed_feed").unionByName(
        profile.null_profile(t.text_feed, "text_feed"))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count, share and rank of each offence type and premise text in the typed feed."""
    t = _data(spark, root).tables
    return profile.value_counts(t.typed_feed, ["primary_type", "location_description"])


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of the free-text feed's text columns, with their number."""
    t = _data(spark, root).tables
    return profile.distinct_values(t.text_feed, ["area_name", "crime_code_description",
                                                 "premise_description"])


def search_values(spark: SparkSession, root: str, pattern: str = "THEFT") -> DataFrame:
    """Distinct offence descriptions of both feeds containing a literal pattern."""
    t = _data(spark, root).tables
    values = t.typed_feed.select(F.col("description").alias("v")).unionByName(
        t.text_feed.select(F.col("crime_code_description").alias("v")))
    return profile.search_values(values, "v", pattern)


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum, mean, deviation and median of cell risk per city."""
    d = _data(spark, root)
    cells = risk.severity_risk(d.incidents, d.areas, None, FIRST_YEAR, LAST_YEAR)
    with_city = cells.join(broadcast_if_small(d.areas.select("tract_geoid", "city_code")), "tract_geoid")
    return profile.summary_stats(with_city, "city_code", "risk")


def histogram(spark: SparkSession, root: str, edges=None) -> DataFrame:
    """Counts of cell risk values in ten equal bins (or given edges)."""
    d = _data(spark, root)
    cells = risk.severity_risk(d.incidents, d.areas).persist()
    return profile.histogram(cells, "risk", edges)


# ---------------------------------------------------------------------------
# Classification and taxonomy
# ---------------------------------------------------------------------------
def severity_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Each typed-feed row scored 20/50/100 by type and description; unknown types flagged."""
    t = _data(spark, root).tables
    sev = R.severity_by_type(F.col("primary_type"), F.col("description"))
    return t.typed_feed.select("record_id", "primary_type", "description", sev.alias("severity")) \
        .withColumn("error", F.col("severity").isNull())


def severity_by_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct free-text offence scored by ordered keyword rules."""
    t = _data(spark, root).tables
    d = t.text_feed.select(F.col("crime_code_description").alias("description")).distinct()
    return d.select("description", R.severity_by_text(F.col("description")).alias("severity"),
                    R.matched_rule(F.col("description"), R.SEVERITY_BY_TEXT).isNull().alias("unmatched"))


def _premise_values(t) -> DataFrame:
    return t.typed_feed.select(F.col("location_description").alias("raw")).unionByName(
        t.text_feed.select(F.col("premise_description").alias("raw")))


def _offence_values(t) -> DataFrame:
    return t.typed_feed.select(F.col("primary_type").alias("raw")).unionByName(
        t.text_feed.select(F.col("crime_code_description").alias("raw")))


def premise_category(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct premise text (null included) in one of fourteen categories."""
    t = _data(spark, root).tables
    d = _premise_values(t).distinct()
    return d.select(F.col("raw").alias("premise"), R.premise_category(F.col("raw")).alias("category"))


def unmatched_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw offence and premise texts matching no alias, with their row counts."""
    t = _data(spark, root).tables
    off = (_offence_values(t).join(broadcast_if_small(t.offense_aliases.select(F.col("alias").alias("raw")).distinct()),
                                   "raw", "left_anti")
           .groupBy("raw").count().select(F.lit("offence").alias("source"), F.col("raw").alias("value"),
                                          F.col("count").alias("n")))
    pre = (_premise_values(t).filter(F.col("raw").isNotNull())
           .join(broadcast_if_small(t.premise_aliases.select(F.col("alias").alias("raw")).distinct()), "raw", "left_anti")
           .groupBy("raw").count().select(F.lit("premise").alias("source"), F.col("raw").alias("value"),
                                          F.col("count").alias("n")))
    return off.unionByName(pre)


def alias_table(spark: SparkSession, root: str) -> DataFrame:
    """One category per offence alias, with clashes reported."""
    return taxonomy.alias_table(_data(spark, root).tables.offense_aliases)


def offence_category(spark: SparkSession, root: str) -> DataFrame:
    """Category and 1-4 severity of each distinct raw offence text."""
    d = _data(spark, root)
    raw = _offence_values(d.tables).distinct()
    return d.taxonomy.classify_offence(raw, "raw").select("raw", "category", "severity")


def offence_class(spark: SparkSession, root: str) -> DataFrame:
    """Violence and personal/property/other class of each distinct raw offence text."""
    d = _data(spark, root)
    raw = _offence_values(d.tables).distinct()
    c = d.taxonomy.classify_offence(raw, "raw")
    return c.select("raw", "violence", "ppo", *[v.alias(k) for k, v in
                    taxonomy.class_codes(F.col("ppo"), F.col("violence")).items()]) \
        .select("raw", "violence", "ppo", "violence_code", "ppo_code")


def _premise_raw(d: RiskData) -> DataFrame:
    return _premise_values(d.tables).distinct()


def premise_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Three-level premise key of each distinct raw premise text (plus null)."""
    d = _data(spark, root)
    raw = _premise_raw(d).unionByName(d.spark.createDataFrame([(None,)], "raw string")).distinct()
    return d.taxonomy.classify_premise(raw, "raw").select("raw", "key1", "key2", "key3")


def premise_group(spark: SparkSession, root: str) -> DataFrame:
    """One of five premise groups for each distinct raw premise text (plus null)."""
    d = _data(spark, root)
    raw = _premise_raw(d).unionByName(d.spark.createDataFrame([(None,)], "raw string")).distinct()
    return d.taxonomy.classify_premise(raw, "raw").select("raw", "locgroup")


def address_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Leading block number of each distinct masked address."""
    t = _data(spark, root).tables
    return t.typed_feed.select("block_address").distinct().select(
        "block_address", prefix_of(F.col("block_address")).alias("prefix"))


# ---------------------------------------------------------------------------
# Census and boundaries
# ---------------------------------------------------------------------------
def census_join(spark: SparkSession, root: str) -> DataFrame:
    """Census-block populations joined to block geometries on the full block code."""
    t = _data(spark, root).tables
    return t.census_pop.join(t.block_geoms, F.col("census_block_full") == F.col("geoid10")).select(
        "geoid10", "tractce10", pad_block_code(F.col("blockce10")).alias("block_code"),
        "total_population", "the_geom")


def population_lookup(spark: SparkSession, root: str) -> DataFrame:
    """A population for each projected tract that has one."""
    t = _data(spark, root).tables
    pops = t.projected_pop.groupBy("objectid").agg(F.min("pop").alias("pop"))
    return t.projected_tracts.select("objectid").join(pops, "objectid")


def reproject_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Projected tract boundaries converted from state-plane feet to degrees."""
    t = _data(spark, root).tables
    return t.projected_tracts.select(
        "objectid", G.reproject_shape(G.wkt_multipolygon(F.col("shape_wkt"))).alias("shape"))


def normalise_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Every tract and ZIP boundary as a multipolygon in WKT text."""
    t = _data(spark, root).tables
    def rows(df, kind, id_col):
        shape = G.geojson_multipolygon(F.col("geometry_type"), F.col("coordinates"))
        return df.select(F.lit(kind).alias("kind"), F.col(id_col).cast("string").alias("id"),
                         shape.alias("shape"))
    both = rows(t.tract_bounds, "tract", "tract_geoid").unionByName(rows(t.zip_areas, "zip", "zcta5ce10"))
    return both.select("kind", "id", G.multipolygon_wkt(F.col("shape")).alias("wkt"),
                       F.size("shape").alias("n_polygons"), G.hole_count(F.col("shape")).alias("n_holes"))


# ---------------------------------------------------------------------------
# Positions and samples
# ---------------------------------------------------------------------------
def dense_index(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive positions of the tracts that have incidents."""
    return sampling.dense_index(_data(spark, root).incidents, "tract_geoid")


def chronological_split(spark: SparkSession, root: str, fraction: float = 0.25) -> DataFrame:
    """Timestamp risk rows with the latest fraction marked for validation."""
    d = _data(spark, root)
    rows = risk.timestamp_risk(d.incidents, d.areas)
    return sampling.chronological_split(rows, ["datetime", "tract_geoid"], fraction).select(
        "tract_geoid", "datetime", "risk", "part")


def sample_blocks(spark: SparkSession, root: str, k: int = 10, replace: bool = False,
                  seed: int = 7) -> DataFrame:
    """Exactly k populated tracts drawn with a seed."""
    d = _data(spark, root)
    return sampling.sample_keys(ingest.populated_areas(d.areas), "tract_geoid", k, replace, seed)


# ---------------------------------------------------------------------------
# Reports for advice requests
# ---------------------------------------------------------------------------
def _report_inputs(spark: SparkSession, root: str, as_of: dt.date):
    from riskgrid.operators import reports
    d = _data(spark, root)
    # The per-tract forecast (bounded by the number of tracts) is read several
    # times, so it is computed once and kept.
    forecasts = serving.seasonal_naive(d.incidents, d.areas, as_of).persist()
    return reports, d, locate_requests(d).persist(), forecasts


def five_year_trend(spark: SparkSession, root: str, year: int = LAST_YEAR) -> DataFrame:
    """Each request's tract rate change over the five years up to ``year``."""
    from riskgrid.operators import reports
    d = _data(spark, root)
    rates = risk.block_year_rate(d.incidents, d.areas, year - 5, year).persist()
    return reports.five_year_trend(locate_requests(d), rates, year)


def block_vs_city(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each request's tract mean forecast against its city's, in percent."""
    reports, d, located, forecasts = _report_inputs(spark, root, as_of)
    return reports.block_vs_city(located, forecasts, d.areas)


def months_above_city(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Months in which each request's tract forecast exceeds its city's mean."""
    reports, d, located, forecasts = _report_inputs(spark, root, as_of)
    return reports.months_above_city(located, forecasts, d.areas)


def peak_hours(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The two riskiest hours of each visit, and the all-hours mean."""
    reports, d, located, forecasts = _report_inputs(spark, root, as_of)
    return reports.peak_hours(located, forecasts, d.areas)


def visit_vs_city(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each visit's daytime tract forecast against its city's, in percent."""
    reports, d, located, forecasts = _report_inputs(spark, root, as_of)
    return reports.visit_vs_city(located, forecasts, d.areas)


def advice(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
           year: int = LAST_YEAR) -> DataFrame:
    """Short advice text per request from the resident or visitor findings."""
    reports, d, located, forecasts = _report_inputs(spark, root, as_of)
    located = located.persist()
    rates = risk.block_year_rate(d.incidents, d.areas, year - 5, year).persist()
    trend = reports.five_year_trend(located, rates, year)
    return reports.advice_text(located, trend, reports.block_vs_city(located, forecasts, d.areas),
                               reports.peak_hours(located, forecasts, d.areas),
                               reports.visit_vs_city(located, forecasts, d.areas))
