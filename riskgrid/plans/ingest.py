"""Ingest: raw feeds and boundaries into located, classified incident rows.

One lazy plan per feed: declared-schema scan, latest version per record
(records are shuffled once, then compared), wall-clock parsing, broadcast joins to
the alias lists, and the grid join that places each point in a tract. Rows
that cannot be used are not dropped silently: each gets a ``reason`` and can
be written to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.functions.geometry import bounding_box, close_rings, geojson_multipolygon
from riskgrid.functions.timeparse import (
    calendar_parts, parse_date_hhmm, parse_typed_datetime, parse_us_date,
)
from riskgrid.operators.spatial import AreaIndex
from riskgrid.operators.taxonomy import Taxonomy

INCIDENT_COLUMNS = (
    "incident_id", "city_code", "tract_geoid", "category", "severity", "ppo", "violence",
    "key1", "key2", "key3", "locgroup", "x", "y", "datetime", "hour", "dow", "month", "year",
)
RESOLVED_COLUMNS = (*INCIDENT_COLUMNS, "offence_raw", "premise_raw", "updated_on", "reason")
AREA_COLUMNS = ("tract_geoid", "city_code", "shape", "min_x", "max_x", "min_y", "max_y", "population")

REASON_DATETIME = "unparseable_datetime"
REASON_LOCATION = "missing_location"
REASON_UNPLACED = "unplaced"


# ---------------------------------------------------------------------------
# Boundaries
# ---------------------------------------------------------------------------
def parse_areas(tract_bounds: DataFrame) -> DataFrame:
    """Tracts with their multipolygon ``shape`` and bounding box."""
    shaped = tract_bounds.withColumn(
        "shape", close_rings(geojson_multipolygon(F.col("geometry_type"), F.col("coordinates"))))
    return shaped.withColumns(bounding_box(F.col("shape"))).select(
        "tract_geoid", "city_code", "tractce10", "shape", "min_x", "max_x", "min_y", "max_y")


def block_populations(census_pop: DataFrame) -> DataFrame:
    """One row per full census-block code; a repeated code counts once, with its larger value."""
    return census_pop.groupBy("census_block_full").agg(
        F.max("total_population").alias("total_population"))


def load_boundaries(tract_bounds: DataFrame, census_pop: DataFrame) -> DataFrame:
    """The area table: shape, box and resident count per tract.

    A tract's population is the sum over its distinct census blocks (block
    code div 10,000 is the tract code); a tract with no block gets 0.
    """
    areas = parse_areas(tract_bounds)
    pops = (block_populations(census_pop)
            .withColumn("tract_geoid", F.floor(F.col("census_block_full") / 10000).cast("long"))
            .groupBy("tract_geoid").agg(F.sum("total_population").alias("population")))
    return (areas.join(pops, "tract_geoid", "left")
            .withColumn("population", F.coalesce("population", F.lit(0)).cast("int"))
            .select(*AREA_COLUMNS))


def unmatched_census_blocks(tract_bounds: DataFrame, census_pop: DataFrame) -> DataFrame:
    """Census blocks whose tract code matches no tract (reported, not loaded)."""
    blocks = block_populations(census_pop).withColumn(
        "tract_geoid", F.floor(F.col("census_block_full") / 10000).cast("long"))
    return blocks.join(tract_bounds.select("tract_geoid"), "tract_geoid", "left_anti")


def populated_areas(areas: DataFrame) -> DataFrame:
    """(tract_geoid, city_code, population) of tracts with residents."""
    return areas.filter(F.col("population") > 0).select("tract_geoid", "city_code", "population")


# ---------------------------------------------------------------------------
# Feeds
# ---------------------------------------------------------------------------
TYPED_FIELDS = ("date_text", "primary_type", "location_description", "latitude", "longitude", "updated_on")
TEXT_FIELDS = ("date_occurred", "time_occurred", "crime_code_description", "premise_description",
               "location_text", "date_reported")


def version_order(latest: Column, cols) -> Column:
    """Ordering key of a record's versions: ``latest`` first, then the values.

    Versions tied on ``latest`` with different values are ordered by those
    values (a null ranks below any value), so the same version wins on every
    run and on every recomputation of a lost task.
    """
    keys = [latest.isNotNull(), latest]
    for c in cols:
        keys += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*keys)


def _latest_versions(feed: DataFrame, key: str, cols: list[str], order: Column) -> DataFrame:
    """One row per ``key``: its values of ``cols`` that are highest in ``order``.

    Nearly every record has one version, so combining versions before the shuffle saves
    no rows, but sorts each input split whole and sends every value twice, as a result
    and as part of its order. The plain columns are shuffled instead.
    """
    return (feed.select(key, *cols).repartition(key).groupBy(key)
            .agg(F.max_by(F.struct(*cols), order).alias("_v"))
            .select(key, "_v.*"))


def latest_typed_versions(typed_feed: DataFrame, fields=TYPED_FIELDS) -> DataFrame:
    """One row per record_id: its version with the latest updated_on (ties: see
    ``version_order``).

    Only ``fields`` are shuffled, so the scan reads just those columns.
    """
    cols = [c for c in fields if c != "record_id"]
    return _latest_versions(typed_feed, "record_id", cols, version_order(F.col("updated_on"), cols))


def typed_candidates(typed_feed: DataFrame, city_code: str = "CA", dedupe: bool = True,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed-feed rows parsed into candidate incident fields (before classification).

    ``keep`` names raw columns that are passed on as they are.
    """
    rows = latest_typed_versions(typed_feed) if dedupe else typed_feed
    ts = parse_typed_datetime(F.col("date_text"))
    return rows.select(
        F.col("record_id").alias("incident_id"), F.lit(city_code).alias("city_code"),
        F.col("primary_type").alias("offence_raw"), F.col("location_description").alias("premise_raw"),
        F.col("longitude").alias("x"), F.col("latitude").alias("y"), ts.alias("datetime"),
        "updated_on", *keep,
    )


LOCATION_PATTERN = r"^\(\s*([-+0-9.eE]+)\s*,\s*([-+0-9.eE]+)\s*\)$"


def latest_text_versions(text_feed: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """One row per report_no: repeated rows collapse; differing rows keep the latest
    date_reported (ties: see ``version_order``)."""
    cols = [c for c in fields if c != "report_no"]
    reported = F.coalesce(parse_us_date(F.col("date_reported")), F.lit("0001-01-01").cast("date"))
    return _latest_versions(text_feed, "report_no", cols, version_order(reported, cols))


def text_candidates(text_feed: DataFrame, city_code: str = "CB", dedupe: bool = True) -> DataFrame:
    """Free-text rows parsed into candidate incident fields; '(0, 0)' means no place."""
    rows = latest_text_versions(text_feed) if dedupe else text_feed
    lat = F.regexp_extract("location_text", LOCATION_PATTERN, 1).try_cast("double")
    lon = F.regexp_extract("location_text", LOCATION_PATTERN, 2).try_cast("double")
    placeholder = (lat == 0) & (lon == 0)
    return rows.select(
        F.col("report_no").alias("incident_id"), F.lit(city_code).alias("city_code"),
        F.col("crime_code_description").alias("offence_raw"),
        F.col("premise_description").alias("premise_raw"),
        F.when(~placeholder, lon).alias("x"), F.when(~placeholder, lat).alias("y"),
        parse_date_hhmm(F.col("date_occurred"), F.col("time_occurred")).alias("datetime"),
        parse_us_date(F.col("date_reported")).cast("timestamp_ntz").alias("updated_on"),
    )


def locate_candidates(candidates: DataFrame, index: AreaIndex, keep_rejects: bool = True) -> DataFrame:
    """Locate and derive calendar parts; add ``reason`` (null when usable).

    Without ``keep_rejects`` only usable rows come out: rows lacking a time or a
    place are dropped before the grid join, and unplaced points at it.
    """
    if not keep_rejects:
        candidates = candidates.filter(
            F.col("datetime").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
    located = index.locate(candidates, x="x", y="y", group="city_code", out="tract_geoid",
                           keep_unplaced=keep_rejects)
    parts = calendar_parts(F.col("datetime"))
    reason = (F.when(F.col("datetime").isNull(), F.lit(REASON_DATETIME))
              .when(F.col("x").isNull() | F.col("y").isNull(), F.lit(REASON_LOCATION))
              .when(F.col("tract_geoid").isNull(), F.lit(REASON_UNPLACED)))
    return located.withColumns({k: parts[k] for k in ("hour", "dow", "month", "year")}).withColumn(
        "reason", reason)


def classify_candidates(candidates: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add the offence and premise classes of the raw texts.

    The classes make a row about three times as wide, so they are best added after the last shuffle.
    """
    return taxonomy.classify_premise(taxonomy.classify_offence(candidates, "offence_raw"), "premise_raw")


def resolve_candidates(candidates: DataFrame, taxonomy: Taxonomy, index: AreaIndex,
                       keep_rejects: bool = True) -> DataFrame:
    """Locate and classify; a large grid index is joined by shuffle, so places come before classes."""
    return classify_candidates(locate_candidates(candidates, index, keep_rejects), taxonomy)


def incident_rows(resolved: DataFrame, with_reason: bool = False) -> DataFrame:
    """Usable incidents in warehouse column order (or all rows with their reason)."""
    if with_reason:
        return resolved.select(*RESOLVED_COLUMNS)
    return resolved.filter(F.col("reason").isNull()).select(*INCIDENT_COLUMNS)


def load_typed_feed(typed_feed: DataFrame, taxonomy: Taxonomy, index: AreaIndex,
                    city_code: str = "CA", with_reason: bool = False) -> DataFrame:
    """City CA's feed as incidents: latest version per record, classified and placed."""
    resolved = resolve_candidates(typed_candidates(typed_feed, city_code), taxonomy, index,
                                  keep_rejects=with_reason)
    return incident_rows(resolved, with_reason)


def load_text_feed(text_feed: DataFrame, taxonomy: Taxonomy, index: AreaIndex,
                   city_code: str = "CB", with_reason: bool = False) -> DataFrame:
    """City CB's free-text feed as incidents: one row per report, classified and placed."""
    resolved = resolve_candidates(text_candidates(text_feed, city_code), taxonomy, index,
                                  keep_rejects=with_reason)
    return incident_rows(resolved, with_reason)


_WRITE_KEYS = ("table", "city_code", "year")


def rows_to_write(located: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Located rows with their classes, dealt by ``table`` (incident or quarantine), city and year.

    A rebalance on these columns lets adaptive execution size the write tasks: small
    city-years are packed together and a hot one is split over several tasks. Rows are
    classified after it, so that only their raw texts are shuffled.
    """
    table = F.when(F.col("reason").isNull(), "incident").otherwise("quarantine")
    shuffled = located.withColumn("table", table).hint("rebalance", *_WRITE_KEYS)
    return classify_candidates(shuffled, taxonomy).select("table", *RESOLVED_COLUMNS)


def write_resolved(located: DataFrame, taxonomy: Taxonomy, path: str) -> None:
    """Classify located rows and write the usable and the rejected ones (``reason`` set) as tables
    ``incident`` and ``quarantine`` below ``path``, partitioned by city and year.

    Each task sorts its rows, so it writes one file per partition it holds, clustered by
    tract and time for row-group pruning.
    """
    (rows_to_write(located, taxonomy).sortWithinPartitions(*_WRITE_KEYS, "tract_geoid", "datetime")
     .write.mode("errorifexists").partitionBy(*_WRITE_KEYS).parquet(path))
