"""Risk on the map: hotspots, the forecast layer of each city and forecasts by ZIP area."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgrid.functions import geometry as G
from riskgrid.operators import risk, serving
from riskgrid.operators.hotspots import hotspots
from riskgrid.operators.spatial import AreaIndex
from riskgrid.operators.util import densify, explode_rows, sorted_entries
from riskgrid.plans.context import RiskData
from riskgrid.plans.ingest import block_populations, populated_areas
from riskgrid.plans.jobs import zip_area_rows
from riskgrid.sources.files import write_geojson
from riskgrid.sources.store import ObjectStore

PUBLISHED = dt.date(2018, 12, 15)


def risk_hotspots(spark: SparkSession, root: str, start_year: int = 2017, end_year: int = 2019) -> DataFrame:
    """Groups of neighbouring tracts whose severity per resident is significantly high together."""
    d = RiskData.of(spark, root)
    severity = (risk.in_scope(d.incidents, None, start_year, end_year).groupBy("tract_geoid")
                .agg(F.sum("severity").alias("_severity")))
    rates = populated_areas(d.areas).join(severity, "tract_geoid", "left").select(
        "tract_geoid", F.coalesce(F.col("_severity") / F.col("population"), F.lit(0.0)).alias("risk"))
    return hotspots(d.areas.select("tract_geoid", "city_code", "shape").join(rates, "tract_geoid"))


def forecast_map(spark: SparkSession, root: str, as_of: dt.date = PUBLISHED) -> DataFrame:
    """Every tract's forecast risk by month, also written as one GeoJSON map layer per city.

    ``intensity`` is relative to the city's highest month of any tract. Tracts without a
    forecast stay on the map with nulls. The layers are the latest version of ``forecast_map`` in the store.
    """
    d = RiskData.of(spark, root)
    year, month = serving.trailing_window(as_of)
    first = (year + 1) * 12 + month - 1
    monthly = (serving.monthly_totals(serving.seasonal_naive(d.incidents, d.areas, as_of))
               .withColumn("risk", F.col("total") / (serving.DAYS * serving.HOURS)).drop("total"))
    months = d.areas.select("city_code", "tract_geoid",
                            F.explode(F.sequence(F.lit(0), F.lit(serving.MONTHS - 1))).alias("month_offset"))
    highest = F.max("risk").over(Window.partitionBy("city_code"))  # twelve rows per tract of a city
    rows = months.join(monthly, ["tract_geoid", "month_offset"], "left").withColumn(
        "intensity", F.try_divide("risk", highest)).persist()
    in_order = F.array_sort(F.collect_list(F.struct("month_offset", "intensity")))
    layers = rows.groupBy("tract_geoid").agg(F.transform(in_order, lambda m: m["intensity"]).alias("intensity"))
    write_geojson(d.tables.tract_bounds.join(layers, "tract_geoid"), ObjectStore.of(spark, root).new_path("forecast_map"),
                  "city_code", ["tract_geoid", "intensity"])
    at = F.col("month_offset") + first
    return rows.select("city_code", "tract_geoid", F.floor(at / 12).cast("int").alias("year"),
                       (at % 12 + 1).cast("int").alias("month"), "risk", "intensity")


def zip_forecast(spark: SparkSession, root: str, as_of: dt.date = PUBLISHED) -> DataFrame:
    """Each ZIP area's forecast: that of its tracts, weighted by the residents they have in the area.

    A census block belongs to the area that contains the middle of its bounding box.
    Tracts without a forecast count as zeros; an area without residents has none.
    """
    d = RiskData.of(spark, root)
    zips = zip_area_rows(d).persist()
    box = G.bounding_box(G.wkt_multipolygon(F.col("the_geom")))
    blocks = d.tables.block_geoms.groupBy("geoid10").agg(F.min("the_geom").alias("the_geom")).withColumns(box).select(
        "geoid10", ((F.col("min_x") + F.col("max_x")) / 2).alias("x"), ((F.col("min_y") + F.col("max_y")) / 2).alias("y"),
        F.lit(0).alias("_all"))
    placed = AreaIndex(zips.withColumn("_all", F.lit(0)), group="_all", area_id="zipcode").locate(
        blocks, group="_all", keep_unplaced=False)
    people = block_populations(d.tables.census_pop)
    shares = (placed.join(people, F.col("geoid10") == F.col("census_block_full"))
              .groupBy("zipcode", F.floor(F.col("geoid10") / 10000).cast("long").alias("tract_geoid"))
              .agg(F.sum("total_population").alias("_people"))).persist()
    forecasts = serving.seasonal_naive(d.incidents, d.areas, as_of)
    cells = explode_rows(forecasts.join(shares, "tract_geoid"), ["zipcode", "_people"], F.col("forecast"), "value", pos="_i")
    sums = (cells.filter("value != 0").groupBy("zipcode", "_i")
            .agg(F.sum(F.col("value") * F.col("_people")).alias("_v")))
    residents = shares.groupBy("zipcode").agg(F.sum("_people").alias("residents"))
    return (zips.select("zipcode", "city_code").join(residents, "zipcode", "left")
            .join(sorted_entries(sums, "zipcode", "_i", "_v"), "zipcode", "left")
            .select("zipcode", "city_code", F.coalesce("residents", F.lit(0)).cast("long").alias("residents"),
                    F.when(F.col("residents") > 0, F.transform(
                        densify(F.col("_e"), serving.CELLS), lambda v: v / F.col("residents"))).alias("forecast")))
