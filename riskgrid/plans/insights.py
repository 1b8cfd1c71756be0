"""Reports and frames that combine the loaded incidents with places, premises and time."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgrid.functions import geometry as G
from riskgrid.functions import rules as R
from riskgrid.functions.text import address_prefix, type_label
from riskgrid.functions.timeparse import parse_us_date, with_calendar_parts
from riskgrid.operators import cube, forecast, risk, serving
from riskgrid.operators.features import SCALE, cell_rows, with_cell_means
from riskgrid.operators.ordering import positions
from riskgrid.operators.spatial import AreaIndex
from riskgrid.operators.util import explode_rows, scalar
from riskgrid.plans.context import RiskData
from riskgrid.plans.ingest import block_populations, populated_areas

# A forecast published on this date covers the twelve months from the month before it.
PUBLISHED = dt.date(2018, 12, 15)


def _month_number(year: str | Column = "year", month: str | Column = "month") -> Column:
    year, month = (F.col(c) if isinstance(c, str) else c for c in (year, month))
    return (year * 12 + month - 1).cast("int")


def risk_by_premise_group(spark: SparkSession, root: str, city_code: str | None = None,
                          start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """Severity per resident by tract, month and premise group; the groups of a month add up to its risk."""
    d = RiskData.of(spark, root)
    scoped = risk.with_population(risk.in_scope(d.incidents, city_code, start_year, end_year), d.areas, city_code)
    return scoped.groupBy("tract_geoid", "year", "month", "locgroup").agg(
        (F.sum("severity") / F.first("population")).alias("risk"))


def offence_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly incidents per city and category, and their change in percent on the same month a year before.

    Every category of a city has a row for each month from the city's first incident to its last.
    """
    counts = (RiskData.of(spark, root).incidents.withColumn("at", _month_number())
              .groupBy("city_code", "category", "at").agg(F.count(F.lit(1)).alias("n")))
    span = counts.groupBy("city_code").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    months = (counts.select("city_code", "category").distinct().join(span, "city_code")
              .select("city_code", "category", F.explode(F.sequence("first", "last")).alias("at")))
    dense = months.join(counts, ["city_code", "category", "at"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    before = F.lag("n", 12).over(Window.partitionBy("city_code", "category").orderBy("at"))
    return dense.withColumn("n_year_ago", before).select(
        "city_code", "category", F.floor(F.col("at") / 12).cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"), "n", "n_year_ago",
        F.when(F.col("n_year_ago") > 0, 100 * (F.col("n") - F.col("n_year_ago")) / F.col("n_year_ago")).alias("change_pct"))


def tract_crosswalk(spark: SparkSession, root: str, city_code: str = "CA") -> DataFrame:
    """Which tracts the typed feed's own tract codes stand for, by where the records of each code lie."""
    d = RiskData.of(spark, root)
    points = d.tables.typed_feed.select("record_id", "census_tract", F.col("longitude").alias("x"),
                                        F.col("latitude").alias("y"), F.lit(city_code).alias("city_code")).distinct()
    pairs = (d.index.locate(points).select("census_tract", "tract_geoid", "record_id").distinct()
             .groupBy("census_tract", "tract_geoid").agg(F.count(F.lit(1)).alias("n")))
    codes = d.tables.tract_bounds.select("tract_geoid", F.col("tractce10").cast("int").alias("_code"))
    total = F.sum("n").over(Window.partitionBy("census_tract"))  # one row per pair that occurs
    return pairs.join(codes, "tract_geoid", "left").select(
        "census_tract", "tract_geoid", "n", (F.col("n") / total).alias("share"),
        (F.col("_code") == F.col("census_tract")).alias("same_code"))


def place_in_census_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Each complete, scored record of the typed feed with its census block, that block's tract and residents."""
    d = RiskData.of(spark, root)
    t = d.tables
    severity = R.severity_by_type(F.col("primary_type"), F.col("description"))
    scored = t.typed_feed.na.drop(how="any").withColumn("severity", severity).filter("severity is not null").select(
        "record_id", type_label(F.col("primary_type"), F.col("description")).alias("label"), "severity",
        address_prefix(F.col("block_address")).alias("address_number"), F.col("longitude").alias("x"),
        F.col("latitude").alias("y"), F.lit(0).alias("_all"))
    blocks = t.block_geoms.select("geoid10", F.lit(0).alias("_all"),
                                  G.close_rings(G.wkt_multipolygon(F.col("the_geom"))).alias("shape"))
    placed = AreaIndex(blocks, group="_all", area_id="geoid10").locate(scored, group="_all")
    facts = t.block_geoms.select("geoid10", "tractce10").join(
        block_populations(t.census_pop), F.col("geoid10") == F.col("census_block_full"), "left")
    return placed.join(facts, "geoid10", "left").select(
        "record_id", "label", "severity", "address_number", "geoid10", "tractce10",
        F.col("total_population").alias("population"))


def calendar_training_frame(spark: SparkSession, root: str, city_code: str = "CA",
                            train: tuple[int, int] = (2015, 2016), test: tuple[int, int] = (2017, 2018)) -> DataFrame:
    """Every populated tract and calendar hour of both ranges with its risk and the tract's number as bits.

    The risk is that of the hour's month, weekday and hour of day, so it repeats on each
    such day of the month; extreme values are set to 0 per range.
    """
    d = RiskData.of(spark, root)
    tracts = populated_areas(d.areas).filter(F.col("city_code") == city_code).select("tract_geoid")
    width = max(tracts.count(), 1).bit_length()
    numbered = positions(tracts, [F.col("tract_geoid")], out="_at").select(
        "tract_geoid", F.transform(F.sequence(F.lit(width - 1), F.lit(0), F.lit(-1)), lambda bit: (
            F.floor((F.col("_at") + 1) / F.pow(F.lit(2.0), bit)) % 2).cast("int")).alias("tract_bits"))
    out = None
    for name, (first, last) in {"train": train, "test": test}.items():
        hours = with_calendar_parts(spark.range(cube.hours_in_range(first, last)).select(F.expr(
            f"timestampadd(HOUR, cast(id as int), make_timestamp_ntz({int(first)}, 1, 1, 0, 0, 0))").alias("datetime")))
        hours = F.broadcast(hours.withColumn("slot", F.col("dow") * 24 + F.col("hour")))  # as long as the years are
        cells = cube.dense_cube(d.incidents, d.areas, city_code, first, last, "hour_of_week")
        rows = cells.select("tract_geoid", "year", "month", "slot", "risk").join(hours, ["year", "month", "slot"])
        bound = cube.OUTLIER_SIGMAS * (scalar(rows.agg(F.stddev_pop("risk").alias("s")), "s") or 0.0)
        rows = rows.withColumn("risk", F.when(F.col("risk") < bound, F.col("risk")).otherwise(0.0)).withColumn(
            "range", F.lit(name))
        out = rows if out is None else out.unionByName(rows)
    return out.join(F.broadcast(numbered), "tract_geoid").select(  # one row per tract of a city
        "range", "tract_geoid", "datetime", "year", "month", "dow", "hour", "tract_bits", "risk")


def forecast_accuracy_by_city(spark: SparkSession, root: str, as_of: dt.date = PUBLISHED) -> DataFrame:
    """Errors of the forecast published on a date, per city and month, once the month's incidents are loaded.

    ``r2`` is the mean over the month's weekday-hour cells of the share of the variance
    between the city's tracts that the forecast explains.
    """
    d = RiskData.of(spark, root)
    forecasts = serving.seasonal_naive(d.incidents, d.areas, as_of)
    first_year, first_month = serving.trailing_window(as_of)
    first = (first_year + 1) * 12 + first_month - 1
    keys = ["tract_geoid", "at", "dow", "hour"]
    expected = serving.forecast_cells(forecasts).withColumn("at", F.col("month_offset") + first)
    came = (risk.with_population(d.incidents.withColumn("at", _month_number()), d.areas)
            .filter(F.col("at").between(first, first + 11)).groupBy(*keys)
            .agg((F.sum("severity") / F.first("population")).alias("actual")))
    latest = d.incidents.groupBy("city_code").agg(F.max(_month_number()).alias("_latest"))
    cells = (expected.join(came, keys, "left").withColumn("actual", F.coalesce("actual", F.lit(0.0)))
             .join(d.areas.select("tract_geoid", "city_code"), "tract_geoid").join(latest, "city_code")
             .filter(F.col("at") <= F.col("_latest")))
    error = F.col("value") - F.col("actual")
    per_cell = cells.groupBy("city_code", "at", "dow", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum(error * error).alias("sse"), F.sum(F.abs(error)).alias("sae"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("sst"), (F.min("actual") < F.max("actual")).alias("varies"))
    return per_cell.groupBy("city_code", "at").agg(
        F.sum("n").alias("n"), (F.sum("sse") / F.sum("n")).alias("mse"), (F.sum("sae") / F.sum("n")).alias("mae"),
        F.avg(F.when(F.col("varies"), 1 - F.col("sse") / F.col("sst"))).alias("r2")).select(
        "city_code", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"),
        "n", "mse", F.sqrt("mse").alias("rmse"), "mae", "r2")


def power_map_trial(spark: SparkSession, root: str, city_code: str = "CA", powers: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """Test errors of hour-of-week forests that learn the risk or a power of it, which stresses dangerous hours."""
    d, grain = RiskData.of(spark, root), "hour_of_week"
    train, test = (cube.history_target(d.incidents, d.areas, city_code, grain, year).persist() for year in (2015, 2016))
    actual = explode_rows(test, ["tract_geoid"], F.col("target"), "actual", pos="cell").persist()
    rows = []
    for k in powers:
        def mapped(df: DataFrame) -> DataFrame:
            # The map's scale is chosen so that the label, after the features' own scaling, is (risk * 10^5)^k.
            power = lambda v: v if k == 1 else F.pow(v * 1e5, F.lit(float(k))) / SCALE
            return df.withColumns({c: F.transform(c, power) for c in ("history", "target")})

        train_cells, test_cells = with_cell_means(cell_rows(mapped(train), grain), cell_rows(mapped(test), grain))
        model = forecast.fit("forest", grain, train_cells.persist())
        guess = forecast.predict(model, test_cells, clamp=True).select("tract_geoid", "cell", "prediction")
        back = F.col("prediction") if k == 1 else F.pow(F.col("prediction") * SCALE, F.lit(1.0 / k)) / 1e5
        error = back - F.col("actual")
        m = guess.join(actual, ["tract_geoid", "cell"]).agg(
            F.count(F.lit(1)), F.avg(error * error), F.avg(F.abs(error))).first()
        rows.append((k, m[0], m[1], m[1] ** 0.5 if m[1] is not None else None, m[2]))
        train_cells.unpersist()
    rows.sort(key=lambda r: (r[2] is None, r[2], r[0]))
    return spark.createDataFrame([(*r, i + 1) for i, r in enumerate(rows)],
                                 "power int, n long, mse double, rmse double, mae double, rank int")


def balanced_training_frame(spark: SparkSession, root: str, city_code: str = "CA", start_year: int = 2016,
                            end_year: int = 2017, seed: int = 17) -> DataFrame:
    """Hours with and without incidents in equal numbers, to train classifiers on; nearly all hours are empty."""
    d = RiskData.of(spark, root)
    return cube.balanced_hours(d.incidents, d.areas, city_code, start_year, end_year, seed)


def unreported_incidents(spark: SparkSession, root: str, as_of: dt.date = dt.date(2018, 12, 1)) -> DataFrame:
    """Incidents of the latest twelve months by city, with an estimate of those still to be reported.

    An incident becomes known with its earliest version; without a date of that kind it is left
    out. ``share`` says how much of a month the city used to know after as many months,
    by the incidents of the two years before.
    """
    d = RiskData.of(spark, root)
    known = (d.tables.typed_feed.groupBy(F.col("record_id").alias("incident_id")).agg(F.min("updated_on").alias("_known"))
             .withColumn("city_code", F.lit("CA")).unionByName(
        d.tables.text_feed.groupBy(F.col("report_no").alias("incident_id")).agg(
            F.min(parse_us_date(F.col("date_reported"))).cast("timestamp_ntz").alias("_known"))
        .withColumn("city_code", F.lit("CB"))))
    counts = (d.incidents.join(known, ["city_code", "incident_id"])
              .groupBy("city_code", _month_number().alias("at"),
                       _month_number(F.year("_known"), F.month("_known")).alias("known_at"))
              .agg(F.count(F.lit(1)).alias("n")))
    cut = as_of.year * 12 + as_of.month - 1
    ages = counts.withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(12))))  # a row per pair of months and age
    own, in_time = F.col("at") == cut - F.col("age"), F.col("known_at") < cut
    earlier = F.col("at").between(cut - 36, cut - 13) & in_time

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    found = ages.groupBy("city_code", "age").agg(
        total(own & in_time).alias("known"), total(own & F.col("known_at").isNotNull()).alias("eventual"),
        F.try_divide(total(earlier & (F.col("known_at") - F.col("at") < F.col("age"))), total(earlier)).alias("share"))
    at = F.lit(cut) - F.col("age")
    return found.select("city_code", F.floor(at / 12).cast("int").alias("year"), (at % 12 + 1).cast("int").alias("month"),
                        "known", "share", F.try_divide("known", "share").alias("estimate"), "eventual")


def alias_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The most similar alias for each offence text that matches none, with the incidents it would reclassify.

    Similarity is the number of characters to insert, delete or replace, in capitals and
    without outer spaces. Ties take the alias listed last.
    """
    t = RiskData.of(spark, root).tables
    texts = t.typed_feed.select(F.lit("CA").alias("city_code"), F.col("primary_type").alias("raw_text"),
                                F.col("record_id").alias("id")).unionByName(
        t.text_feed.select(F.lit("CB"), "crime_code_description", "report_no").toDF("city_code", "raw_text", "id"))
    unknown = (texts.filter(F.col("raw_text").isNotNull())
               .join(t.offense_aliases.select(F.col("alias").alias("raw_text")), "raw_text", "left_anti")
               .groupBy("city_code", "raw_text").agg(F.count_distinct("id").alias("n")))

    def plain(text: str | Column) -> Column:
        return F.translate(F.trim(text), string.ascii_lowercase, string.ascii_uppercase)

    # The alias list is kept by hand, so that it fits into one value that every text is compared with.
    aliases = t.offense_aliases.filter("alias is not null").agg(F.collect_list(F.struct(
        plain("alias").alias("plain"), F.negative("listed_order").alias("order"), "alias", "category", "severity"))).scalar()
    best = F.array_min(F.transform(F.col("_aliases"), lambda a: F.struct(
        F.levenshtein(plain("raw_text"), a["plain"]).alias("distance"), a["order"].alias("order"),
        a["alias"].alias("alias"), a["category"].alias("category"), a["severity"].alias("severity"))))
    return unknown.withColumn("_aliases", aliases).withColumn("best", best).select(
        "city_code", "raw_text", "n", "best.alias", "best.category", "best.severity", "best.distance")
