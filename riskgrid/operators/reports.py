"""Per-request reports: how a request's tract compares with its city and its past.

Requests are located first (grid join). Forecasts are per tract arrays of
12 x 7 x 24 cells. City means weight tracts equally; since that mean is
linear, it is taken once per city and cell (a small table) and then read
exactly like a tract's own forecast, so no request is ever paired with all
the tracts of its city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgrid.operators.serving import DAYS, HOURS, MONTHS
from riskgrid.operators.util import broadcast_if_small, explode_rows

VISIT_HOURS = tuple(range(9, 22))  # 9am to 10pm: hours 9..21
RANK_DECIMALS = 12
# Size bound of one forecast row: its cells as doubles plus keys and stamps.
FORECAST_ROW_BYTES = 8 * MONTHS * DAYS * HOURS + 256


def city_forecasts(forecasts: DataFrame, areas: DataFrame) -> DataFrame:
    """Per city: the equal-weight mean over its forecast tracts of every cell,
    stamped like the tract forecasts (year, month of the first month)."""
    with_city = forecasts.join(broadcast_if_small(areas.select("tract_geoid", "city_code")), "tract_geoid")
    cells = explode_rows(with_city, ["city_code", "year", "month"], F.col("forecast"), "_v", pos="_i")
    per_cell = cells.groupBy("city_code", "year", "month", "_i").agg(F.avg("_v").alias("_v"))
    return per_cell.groupBy("city_code", "year", "month").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_v"))), lambda s: s["_v"]).alias("forecast"))


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + v) / F.size(values)


def _month_slice(forecast: Column, m: Column) -> Column:
    return F.slice(forecast, m * (DAYS * HOURS) + 1, DAYS * HOURS)


def _with_forecasts(located: DataFrame, forecasts: DataFrame, areas: DataFrame) -> DataFrame:
    """Located requests with their tract's forecast (tf) and their city's (cf)."""
    tract_city = broadcast_if_small(areas.select("tract_geoid", "city_code"))
    cities = city_forecasts(forecasts, areas)
    tf = forecasts.select("tract_geoid", F.col("forecast").alias("tf"),
                          F.col("month").alias("first_month"))
    return (located.join(tract_city, "tract_geoid", "left")
            .join(broadcast_if_small(tf, row_bytes=FORECAST_ROW_BYTES), "tract_geoid", "left")
            .join(broadcast_if_small(cities.select("city_code", F.col("forecast").alias("cf")),
                                     row_bytes=FORECAST_ROW_BYTES), "city_code", "left"))


def block_vs_city(located: DataFrame, forecasts: DataFrame, areas: DataFrame) -> DataFrame:
    """Each request's tract mean forecast against its city's, in percent."""
    j = _with_forecasts(located, forecasts, areas)
    tract_mean = F.when(F.col("tf").isNotNull(), _mean(F.col("tf")))
    city_mean = F.when(F.col("tf").isNotNull(), _mean(F.col("cf")))
    return j.select("request_id", "tract_geoid", tract_mean.alias("tract_mean"),
                    city_mean.alias("city_mean")).withColumn(
        "pct", F.when(F.col("city_mean") != 0,
                      100 * (F.col("tract_mean") - F.col("city_mean")) / F.col("city_mean")))


def months_above_city(located: DataFrame, forecasts: DataFrame, areas: DataFrame) -> DataFrame:
    """Per request and month offset: tract and city monthly means, whether the tract
    is above, and whether it is at or below the city in all twelve months."""
    j = _with_forecasts(located, forecasts, areas)
    months = j.select("request_id", "tf", "cf", F.explode(F.sequence(F.lit(0), F.lit(MONTHS - 1))).alias("month_offset"))
    has = F.col("tf").isNotNull()
    rows = months.select(
        "request_id", F.col("month_offset").cast("int"),
        F.when(has, _mean(_month_slice(F.col("tf"), F.col("month_offset")))).alias("tract_mean"),
        F.when(has, _mean(_month_slice(F.col("cf"), F.col("month_offset")))).alias("city_mean"))
    rows = rows.withColumn("above", F.col("tract_mean") > F.col("city_mean"))
    w = Window.partitionBy("request_id")
    return rows.withColumn("safer_all_year", ~F.bool_or("above").over(w))


def visits(located: DataFrame) -> DataFrame:
    """Visitor requests with both dates, reversed dates swapped, one row per visit day."""
    kind = F.lower(F.trim(F.col("kind")))
    v = located.filter((kind == "visitor") & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    lo, hi = F.least("start_date", "end_date"), F.greatest("start_date", "end_date")
    return v.withColumn("day", F.explode(F.sequence(lo, hi)))


def _day_hours(days: DataFrame, forecast_col: str) -> Column:
    """The 24 hourly cells of a visit day: its calendar month's offset and its weekday."""
    m = F.pmod(F.month("day") - F.col("first_month"), F.lit(MONTHS))
    start = (m * DAYS + F.weekday("day")) * HOURS + 1
    return F.slice(F.col(forecast_col), start, HOURS)


def _visit_hour_means(located: DataFrame, forecasts: DataFrame, areas: DataFrame) -> DataFrame:
    """(request_id, tract_geoid, hour, tract mean, city mean) over the visit days."""
    days = _with_forecasts(visits(located), forecasts, areas)
    days = days.withColumn("first_month", F.coalesce("first_month", F.lit(1)))
    per = days.select("request_id", "tract_geoid", "tf",
                      F.when(F.col("tf").isNotNull(), _day_hours(days, "tf")).alias("_t"),
                      F.when(F.col("tf").isNotNull(), _day_hours(days, "cf")).alias("_c"))
    exploded = per.select("request_id", "tract_geoid", F.posexplode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("_k", "hour"),
                          "_t", "_c")
    exploded = exploded.select("request_id", "tract_geoid", F.col("hour").cast("int"),
                               F.try_element_at("_t", F.col("hour") + 1).alias("_tv"),
                               F.try_element_at("_c", F.col("hour") + 1).alias("_cv"))
    return exploded.groupBy("request_id", "tract_geoid", "hour").agg(
        F.avg("_tv").alias("mean_risk"), F.avg("_cv").alias("city_risk"))


def peak_hours(located: DataFrame, forecasts: DataFrame, areas: DataFrame) -> DataFrame:
    """Per visitor request: the two hours with the highest mean forecast over the visit
    (ties: the earlier hour), with the mean over all 24 hours."""
    hours = _visit_hour_means(located, forecasts, areas)
    # Means are ranked at 12 decimals: hours whose means differ only by summation
    # order count as tied and go to the earlier hour on every run.
    w = Window.partitionBy("request_id").orderBy(F.round("mean_risk", RANK_DECIMALS).desc_nulls_last(), F.col("hour"))
    wall = Window.partitionBy("request_id")
    ranked = hours.withColumns({"rank": F.row_number().over(w).cast("int"),
                                "all_hours_mean": F.avg("mean_risk").over(wall)})
    out = ranked.filter(F.col("rank") <= 2)
    has = F.col("mean_risk").isNotNull()
    return out.select("request_id", "rank", F.when(has, F.col("hour")).alias("hour"), "mean_risk",
                      "all_hours_mean")


def visit_vs_city(located: DataFrame, forecasts: DataFrame, areas: DataFrame,
                  hours=VISIT_HOURS) -> DataFrame:
    """Per visitor request: tract and city mean forecast over the visit's days and
    daytime hours, and the tract's excess over the city in percent. A visitor who names no
    dates has nulls."""
    h = _visit_hour_means(located, forecasts, areas).filter(F.col("hour").isin(list(hours)))
    means = h.groupBy("request_id").agg(F.avg("mean_risk").alias("tract_mean"), F.avg("city_risk").alias("city_mean"))
    visitors = located.filter(F.lower(F.trim(F.col("kind"))) == "visitor").select("request_id", "tract_geoid")
    return visitors.join(means, "request_id", "left").withColumn("pct", F.when(F.col("city_mean") != 0,
                                        100 * (F.col("tract_mean") - F.col("city_mean")) / F.col("city_mean")))


def five_year_trend(located: DataFrame, rates: DataFrame, year: int, span: int = 5) -> DataFrame:
    """Per request: its tract's yearly rate ``span`` years before ``year`` and in ``year``,
    the change in percent and its direction."""
    old = rates.filter(F.col("year") == year - span).select("tract_geoid", F.col("rate").alias("old_rate"))
    new = rates.filter(F.col("year") == year).select("tract_geoid", F.col("rate").alias("new_rate"))
    j = (located.select("request_id", "tract_geoid")
         .join(broadcast_if_small(old), "tract_geoid", "left")
         .join(broadcast_if_small(new), "tract_geoid", "left"))
    pct = F.when(F.col("old_rate") != 0, 100 * (F.col("new_rate") - F.col("old_rate")) / F.col("old_rate"))
    direction = (F.when(F.col("change_pct") > 0, "increase").when(F.col("change_pct") < 0, "decrease")
                 .when(F.col("change_pct") == 0, "same"))
    return j.withColumn("change_pct", pct).withColumn("direction", direction).select(
        "request_id", "tract_geoid", "old_rate", "new_rate", "change_pct", "direction")


def advice_text(located: DataFrame, trend: DataFrame, versus: DataFrame, peaks: DataFrame,
                visit: DataFrame) -> DataFrame:
    """One short advice text per request from the resident or visitor findings."""
    kind = F.lower(F.trim(F.col("kind")))
    top = peaks.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "hour"))).alias("_p"))
    j = (located.select("request_id", "kind", "tract_geoid")
         .join(trend.select("request_id", "change_pct", "direction"), "request_id", "left")
         .join(versus.select("request_id", F.col("pct").alias("vs_city")), "request_id", "left")
         .join(top, "request_id", "left")
         .join(visit.select("request_id", F.col("pct").alias("visit_pct")), "request_id", "left"))

    def relation(p):
        return F.when(p >= 0, F.format_string("%.1f%% above", p)).otherwise(F.format_string("%.1f%% below", -p))

    resident = F.concat_ws(" ",
        F.when(F.col("direction").isNotNull(),
               F.format_string("Incidents per resident show a %s of %.1f%% over five years.",
                               F.col("direction"), F.abs(F.col("change_pct")))),
        F.when(F.col("vs_city").isNotNull(),
               F.concat(F.lit("Forecast risk is "), relation(F.col("vs_city")), F.lit(" the city average."))))
    hours = F.transform(F.col("_p"), lambda s: F.format_string("%02d:00", s["hour"]))
    visitor = F.concat_ws(" ",
        F.when(F.size(F.filter(hours, lambda h: h.isNotNull())) > 0,
               F.concat(F.lit("Take most care around "), F.array_join(hours, " and "), F.lit("."))),
        F.when(F.col("visit_pct").isNotNull(),
               F.concat(F.lit("Daytime risk during the visit is "), relation(F.col("visit_pct")),
                        F.lit(" the city average."))))
    text = (F.when(F.col("tract_geoid").isNull(), F.lit("This place is outside the covered areas."))
            .when(kind == "visitor", visitor).otherwise(resident))
    return j.select("request_id", F.lower(F.trim(F.col("kind"))).alias("kind"), "tract_geoid",
                    F.when(text == "", F.lit("No forecast is available for this area yet.")).otherwise(text)
                    .alias("advice"))
