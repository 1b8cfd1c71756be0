"""Risk per resident: severity or counts over tract population, at several grains.

All rates aggregate incidents first (partial and final hash aggregate, so a
hot tract or address collapses map-side) and attach tract populations with a
broadcast join of the small, size-checked area table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.operators.util import broadcast_if_small, scalar
from riskgrid.plans.ingest import populated_areas

FIRST_YEAR, LAST_YEAR = 2014, 2019


def in_scope(incidents: DataFrame, city_code: str | None = None, start_year: int | None = None,
             end_year: int | None = None) -> DataFrame:
    """Incidents of one city (None: all) and an inclusive year range (None: open)."""
    cond = F.lit(True)
    if city_code is not None:
        cond = cond & (F.col("city_code") == city_code)
    if start_year is not None:
        cond = cond & (F.col("year") >= start_year)
    if end_year is not None:
        cond = cond & (F.col("year") <= end_year)
    return incidents.filter(cond)


def with_population(incidents: DataFrame, areas: DataFrame, city_code: str | None = None) -> DataFrame:
    """Keep incidents in populated tracts and attach ``population``."""
    pops = populated_areas(areas)
    if city_code is not None:
        pops = pops.filter(F.col("city_code") == city_code)
    return incidents.join(broadcast_if_small(pops.drop("city_code")), "tract_geoid")


def _rate(numerator: Column) -> Column:
    return (numerator / F.first("population")).alias("_r")


def severity_risk(incidents: DataFrame, areas: DataFrame, city_code: str | None = None,
                  start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """sum(severity) / population per tract, year, month, dow and hour with an incident."""
    scoped = with_population(in_scope(incidents, city_code, start_year, end_year), areas, city_code)
    return (scoped.groupBy("tract_geoid", "year", "month", "dow", "hour")
            .agg((F.sum("severity") / F.first("population")).alias("risk")))


def timestamp_risk(incidents: DataFrame, areas: DataFrame, city_code: str | None = None,
                   start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """sum(severity) / population per tract and exact incident timestamp."""
    scoped = with_population(in_scope(incidents, city_code, start_year, end_year), areas, city_code)
    return (scoped.groupBy("tract_geoid", "datetime")
            .agg((F.sum("severity") / F.first("population")).alias("risk")))


def count_rate(incidents: DataFrame, areas: DataFrame, city_code: str | None = None,
               start_year: int | None = None, end_year: int | None = None, grain: str = "dow",
               split: bool = False) -> DataFrame:
    """Incidents / population per tract, year, month and slot (dow or hour),
    optionally split by offence class (ppo, violence; null when not split)."""
    if grain not in ("dow", "hour"):
        raise ValueError(f"grain must be 'dow' or 'hour', not {grain!r}")
    scoped = with_population(in_scope(incidents, city_code, start_year, end_year), areas, city_code)
    ppo = F.col("ppo") if split else F.lit(None).cast("string")
    vio = F.col("violence") if split else F.lit(None).cast("string")
    return (scoped.withColumns({"slot": F.col(grain), "ppo": ppo, "violence": vio})
            .groupBy("tract_geoid", "year", "month", "slot", "ppo", "violence")
            .agg((F.count(F.lit(1)) / F.first("population")).alias("rate")))


def normalised_risk(incidents: DataFrame, areas: DataFrame, city_code: str | None = None,
                    start_year: int | None = None, end_year: int | None = None,
                    grain: str = "dow") -> DataFrame:
    """Cell risk over the largest cell risk at the same grain over all cities and years.

    Only the numerator is filtered by city and years. Cells are aggregated
    once and cached; the divisor is a single scalar.
    """
    if grain not in ("dow", "hour_of_week"):
        raise ValueError(f"grain must be 'dow' or 'hour_of_week', not {grain!r}")
    hour = F.col("hour") if grain == "hour_of_week" else F.lit(None).cast("int")
    cells = (with_population(incidents, areas)
             .withColumn("hour", hour)
             .groupBy("tract_geoid", "city_code", "year", "month", "dow", "hour")
             .agg((F.sum("severity") / F.first("population")).alias("risk"))
             .persist())
    divisor = scalar(cells.agg(F.max("risk").alias("m")), "m")
    scoped = in_scope(cells, city_code, start_year, end_year)
    value = F.try_divide(F.col("risk"), F.lit(divisor).cast("double")) if divisor else F.lit(None)
    return scoped.select("tract_geoid", "year", "month", "dow", "hour", value.cast("double").alias("value"))


def year_spine(areas: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """(tract_geoid, city_code, population, year) for every populated tract and year."""
    return populated_areas(areas).withColumn(
        "year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))


def block_year_rate(incidents: DataFrame, areas: DataFrame, first_year: int = FIRST_YEAR,
                    last_year: int = LAST_YEAR) -> DataFrame:
    """Incidents / population per populated tract and calendar year; 0 without incidents."""
    counts = (in_scope(incidents, None, first_year, last_year)
              .groupBy("tract_geoid", "year").agg(F.count(F.lit(1)).alias("n")))
    spine = broadcast_if_small(year_spine(areas, first_year, last_year))
    return (counts.join(spine, ["tract_geoid", "year"], "right")
            .select("tract_geoid", "year",
                    (F.coalesce("n", F.lit(0)) / F.col("population")).alias("rate")))


def city_year_rate(incidents: DataFrame, areas: DataFrame, first_year: int = FIRST_YEAR,
                   last_year: int = LAST_YEAR) -> DataFrame:
    """Per city with tracts and year: incidents in populated tracts / city population."""
    city_pop = areas.groupBy("city_code").agg(F.sum("population").alias("pop"))
    counts = (with_population(in_scope(incidents, None, first_year, last_year), areas)
              .groupBy("city_code", "year").agg(F.count(F.lit(1)).alias("n")))
    spine = city_pop.withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
    rate = F.try_divide(F.coalesce("n", F.lit(0)).cast("double"), F.col("pop").cast("double"))
    return (counts.join(broadcast_if_small(spine), ["city_code", "year"], "right")
            .select("city_code", "year", F.coalesce(rate, F.lit(0.0)).alias("rate")))


def relative_change(incidents: DataFrame, areas: DataFrame, old_year: int, new_year: int) -> DataFrame:
    """(old - new) / old of each populated tract's yearly rate; +inf when only old is 0,
    null when both are 0."""
    rates = block_year_rate(incidents, areas, min(old_year, new_year), max(old_year, new_year))
    wide = rates.groupBy("tract_geoid").agg(
        F.max(F.when(F.col("year") == old_year, F.col("rate"))).alias("old_rate"),
        F.max(F.when(F.col("year") == new_year, F.col("rate"))).alias("new_rate"))
    old, new = F.col("old_rate"), F.col("new_rate")
    change = (F.when((old == 0) & (new == 0), F.lit(None).cast("double"))
              .when(old == 0, F.lit(float("inf")))
              .otherwise((old - new) / old))
    return wide.select("tract_geoid", "old_rate", "new_rate", change.alias("change"))
