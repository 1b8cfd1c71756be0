"""Dense risk cubes, training windows and hourly series.

Cubes are zero-filled, so their size is fixed by the number of tracts and the
calendar, not by the data. They are built without a spine join: incidents
are aggregated to sparse cells (map-side combine), gathered per tract into an
index-sorted list whose length is bounded by the calendar grain, and expanded
per tract in one pass by concatenating each cell with the run of zeros before
it (``densify``). Nothing is shuffled but the sparse cells, and no group grows
with the number of incidents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.functions.timeparse import epoch_seconds
from riskgrid.operators.ordering import positions
from riskgrid.operators.risk import in_scope, with_population
from riskgrid.operators.sampling import uniform
from riskgrid.operators.taxonomy import PPO_ORDER, VIOLENCE_ORDER
from riskgrid.operators.util import broadcast_if_small, densify, explode_rows, scalar, sorted_entries
from riskgrid.plans.ingest import populated_areas


@dataclass(frozen=True)
class Grain:
    """A calendar grain: slots per month and whether cells split by offence class."""
    name: str
    slots: int
    classes: bool = False

    @property
    def cells_per_month(self) -> int:
        return self.slots * (len(PPO_ORDER) * len(VIOLENCE_ORDER) if self.classes else 1)

    def slot(self) -> Column:
        return {
            "dow": F.col("dow"), "day": F.dayofmonth("datetime") - 1, "hour": F.col("hour"),
            "hour_of_week": F.col("dow") * 24 + F.col("hour"),
            "dow_class": F.col("dow"), "hour_class": F.col("hour"),
        }[self.name].cast("int")


GRAINS = {g.name: g for g in (
    Grain("dow", 7), Grain("day", 31), Grain("hour", 24), Grain("hour_of_week", 168),
    Grain("dow_class", 7, True), Grain("hour_class", 24, True),
)}


def grain_of(name: str) -> Grain:
    if name not in GRAINS:
        raise ValueError(f"unknown grain {name!r}; expected one of {sorted(GRAINS)}")
    return GRAINS[name]


def _class_index() -> Column:
    ppo = F.array_position(F.array(*[F.lit(v) for v in PPO_ORDER]), F.col("ppo")) - 1
    vio = F.array_position(F.array(*[F.lit(v) for v in VIOLENCE_ORDER]), F.col("violence")) - 1
    return (ppo * len(VIOLENCE_ORDER) + vio).cast("int")


def cell_index(grain: Grain, start_year: int) -> Column:
    """Position of an incident's cell in chronological order: year, month, slot, class."""
    month_pos = (F.col("year") - start_year) * 12 + F.col("month") - 1
    idx = month_pos * grain.slots + grain.slot()
    if grain.classes:
        idx = idx * (len(PPO_ORDER) * len(VIOLENCE_ORDER)) + _class_index()
    return idx.cast("int")


def sparse_cells(incidents: DataFrame, areas: DataFrame, city_code: str | None, start_year: int,
                 n_years: int, grain: Grain, measure: str = "severity") -> DataFrame:
    """(tract_geoid, _i, _v): the cells of populated tracts that hold incidents, by chronological position."""
    scoped = with_population(in_scope(incidents, city_code, start_year, start_year + n_years - 1), areas, city_code)
    amount = F.col("severity") if measure == "severity" else F.lit(1)
    if grain.classes:
        scoped = scoped.filter(_class_index().isNotNull())
    return (scoped.withColumn("_i", cell_index(grain, start_year))
            .groupBy("tract_geoid", "_i")
            .agg((F.sum(amount) / F.first("population")).alias("_v")))


def _populated(areas: DataFrame, city_code: str | None) -> DataFrame:
    tracts = populated_areas(areas)
    if city_code is not None:
        tracts = tracts.filter(F.col("city_code") == city_code)
    return broadcast_if_small(tracts.select("tract_geoid", "city_code"))


def dense_vectors(incidents: DataFrame, areas: DataFrame, city_code: str | None, start_year: int,
                  n_years: int, grain: Grain, measure: str = "severity") -> DataFrame:
    """(tract_geoid, city_code, values) for every populated tract of the city: its zero-filled
    cube over ``n_years`` from ``start_year`` as one array in chronological cell order.

    ``measure`` is 'severity' (sum of severity / population) or 'count'.
    """
    cells = sparse_cells(incidents, areas, city_code, start_year, n_years, grain, measure)
    joined = sorted_entries(cells, "tract_geoid", "_i", "_v").join(_populated(areas, city_code), "tract_geoid", "right")
    width = n_years * 12 * grain.cells_per_month
    return joined.select("tract_geoid", "city_code", densify(F.col("_e"), width).alias("values"))


def explode_cells(vectors: DataFrame, grain: Grain, start_year: int, values: str = "values",
                  value_name: str = "risk") -> DataFrame:
    """Dense vectors back to one row per tract, year, month, slot (and class)."""
    c = grain.cells_per_month
    k = len(PPO_ORDER) * len(VIOLENCE_ORDER)
    exploded = explode_rows(vectors, ["tract_geoid"], F.col(values), value_name, pos="_i")
    month_pos = F.floor(F.col("_i") / c)
    within = F.col("_i") % c
    slot = F.floor(within / k) if grain.classes else within
    out = {
        "year": (F.lit(start_year) + F.floor(month_pos / 12)).cast("int"),
        "month": (month_pos % 12 + 1).cast("int"),
        "slot": slot.cast("int"),
    }
    if grain.classes:
        cls = within % k
        out["ppo"] = F.element_at(F.array(*[F.lit(v) for v in PPO_ORDER]),
                                  (F.floor(cls / len(VIOLENCE_ORDER)) + 1).cast("int"))
        out["violence"] = F.element_at(F.array(*[F.lit(v) for v in VIOLENCE_ORDER]),
                                       (cls % len(VIOLENCE_ORDER) + 1).cast("int"))
    else:
        out["ppo"] = F.lit(None).cast("string")
        out["violence"] = F.lit(None).cast("string")
    return exploded.withColumns(out).select("tract_geoid", "year", "month", "slot", "ppo", "violence",
                                            value_name)


def dense_cube(incidents: DataFrame, areas: DataFrame, city_code: str | None, start_year: int,
               end_year: int, grain: str = "dow") -> DataFrame:
    """Zero-filled risk per populated tract, year, month and slot (and class) of the range."""
    g = grain_of(grain)
    vectors = dense_vectors(incidents, areas, city_code, start_year, end_year - start_year + 1, g)
    return explode_cells(vectors, g, start_year)


def nonzero_cells(incidents: DataFrame, areas: DataFrame, city_code: str | None, start_year: int,
                  end_year: int, grain: str = "dow") -> DataFrame:
    """Per populated tract: cells of its dense cube with a risk other than 0, all its cells, and whether it has none.

    The calendar gives the number of all cells, so the zeros are never built.
    """
    g, years = grain_of(grain), end_year - start_year + 1
    found = (sparse_cells(incidents, areas, city_code, start_year, years, g).filter(F.col("_v") != 0)
             .groupBy("tract_geoid").agg(F.count(F.lit(1)).alias("nonzero")))
    return (found.join(_populated(areas, city_code), "tract_geoid", "right")
            .select("tract_geoid", F.coalesce("nonzero", F.lit(0)).alias("nonzero"),
                    F.lit(years * 12 * g.cells_per_month).cast("long").alias("cells"))
            .withColumn("empty", F.col("nonzero") == 0))


def sparsity(incidents: DataFrame, areas: DataFrame, city_code: str | None, start_year: int, end_year: int,
             grain: str) -> DataFrame:
    """Cells, positive cells, their share, zero cells and tracts with no positive cell."""
    per_tract = nonzero_cells(incidents, areas, city_code, start_year, end_year, grain)
    return per_tract.agg(
        F.sum("cells").cast("long").alias("cells"), F.sum("nonzero").cast("long").alias("positive"),
        F.count_if("empty").alias("tracts_without_any"),
    ).select(F.lit(grain).alias("grain"), "cells", "positive",
             F.try_divide(F.col("positive").cast("double"), F.col("cells").cast("double")).alias("share"),
             (F.col("cells") - F.col("positive")).alias("zeros"), "tracts_without_any")


def history_target(incidents: DataFrame, areas: DataFrame, city_code: str | None, grain: str,
                   first_year: int, last_year: int | None = None) -> DataFrame:
    """Per populated tract: two years of cells as ``history``, the third as ``target``.

    The window must span exactly three years. For hour_of_week, history ends
    with 24 trend values (12 * first_year + i) / 24000, i = 0..23.
    """
    last_year = first_year + 2 if last_year is None else last_year
    if last_year - first_year != 2:
        raise ValueError("a training window spans exactly three years")
    g = grain_of(grain)
    vectors = dense_vectors(incidents, areas, city_code, first_year, 3, g)
    h = 24 * g.cells_per_month
    history = F.slice("values", 1, h)
    if g.name == "hour_of_week":
        trend = F.transform(F.sequence(F.lit(0), F.lit(23)),
                            lambda i: (F.lit(12 * first_year) + i) / F.lit(24000.0))
        history = F.concat(history, trend)
    return vectors.select("tract_geoid", F.lit(first_year).alias("first_year"),
                          history.alias("history"),
                          F.slice("values", h + 1, 12 * g.cells_per_month).alias("target"))


def cube_correlation(incidents: DataFrame, areas: DataFrame, city_code: str | None, grain: str,
                     year_a: int, year_b: int) -> DataFrame:
    """Pearson correlation of two years' dense cubes, paired by tract, month and slot."""
    g = grain_of(grain)
    a = dense_vectors(incidents, areas, city_code, year_a, 1, g).select("tract_geoid", F.col("values").alias("a"))
    b = dense_vectors(incidents, areas, city_code, year_b, 1, g).select("tract_geoid", F.col("values").alias("b"))
    pairs = a.join(b, "tract_geoid").select(F.explode(F.arrays_zip("a", "b")).alias("p"))
    x, y = F.col("p.a"), F.col("p.b")
    stats = pairs.agg(F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("cov"),
                      F.stddev_pop(x).alias("sa"), F.stddev_pop(y).alias("sb"))
    return stats.select("n", F.try_divide(F.col("cov"), F.col("sa") * F.col("sb")).alias("correlation"))


# ---------------------------------------------------------------------------
# Hourly series
# ---------------------------------------------------------------------------
def _hour_index(ts: Column, start_year: int) -> Column:
    start = F.make_timestamp_ntz(F.lit(start_year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.floor((epoch_seconds(ts) - epoch_seconds(start)) / 3600).cast("int")


def hourly_cells(incidents: DataFrame, areas: DataFrame, city_code: str | None, start_year: int,
                 end_year: int) -> DataFrame:
    """Sparse (tract_geoid, hour index from start_year-01-01, risk) of incident hours."""
    scoped = with_population(in_scope(incidents, city_code, start_year, end_year), areas, city_code)
    return (scoped.withColumn("_h", _hour_index(F.col("datetime"), start_year))
            .groupBy("tract_geoid", "_h")
            .agg((F.sum("severity") / F.first("population")).alias("risk")))


def hours_in_range(start_year: int, end_year: int) -> int:
    import datetime as _dt
    return int((_dt.datetime(end_year + 1, 1, 1) - _dt.datetime(start_year, 1, 1)).total_seconds() // 3600)


# Output rows per task when a sparse series is expanded to every hour.
ROWS_PER_EXPAND_TASK = 4_000_000


def expand_hours(cells: DataFrame, areas: DataFrame, city_code: str | None, start_year: int,
                 end_year: int, value: str = "risk") -> DataFrame:
    """Sparse hourly cells to every populated tract and hour of the range, 0 where empty.

    Each tract's incident hours (at most the hours of the range) are densified
    into one array and exploded. The expansion is spread over a fixed number of
    tasks sized by its output (tracts x hours), so adaptive execution does not
    merge it into a few tasks that each emit hundreds of millions of rows.
    """
    n = hours_in_range(start_year, end_year)
    tracts = populated_areas(areas)
    if city_code is not None:
        tracts = tracts.filter(F.col("city_code") == city_code)
    tracts = tracts.select("tract_geoid")
    n_tracts = tracts.count()
    sc = cells.sparkSession.sparkContext
    parts = max(sc.defaultParallelism, -(-n_tracts * n // ROWS_PER_EXPAND_TASK), 1)
    per_tract = sorted_entries(cells, "tract_geoid", "_h", value)
    joined = tracts.join(per_tract, "tract_geoid", "left").repartition(parts, "tract_geoid")
    # The lambda-built array gets its own projection (one row per tract), so the
    # explode and everything after it stay in generated code.
    dense = joined.select("tract_geoid", densify(F.col("_e"), n).alias("_d"))
    exploded = dense.select("tract_geoid", F.posexplode_outer("_d").alias("_h", value))
    return exploded.select(
        "tract_geoid",
        F.expr(f"timestampadd(HOUR, _h, make_timestamp_ntz({int(start_year)}, 1, 1, 0, 0, 0))").alias("datetime"),
        value)


def hourly_spine(incidents: DataFrame, areas: DataFrame, city_code: str | None, start_year: int,
                 end_year: int) -> DataFrame:
    """Every populated tract and hour of the years: summed risk of that hour, else 0."""
    cells = hourly_cells(incidents, areas, city_code, start_year, end_year)
    return expand_hours(cells, areas, city_code, start_year, end_year)


OUTLIER_SIGMAS = 20.0


def hourly_series(incidents: DataFrame, areas: DataFrame, city_code: str | None,
                  ranges: dict[str, tuple[int, int]]) -> DataFrame:
    """Cleaned gap-free hourly risk per range: within each range, incident hours at or
    above 20 population deviations of that range's incident hours become 0, then
    gaps are filled with 0."""
    out = None
    for name, (start_year, end_year) in ranges.items():
        cells = hourly_cells(incidents, areas, city_code, start_year, end_year).persist()
        sigma = scalar(cells.agg(F.stddev_pop("risk").alias("s")), "s") or 0.0
        cleaned = cells.withColumn("risk", F.when(F.col("risk") < F.lit(OUTLIER_SIGMAS * sigma),
                                                  F.col("risk")).otherwise(F.lit(0.0)))
        part = expand_hours(cleaned, areas, city_code, start_year, end_year).select(
            F.lit(name).alias("range"), "tract_geoid", "datetime", "risk")
        out = part if out is None else out.unionByName(part)
    return out


def suppress_outliers(rows: DataFrame, value: str = "risk", sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Zero values not below ``sigmas`` population deviations of all values (the mean
    is not subtracted); flag them as ``zeroed``."""
    sigma = scalar(rows.agg(F.stddev_pop(value).alias("s")), "s")
    bound = F.lit(sigmas * (sigma or 0.0))
    zeroed = ~(F.col(value) < bound)
    return rows.withColumns({value: F.when(zeroed, F.lit(0.0)).otherwise(F.col(value)),
                             "zeroed": zeroed})


def balanced_hours(incidents: DataFrame, areas: DataFrame, city_code: str, start_year: int, end_year: int,
                   seed: int) -> DataFrame:
    """Hours with and without an incident in equal numbers, from all populated tracts and hours of the years.

    All rows of the smaller class are kept, and as many of the larger, each with the same
    chance. ``weight`` is how many rows of its label a kept row stands for. The empty hours
    are drawn as they are generated, so that the full frame is never stored or shuffled.
    """
    hours = hours_in_range(start_year, end_year)
    tracts = populated_areas(areas).filter(F.col("city_code") == city_code).select("tract_geoid").persist()
    busy = (with_population(in_scope(incidents, city_code, start_year, end_year), areas, city_code)
            .groupBy("tract_geoid", _hour_index(F.col("datetime"), start_year).alias("_h"))
            .agg(F.max("severity").alias("severity")).persist())
    n_tracts, n_busy = tracts.count(), busy.count()
    n_empty = n_tracts * hours - n_busy
    keep = min(n_busy, n_empty)
    parts = max(tracts.sparkSession.sparkContext.defaultParallelism, -(-n_tracts * hours // ROWS_PER_EXPAND_TASK))
    chance = uniform(seed, F.col("tract_geoid"), F.col("_h"))

    def drawn(rows_below, total: int, label: int) -> DataFrame:
        """``keep`` of the ``total`` rows of a class: those with the lowest random numbers."""
        share = 1.0 if keep == total else min(1.0, (keep + 6 * keep ** 0.5 + 10) / total)
        rows = rows_below(share).persist()
        while share < 1 and rows.count() < keep:  # hardly ever: the share has room for six deviations
            share = min(1.0, 2 * share)
            rows = rows_below(share).persist()
        if keep < total:
            rows = positions(rows, [chance, F.col("tract_geoid"), F.col("_h")]).filter(F.col("position") < keep)
        return rows.select("tract_geoid", "_h", F.lit(label).alias("label"), "severity",
                           F.lit(total / keep if keep else None).cast("double").alias("weight"))

    def empty_below(share: float) -> DataFrame:
        grid = tracts.repartition(parts).select("tract_geoid", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_h"))
        return grid.filter(chance < share).join(busy, ["tract_geoid", "_h"], "left_anti").withColumn("severity", F.lit(0))

    both = drawn(lambda share: busy.filter(chance < share), n_busy, 1).unionByName(drawn(empty_below, n_empty, 0))
    if not keep:
        both = both.filter(F.lit(False))
    return both.select("tract_geoid", F.expr(
        f"timestampadd(HOUR, _h, make_timestamp_ntz({int(start_year)}, 1, 1, 0, 0, 0))").alias("datetime"),
        "label", "severity", "weight")
