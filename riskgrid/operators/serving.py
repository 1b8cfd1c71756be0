"""Year-ahead forecasts in serving form: the seasonal-naive forecast, packing to
hexadecimal float64 rows and back, monthly roll-ups, and publishing onto the
area table.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrid.operators.risk import with_population
from riskgrid.operators.util import broadcast_if_small, densify, explode_rows, sorted_entries

MONTHS, DAYS, HOURS = 12, 7, 24
CELLS = MONTHS * DAYS * HOURS  # 2016 cells: month offset, weekday, hour


def trailing_window(as_of: dt.date) -> tuple[int, int]:
    """(year, month) of the first of the 12 months from 13 to 2 months before as_of's month."""
    k = as_of.year * 12 + (as_of.month - 1) - 13
    return k // 12, k % 12 + 1


def seasonal_naive(incidents: DataFrame, areas: DataFrame, as_of: dt.date) -> DataFrame:
    """Next year's forecast as the trailing year's risk cube, one 2016-value array per
    tract with at least one incident in the window; stamped with the window's first month."""
    y0, m0 = trailing_window(as_of)
    k0 = y0 * 12 + m0 - 1
    k = F.col("year") * 12 + F.col("month") - 1
    scoped = incidents.filter((k >= k0) & (k < k0 + MONTHS)
                              & F.col("year").between(y0, y0 + 1))
    scoped = with_population(scoped, areas)
    cell = ((k - k0) * DAYS + F.col("dow")) * HOURS + F.col("hour")
    cells = (scoped.withColumn("_i", cell.cast("int")).groupBy("tract_geoid", "_i")
             .agg((F.sum("severity") / F.first("population")).alias("_v")))
    per_tract = sorted_entries(cells, "tract_geoid", "_i", "_v")
    return per_tract.select("tract_geoid", F.lit(y0).alias("year"), F.lit(m0).alias("month"),
                            densify(F.col("_e"), CELLS).alias("forecast"))


def forecast_cells(forecasts: DataFrame, value_col: str = "forecast", out: str = "value") -> DataFrame:
    """One row per tract, month offset, dow and hour of a 2016-value forecast array."""
    exploded = explode_rows(forecasts, ["tract_geoid"], F.col(value_col), out, pos="_i")
    return exploded.select(
        "tract_geoid",
        F.floor(F.col("_i") / (DAYS * HOURS)).cast("int").alias("month_offset"),
        (F.floor(F.col("_i") / HOURS) % DAYS).cast("int").alias("dow"),
        (F.col("_i") % HOURS).cast("int").alias("hour"),
        out,
    )


def monthly_totals(forecasts: DataFrame, value_col: str = "forecast") -> DataFrame:
    """Each tract's forecast summed per month offset (over its 168 weekday-hour cells)."""
    per_month = F.transform(
        F.sequence(F.lit(0), F.lit(MONTHS - 1)),
        lambda m: F.aggregate(F.slice(value_col, m * (DAYS * HOURS) + 1, DAYS * HOURS),
                              F.lit(0.0), lambda acc, v: acc + v))
    return explode_rows(forecasts, ["tract_geoid"], per_month, "total", pos="month_offset").select(
        "tract_geoid", F.col("month_offset").cast("int"), "total")


@F.pandas_udf(T.StringType())
def _pack_hex(values: pd.Series) -> pd.Series:
    return values.map(lambda a: None if a is None else np.asarray(a, dtype="<f8").tobytes().hex())


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _unpack_hex(text: pd.Series) -> pd.Series:
    return text.map(lambda s: None if s is None else np.frombuffer(bytes.fromhex(s), dtype="<f8"))


def pack_hex(values: Column) -> Column:
    """array<double> as lower-case hex of little-endian IEEE-754 float64 bytes."""
    return _pack_hex(values)


def unpack_hex(text: Column) -> Column:
    """Inverse of ``pack_hex``."""
    return _unpack_hex(text)


def pack_forecast(forecasts: DataFrame) -> DataFrame:
    """One serving row per tract: the forecast as hexadecimal float64, with its stamp."""
    return forecasts.select("tract_geoid", pack_hex(F.col("forecast")).alias("prediction"),
                            "year", "month")


def unpack_forecast(serving: DataFrame, shape: tuple[int, ...] = (MONTHS, DAYS, HOURS)) -> DataFrame:
    """Serving rows with a prediction back to one row per tract and forecast cell."""
    values = unpack_hex(F.col("prediction"))
    exploded = explode_rows(serving.filter(F.col("prediction").isNotNull()), ["tract_geoid"], values,
                            "value", pos="_i")
    if shape != (MONTHS, DAYS, HOURS):
        raise ValueError("only the (12, 7, 24) serving shape is unpacked into named axes")
    return exploded.select(
        "tract_geoid",
        F.floor(F.col("_i") / (DAYS * HOURS)).cast("int").alias("month_offset"),
        (F.floor(F.col("_i") / HOURS) % DAYS).cast("int").alias("dow"),
        (F.col("_i") % HOURS).cast("int").alias("hour"), "value")


class DuplicateKeys(ValueError):
    """An update carries the same key more than once."""


def with_prediction_columns(areas: DataFrame) -> DataFrame:
    """``areas`` with null ``prediction``, ``year`` and ``month`` where it lacks them."""
    kinds = {"prediction": "array<double>", "year": "int", "month": "int"}
    return areas.withColumns({c: F.lit(None).cast(t) for c, t in kinds.items() if c not in areas.columns})


def publish(areas: DataFrame, updates: DataFrame, key: str = "tract_geoid",
            value_col: str = "forecast") -> DataFrame:
    """Area rows with ``prediction``, ``year`` and ``month`` set from matching updates.

    Rows without an update keep their current values (null when the area
    table has none yet); updates for unknown keys are ignored; a key repeated
    in ``updates`` raises ``DuplicateKeys``. The result is a new snapshot to
    write, never an in-place rewrite of the table being read.
    """
    dup = updates.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeys(f"repeated {key} in forecast updates: {dup[0][key]}")
    current = with_prediction_columns(areas)
    upd = updates.select(key, F.col(value_col).alias("_p"), F.col("year").alias("_y"),
                         F.col("month").alias("_mo"), F.lit(True).alias("_hit"))
    joined = current.join(upd, key, "left")
    hit = F.col("_hit").isNotNull()
    return joined.withColumns({
        "prediction": F.when(hit, F.col("_p")).otherwise(F.col("prediction")),
        "year": F.when(hit, F.col("_y")).otherwise(F.col("year")),
        "month": F.when(hit, F.col("_mo")).otherwise(F.col("month")),
    }).drop("_p", "_y", "_mo", "_hit")
