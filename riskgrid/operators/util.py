"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count, and byte budget, of a side that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       row_bytes: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``row_bytes`` is an upper bound on one row's size for wide rows (arrays); the
    row limit then also keeps the side within ``MAX_BROADCAST_BYTES``. The row
    count is checked with a bounded scan (``limit(max_rows + 1)``), so a side that
    grows with the data falls back to a shuffle join instead of overwhelming the
    driver and executors.
    """
    if row_bytes:
        max_rows = max(1, min(max_rows, MAX_BROADCAST_BYTES // row_bytes))
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def scalar(df: DataFrame, column: str):
    """Value of ``column`` in a one-row aggregate (tiny result, read on the driver)."""
    row = df.select(column).first()
    return None if row is None else row[0]


def densify(entries: Column, width: int, index: str = "_i", value: str = "_v",
            fill: float | None = 0.0) -> Column:
    """Array of ``width`` doubles from sparse ``entries``, ``fill`` where none is given.

    ``entries`` is an array of structs (``index``, ``value``) sorted by a
    distinct index in [0, width); a null array gives all ``fill``. Each entry
    contributes the fill since the previous entry and then its value, so the
    cost is linear in ``width`` (a keyed lookup per position would scan the
    entries for every position).
    """
    e = F.coalesce(entries, F.array().cast(f"array<struct<{index}:int,{value}:double>>"))

    def prev_index(j):
        return F.when(j == 0, F.lit(-1)).otherwise(F.element_at(e, j)[index])

    pad = F.lit(fill).cast("double")
    runs = F.transform(e, lambda c, j: F.concat(
        F.array_repeat(pad, (c[index] - prev_index(j) - 1).cast("int")),
        F.array(c[value].cast("double"))))
    last = F.when(F.size(e) == 0, F.lit(-1)).otherwise(F.element_at(e, -1)[index])
    return F.concat(F.flatten(runs), F.array_repeat(pad, (F.lit(width) - last - 1).cast("int")))


def sorted_entries(cells: DataFrame, key: str, index: str, value: str) -> DataFrame:
    """(key, _e): each key's cells as one array of (index, value) sorted by index."""
    return cells.groupBy(key).agg(F.array_sort(F.collect_list(
        F.struct(F.col(index).cast("int").alias("_i"), F.col(value).cast("double").alias("_v")))).alias("_e"))


def explode_rows(df: DataFrame, keep, array: Column, value: str, pos: str | None = None) -> DataFrame:
    """One row per element of ``array`` (as ``value``, its index as ``pos``) with the
    columns ``keep``; rows whose array is null or empty give none, as with ``explode``.

    The array is computed in a projection of its own and exploded with an outer
    generator plus a filter. An inner explode makes the optimizer add an inferred
    ``size(array) > 0`` filter below the projection, which evaluates the array a
    second time; and an array built by lambda functions inside the generator keeps
    the generator and everything above it out of generated code.
    """
    keep = list(keep)
    p = pos or "_pos"
    arrays = df.select(*keep, array.alias("_arr"))
    rows = arrays.select(*keep, F.posexplode_outer("_arr").alias(p, value)).filter(F.col(p).isNotNull())
    return rows if pos else rows.drop(p)
