"""Parse the feeds' time text into wall-clock timestamps and calendar parts.

Parsing goes through an anchored pattern and ``try_make_timestamp_ntz``, so
the result never depends on the session time zone (no daylight-saving gaps)
and malformed or impossible values give null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Typed feed: 'MM/dd/yyyy hh:mm:ss AM' with a 12-hour clock.
TYPED_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AP]M)$"
# Free-text feed dates: 'MM/dd/yyyy'.
DATE_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})$"


def _int(col: Column) -> Column:
    return col.try_cast("int")


def _part(col: Column, pos: int, length: int) -> Column:
    # Fixed positions are safe once the anchored pattern has matched.
    return _int(F.substring(col, pos, length))


def parse_us_date(col: Column) -> Column:
    """'MM/dd/yyyy' text as a date; null when malformed or impossible."""
    return F.when(
        col.rlike(DATE_PATTERN),
        F.try_make_timestamp_ntz(_part(col, 7, 4), _part(col, 1, 2), _part(col, 4, 2),
                                 F.lit(0), F.lit(0), F.lit(0)).cast("date"),
    )


def parse_typed_datetime(col: Column) -> Column:
    """'MM/dd/yyyy hh:mm:ss AM' as ``timestamp_ntz``; null when unparseable."""
    h12, minute, second = _part(col, 12, 2), _part(col, 15, 2), _part(col, 18, 2)
    hour24 = h12 % 12 + F.when(F.substring(col, 21, 2) == "PM", 12).otherwise(0)
    ok = col.rlike(TYPED_PATTERN) & h12.between(1, 12) & (minute <= 59) & (second <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(
        _part(col, 7, 4), _part(col, 1, 2), _part(col, 4, 2), hour24, minute, second))


def parse_date_hhmm(date_col: Column, hhmm_col: Column) -> Column:
    """A 'MM/dd/yyyy' date plus an HHMM integer (45 is 00:45) as ``timestamp_ntz``.

    Hour above 23, minute above 59 or a negative value gives null.
    """
    hour = F.floor(hhmm_col / 100).cast("int")
    minute = (hhmm_col % 100).cast("int")
    ok = date_col.rlike(DATE_PATTERN) & (hhmm_col >= 0) & (hour <= 23) & (minute <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(
        _part(date_col, 7, 4), _part(date_col, 1, 2), _part(date_col, 4, 2), hour, minute, F.lit(0)))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Hour 0-23, dow 0 (Monday) to 6 (Sunday), month 1-12, year, 0-based day and month length."""
    return {
        "hour": F.hour(ts).cast("int"),
        "dow": F.weekday(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
        "day": (F.dayofmonth(ts) - 1).cast("int"),
        "days_in_month": F.dayofmonth(F.last_day(ts)).cast("int"),
    }


def with_calendar_parts(df, ts_col: str = "datetime", parts=("hour", "dow", "month", "year")):
    """Add the named calendar parts of ``ts_col`` as columns."""
    all_parts = calendar_parts(F.col(ts_col))
    return df.withColumns({p: all_parts[p] for p in parts})


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp, as a number."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
