"""Run times and the audit columns of change rows.

A run has one clock reading, ``as_of`` (T).  It stamps ``valid_from`` and
closed rows' ``valid_to``, and its text form ``yyyy_MM_dd_HH_mm_ss`` names the
run (``run_id``).  Open rows end at ``9999-12-31 23:59:59``.  Audit times are
wall-clock values (``TIMESTAMP_NTZ``), the same in every session time zone.

The legacy text output writes T as ``yyyy-MM-dd_HH:mm:ss`` but the open end
as ``9999-12-31 23:59:59``; both forms are read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

OPEN_END_TEXT = "9999-12-31 23:59:59"
RUN_ID_FORMAT = "yyyy_MM_dd_HH_mm_ss"
LEGACY_TIME_FORMAT = "yyyy-MM-dd_HH:mm:ss"
# The daily load runs the morning after its feed day.
DEFAULT_RUN_HOUR = 2


def open_end() -> Column:
    return F.lit(OPEN_END_TEXT).cast("timestamp_ntz")


def as_time(as_of) -> Column:
    """A ``TIMESTAMP_NTZ`` column from a datetime, ``'yyyy-MM-dd HH:mm:ss'`` text or Column."""
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def run_id_of(as_of) -> str:
    """``yyyy_MM_dd_HH_mm_ss`` for a python datetime or its text."""
    if not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.fromisoformat(str(as_of))
    return as_of.strftime("%Y_%m_%d_%H_%M_%S")


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def format_wall_clock(ts, date_sep: str, mid: str, time_sep: str) -> Column:
    """Text of a ``TIMESTAMP_NTZ`` from its fields, never through a time zone.

    ``date_format`` would pass the value through the session zone, which moves
    wall-clock times that fall in a daylight-saving gap (a 02:00 run on the
    spring-forward day).
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(
        F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit(date_sep), _two(F.month(ts)), F.lit(date_sep), _two(F.dayofmonth(ts)),
        F.lit(mid), _two(F.hour(ts)), F.lit(time_sep), _two(F.minute(ts)), F.lit(time_sep), _two(F.second(ts)),
    )


def run_id_column(as_of: Column) -> Column:
    """``yyyy_MM_dd_HH_mm_ss`` of a run time column."""
    return format_wall_clock(as_of, "_", "_", "_")


def run_time_for(day, hour: int = DEFAULT_RUN_HOUR) -> dt.datetime:
    """The scheduled run time of a feed day: the next day at ``hour``."""
    if not isinstance(day, dt.date):
        day = dt.date.fromisoformat(str(day))
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(hour))


def run_day_of(run_id) -> Column:
    """The feed day a daily run loaded: the day before its run id's date."""
    run_id = F.col(run_id) if isinstance(run_id, str) else run_id
    return F.date_sub(F.to_date(F.substring(run_id, 1, 10), "yyyy_MM_dd"), 1)


def run_time_column(day, hour: int = DEFAULT_RUN_HOUR) -> Column:
    """Per-row run time of a date column: the next day at ``hour``."""
    day = F.col(day) if isinstance(day, str) else day
    return F.make_timestamp_ntz(
        F.year(F.date_add(day, 1)), F.month(F.date_add(day, 1)), F.dayofmonth(F.date_add(day, 1)),
        F.lit(hour), F.lit(0), F.lit(0),
    )


_LEGACY_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ _][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_legacy_time(c) -> Column:
    """Read ``yyyy-MM-dd_HH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss``; NULL otherwise."""
    c = F.col(c) if isinstance(c, str) else c

    # Text of this shape has each number at a fixed place: one match per value is enough.
    def part(start, length=2):
        return F.substring(c, start, length).try_cast("int")

    return F.when(
        c.rlike(_LEGACY_TIME),
        F.try_make_timestamp_ntz(part(1, 4), part(6), part(9), part(12), part(15), part(18)),
    )


def format_legacy_time(c) -> Column:
    """T as the legacy job wrote it; the open end keeps its space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == open_end(), F.lit(OPEN_END_TEXT)).otherwise(format_wall_clock(c, "-", "_", ":"))
