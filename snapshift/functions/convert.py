"""Converting checked field text to typed values.

Conversions run only on text that passed its check.  Some checked texts still
have no value in the target type: ``1e400`` is an infinite double, and a
decimal with more than 20 integer digits overflows ``DECIMAL(38,18)``.
``conversion_fails`` flags those, so a job can quarantine them instead of
writing a NULL or an infinity.  Underflow (``1e-400``) converts to zero.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ..spec import ColumnType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def convert(c, column_type: ColumnType) -> Column:
    """The typed value of a text column; the nearest value for numbers."""
    c = _col(c)
    kind = column_type.kind
    if kind == "string":
        return c
    if kind == "boolean":
        return F.when(F.lower(c) == "true", True).when(F.lower(c) == "false", False)
    if kind == "date":
        return F.try_to_date(c, column_type.pattern) if column_type.pattern else c.try_cast("date")
    if kind == "timestamp":
        return utc_wall_clock(F.try_to_timestamp(c, F.lit(column_type.pattern)))
    return c.try_cast(column_type.spark_type())


def utc_wall_clock(instant) -> Column:
    """The UTC date and time of an instant, as ``TIMESTAMP_NTZ``.

    Parsed timestamps carry their offset; storing the UTC wall clock keeps the
    value the same whatever session or process time zone reads it back.  Counted
    from the epoch, so hours that a session's zone skips or repeats are right too.
    """
    seconds = (F.unix_micros(_col(instant)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


def conversion_fails(c, column_type: ColumnType) -> Column:
    """True when checked text has no value in the target type."""
    c = _col(c)
    kind = column_type.kind
    value = convert(c, column_type)
    if kind in ("float", "double"):
        return value.isNull() | F.isnan(value) | (F.abs(value) == float("inf"))
    if kind in ("int", "long", "decimal", "date", "timestamp", "boolean"):
        return value.isNull()
    return F.lit(False)
