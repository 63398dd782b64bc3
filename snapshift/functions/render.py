"""Rendering rows as the comma-joined text lines of the legacy output.

A change line is ``id,prod,desc,price,start,end,flag``.  Fields are written
as text, NULL as empty text.  Doubles are written as the shortest plain
decimal that reads back as the same value, with at least one fractional digit
(``12.0``, ``12345678.9``), never in scientific notation.

The format has no quoting, so a field holding a comma or a line break cannot
round-trip; ``guard_plain_text`` makes the writing job fail on such a row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from .times import format_legacy_time


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_double_text(c) -> Column:
    """Shortest round-tripping plain decimal text of a double."""
    shortest = _col(c).cast("string")  # 12.5, or 1.25E-8 with one digit before the point
    part = lambda i: F.regexp_extract(shortest, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    power = part(4).try_cast("int")
    digits = F.concat(part(2), F.when(part(3) == "0", F.lit("")).otherwise(part(3)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(power + 2, F.length(digits)), "0")
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.substring(padded, power + 2, F.length(padded)))
    return F.when(power < 0, F.concat(part(1), small)).when(power >= 0, F.concat(part(1), large)).otherwise(shortest)


def field_text(c, data_type: T.DataType) -> Column:
    """A typed value as legacy field text (NULL becomes empty text)."""
    c = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = plain_double_text(c.cast("double"))
    elif isinstance(data_type, T.TimestampNTZType):
        text = format_legacy_time(c)
    elif isinstance(data_type, T.DecimalType):
        text = c.cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def guard_plain_text(c, what: str, breaks: str = "[,\r\n]") -> Column:
    """Pass the text through, failing the job when it holds a comma or line break."""
    c = _col(c)
    return F.when(
        c.rlike(breaks),
        F.raise_error(F.concat(F.lit(f"{what} holds a comma or line break and cannot be written as a line: "), c)),
    ).otherwise(c)


def join_line(fields: list[Column]) -> Column:
    return F.concat_ws(",", *fields)
