"""Splitting delimited lines into fields, as column expressions.

The feeds are comma-separated with no quoting rules: double quotes are data,
nothing is trimmed, and trailing empty fields do not count (``1,a,b,`` has three
fields).  ``split_fields`` therefore cuts trailing commas and splits at every
comma; an empty remainder is one empty field.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

COMMA = ","


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line) -> Column:
    """``array<string>`` of the line's fields (trailing commas cut first)."""
    return F.split(F.rtrim(_col(line), F.lit(COMMA)), COMMA, -1)


def field_count(line) -> Column:
    return F.size(split_fields(line))


def field(fields, i: int) -> Column:
    """The i-th (0-based) field, NULL when the row is shorter."""
    return F.get(_col(fields), i)


def first_field(line) -> Column:
    """Text before the first comma, the whole line when there is none."""
    return F.substring_index(_col(line), COMMA, 1)


def split_fields_quoted(line) -> Column:
    """Fields separated only by commas outside double-quoted stretches.

    Quotes stay in the field text.  A line with an odd number of quotes is split
    as if the last quote were closed at the end of the line, so everything after
    it is one field.  Trailing commas are cut only when they are separators.

    Every second piece between quotes is quoted text: its commas are masked
    while the line is split (``\\x01c``; a ``\\x01`` of the line becomes
    ``\\x01e`` meanwhile), so the time grows with the line's length only.
    """
    pieces = F.split(F.replace(_col(line), F.lit("\x01"), F.lit("\x01e")), '"', -1)
    masked = F.transform(pieces, lambda p, i: F.when(i % 2 == 1, F.replace(p, F.lit(COMMA), F.lit("\x01c"))).otherwise(p))
    parts = F.split(F.rtrim(F.array_join(masked, '"'), F.lit(COMMA)), COMMA, -1)
    return F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\x01c"), F.lit(COMMA)), F.lit("\x01e"), F.lit("\x01")))
