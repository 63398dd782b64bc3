"""Change rows as legacy text lines, and typed rows as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.render import field_text, guard_plain_text, join_line


def change_line_column(df: DataFrame, columns, guard: bool = True, breaks: str = "[,\r\n]"):
    """``line`` = business fields, start, end and flag joined by commas.

    With ``guard`` the job fails on a text field holding a comma or a line
    break, which the line format cannot carry.  ``breaks`` is the pattern of
    what counts as one: files whose lines end in ``\\n`` alone can hold ``\\r``.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts = []
    for c in list(columns) + ["valid_from", "valid_to", "op"]:
        text = field_text(F.col(c), types[c])
        if guard and types[c].typeName() == "string" and c != "op":
            text = guard_plain_text(text, c, breaks)
        parts.append(text)
    return join_line(parts)


def render_change_lines(df: DataFrame, columns, keep=("run_id",), guard: bool = True) -> DataFrame:
    """``keep`` columns plus ``line`` for every change row, repeats kept."""
    keep = [c for c in keep if c in df.columns]
    return df.select(*keep, change_line_column(df, columns, guard).alias("line"))


def json_line(columns) -> F.Column:
    """One JSON object of the given columns; NULL members are left out."""
    return F.to_json(F.struct(*columns))
