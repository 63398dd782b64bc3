"""Validation of delimited lines and typed rows against a spec.

``validate_lines`` adds three columns to a frame of text lines:

``fields``  the line split at commas (see ``functions.fields``)
``errors``  every failure reason, in column order
``good``    no errors

A line whose field count differs from the spec gets the single reason
``NO_COLUMN-column count doesnt match`` and no type checks.  Otherwise each
failing column adds ``<column>-<label> DataTypeError``.  Everything is a
narrow projection: no shuffle, whole-stage code generation end to end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.checks import COUNT_REASON, check_for, reason
from ..functions.convert import conversion_fails, convert
from ..functions.fields import field, split_fields, split_fields_quoted
from ..spec import Spec


def empty_reasons() -> Column:
    return F.array().cast("array<string>")


def _collect_reasons(pairs: list[tuple[Column, str]]) -> Column:
    if not pairs:
        return empty_reasons()
    return F.array_compact(F.array(*[F.when(~ok, F.lit(text)) for ok, text in pairs]))


def line_errors(fields: Column, spec: Spec) -> Column:
    """The reasons a split line fails the spec, as ``array<string>``."""
    checks = []
    for i, (name, ctype) in enumerate(spec.types()):
        check = check_for(ctype)
        if check is not None:
            checks.append((check(field(fields, i)), reason(name, ctype)))
    return F.when(F.size(fields) != spec.width, F.array(F.lit(COUNT_REASON))).otherwise(_collect_reasons(checks))


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    A filter on a plain projected column is pushed below the projection with
    the column's expression copied in, so a filter on ``good`` would split
    and check every line again in the scan.  A one-row ``inline`` generator
    is a boundary such filters do not cross.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def validate_lines(lines: DataFrame, spec: Spec, line_col: str = "line", quote_aware: bool = False) -> DataFrame:
    """Add ``fields``, ``errors`` and ``good`` to a frame of text lines.

    Lines are checked where they are read.  Files that cannot be split (one
    gzip file) are read by one task each: repartition such lines beforehand.
    """
    split = split_fields_quoted if quote_aware else split_fields
    out = once(lines, fields=split(F.col(line_col)))
    out = once(out, errors=line_errors(F.col("fields"), spec))
    return out.withColumn("good", F.size("errors") == 0)


def with_field_columns(validated: DataFrame, spec: Spec, prefix: str = "") -> DataFrame:
    """Name the fields of validated lines after the spec's columns (as text)."""
    return validated.withColumns({prefix + n: field(F.col("fields"), i) for i, n in enumerate(spec.names)})


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): each validated row goes to exactly one side."""
    return validated.where(F.col("good")), validated.where(~F.col("good"))


def conversion_errors(spec: Spec, source_prefix: str = "") -> Column:
    """Reasons checked field text has no value in its target type."""
    pairs = []
    for name, ctype in spec.types():
        if ctype.checked:
            pairs.append((~conversion_fails(F.col(source_prefix + name), ctype), reason(name, ctype)))
    return _collect_reasons(pairs)


def convert_columns(df: DataFrame, spec: Spec) -> DataFrame:
    """Replace the spec's text columns with their typed values."""
    return df.withColumns({n: convert(F.col(n), t) for n, t in spec.types()})


def validate_typed_rows(rows: DataFrame, spec: Spec) -> DataFrame:
    """Check typed rows (Parquet input) against the spec.

    Typed values have no source text, so the digit rule does not apply.  A
    checked column fails when it is NULL, and a float or double column also
    when it is NaN or infinite.  String columns never fail.
    """
    pairs = []
    for name, ctype in spec.types():
        if not ctype.checked:
            continue
        c = F.col(name)
        ok = c.isNotNull()
        if ctype.kind in ("float", "double"):
            ok = ok & ~F.isnan(c) & (F.abs(c) != float("inf"))
        pairs.append((F.coalesce(ok, F.lit(False)), reason(name, ctype)))
    out = rows.withColumn("errors", _collect_reasons(pairs))
    return out.withColumn("good", F.size("errors") == 0)


def quarantine_record(line: Column, errors: Column) -> Column:
    """``<line>,error,<reason>|<reason>...``, the record form of a rejected line."""
    return F.concat(line, F.lit(",error,"), F.array_join(errors, "|"))
