"""Type checks on field text, as boolean column expressions.

Casts are not validators: Spark's ``try_cast`` trims spaces, and accepts ``NaN``
as a double or ``yes`` as a boolean.  Every check therefore puts an exact regex
in front of the cast.  All checks return a non-NULL boolean (NULL input fails).

The digit rule used for ``decimal``, ``float`` and ``double``: the text must be
a plain or scientific number, ``[+-]?(D+.?D*|.D+)([eE][+-]?D+)?`` with ASCII
digits, and it fails only when *both* its precision and its scale exceed 2.
Precision counts mantissa digits after leading zeros (at least 1); scale is the
number of digits after the point minus the exponent.  So ``123456.78`` and
``0.012`` pass while ``0.123``, ``1.000`` and ``12.232`` fail.  There is no
range check: ``1e400`` passes here and is caught when converting.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ..spec import ColumnType

COUNT_REASON = "NO_COLUMN-column count doesnt match"

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sure(ok: Column) -> Column:
    return F.coalesce(ok, F.lit(False))


def is_int_text(c) -> Column:
    """Optional sign and ASCII digits, within 32 bits; nothing trimmed."""
    c = _col(c)
    return _sure(c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull())


def is_long_text(c) -> Column:
    """Optional sign and ASCII digits, within 64 bits; nothing trimmed."""
    c = _col(c)
    return _sure(c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull())


def digit_rule_parts(c) -> tuple[Column, Column]:
    """(precision, scale) of a number text, for texts matching NUMBER_TEXT."""
    c = _col(c)
    whole = F.regexp_extract(c, r"^[+-]?([0-9]*)", 1)
    fraction = F.regexp_extract(c, r"^[+-]?[0-9]*\.([0-9]*)", 1)
    exponent = F.regexp_extract(c, r"[eE]([+-]?[0-9]+)\z", 1)
    digits = F.regexp_replace(F.concat(whole, fraction), r"^0+", "")
    precision = F.greatest(F.length(digits), F.lit(1))
    # A double holds any exponent's sign and size well enough for a comparison with 2.
    scale = F.length(fraction) - F.coalesce(exponent.try_cast("double"), F.lit(0.0))
    return precision, scale


# Plain numbers with at most two decimals have scale <= 2 and always pass.
SHORT_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]{0,2}|\.[0-9]{1,2})\z"


def passes_digit_rule(c) -> Column:
    c = _col(c)
    precision, scale = digit_rule_parts(c)
    full = c.rlike(NUMBER_TEXT) & ~((precision > 2) & (scale > 2))
    return _sure(F.when(c.rlike(SHORT_DECIMAL_TEXT), F.lit(True)).otherwise(full))


def is_boolean_word(c) -> Column:
    """``true`` or ``false`` in any letter case, nothing trimmed."""
    return _sure(F.lower(_col(c)).isin("true", "false"))


def _pattern_piece(letter: str, n: int) -> str | None:
    """Strict regex for a run of n equal pattern letters; None if unknown."""
    digits = {
        "y": "[0-9]{4}" if n == 4 else ("[0-9]{2}" if n == 2 else f"[0-9]{{{n},}}"),
        "u": "[0-9]{4}" if n == 4 else None,
        "M": f"[0-9]{{{max(n, 2)}}}" if n <= 2 else None,
        "d": f"[0-9]{{{max(n, 2)}}}" if n <= 2 else None,
        "D": f"[0-9]{{{max(n, 3)}}}" if n <= 3 else None,
        "H": f"[0-9]{{{max(n, 2)}}}" if n <= 2 else None,
        "h": f"[0-9]{{{max(n, 2)}}}" if n <= 2 else None,
        "k": f"[0-9]{{{max(n, 2)}}}" if n <= 2 else None,
        "K": f"[0-9]{{{max(n, 2)}}}" if n <= 2 else None,
        "m": f"[0-9]{{{max(n, 2)}}}" if n <= 2 else None,
        "s": f"[0-9]{{{max(n, 2)}}}" if n <= 2 else None,
        # Spark reads 1 up to n fraction digits.
        "S": f"[0-9]{{1,{n}}}",
        "a": "(AM|PM|am|pm)",
    }
    if letter in digits:
        return digits[letter]
    if letter == "X":
        return {1: "(Z|[+-][0-9]{2}([0-9]{2})?)", 2: "(Z|[+-][0-9]{4})", 3: "(Z|[+-][0-9]{2}:[0-9]{2})"}.get(n)
    if letter == "x":
        return {1: "[+-][0-9]{2}([0-9]{2})?", 2: "[+-][0-9]{4}", 3: "[+-][0-9]{2}:[0-9]{2}"}.get(n)
    return None


def pattern_shape(pattern: str) -> str | None:
    """An exact-shape regex for a datetime pattern, or None when unsure.

    Spark's parser is lenient in a few places (it accepts a lower-case ``z`` for
    the ``X`` offset, for instance).  The shape regex pins field widths and
    literal text, with ASCII digits only; the parser still decides whether the
    value names a real calendar day and time.
    """
    out, i = ["^"], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "'":
            j = pattern.find("'", i + 1)
            if j < 0:
                return None
            text = pattern[i + 1 : j] or "'"
            out.append(_escape(text))
            i = j + 1
        elif ch.isascii() and ch.isalpha():
            j = i
            while j < len(pattern) and pattern[j] == ch:
                j += 1
            piece = _pattern_piece(ch, j - i)
            if piece is None:
                return None
            out.append(piece)
            i = j
        elif ch in "[]{}#":
            return None
        else:
            out.append(_escape(ch))
            i += 1
    out.append(r"\z")
    return "".join(out)


def _escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def parses_under(c, pattern: str) -> Column:
    """The text has the pattern's exact shape and names a real instant."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(pattern)).isNotNull()
    shape = pattern_shape(pattern)
    return _sure(c.rlike(shape) & parsed) if shape else _sure(parsed)


def check_for(column_type: ColumnType):
    """A function from a text column to its pass/fail column, or None."""
    kind = column_type.kind
    if not column_type.checked:
        return None
    if kind == "int":
        return is_int_text
    if kind == "long":
        return is_long_text
    if kind in ("decimal", "float", "double"):
        return passes_digit_rule
    if kind == "boolean":
        return is_boolean_word
    pattern = column_type.pattern
    return lambda c: parses_under(c, pattern)


def reason(column: str, column_type: ColumnType) -> str:
    return f"{column}-{column_type.label} DataTypeError"
