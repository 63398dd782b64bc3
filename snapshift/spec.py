"""Declared column specs.

A spec is the ordered list of a feed's columns, each with a *type word*, plus
the business key.  Type words are case-sensitive:

``string`` (or any word we do not know)  never fails
``int`` / ``long``                        32-/64-bit integers
``decimal`` / ``float`` / ``double``      the digit rule (see ``functions.checks``)
``boolean``                               ``true`` or ``false``, any case
``date<PATTERN>`` / ``timestamp<PATTERN>``  parses under a datetime pattern

Failure reasons use a label per type word; both pattern words use the label
``date``.  The spec is resolved once on the driver and compiled into column
expressions, so nothing about it is shipped per row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, types as T

# Pattern letters that carry a time of day or an offset; a date<...> word whose
# pattern uses any of them yields a timestamp rather than a date.
_TIME_LETTERS = set("HhKkmsSaAnNXxZzOV")
# Week-based and text-only letters that Spark refuses when parsing.
_UNPARSEABLE_LETTERS = set("YwWuecEFqQ")

_PATTERN_WORD = re.compile(r"^(date|timestamp)<(.*)>$", re.S)


@dataclass(frozen=True)
class ColumnType:
    """What a type word means: how to check it, how to convert it."""

    word: str
    kind: str  # string, int, long, decimal, float, double, boolean, date, timestamp
    label: str | None  # reason label; None when the column is never checked
    pattern: str | None = None

    @property
    def checked(self) -> bool:
        return self.label is not None

    def spark_type(self) -> T.DataType:
        return {
            "string": T.StringType(),
            "int": T.IntegerType(),
            "long": T.LongType(),
            "decimal": T.DecimalType(38, 18),
            "float": T.FloatType(),
            "double": T.DoubleType(),
            "boolean": T.BooleanType(),
            "date": T.DateType(),
            "timestamp": T.TimestampNTZType(),
        }[self.kind]


def pattern_letters(pattern: str) -> set[str]:
    """Letters of a datetime pattern outside single-quoted literal text."""
    letters, quoted = set(), False
    for ch in pattern:
        if ch == "'":
            quoted = not quoted
        elif not quoted and ch.isascii() and ch.isalpha():
            letters.add(ch)
    return letters


def pattern_problem(pattern: str) -> str | None:
    """Why a datetime pattern cannot be used, or None when it is usable."""
    if pattern == "":
        return "empty pattern"
    if pattern.count("'") % 2:
        return "unbalanced quote"
    if pattern.count("[") != pattern.count("]"):
        return "unbalanced bracket"
    bad = pattern_letters(pattern) & _UNPARSEABLE_LETTERS
    if bad:
        return "letters Spark cannot parse: " + "".join(sorted(bad))
    return None


def parse_type_word(word: str) -> ColumnType:
    """Resolve one type word.  Unknown words behave like ``string``."""
    simple = {
        "int": "int",
        "long": "long",
        "decimal": "decimal",
        "float": "float",
        "double": "double",
        "boolean": "boolean",
    }
    if word in simple:
        return ColumnType(word, simple[word], simple[word])
    m = _PATTERN_WORD.match(word)
    if m:
        declared, pattern = m.group(1), m.group(2)
        has_time = bool(pattern_letters(pattern) & _TIME_LETTERS)
        kind = "timestamp" if (declared == "timestamp" or has_time) else "date"
        return ColumnType(word, kind, "date", pattern)
    return ColumnType(word, "string", None)


@dataclass(frozen=True)
class Spec:
    """Ordered ``(column, type word)`` pairs and the business key."""

    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]

    def __post_init__(self):
        names = [n for n, _ in self.columns]
        if len(set(names)) != len(names):
            raise ValueError(f"spec has a repeated column name: {names}")
        missing = [k for k in self.keys if k not in names]
        if missing:
            raise ValueError(f"key column(s) {missing} are not in the spec {names}")
        for _, word in self.columns:
            t = parse_type_word(word)
            if t.pattern is not None and pattern_problem(t.pattern):
                raise ValueError(f"bad pattern in type word {word!r}: {pattern_problem(t.pattern)}")

    @classmethod
    def of(cls, columns, keys) -> "Spec":
        """Build from ``{name: word}`` or ``[(name, word), ...]`` and key names."""
        items = tuple(columns.items()) if isinstance(columns, dict) else tuple(map(tuple, columns))
        return cls(items, tuple([keys] if isinstance(keys, str) else keys))

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def values(self) -> list[str]:
        """Non-key columns."""
        return [n for n in self.names if n not in self.keys]

    def types(self) -> list[tuple[str, ColumnType]]:
        return [(n, parse_type_word(w)) for n, w in self.columns]

    def type_of(self, name: str) -> ColumnType:
        return dict(self.types())[name]

    def struct_type(self) -> T.StructType:
        return T.StructType([T.StructField(n, t.spark_type(), True) for n, t in self.types()])

    def header(self) -> str:
        """The header line a file of this feed would carry."""
        return ",".join(self.names)


def _build_spec(feed: str, items) -> "Spec":
    items = sorted(items, key=lambda x: x[0])
    positions = [p for p, *_ in items]
    if positions != list(range(len(items))):
        raise ValueError(f"spec {feed!r} positions are not 0..n-1: {positions}")
    keyed = sorted((k, n) for _, n, _, k in items if k is not None)
    if not keyed:
        raise ValueError(f"spec {feed!r} has no key column")
    return Spec.of([(n, w) for _, n, w, _ in items], [n for _, n in keyed])


def specs_from_rows(rows, feeds=None) -> dict[str, "Spec"]:
    """Specs of the given feeds (all by default) from collected ``column_specs`` rows.

    Rows that repeat exactly count once.  A feed that is asked for but
    missing or unsound raises ``ValueError``.
    """
    by_feed: dict[str, set] = {}
    for r in rows:
        by_feed.setdefault(r["feed"], set()).add((r["position"], r["column_name"], r["type_word"], r["key_order"]))
    wanted = list(by_feed) if feeds is None else list(feeds)
    missing = [f for f in wanted if f not in by_feed]
    if missing:
        raise ValueError(f"no spec named {missing}")
    return {feed: _build_spec(feed, by_feed[feed]) for feed in wanted}


def spec_from_table(column_specs: DataFrame, feed: str) -> Spec:
    """Read one feed's spec from a ``column_specs`` table.

    The table holds ``feed, position, column_name, type_word, key_order``.  Specs
    are a handful of rows per feed, so they are collected to the driver.
    """
    rows = column_specs.where(column_specs.feed == feed).collect()
    return specs_from_rows([r.asDict() for r in rows], [feed])[feed]


def specs_from_table(column_specs: DataFrame, feeds=None) -> dict[str, Spec]:
    """Specs of several feeds from a ``column_specs`` table, in one small read."""
    return specs_from_rows([r.asDict() for r in column_specs.collect()], feeds)


# The feeds' declared schemas, for callers that have no spec table at hand.
CATALOG_SPEC = Spec.of([("id", "int"), ("prod", "string"), ("desc", "string"), ("price", "double")], ["id"])
TYPED_SPEC = Spec.of(
    [
        ("id", "int"),
        ("prod", "string"),
        ("prod1", "long"),
        ("prod2", "decimal"),
        ("prod3", "float"),
        ("prod4", "double"),
        ("active", "boolean"),
        ("date", "date<yyyy-MM-dd>"),
        ("timestamp", "date<yyyy-MM-dd'T'HH:mm:ss.SSSXXX>"),
    ],
    ["id"],
)
STOCK_SPEC = Spec.of(
    [
        ("store_code", "string"),
        ("sku", "string"),
        ("qty", "int"),
        ("unit_cost", "decimal"),
        ("counted_on", "date<yyyy-MM-dd>"),
    ],
    ["store_code", "sku"],
)
