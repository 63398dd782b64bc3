"""Validation reports over the three text feeds and their declared specs.

The feeds are ``catalog_lines`` (spec ``catalog``), ``typed_lines`` (spec
``typed``) and ``stock_lines`` (spec ``stock``).  Specs come from the
``column_specs`` table where a report reads it, or from the declared
constants in ``snapshift.spec`` otherwise.  All checks are column
expressions; the per-feed results are unioned, never joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.checks import check_for
from ..functions.fields import field, field_count, split_fields
from ..operators.validate import validate_lines
from ..sources.lines import read_table
from ..spec import TYPED_SPEC, Spec, parse_type_word, specs_from_table

FEEDS = {"catalog": "catalog_lines", "typed": "typed_lines", "stock": "stock_lines"}


def feed_specs(spark: SparkSession, tables: str) -> dict[str, Spec]:
    return specs_from_table(read_table(spark, tables, "column_specs"), list(FEEDS))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def spec_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of the three feeds with ``feed``, ``fields``, ``errors``, ``good``."""
    frames = []
    for feed, spec in feed_specs(spark, tables).items():
        lines = read_table(spark, tables, FEEDS[feed])
        v = validate_lines(lines, spec)
        keys = F.array(*[field(F.col("fields"), spec.names.index(k)) for k in spec.keys])
        frames.append(
            v.select(F.lit(feed).alias("feed"), "line_id", "feed_day", "line", "good", "errors", keys.alias("key"))
        )
    return _union(frames)


def spec_driven_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Each line's verdict against its feed's declared spec."""
    return spec_validation(spark, tables).select("feed", "line_id", "good", "errors")


def column_count_check(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose field count differs from their spec's column count."""
    frames = []
    for feed, spec in feed_specs(spark, tables).items():
        lines = read_table(spark, tables, FEEDS[feed])
        n = field_count("line")
        frames.append(
            lines.select(F.lit(feed).alias("feed"), "line_id", "line", n.alias("field_count"))
            .where(F.col("field_count") != spec.width)
            .withColumn("expected", F.lit(spec.width))
        )
    return _union(frames)


#: Type words that a draft tries, the narrowest first.
DRAFT_WORDS = ["boolean", "int", "long", "decimal", "date<yyyy-MM-dd>", "date<yyyy-MM-dd'T'HH:mm:ss.SSSXXX>"]


def propose_column_types(spark: SparkSession, tables: str) -> DataFrame:
    """A draft of each feed's type words, from what at least 95% of its values look like."""
    return _union([drafted_types(read_table(spark, tables, table)).select(F.lit(feed).alias("feed"), "*") for feed, table in FEEDS.items()])


def drafted_types(lines: DataFrame, enough: float = 0.95) -> DataFrame:
    """Per position of the lines with the most frequent field count: ``type_word`` and the ``share`` of values that fit."""
    fields = lines.select(split_fields("line").alias("fields"))
    widths = fields.groupBy(F.size("fields").alias("width")).count()
    usual = widths.agg(F.max_by("width", F.struct("count", -F.col("width"))).alias("usual"))
    values = fields.join(F.broadcast(usual), F.size("fields") == F.col("usual")).select(F.posexplode("fields").alias("position", "value"))
    fitting = [F.count_if(check_for(parse_type_word(word))("value")).alias(f"_{i}") for i, word in enumerate(DRAFT_WORDS)]
    counts = values.groupBy("position").agg(F.count(F.lit(1)).alias("_n"), *fitting)
    draft = F.struct(F.lit("string").alias("type_word"), F.lit(1.0).alias("share"))
    for i, word in reversed(list(enumerate(DRAFT_WORDS))):
        share = F.col(f"_{i}") / F.col("_n")
        draft = F.when(share >= enough, F.struct(F.lit(word).alias("type_word"), share.alias("share"))).otherwise(draft)
    return counts.select("position", draft.alias("draft")).select("position", "draft.*")


def header_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines equal to their feed's header (spec column names joined by commas)."""
    frames = []
    for feed, spec in feed_specs(spark, tables).items():
        lines = read_table(spark, tables, FEEDS[feed])
        frames.append(
            lines.where(F.col("line") == F.lit(spec.header())).select(
                F.lit(feed).alias("feed"), "file_name", "line_no", "line_id"
            )
        )
    return _union(frames)


def _fields_of(spark: SparkSession, tables: str, table: str, width: int) -> DataFrame:
    lines = read_table(spark, tables, table)
    return lines.withColumn("fields", split_fields("line")).where(F.size("fields") == width)


def failing_fields(spark: SparkSession, tables: str, table: str, spec: Spec, columns) -> DataFrame:
    """``line_id, column_name, label, value`` for each failing checked field."""
    checked = []
    for name in columns:
        ctype, value = spec.type_of(name), field(F.col("fields"), spec.names.index(name))
        checked.append(F.struct(F.lit(name).alias("column_name"), F.lit(ctype.word).alias("label"), value.alias("value"), (~check_for(ctype)(value)).alias("fails")))
    df = _fields_of(spark, tables, table, spec.width)
    return df.select("line_id", F.inline(F.array(*checked))).where("fails").drop("fails")


def int_check_ids(spark: SparkSession, tables: str) -> DataFrame:
    """First fields of catalogue and typed lines that fail the 32-bit integer check."""
    from ..spec import CATALOG_SPEC

    frames = []
    for feed, table, spec in (("catalog", "catalog_lines", CATALOG_SPEC), ("typed", "typed_lines", TYPED_SPEC)):
        f = failing_fields(spark, tables, table, spec, ["id"])
        frames.append(f.select(F.lit(feed).alias("feed"), "line_id", "value"))
    return _union(frames)


def _typed_column_check(spark: SparkSession, tables: str, column: str) -> DataFrame:
    return failing_fields(spark, tables, "typed_lines", TYPED_SPEC, [column]).select("line_id", "value")


def long_check(spark: SparkSession, tables: str) -> DataFrame:
    """prod1 fields of the typed feed that fail the 64-bit integer check."""
    return _typed_column_check(spark, tables, "prod1")


def digit_rule_check(spark: SparkSession, tables: str) -> DataFrame:
    """Decimal, float and double fields of the typed feed that fail the digit rule."""
    return failing_fields(spark, tables, "typed_lines", TYPED_SPEC, ["prod2", "prod3", "prod4"])


def boolean_check(spark: SparkSession, tables: str) -> DataFrame:
    """active fields of the typed feed that are not a boolean word."""
    return _typed_column_check(spark, tables, "active")


def date_check(spark: SparkSession, tables: str) -> DataFrame:
    """date fields of the typed feed that do not parse as yyyy-MM-dd."""
    return _typed_column_check(spark, tables, "date")


def timestamp_check(spark: SparkSession, tables: str) -> DataFrame:
    """timestamp fields of the typed feed that do not parse under their pattern."""
    return _typed_column_check(spark, tables, "timestamp")


def validate_typed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each typed-feed line's verdict and reasons under the nine-column spec."""
    v = validate_lines(read_table(spark, tables, "typed_lines"), TYPED_SPEC)
    return v.select("line_id", "feed_day", "good", "errors")


def spec_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Problems in the declared specs that must stop a run before reading data."""
    return audit_specs(read_table(spark, tables, "column_specs"))


def audit_specs(column_specs: DataFrame) -> DataFrame:
    """``feed, column_name, problem`` for each problem of a ``column_specs`` table.

    Problems: ``duplicate position``, ``duplicate column``, ``position gap``
    (positions are not 0..n-1), ``no key column``, ``key gap`` (key orders
    are not 1..k) and ``bad pattern`` (an empty or unbalanced pattern in a
    ``date<...>``/``timestamp<...>`` word).  Feed-wide problems have no
    column name.  Rows that repeat exactly count once.
    """
    specs = column_specs.distinct()
    null_name = F.lit(None).cast("string")

    by_position = specs.groupBy("feed", "position").agg(F.count(F.lit(1)).alias("n"))
    dup_position = specs.join(by_position.where("n > 1"), ["feed", "position"]).select(
        "feed", "column_name", F.lit("duplicate position").alias("problem")
    )
    dup_column = (
        specs.groupBy("feed", "column_name")
        .agg(F.count_distinct("position").alias("n"))
        .where("n > 1")
        .select("feed", "column_name", F.lit("duplicate column").alias("problem"))
    )
    per_feed = specs.groupBy("feed").agg(
        F.min("position").alias("pmin"),
        F.max("position").alias("pmax"),
        F.count_distinct("position").alias("pn"),
        F.count("key_order").alias("kn"),
        F.count_distinct("key_order").alias("kdistinct"),
        F.min("key_order").alias("kmin"),
        F.max("key_order").alias("kmax"),
    )
    position_gap = per_feed.where(
        (F.col("pmin") != 0) | (F.col("pmax") != F.col("pn") - 1)
    ).select("feed", null_name.alias("column_name"), F.lit("position gap").alias("problem"))
    no_key = per_feed.where(F.col("kn") == 0).select(
        "feed", null_name.alias("column_name"), F.lit("no key column").alias("problem")
    )
    key_gap = per_feed.where(
        (F.col("kn") > 0) & ((F.col("kmin") != 1) | (F.col("kmax") != F.col("kdistinct")) | (F.col("kn") != F.col("kdistinct")))
    ).select("feed", null_name.alias("column_name"), F.lit("key gap").alias("problem"))

    pattern = F.regexp_extract("type_word", r"^(date|timestamp)<(.*)>\z", 2)
    is_pattern_word = F.col("type_word").rlike(r"^(date|timestamp)<.*>\z")
    quotes = F.length(pattern) - F.length(F.regexp_replace(pattern, "'", ""))
    opens = F.length(pattern) - F.length(F.regexp_replace(pattern, r"\[", ""))
    closes = F.length(pattern) - F.length(F.regexp_replace(pattern, r"\]", ""))
    unclosed = F.col("type_word").rlike(r"^(date|timestamp)<") & ~is_pattern_word
    bad_pattern = specs.where(
        unclosed | is_pattern_word & ((pattern == "") | (quotes % 2 == 1) | (opens != closes))
    ).select("feed", "column_name", F.lit("bad pattern").alias("problem"))
    return _union([dup_position, dup_column, position_gap, no_key, key_gap, bad_pattern])
