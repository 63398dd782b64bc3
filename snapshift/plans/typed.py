"""Jobs of the nine-column all-types feed and of the stock feed.

The typed feed (spec ``typed``: ``id int, prod string, prod1 long, prod2
decimal, prod3 float, prod4 double, active boolean, date date<yyyy-MM-dd>,
timestamp date<yyyy-MM-dd'T'HH:mm:ss.SSSXXX>``) is converted to typed rows
when staged, so its ids compare as integers.  The stock feed keeps delivered
text and has a composite key ``(store_code, sku)``: each part compares as
exact text, so ``('NW000', '12-A')`` and ``('NW000-12', 'A')`` stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.times import run_id_of, run_time_for
from ..operators.changes import initial_load
from ..operators.validate import conversion_errors
from ..sources.files import new_workspace
from ..sources.lines import first_day, lines_of_day, read_table
from ..sources.runs import read_staged
from ..spec import TYPED_SPEC, spec_from_table
from .daily import daily_load, prepare_lines, replay_feed

NAMES = TYPED_SPEC.names


def typed_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "typed_lines")


def cast_typed_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Good typed-feed lines converted to their declared types."""
    rows = prepare_lines(typed_lines(spark, tables), TYPED_SPEC, typed=True)
    return rows.where("good").select("line_id", *NAMES)


def cast_overflow_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that pass the text checks but hold a value their type cannot."""
    v = prepare_lines(typed_lines(spark, tables), TYPED_SPEC, typed=False).where("good")
    return v.select("line_id", conversion_errors(TYPED_SPEC).alias("errors")).where(F.size("errors") > 0)


def typed_first_load(spark: SparkSession, tables: str, feed_day=None, as_of=None, workdir: str | None = None) -> DataFrame:
    """First load of the typed feed, staged and written as typed Parquet."""
    lines = typed_lines(spark, tables)
    day = first_day(lines) if feed_day is None else feed_day
    as_of = as_of or run_time_for(day)
    workdir = workdir or new_workspace(spark, "typed-first-load")
    day_lines = lines_of_day(lines, day)
    daily_load(
        spark, day_lines, TYPED_SPEC, as_of, previous=None, typed=True,
        staging=f"{workdir}/staging", quarantine=f"{workdir}/quarantine", output=f"{workdir}/changes",
        staging_format="parquet", output_format="parquet",
    )
    # The change output has no line_id, so this report reads the staged rows back.
    staged = read_staged(spark, f"{workdir}/staging", run_id_of(as_of), "parquet")
    return initial_load(staged, as_of, ["line_id", *NAMES])


def typed_replay_all_days(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Typed feed day by day: first load, then change capture, Parquet in and out."""
    workdir = workdir or new_workspace(spark, "typed-replay")
    return replay_feed(
        spark, typed_lines(spark, tables), TYPED_SPEC, workdir, typed=True, staging_format="parquet", output_format="parquet"
    )


def stock_replay_all_days(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Stock counts day by day with the composite key (store_code, sku)."""
    spec = spec_from_table(read_table(spark, tables, "column_specs"), "stock")
    workdir = workdir or new_workspace(spark, "stock-replay")
    return replay_feed(spark, read_table(spark, tables, "stock_lines"), spec, workdir)


def _second_day(lines: DataFrame):
    days = [r[0] for r in lines.select("feed_day").distinct().orderBy("feed_day").limit(2).collect()]
    if len(days) < 2:
        raise ValueError("the feed holds fewer than two feed days")
    return days


def typed_daily_load(spark: SparkSession, tables: str, feed_day=None, workdir: str | None = None) -> DataFrame:
    """One daily run of the typed feed against the previous run's Parquet output.

    The previous feed day is loaded first (a first load when it is the first
    day), written as Parquet, and read back from storage as the baseline, as
    the scheduled job does each morning.  Returns the day's change rows as
    written.
    """
    from ..sources.changes import read_previous

    lines = typed_lines(spark, tables)
    first, second = _second_day(lines) if feed_day is None else (None, feed_day)
    workdir = workdir or new_workspace(spark, "typed-daily-load")
    roots = dict(staging=f"{workdir}/staging", quarantine=f"{workdir}/quarantine", output=f"{workdir}/changes",
                 staging_format="parquet", output_format="parquet", typed=True)
    if first is not None:
        daily_load(spark, lines_of_day(lines, first), TYPED_SPEC, run_time_for(first), previous=None, **roots)
    previous = read_previous(spark, f"{workdir}/changes", "parquet", columns=NAMES)
    return daily_load(spark, lines_of_day(lines, second), TYPED_SPEC, run_time_for(second), previous=previous, **roots)


def stock_daily_load(spark: SparkSession, tables: str, feed_day=None, workdir: str | None = None) -> DataFrame:
    """One daily run of the stock feed (composite key) against the previous text output.

    As ``typed_daily_load``, with the legacy text formats: good lines staged
    unchanged, change rows written as comma-joined lines and read back.
    """
    from ..sources.changes import read_previous

    spec = spec_from_table(read_table(spark, tables, "column_specs"), "stock")
    lines = read_table(spark, tables, "stock_lines")
    first, second = _second_day(lines) if feed_day is None else (None, feed_day)
    workdir = workdir or new_workspace(spark, "stock-daily-load")
    roots = dict(staging=f"{workdir}/staging", quarantine=f"{workdir}/quarantine", output=f"{workdir}/changes")
    if first is not None:
        daily_load(spark, lines_of_day(lines, first), spec, run_time_for(first), previous=None, **roots)
    previous = read_previous(spark, f"{workdir}/changes", "text", columns=spec.names)
    return daily_load(spark, lines_of_day(lines, second), spec, run_time_for(second), previous=previous, **roots)
