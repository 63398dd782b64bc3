"""Reading earlier change outputs back.

The text output has lines ``id,prod,desc,price,start,end,flag``.  Earlier
writers copied the source line (quotes, spare trailing commas), so the
business fields are the first four and the audit fields are the *last three*;
anything in between is ignored.  Start and end are read in both time forms
the legacy writer used.

Runs are folders ``run_id=yyyy_MM_dd_HH_mm_ss``; text order of run ids is
time order, so the latest run is the greatest id.  Selecting it first and
filtering on the value lets Spark prune every other run's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.times import parse_legacy_time
from ..operators.changes import current_rows
from ..operators.validate import once
from .files import list_dirs
from .runs import finished_parts

TEXT_CHANGE_COLUMNS = ["id", "prod", "desc", "price"]


def parse_change_lines(lines: DataFrame, line_col: str = "line", columns=TEXT_CHANGE_COLUMNS) -> DataFrame:
    """Typed change rows from legacy change lines; other columns are kept in front."""
    keep = [c for c in lines.columns if c != line_col]
    # Split once per line, also when rows are filtered by the parsed columns.
    lines = once(lines, _parts=F.split(F.col(line_col), ",", -1))
    parts, n = F.col("_parts"), F.size("_parts")
    business = [F.get(parts, i).alias(c) for i, c in enumerate(columns)]
    return lines.select(
        *keep,
        *business,
        parse_legacy_time(F.get(parts, n - 3)).alias("valid_from"),
        parse_legacy_time(F.get(parts, n - 2)).alias("valid_to"),
        F.get(parts, n - 1).alias("op"),
    )


def latest_run_id(df: DataFrame, run_col: str = "run_id") -> str | None:
    """The greatest run id (one value, read by a small aggregate)."""
    return df.agg(F.max(run_col)).first()[0]


def latest_run(df: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Rows of the newest run only."""
    latest = latest_run_id(df, run_col)
    return df.where(F.col(run_col) == F.lit(latest))


def latest_finished_run(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """Folder of the newest run under ``root`` that was written to its end; ``None`` if ``root`` holds no runs.

    With ``before``, a run id, only runs older than that one count: a run that
    is restarted late must not be compared with those that followed it.  A run
    folder without ``_SUCCESS`` belongs to a run that is still going on or was
    stopped.  Raises when no run is complete.
    """
    if not any(d.startswith("run_id=") for d in list_dirs(spark, root)):
        return None
    done = finished_parts(spark, root)
    done = {run: parts for run, parts in done.items() if 0 in parts and (before is None or run < before)}
    if not done:
        raise FileNotFoundError(f"no finished run under {root}" + (f" before {before}" if before else ""))
    return done[max(done)][0]


def read_change_output(spark: SparkSession, path: str, fmt: str = "text", columns=TEXT_CHANGE_COLUMNS) -> DataFrame:
    """An earlier change output as typed change rows.

    ``path`` may be one run's folder or a root of ``run_id=...`` folders (the
    run id then becomes a column).  A path that matches nothing raises, so a
    mistyped baseline never turns into a first load.
    """
    if fmt == "text":
        return parse_change_lines(spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line"), columns=columns)
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unknown change output format {fmt!r}; use 'text' or 'parquet'")


def read_previous(spark: SparkSession, path: str, fmt: str = "text", columns=TEXT_CHANGE_COLUMNS, before: str | None = None) -> DataFrame:
    """The business rows an earlier output leaves current, the next run's baseline.

    When ``path`` is a root of runs, only the latest finished run is used, or
    the latest one older than run id ``before``.  Closed rows and tombstones
    never re-enter; a baseline with no audit columns is taken whole.
    """
    changes = read_change_output(spark, latest_finished_run(spark, path, before) or path, fmt, columns)
    if "valid_to" not in changes.columns:
        return changes.select(*columns).distinct()
    return current_rows(changes, columns)


def read_latest_run(spark: SparkSession, root: str, fmt: str = "text") -> DataFrame:
    """Change rows of the newest finished ``run_id=...`` folder under ``root`` only."""
    return read_change_output(spark, latest_finished_run(spark, root) or root, fmt)
