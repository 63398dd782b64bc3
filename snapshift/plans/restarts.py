"""Finishing loads that the run log shows as stopped.

A stopped load is restarted at the stage it needs and under its own run id,
whatever its age.  Its baseline is the output of the latest feed day before its
own that has a finished run, as the log tells, never that of a later one.  Loads
of one feed run in the order of their feed days, so that each finds the output
of the one before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.times import run_time_for
from ..operators.changes import current_rows
from ..sources.changes import read_change_output
from ..sources.runs import finished_parts
from ..spec import Spec
from .daily import load_validated, rerun_changes_from_staging

FINISHED_SCHEMA = (
    "feed string, feed_day date, run_id string, resume_from string, key array<string>, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, op string"
)


@dataclass(frozen=True)
class FeedJob:
    """What the daily job of one feed works with.

    ``validated`` gives a feed day's validated rows, ``first`` the baseline of
    its first day (``None``: a first load).  Runs are below
    ``<root>/{staging,quarantine,changes}``.
    """

    spec: Spec
    root: str
    validated: Callable[[dt.date], DataFrame]
    first: DataFrame | None = None
    order_by: tuple[str, ...] = ("line_id",)
    output_format: str = "text"


def baseline_of(spark: SparkSession, job: FeedJob, runs: dict[dt.date, list[str]], day: dt.date) -> DataFrame | None:
    """Rows that the latest finished run of an earlier feed day left current, else the feed's first baseline.

    ``runs`` has the run ids of each feed day.  A run whose output lacks its marker doesn't count.
    """
    finished = finished_parts(spark, f"{job.root}/changes")
    for earlier in sorted((d for d in runs if d < day), reverse=True):
        done = [r for r in runs[earlier] if r in finished]
        if done:
            changes = read_change_output(spark, finished[max(done)][0], job.output_format, job.spec.names)
            return current_rows(changes, job.spec.names)
    return job.first


def finish_loads(spark: SparkSession, jobs: dict[str, FeedJob], stopped: DataFrame, log: DataFrame) -> DataFrame:
    """Finish every stopped load and return its change rows: whose load, the key's values as texts, and the audit columns.

    ``stopped`` has ``feed, feed_day, run_id, resume_from`` (``changes``: go on
    from what the run staged; else from the delivered data), ``log`` the
    ``feed, feed_day, run_id`` of all runs; both are as small as a run log.
    Finished outputs stay as they are, so finishing twice leaves one copy.
    Loads of feeds without a job are left alone.
    """
    runs: dict[str, dict[dt.date, list[str]]] = {}
    for r in log.select("feed", "feed_day", "run_id").distinct().collect():
        runs.setdefault(r.feed, {}).setdefault(r.feed_day, []).append(r.run_id)
    out = spark.createDataFrame([], FINISHED_SCHEMA)
    for load in sorted(stopped.select("feed", "feed_day", "run_id", "resume_from").distinct().collect()):
        job = jobs.get(load.feed)
        if job is None:
            continue
        options = dict(
            previous=baseline_of(spark, job, runs[load.feed], load.feed_day), staging=f"{job.root}/staging", output=f"{job.root}/changes",
            output_format=job.output_format, order_by=job.order_by, run_id=load.run_id,
        )
        as_of = run_time_for(load.feed_day)
        if load.resume_from == "changes":
            changes = rerun_changes_from_staging(spark, job.spec, as_of, **options)
        else:
            changes = load_validated(spark, job.validated(load.feed_day), job.spec, as_of, quarantine=f"{job.root}/quarantine", restart=True, **options)
        own = [F.lit(load[c]).alias(c) for c in ("feed", "feed_day", "run_id", "resume_from")]
        key = F.array(*[F.col(k).cast("string") for k in job.spec.keys]).alias("key")
        out = out.unionByName(changes.select(*own, key, "valid_from", "valid_to", "op"))
    return out


def feed_jobs(spark: SparkSession, tables: str, root: str, feeds) -> dict[str, FeedJob]:
    """The jobs of the given feeds over a folder of tables; each feed's runs are below ``<root>/<feed>``."""
    from . import catalog, snapshots
    from ..sources.lines import lines_of_day, read_table
    from ..spec import specs_from_table
    from .checks import FEEDS
    from .daily import prepare_lines

    specs = specs_from_table(read_table(spark, tables, "column_specs"), feeds)

    def line_job(feed: str) -> FeedJob:
        typed, lines = feed == "typed", read_table(spark, tables, FEEDS[feed])
        return FeedJob(
            specs[feed], f"{root}/{feed}", lambda day: prepare_lines(lines_of_day(lines, day), specs[feed], typed),
            first=catalog.previous_rows(spark, tables) if feed == "catalog" else None, output_format="parquet" if typed else "text",
        )

    def snapshot_job() -> FeedJob:
        rows = snapshots.snapshots(spark, tables)
        return FeedJob(
            specs["catalog_snapshots"], f"{root}/catalog_snapshots",
            lambda day: snapshots.deliveries_with_lines(lines_of_day(rows, day, "snapshot_day")),
            first=snapshots.previous_log_rows(spark, tables), order_by=("file_name", "row_no"), output_format="parquet",
        )

    return {feed: snapshot_job() if feed == "catalog_snapshots" else line_job(feed) for feed in feeds}


def finish_stopped_loads(spark: SparkSession, tables: str, root: str, first_day: dt.date = dt.date(2026, 5, 1)) -> DataFrame:
    """Finish the loads that the run log of ``tables`` shows as stopped, from feed day ``first_day`` on, in the runs below ``root``."""
    from ..sources.lines import read_table
    from .runlog import resume_stopped_runs

    stopped = resume_stopped_runs(spark, tables).where(F.col("feed_day") >= F.lit(first_day))
    feeds = [r[0] for r in stopped.select("feed").distinct().collect()]
    return finish_loads(spark, feed_jobs(spark, tables, root, feeds), stopped, read_table(spark, tables, "load_runs"))
