"""Re-admitting quarantined lines after their feed's spec was mended.

A run's staging and quarantine stay as written.  What a recovery decides is
added as a numbered part of the run: its staging part holds the re-admitted
lines, its quarantine part all lines that are still rejected and takes the
place of the one before.  A part counts once it is complete, and what the
staging part holds never enters the quarantine part, so a recovery that stops
half-way can be repeated without admitting a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.times import run_day_of, run_id_column, run_id_of, run_time_column, run_time_for
from ..operators.validate import validate_lines
from ..sources.files import finished_attempt, stored
from ..sources.lines import feed_days
from ..sources.runs import finished_parts, run_path, write_runs
from ..spec import Spec

HELD = ["run_id", "line_id", "line", "errors"]


def stage_checked_lines(spark: SparkSession, lines: DataFrame, spec: Spec, root: str) -> None:
    """Check a feed's lines and store them per run: good ones under ``<root>/staging``, rejected ones under ``<root>/quarantine``.

    Both keep the delivered line and its ``line_id``, the file order.
    """
    run_ids = [run_id_of(run_time_for(d)) for d in feed_days(lines)]
    checked = validate_lines(lines, spec).withColumn("run_id", run_id_column(run_time_column("feed_day")))
    write_runs(spark, checked.where("good").select(*HELD[:3]), f"{root}/staging", "parquet", run_ids)
    write_runs(spark, checked.where("not good").select(*HELD), f"{root}/quarantine", "parquet", run_ids)


def readmit_quarantined(spark: SparkSession, spec: Spec, root: str, run_ids=None) -> DataFrame:
    """Check the quarantined lines of runs (all by default) under a mended spec; good ones join their run's staging.

    Returns one row per line that was in quarantine: ``run_id``, ``line_id``,
    ``readmitted`` and the ``errors`` that remain.  Other runs are not read.
    """
    staging, quarantine = f"{root}/staging", f"{root}/quarantine"
    newest = {run: max(parts.items()) for run, parts in finished_parts(spark, quarantine, run_ids).items()}
    # A run whose lines were all good, or are all re-admitted, has a quarantine without rows.
    schema = "line_id bigint, line string, errors array<string>, run_id string"
    held = spark.createDataFrame([], schema)
    if newest:
        reader = spark.read.schema(schema).option("basePath", quarantine)
        held = reader.parquet(*[folder for _, folder in newest.values()]).withColumn("run_id", F.regexp_extract("run_id", "^[^+-]+", 0))
    checked = stored(validate_lines(held.drop("errors"), spec).select(*HELD, "good"), "rechecked-lines")
    parts = {run: f"{run}+{number + 1}" for run, (number, _) in newest.items()}
    numbered = lambda rows: rows.replace(parts, subset=["run_id"])
    write_runs(spark, numbered(checked.where("good").select(*HELD[:3])), staging, "parquet", list(parts.values()), restart=True)
    added = [finished_attempt(spark, run_path(staging, part)) for part in parts.values()]
    admitted = spark.createDataFrame([], "run_id string, line_id bigint")
    if added:
        reader = spark.read.schema("line_id bigint, line string, run_id string").option("basePath", staging)
        admitted = reader.parquet(*added).select(F.regexp_extract("run_id", "^[^+-]+", 0).alias("run_id"), "line_id")
    verdicts = checked.join(admitted.withColumn("readmitted", F.lit(True)), ["run_id", "line_id"], "left").fillna(False, ["readmitted"])
    write_runs(spark, numbered(verdicts.where("not readmitted").select(*HELD)), quarantine, "parquet", list(parts.values()), restart=True)
    return verdicts.select("run_id", "line_id", "readmitted", F.when(F.col("readmitted"), F.array().cast("array<string>")).otherwise(F.col("errors")).alias("errors"))


def recovered_lines(spark: SparkSession, specs: dict[str, Spec], root: str, run_ids=None) -> DataFrame:
    """``readmit_quarantined`` for several feeds, stored under ``<root>/<feed>``; with each line's ``feed`` and ``feed_day``."""
    out = None
    for feed, spec in specs.items():
        found = readmit_quarantined(spark, spec, f"{root}/{feed}", run_ids)
        found = found.select(F.lit(feed).alias("feed"), run_day_of("run_id").alias("feed_day"), "line_id", "readmitted", "errors")
        out = found if out is None else out.unionByName(found)
    return out
