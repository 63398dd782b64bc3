"""Reports over the load-run event log (``load_runs``).

Events are ``(run_id, feed, feed_day, stage, status, event_at, message)``
with stages ``validate``, ``stage``, ``changes`` and statuses ``started``,
``finished``, ``failed``.  Rows are unordered and some are logged twice; a
repeated event counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.lines import read_table

STAGES = ["validate", "stage", "changes"]


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "load_runs").distinct()


def _in_stage_order(finished: F.Column) -> F.Column:
    """The finished stages, in pipeline order."""
    return F.filter(F.array(*[F.lit(s) for s in STAGES]), lambda s: F.array_contains(finished, s))


def run_history_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per run, feed and day: start, end, finished stages and how it ended."""
    runs = _events(spark, tables).groupBy("run_id", "feed", "feed_day").agg(
        F.min("event_at").alias("started_at"),
        F.max("event_at").alias("ended_at"),
        F.collect_set(F.when(F.col("status") == "finished", F.col("stage"))).alias("_finished"),
        F.max((F.col("status") == "failed").cast("int")).alias("_failed"),
    )
    finished = _in_stage_order(F.col("_finished"))
    outcome = (
        F.when(F.array_contains("_finished", "changes"), "finished").when(F.col("_failed") == 1, "failed").otherwise("stopped")
    )
    return runs.select(
        "run_id", "feed", "feed_day", "started_at", "ended_at", finished.alias("stages_finished"), outcome.alias("outcome")
    )


def resume_stopped_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Feeds and days whose latest run did not finish its change stage, and where to restart."""
    events = _events(spark, tables)
    latest = events.groupBy("feed", "feed_day").agg(F.max("run_id").alias("run_id"))
    ev = events.join(latest, ["feed", "feed_day", "run_id"])
    runs = ev.groupBy("feed", "feed_day", "run_id").agg(
        F.collect_set(F.when(F.col("status") == "finished", F.col("stage"))).alias("_finished"),
        F.max((F.col("status") == "failed").cast("int")).alias("_failed"),
        F.min(F.when(F.col("status") == "failed", F.col("message"))).alias("message"),
    )
    ordered = _in_stage_order(F.col("_finished"))
    last_stage = F.when(F.size(ordered) > 0, F.element_at(ordered, -1))
    resume = F.when(F.array_contains("_finished", "stage"), "changes").otherwise("validate")
    return runs.where(~F.array_contains("_finished", "changes")).select(
        "feed",
        "feed_day",
        "run_id",
        last_stage.alias("last_stage"),
        resume.alias("resume_from"),
        (F.col("_failed") == 1).alias("failed"),
        "message",
    )

