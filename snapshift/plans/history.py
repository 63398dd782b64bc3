"""A version history from stored runs, and corrections of runs that missed late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.times import open_end, run_id_of, run_time_column, run_time_for
from ..sources.changes import parse_change_lines
from ..sources.files import new_workspace, stored
from ..sources.lines import feed_days, read_table
from ..sources.runs import write_run
from ..spec import CATALOG_SPEC
from .catalog import previous_rows, validated_catalog
from .daily import backfill

NAMES = CATALOG_SPEC.names


def versions_of_runs(changes: DataFrame, columns) -> DataFrame:
    """Every row that runs left current, once per unbroken series of runs, with the time it began and ended.

    ``changes`` are the change rows of several runs with their ``run_id``.  A
    key may have several versions at once where a run left it several rows.
    A series that reaches the last run stays open.
    """
    time = F.to_timestamp_ntz("run_id", F.lit("yyyy_MM_dd_HH_mm_ss"))
    order = Window.orderBy("run_id")  # one row per run
    runs = changes.select("run_id").distinct().select(
        "run_id", F.row_number().over(order).alias("_run"), time.alias("_from"), F.coalesce(F.lead(time).over(order), open_end()).alias("_to")
    )
    current = changes.where((F.col("valid_to") == open_end()) & (F.col("op") != "D")).select("run_id", *columns).distinct()
    # Within a series, the run's number and the row's place rise together.
    place = F.row_number().over(Window.partitionBy(*columns).orderBy("_run"))
    series = current.join(runs, "run_id").withColumn("_series", F.col("_run") - place)
    return series.groupBy(*columns, "_series").agg(F.min("_from").alias("valid_from"), F.max("_to").alias("valid_to")).drop("_series")


def history_from_earlier_runs(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The catalogue's version history from all stored text runs, written as a table: the start for a team that moves over."""
    output = output or new_workspace(spark, "history") + "/catalog_history"
    versions_of_runs(parse_change_lines(read_table(spark, tables, "change_lines")), NAMES).write.parquet(output)
    return spark.read.parquet(output)


def change_corrections(good: DataFrame, days, previous: DataFrame) -> DataFrame:
    """What lines that came after their day's run change: rows to ``retract`` from the published runs and rows to ``add``.

    ``good`` holds the good catalogue rows of all days and whether each was
    ``late``; ``days`` every feed day, also those without rows; ``previous``
    the baseline of the first.  Runs are only worked out for the ids of late
    lines, as no other id's rows can differ.
    """
    touched = stored(good.where("late").select("id").distinct(), "late-ids")
    good = stored(good.join(touched, "id", "left_semi"), "late-id-rows")
    previous = stored(previous.join(touched, "id", "left_semi"), "late-id-baseline")

    def changes(rows: DataFrame, published: bool) -> DataFrame:
        return backfill(rows.drop("late"), CATALOG_SPEC, initial_previous=previous, days=days).withColumn("published", F.lit(published))

    both = changes(good.where("not late"), True).unionByName(changes(good, False))
    columns = [c for c in both.columns if c != "published"]
    sides = both.groupBy(*columns).agg(F.min("published").alias("least"), F.max("published").alias("most"))
    return sides.where("least = most").select(F.when(F.col("most"), "retract").otherwise("add").alias("action"), *columns)


def restate_late_days(spark: SparkSession, tables: str, as_of=None, output: str | None = None) -> DataFrame:
    """Corrections of the catalogue's change runs for lines that arrived after them.

    Written under a run id of their own, by default the arrival of the last late
    line; the published runs stay as they are.
    """
    lines = read_table(spark, tables, "catalog_lines")
    late = F.coalesce(F.col("received_at") > run_time_column("feed_day"), F.lit(False))
    days = feed_days(lines)
    as_of = as_of or lines.where(late).agg(F.max("received_at")).first()[0] or run_time_for(days[-1])
    good = validated_catalog(lines.withColumn("late", late)).where("good").select("feed_day", "line_id", "late", *NAMES)
    corrections = change_corrections(good, days, previous_rows(spark, tables))
    output = output or new_workspace(spark, "corrections") + "/corrections"
    return spark.read.parquet(write_run(corrections, output, run_id_of(as_of), "parquet"))
