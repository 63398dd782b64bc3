"""Reports and conversions over earlier change outputs.

``change_lines`` is the legacy text output (``run_id, line``) and
``change_log`` the typed one.  Both come from a job that fed closed rows and
tombstones back into later runs, so identical rows repeat and some keys
have more rows than the change rules allow; these reports find that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.times import open_end, parse_legacy_time
from ..operators.render import render_change_lines
from ..sources.changes import latest_run, parse_change_lines
from ..sources.files import new_workspace
from ..sources.lines import read_table
from ..sources.runs import write_runs

NAMES = ["id", "prod", "desc", "price"]


def change_lines(spark: SparkSession, tables: str) -> DataFrame:
    return parse_change_lines(read_table(spark, tables, "change_lines"))


def latest_run_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """All rows of the newest run of the typed change output."""
    return latest_run(read_table(spark, tables, "change_log"))


def run_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per output, run and change kind, with open rows and distinct ids."""

    def summary(df: DataFrame, output: str) -> DataFrame:
        return df.groupBy("run_id", "op").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("valid_to") == open_end()).alias("open_rows"),
            F.count_distinct("id").alias("distinct_ids"),
        ).select(F.lit(output).alias("output"), "run_id", "op", "rows", "open_rows", "distinct_ids")

    return summary(change_lines(spark, tables), "text").unionByName(
        summary(read_table(spark, tables, "change_log"), "typed")
    )


def baseline_integrity(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the latest text output a new run cannot use safely, one per problem."""
    return integrity_problems(latest_run(read_table(spark, tables, "change_lines")))


def integrity_problems(raw: DataFrame) -> DataFrame:
    """``line, problem`` for each legacy change line a run cannot use.

    ``short line`` (fewer than seven fields), ``bad flag`` (last field not
    I, U or D), ``bad time`` (start or end in neither time form) and ``ends
    before start``; identical lines with the same problem count once.
    """
    parts = F.split("line", ",", -1)
    n = F.size(parts)
    start_text, end_text, flag = F.get(parts, n - 3), F.get(parts, n - 2), F.get(parts, n - 1)
    start, end = parse_legacy_time(start_text), parse_legacy_time(end_text)
    long_enough = n >= 7
    problems = F.array_compact(
        F.array(
            F.when(~long_enough, F.lit("short line")),
            F.when(long_enough & ~flag.isin("I", "U", "D"), F.lit("bad flag")),
            F.when(long_enough & (start.isNull() | end.isNull()), F.lit("bad time")),
            F.when(long_enough & (end < start), F.lit("ends before start")),
        )
    )
    return raw.select("line", F.explode(problems).alias("problem")).distinct()


def multiplied_rows_check(spark: SparkSession, tables: str) -> DataFrame:
    """(run, id) pairs with more open or closed rows than a unique key allows."""
    per_id = change_lines(spark, tables).groupBy("run_id", "id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("valid_to") == open_end()).alias("open_rows")
    )
    return per_id.where((F.col("open_rows") > 1) | (F.col("rows") - F.col("open_rows") > 1))


def render_change_lines_table(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """The typed change output as legacy text lines, written per run.

    Writing fails on a row whose ``prod`` or ``desc`` holds a comma or a line
    break, which the line format cannot carry.
    """
    lines = render_change_lines(read_table(spark, tables, "change_log"), NAMES, keep=("run_id",))
    workdir = workdir or new_workspace(spark, "rendered-changes")
    run_ids = [r[0] for r in lines.select("run_id").distinct().collect()]
    write_runs(spark, lines.select("run_id", F.col("line").alias("value")), f"{workdir}/changes", "text", run_ids)
    return spark.read.text(f"{workdir}/changes", lineSep="\n").select("run_id", F.col("value").alias("line"))


def export_changes_parquet(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The text change output as typed Parquet, partitioned by run; runs never overwritten."""
    parsed = change_lines(spark, tables)
    typed = parsed.select(
        "run_id",
        F.col("id").cast("int").alias("id"),
        "prod",
        "desc",
        F.col("price").cast("double").alias("price"),
        "valid_from",
        "valid_to",
        "op",
    )
    output = output or new_workspace(spark, "exported-changes") + "/changes"
    run_ids = [r[0] for r in parsed.select("run_id").distinct().collect()]
    write_runs(spark, typed, output, "parquet", run_ids)
    return spark.read.parquet(output).select(*typed.columns)


def verify_run_chain(spark: SparkSession, tables: str) -> DataFrame:
    """Per output and run, whether it closes exactly the rows that the run before it left open.

    ``not_closed`` above zero points to a half-written run, ``not_left_open``
    to rows that a run carried on wrongly.
    """
    outputs = {"text": change_lines(spark, tables), "typed": read_table(spark, tables, "change_log")}
    return union_all([run_chain(changes).select(F.lit(name).alias("output"), "*") for name, changes in outputs.items()])


def run_chain(changes: DataFrame) -> DataFrame:
    """The counts of ``verify_run_chain`` for the change rows of one output."""
    order = Window.orderBy("run_id")  # one row per run
    runs = changes.select("run_id").distinct().select("run_id", F.lag("run_id").over(order).alias("previous_run_id")).dropna()
    row = ["id", "prod", "desc", "price"]
    is_open = (F.col("valid_to") == open_end()) & (F.col("op") != "D")
    is_closed = (F.col("op") == "U") & (F.col("valid_to") == F.col("valid_from"))
    left = changes.where(is_open).select(F.col("run_id").alias("previous_run_id"), *row).join(runs, "previous_run_id")
    closed = changes.where(is_closed).select("run_id", *row)
    sides = left.select("run_id", *row, F.lit(1).alias("left"), F.lit(0).alias("closed")).union(closed.select("*", F.lit(0), F.lit(1)))
    rows = sides.groupBy("run_id", *row).agg(F.max("left").alias("left"), F.max("closed").alias("closed"))
    counts = rows.groupBy("run_id").agg(
        F.sum("left").alias("left_open"), F.sum("closed").alias("closed"),
        F.count_if(F.col("left") > F.col("closed")).alias("not_closed"), F.count_if(F.col("left") < F.col("closed")).alias("not_left_open"),
    )
    return runs.join(counts, "run_id", "left").fillna(0)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
