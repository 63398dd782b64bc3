"""Writing a run's outputs: staging, quarantine and change rows.

Every output of a run goes under ``<root>/run_id=<yyyy_MM_dd_HH_mm_ss>``, so
earlier runs stay readable and a reader can prune to one run.  Writes refuse
an existing run folder (Spark's ``errorifexists`` mode); a run is never
silently written twice.  Writes are parallel; ``single_file=True`` funnels a
small output through one task when a single file is wanted.

Text outputs keep the legacy line formats:

* staging: good lines unchanged;
* quarantine: ``<line>,error,<reason>|<reason>...``;
* changes: ``id,prod,desc,price,start,end,flag``.

Parquet outputs keep typed columns and the audit columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.render import change_line_column
from ..operators.validate import quarantine_record
from .files import committed, exists, finished_attempt, list_dirs, mark_committed, next_attempt

FORMATS = ("text", "parquet")


def check_format(fmt: str, what: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown {what} format {fmt!r}; use one of {FORMATS}")
    return fmt


def run_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/run_id={run_id}"


def write_run(df: DataFrame, root: str, run_id: str, fmt: str, partition_by=(), single_file: bool = False, restart: bool = False) -> str:
    """Write one run's output under its run folder; refuse an existing one.

    With ``restart`` a finished output stays as it is, and one that an earlier
    attempt left unfinished is written anew beside it (``run_id=...-2``);
    readers ignore the unfinished folder.  Returns the folder.
    """
    check_format(fmt, "output")
    path = run_path(root, run_id)
    if restart:
        done = finished_attempt(df.sparkSession, path)
        if done:
            return done
        path = next_attempt(df.sparkSession, path)
    if single_file:
        df = df.repartition(1)  # keeps the work before it parallel
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def stage_lines(good: DataFrame, root: str, run_id: str, fmt: str = "text", staged_columns=None, **kw) -> str:
    """Staging: good lines unchanged as text, or the staged columns as Parquet."""
    if check_format(fmt, "staging") == "text":
        return write_run(good.select("line"), root, run_id, "text", **kw)
    return write_run(good.select(*staged_columns), root, run_id, "parquet", **kw)


def write_quarantine(bad: DataFrame, root: str, run_id: str, line_col: str = "line", partition_by=(), **kw) -> str:
    """Quarantine records as text, one per rejected line."""
    record = quarantine_record(F.col(line_col), F.col("errors")).alias("value")
    return write_run(bad.select(*partition_by, record), root, run_id, "text", partition_by=partition_by, **kw)


def write_changes(changes: DataFrame, root: str, run_id: str, columns, fmt: str = "text", **kw) -> str:
    """Change rows as legacy text lines, or as Parquet with the audit columns."""
    if check_format(fmt, "output") == "text":
        return write_run(changes.select(change_line_column(changes, columns, breaks="[,\n]").alias("value")), root, run_id, "text", **kw)
    return write_run(changes.select(*columns, "valid_from", "valid_to", "op"), root, run_id, "parquet", **kw)


#: A run's folder: its id, the number of a part added later, and that of an attempt after a stop.
_RUN_FOLDER = re.compile(r"run_id=([^+-]+)(?:\+([0-9]+))?(?:-[0-9]+)?")


def finished_parts(spark: SparkSession, root: str, run_ids=None) -> dict[str, dict[int, str]]:
    """Folders of the finished runs under ``root``, by run id and number of the part.

    Part 0 is what the run wrote; later parts were added under
    ``run_id=<id>+<number>``.  Folders without ``_SUCCESS`` marker never count.
    """
    wanted, found = None if run_ids is None else set(run_ids), {}
    for name in list_dirs(spark, root):
        match = _RUN_FOLDER.fullmatch(name)
        if match and (wanted is None or match[1] in wanted) and committed(spark, f"{root.rstrip('/')}/{name}"):
            found.setdefault(match[1], {}).setdefault(int(match[2] or 0), f"{root.rstrip('/')}/{name}")
    return found


def read_folders(spark: SparkSession, root: str, folders, fmt: str) -> DataFrame:
    """Run folders under ``root`` in one frame, with their ``run_id``."""
    reader = spark.read.option("basePath", root)
    df = reader.parquet(*folders) if fmt == "parquet" else reader.text(list(folders), lineSep="\n")
    return df.withColumn("run_id", F.regexp_extract(F.col("run_id").cast("string"), "^[^+-]+", 0))


def read_staged(spark: SparkSession, root: str, run_id: str, fmt: str = "text") -> DataFrame:
    """Every row one run staged, later additions included: ``line`` rows for text, staged columns for Parquet."""
    parts = finished_parts(spark, root, [run_id]).get(run_id)
    paths = list(parts.values()) if parts else [run_path(root, run_id)]
    if check_format(fmt, "staging") == "text":
        return spark.read.text(paths, lineSep="\n").withColumnRenamed("value", "line")
    return spark.read.parquet(*paths)


def write_runs(spark: SparkSession, df: DataFrame, root: str, fmt: str, run_ids, run_col: str = "run_id", also_by=(), restart: bool = False) -> str:
    """Write many runs at once, partitioned by run id; refuse any existing run.

    Each run folder gets its own ``_SUCCESS`` marker once all are written, also
    that of a run without rows.  With ``restart`` runs that are finished stay
    as they are, and unfinished ones are written anew beside what is there.
    ``run_ids`` lists the runs the frame holds (one per feed day, a handful),
    checked before any task starts.  ``also_by`` adds partition columns below
    the run folder.
    """
    check_format(fmt, "output")
    taken = [r for r in run_ids if exists(spark, run_path(root, r))]
    if restart:
        run_ids = [r for r in run_ids if not finished_attempt(spark, run_path(root, r))]
        if not run_ids:
            return root
        names = {r: next_attempt(spark, run_path(root, r)).rsplit("run_id=", 1)[1] for r in run_ids}
        df = df.where(F.col(run_col).isin(run_ids)).replace(names, subset=[run_col])
        run_ids = list(names.values())
    elif taken:
        raise FileExistsError(f"runs already written under {root}: {taken}")
    # Rows of a run meet in few tasks, and a large run is still split.
    df.hint("rebalance", run_col, *also_by).write.mode("append").partitionBy(run_col, *also_by).format(fmt).save(root)
    for run in run_ids:
        mark_committed(spark, run_path(root, run))
    return root
