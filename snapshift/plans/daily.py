"""The daily load job and its multi-day backfill.

``daily_load`` is the whole job for one snapshot of a delimited feed:

1. validate every line against the spec (no shuffle);
2. stage the good lines and quarantine the bad ones under the run id;
3. on a first load (no ``previous``) stamp every good line as an insert;
   otherwise keep one line per key (first in file order) and emit the SCD2
   change rows against the previous output's current rows;
4. write the change rows under the same run id.

The validated lines feed three writes, so they are persisted once and
released at the end; a lost executor only recomputes its own partitions from
the (deterministic) scan.

``backfill`` replays many feed days in *one* plan.  The current rows a daily
run leaves behind are exactly that day's deduplicated rows (its open I and U
rows), so the baseline of each day is the previous feed day's deduplicated
rows and every day can be diffed at once, keyed by ``(run_day, key)``.  The
result equals running ``daily_load`` day after day, each day reading the
previous day's output, without ten sequential jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.times import open_end, run_day_of, run_id_column, run_id_of, run_time_column, run_time_for
from ..operators.changes import initial_load, scd2_changes
from ..operators.dedup import dedup_by_key
from ..operators.skew import hot_keys_of, salted_left_join
from ..operators.validate import (
    conversion_errors,
    convert_columns,
    split_valid,
    validate_lines,
    with_field_columns,
)
from ..sources.changes import parse_change_lines, read_change_output
from ..sources.files import finished_attempt, next_attempt, reliable_checkpoint, stored
from ..sources.runs import (
    check_format,
    finished_parts,
    read_folders,
    read_staged,
    run_path,
    stage_lines,
    write_changes,
    write_quarantine,
)
from ..spec import Spec


def prepare_lines(lines: DataFrame, spec: Spec, typed: bool = False) -> DataFrame:
    """Validate lines and name their fields; with ``typed``, convert them too.

    Converted rows whose checked text has no value in the target type (an
    infinite double, an overflowing decimal) are rejected with the column's
    usual reason.
    """
    validated = with_field_columns(validate_lines(lines, spec), spec).drop("fields")
    if not typed:
        return validated
    failing = F.when(F.col("good"), conversion_errors(spec)).otherwise(F.array().cast("array<string>"))
    validated = validated.withColumn("errors", F.concat(F.col("errors"), failing))
    validated = validated.withColumn("good", F.size("errors") == 0)
    return convert_columns(validated, spec)


def staged_columns(spec: Spec, order_by) -> list:
    return [*order_by, *spec.names]


class TooManyRejected(ValueError):
    """A delivery has a larger share of rejected lines than its load allows."""


def rejected_shares(validated: DataFrame, *by: str) -> DataFrame:
    """``lines``, ``rejected`` lines and their ``share``, over all lines or for each group; the share of no lines is 1."""
    counts = validated.groupBy(*by).agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("good")).alias("rejected"))
    return counts.withColumn("share", F.when(F.col("lines") == 0, 1.0).otherwise(F.col("rejected") / F.col("lines")))


def daily_load(
    spark: SparkSession,
    lines: DataFrame,
    spec: Spec,
    as_of,
    *,
    previous: DataFrame | None,
    staging: str,
    quarantine: str,
    output: str,
    order_by=("line_id",),
    typed: bool = False,
    **options,
) -> DataFrame:
    """Run the daily job for one snapshot and return its change rows as written.

    ``lines`` holds ``line`` plus the ``order_by`` columns (file order).
    ``previous`` holds the business rows the previous output leaves current
    (see ``sources.changes.read_previous``); ``None`` means a first load.
    A key whose lines are all rejected today is reported deleted.  ``options``
    are those of ``load_validated``.
    """
    return load_validated(
        spark, prepare_lines(lines, spec, typed), spec, as_of,
        previous=previous, staging=staging, quarantine=quarantine, output=output, order_by=order_by, **options,
    )


def load_validated(
    spark: SparkSession,
    validated: DataFrame,
    spec: Spec,
    as_of,
    *,
    previous: DataFrame | None,
    staging: str,
    quarantine: str,
    output: str,
    order_by=("line_id",),
    staging_format: str = "parquet",
    output_format: str = "text",
    single_file: bool = False,
    restart: bool = False,
    run_id: str | None = None,
    most_rejected: float | None = None,
) -> DataFrame:
    """The daily job from validated rows on: the spec's columns, ``line``, ``errors``, ``good`` and the file order.

    Staged as Parquet, the default, good rows keep their file order, so that a
    stopped run can go on from them; as text they are the delivered lines.

    The run id is that of ``as_of`` unless given.  An existing run is refused.
    ``restart=True`` finishes a run that stopped, under its own id: outputs that
    were written to their end are kept, the others are written again.

    ``most_rejected`` is the largest share of rejected lines that a sound
    delivery may have.  Above it the run stages and quarantines its lines, but
    writes no changes and raises ``TooManyRejected``: otherwise a broken file
    would report its products as deleted.  Once the lines are found to be right
    after all, ``rerun_changes_from_staging`` releases the run.
    """
    check_format(staging_format, "staging")
    check_format(output_format, "output")
    order_by = list(order_by)
    run_id = run_id or run_id_of(as_of)
    validated = validated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = split_valid(validated)
        stage_lines(good, staging, run_id, staging_format, staged_columns(spec, order_by), single_file=single_file, restart=restart)
        write_quarantine(bad, quarantine, run_id, single_file=single_file, restart=restart)
        if most_rejected is not None:
            found = rejected_shares(validated).first()
            if found.share > most_rejected:
                raise TooManyRejected(f"run {run_id}: {found.rejected} of {found.lines} lines rejected, allowed are {most_rejected:.0%}")
        if previous is None:
            changes = initial_load(good, as_of, spec.names)
        else:
            today = dedup_by_key(good.select(*order_by, *spec.names), spec.keys, order_by)
            # Change capture reads the baseline several times; parse and reduce it once.
            changes = scd2_changes(stored(previous, "baseline"), today, spec.keys, as_of, spec.names)
        path = write_changes(changes, output, run_id, spec.names, output_format, single_file=single_file, restart=restart)
    finally:
        validated.unpersist()
    return read_change_output(spark, path, output_format, spec.names)


def rerun_changes_from_staging(
    spark: SparkSession,
    spec: Spec,
    as_of,
    *,
    previous: DataFrame | None,
    staging: str,
    output: str,
    staging_format: str = "parquet",
    output_format: str = "text",
    order_by=("line_id",),
    run_id: str | None = None,
) -> DataFrame:
    """Finish a stopped run from the rows it already staged.

    Staging and quarantine of the run are only read.  If the run's change
    output is committed (Spark wrote its ``_SUCCESS`` marker) it is returned
    as it is; otherwise it is written, and an unfinished output of an earlier
    attempt no longer counts.  Other runs are never touched, and running this
    twice leaves one copy.  Lines staged as text carry no file order: finish
    such a run with ``daily_load(..., restart=True)``.
    """
    order_by = list(order_by)
    run_id = run_id or run_id_of(as_of)
    done = finished_attempt(spark, run_path(output, run_id))
    if done:
        return read_change_output(spark, done, output_format, spec.names)
    staged = read_staged(spark, staging, run_id, staging_format)
    missing = [c for c in order_by if c not in staged.columns]
    if missing:
        raise ValueError(
            f"staged rows carry no file order {missing}; stage as parquet to rerun the change step, or restart the daily load"
        )
    if previous is None:
        changes = initial_load(staged, as_of, spec.names)
    else:
        today = dedup_by_key(staged.select(*order_by, *spec.names), spec.keys, order_by)
        changes = scd2_changes(stored(previous, "baseline"), today, spec.keys, as_of, spec.names)
    path = write_changes(changes, output, run_id, spec.names, output_format, restart=True)
    return read_change_output(spark, path, output_format, spec.names)


def backfill(
    good: DataFrame,
    spec: Spec,
    *,
    day_col: str = "feed_day",
    order_by=("line_id",),
    initial_previous: DataFrame | None = None,
    days: list[dt.date] | None = None,
    run_hour: int = 2,
) -> DataFrame:
    """Change rows of one daily run per feed day, computed in one plan.

    ``good`` holds the good rows of every day with their spec columns, the
    ``order_by`` columns and ``day_col``.  Each day D runs at D + 1 day at
    ``run_hour``.  The first day is diffed against ``initial_previous``, or
    is a first load (every row an insert, no deduplication) when that is
    ``None``.  Each later day is diffed against the current rows of the
    previous feed day's output, which are that day's deduplicated rows.
    Output: ``run_day``, spec columns, audit columns.

    Plan: one deduplication of all days, then one window per key over its
    (at most one per day) rows: ``lag`` tells whether the key was current
    before, ``lead`` whether it survives into the next run.  Those rows are
    checkpointed (written once to ``spark.checkpoint.dir``, which also cuts
    the lineage) because every output branch reads them.  Only the first
    run's baseline, which may hold several rows per key, is joined, and it
    is joined as the outer side so adaptive execution can split a hot key.
    Runs eagerly up to the checkpoint.
    """
    order_by = list(order_by)
    names, keys = spec.names, list(spec.keys)
    days = days if days is not None else [r[0] for r in good.select(day_col).distinct().orderBy(day_col).collect()]
    if not days:
        raise ValueError("no feed days to replay")
    last = len(days) - 1
    index = F.create_map(*[x for i, d in enumerate(days) for x in (F.lit(d), F.lit(i))])
    day_of = F.array(*[F.lit(d) for d in days])
    time_of = F.array(*[F.lit(run_time_for(d, run_hour).isoformat(sep=" ")).cast("timestamp_ntz") for d in days])

    def at(i_col, arr):
        return F.element_at(arr, i_col + 1)

    rows = good.select(F.element_at(index, F.col(day_col)).alias("_d"), *order_by, *names)
    today = dedup_by_key(rows, keys, order_by, by=["_d"]).select("_d", *names)
    w = Window.partitionBy(*keys).orderBy("_d")
    seq = today.withColumns({"_prev": F.lag("_d").over(w), "_next": F.lead("_d").over(w)})
    # Every branch below reads these rows; materialise them once in the shared
    # checkpoint folder rather than validating and deduplicating per branch.
    seq = reliable_checkpoint(seq)

    def audit(d_col, valid_to, op):
        return [at(d_col, day_of).alias("run_day"), *names, at(d_col, time_of).alias("valid_from"), valid_to.alias("valid_to"), op.alias("op")]

    # First run whose baseline is a multi-row table rather than a previous day.
    if initial_previous is None:
        base_day, baseline = 1, rows.where(F.col("_d") == 0).select(*names).distinct()
        first_rows = rows.where(F.col("_d") == 0)
        inserted = first_rows.select(*audit(F.col("_d"), open_end(), F.lit("I")))
    else:
        base_day, baseline, inserted = 0, initial_previous.select(*names), None

    # Opens: every deduplicated row from the first diffed run on.
    opens_later = seq.where(F.col("_d") > base_day).select(
        *audit(F.col("_d"), open_end(), F.when(F.col("_prev") == F.col("_d") - 1, F.lit("U")).otherwise(F.lit("I")))
    )
    first_today = seq.where(F.col("_d") == base_day)
    if initial_previous is None:
        opens_first = first_today.select(
            *audit(F.col("_d"), open_end(), F.when(F.col("_prev") == F.col("_d") - 1, F.lit("U")).otherwise(F.lit("I")))
        )
    else:
        before = baseline.select(*keys).distinct().withColumn("_before", F.lit(True))
        opens_first = first_today.join(before, keys, "left").select(
            *audit(F.col("_d"), open_end(), F.when(F.col("_before"), F.lit("U")).otherwise(F.lit("I")))
        )

    # Closes of the first diffed run: each baseline row, tombstoned when its key is gone.
    present = first_today.select(*keys).withColumn("_today", F.lit(True))
    base_d = F.lit(base_day)

    def closing(d_next, survives):
        closed = F.struct(*audit(d_next, at(d_next, time_of), F.lit("U")))
        tomb = F.struct(*audit(d_next, open_end(), F.lit("D")))
        return F.inline(F.when(survives, F.array(closed)).otherwise(F.array(tomb, closed)))

    if base_day <= last:
        hot = hot_keys_of(baseline, keys)
        closes_first = salted_left_join(baseline, present, keys, hot).select(closing(base_d, F.col("_today").isNotNull()))
    else:
        closes_first = None
    # Closes of later runs: yesterday's deduplicated row of each key.
    closes_later = seq.where((F.col("_d") >= base_day) & (F.col("_d") < last)).select(
        closing(F.col("_d") + 1, F.col("_next") == F.col("_d") + 1)
    )
    parts = [p for p in (inserted, opens_first, opens_later, closes_first, closes_later) if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_run_id(changes: DataFrame) -> DataFrame:
    """Add the run id of each row's run (its ``valid_from``)."""
    return changes.withColumn("run_id", run_id_column(F.col("valid_from")))


def replay_feed(
    spark: SparkSession,
    lines: DataFrame,
    spec: Spec,
    workdir: str,
    *,
    initial_previous: DataFrame | None = None,
    typed: bool = False,
    staging_format: str = "parquet",
    output_format: str = "text",
    restart: bool = False,
    most_rejected: float | None = None,
) -> DataFrame:
    """Run the daily load of every feed day of ``lines`` and write each run's outputs.

    One run id per feed day; staging, quarantine and change rows go under
    ``<workdir>/{staging,quarantine,changes}/run_id=...``.  The first day is a
    first load, or a diff against ``initial_previous`` when given; each later
    day's baseline is the previous day's current rows (see ``backfill``).
    The validated lines are persisted once for the three writes.  ``restart``
    goes on with a stopped replay: finished runs stay as they are, the others
    are written again.  Returns the change rows as written, with ``run_day``.

    With ``most_rejected``, days with a larger share of rejected lines are held
    back: they are staged and quarantined but have no change run, and the next
    day is compared with the last one that was not held.  They are listed with
    their shares under ``<workdir>/held``.
    """
    check_format(staging_format, "staging")
    check_format(output_format, "output")
    from ..operators.render import change_line_column
    from ..operators.validate import quarantine_record
    from ..sources.runs import write_runs

    days = [r[0] for r in lines.select("feed_day").distinct().orderBy("feed_day").collect()]
    run_ids = [run_id_of(run_time_for(d)) for d in days]
    run_col = run_id_column(run_time_column("feed_day")).alias("run_id")
    v = prepare_lines(lines, spec, typed=typed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = v.where("good")
        if staging_format == "parquet":
            write_runs(spark, good.select(run_col, "line_id", *spec.names), f"{workdir}/staging", "parquet", run_ids, restart=restart)
        else:
            write_runs(spark, good.select(run_col, F.col("line").alias("value")), f"{workdir}/staging", "text", run_ids, restart=restart)
        bad = v.where(~F.col("good")).select(run_col, quarantine_record(F.col("line"), F.col("errors")).alias("value"))
        write_runs(spark, bad, f"{workdir}/quarantine", "text", run_ids, restart=restart)
        if most_rejected is not None:
            held_days = next_attempt(spark, f"{workdir}/held")
            rejected_shares(v, "feed_day").where(F.col("share") > most_rejected).write.parquet(held_days)
            held = {r.feed_day for r in spark.read.parquet(held_days).select("feed_day").collect()}
            days = [d for d in days if d not in held]
            if not days:
                return initial_load(v.where("false"), run_time_for(max(held)), ["feed_day", *spec.names]).withColumnRenamed("feed_day", "run_day")
            run_ids = [run_id_of(run_time_for(d)) for d in days]
            good = good.where(F.col("feed_day").isin(days))
        changes = backfill(good.select("feed_day", "line_id", *spec.names), spec, initial_previous=initial_previous, days=days)
        out = changes.withColumn("run_id", run_id_column(F.col("valid_from")))
        if output_format == "parquet":
            write_runs(spark, out.drop("run_day"), f"{workdir}/changes", "parquet", run_ids, restart=restart)
        else:
            write_runs(spark, out.select("run_id", change_line_column(out, spec.names).alias("value")), f"{workdir}/changes", "text", run_ids, restart=restart)
    finally:
        v.unpersist()
    parts = finished_parts(spark, f"{workdir}/changes", run_ids)
    written = read_folders(spark, f"{workdir}/changes", [p[0] for p in parts.values()], output_format)
    if output_format == "text":
        written = parse_change_lines(written, "value", spec.names)
    return written.select(run_day_of("run_id").alias("run_day"), *spec.names, "valid_from", "valid_to", "op")
