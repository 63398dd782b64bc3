"""Jobs and reports of the product catalogue feed.

The catalogue arrives as comma-separated lines ``id,prod,desc,price`` (key
``id``, compared as exact text so ``007`` and ``7`` are different products)
in an ingest table ``catalog_lines`` whose ``line_id`` gives file order.  The
previous change output is the legacy text table ``change_lines``.

Each function takes the Spark session and the folder holding the tables
(``<tables>/<name>.parquet``).  Where a job is about "today", today is the
earliest feed day of the table unless ``feed_day`` says otherwise, and the
run time is the next morning at 02:00 unless ``as_of`` says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.fields import first_field
from ..functions.times import open_end, run_id_column, run_id_of, run_time_column, run_time_for
from ..operators.changes import initial_load, key_pairs, scd2_changes
from ..operators.dedup import dedup_by_key
from ..operators.keys import sample_any
from ..operators.skew import hot_keys_of, salted_left_join
from ..operators.validate import quarantine_record
from ..sources.changes import latest_run, parse_change_lines
from ..sources.files import new_workspace
from ..sources.lines import feed_days, first_day, lines_of_day, read_table
from ..sources.runs import read_staged, write_runs
from ..spec import CATALOG_SPEC
from .daily import backfill, daily_load, prepare_lines, replay_feed

SPEC = CATALOG_SPEC
NAMES = SPEC.names  # id, prod, desc, price


def _day(lines: DataFrame, feed_day) -> dt.date:
    if feed_day is None:
        return first_day(lines)
    return feed_day if isinstance(feed_day, dt.date) else dt.date.fromisoformat(str(feed_day))


def catalog_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "catalog_lines")


def validated_catalog(lines: DataFrame) -> DataFrame:
    """Every line with ``errors``, ``good`` and its four field texts."""
    return prepare_lines(lines, SPEC)


def dedup_catalog(validated: DataFrame) -> DataFrame:
    """One good line per (feed_day, id text), the smallest ``line_id``."""
    good = validated.where("good").select("feed_day", "line_id", *NAMES)
    return dedup_by_key(good, ["id"], ["line_id"], by=["feed_day"])


def previous_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Business rows the latest earlier text output leaves current."""
    changes = latest_run(parse_change_lines(read_table(spark, tables, "change_lines")))
    return changes.where((F.col("valid_to") == open_end()) & (F.col("op") != "D")).select(*NAMES).distinct()


# ---------------------------------------------------------------- validation


def validate_catalog_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each catalogue line's verdict and every reason it fails."""
    v = validated_catalog(catalog_lines(spark, tables))
    return v.select("line_id", "feed_day", "line", "good", "errors")


def quarantine_catalog_lines(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Quarantine records of every rejected line, written per feed day and run.

    The records go under ``<output>/run_id=<run of the day>/feed_day=<day>``
    (a fresh folder under the shared work folder when ``output`` is None).
    """
    v = validated_catalog(catalog_lines(spark, tables))
    bad = v.where(~F.col("good")).select(
        "line_id", "feed_day", "line", "errors", quarantine_record(F.col("line"), F.col("errors")).alias("record")
    )
    output = output or new_workspace(spark, "quarantine") + "/quarantine"
    days = [r[0] for r in catalog_lines(spark, tables).select("feed_day").distinct().collect()]
    runs = bad.select(
        run_id_column(run_time_column("feed_day")).alias("run_id"),
        F.col("feed_day").cast("string").alias("feed_day"),
        F.col("record").alias("value"),
    )
    write_runs(spark, runs, output, "text", [run_id_of(run_time_for(d)) for d in days], also_by=["feed_day"])
    return bad


def stage_catalog_lines(spark: SparkSession, tables: str, output: str | None = None, fmt: str = "text") -> DataFrame:
    """Staged form of every good line: field texts plus id and price as numbers.

    Written per run: good lines unchanged as text, or (``fmt='parquet'``) the
    staged columns as typed Parquet.
    """
    v = validated_catalog(catalog_lines(spark, tables))
    staged = v.where("good").select(
        "line_id",
        "feed_day",
        *NAMES,
        F.col("id").cast("int").alias("id_value"),
        F.col("price").cast("double").alias("price_value"),
        "line",
    )
    output = output or new_workspace(spark, "staging") + "/staging"
    days = [r[0] for r in catalog_lines(spark, tables).select("feed_day").distinct().collect()]
    run_ids = [run_id_of(run_time_for(d)) for d in days]
    with_run = staged.withColumn("run_id", run_id_column(run_time_column("feed_day")))
    if fmt == "text":
        write_runs(spark, with_run.select("run_id", F.col("line").alias("value")), output, "text", run_ids)
    else:
        write_runs(spark, with_run.drop("line"), output, "parquet", run_ids)
    return staged.drop("line")


# ------------------------------------------------------------- dedup and keys


def dedup_catalog_day(spark: SparkSession, tables: str) -> DataFrame:
    """One good line per id text and feed day, the first in file order."""
    return dedup_catalog(validated_catalog(catalog_lines(spark, tables))).select(
        "feed_day", *NAMES, "line_id"
    )


def _today(spark: SparkSession, tables: str, feed_day=None) -> tuple[DataFrame, DataFrame, dt.date]:
    lines = catalog_lines(spark, tables)
    day = _day(lines, feed_day)
    v = validated_catalog(lines_of_day(lines, day))
    return v, dedup_catalog(v), day


def sample_deduplicated_rows(spark: SparkSession, tables: str, feed_day=None, n: int = 20) -> DataFrame:
    """Up to ``n`` deduplicated rows of one day: the smallest id texts."""
    _, today, _ = _today(spark, tables, feed_day)
    return sample_any(today.select(*NAMES, "line_id"), n, order_by="id")


def previous_current_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Current rows of the latest earlier change output: the next baseline."""
    return previous_rows(spark, tables)


def parse_change_lines_table(spark: SparkSession, tables: str) -> DataFrame:
    """The earlier text change output as typed change rows."""
    return parse_change_lines(read_table(spark, tables, "change_lines"))


def snapshot_key_pairs(spark: SparkSession, tables: str, feed_day=None) -> DataFrame:
    """Previous current rows paired with today's rows by id, unmatched kept."""
    _, today, _ = _today(spark, tables, feed_day)
    prev = previous_rows(spark, tables)
    return key_pairs(prev, today, ["id"], ["prod", "desc", "price"], ["prod", "desc", "price", "line_id"])


def new_keys(spark: SparkSession, tables: str, feed_day=None) -> DataFrame:
    """Today's deduplicated rows whose id the previous output does not hold."""
    _, today, _ = _today(spark, tables, feed_day)
    prev_ids = previous_rows(spark, tables).select("id").distinct()
    return today.join(prev_ids, "id", "left_anti").select(*NAMES, "line_id")


def deleted_keys(spark: SparkSession, tables: str, feed_day=None) -> DataFrame:
    """Previous rows whose id has no good line today; flags ids lost to rejection."""
    v, today, _ = _today(spark, tables, feed_day)
    prev = previous_rows(spark, tables)
    hot = hot_keys_of(prev, ["id"])
    rejected = v.where(~F.col("good")).select(first_field("line").alias("id")).distinct().withColumn("_rej", F.lit(True))
    gone = salted_left_join(prev, today.select("id", F.lit(True).alias("_today")), ["id"], hot).where(F.col("_today").isNull())
    return salted_left_join(gone.drop("_today"), rejected, ["id"], hot).select(
        *NAMES, F.coalesce(F.col("_rej"), F.lit(False)).alias("rejected_today")
    )


def matched_keys(spark: SparkSession, tables: str, feed_day=None) -> DataFrame:
    """Previous rows whose id has a row today, old and new values side by side."""
    _, today, _ = _today(spark, tables, feed_day)
    prev = previous_rows(spark, tables)
    new = today.select("id", *[F.col(c).alias("new_" + c) for c in ("prod", "desc", "price")])
    old = prev.select("id", *[F.col(c).alias("old_" + c) for c in ("prod", "desc", "price")])
    hot = hot_keys_of(prev, ["id"])
    pairs = salted_left_join(old, new.withColumn("_today", F.lit(True)), ["id"], hot).where(F.col("_today").isNotNull())
    changed = F.lit(False)
    for c in ("prod", "desc", "price"):
        changed = changed | ~F.col("old_" + c).eqNullSafe(F.col("new_" + c))
    return pairs.select(
        "id", "old_prod", "old_desc", "old_price", "new_prod", "new_desc", "new_price", changed.alias("changed")
    )


# ---------------------------------------------------------------- daily jobs


def catalog_first_load(spark: SparkSession, tables: str, feed_day=None, as_of=None, workdir: str | None = None) -> DataFrame:
    """First load of one feed day: stage, quarantine, stamp every good line 'I'."""
    lines = catalog_lines(spark, tables)
    day = _day(lines, feed_day)
    as_of = as_of or run_time_for(day)
    workdir = workdir or new_workspace(spark, "catalog-first-load")
    day_lines = lines_of_day(lines, day)
    daily_load(
        spark, day_lines, SPEC, as_of, previous=None,
        staging=f"{workdir}/staging", quarantine=f"{workdir}/quarantine", output=f"{workdir}/changes",
    )
    # The change output has no line_id, so this report reads the staged rows back.
    staged = read_staged(spark, f"{workdir}/staging", run_id_of(as_of), "parquet")
    return initial_load(staged, as_of, ["line_id", *NAMES])


def catalog_daily_load(spark: SparkSession, tables: str, feed_day=None, as_of=None, workdir: str | None = None) -> DataFrame:
    """Daily change capture of one feed day against the latest earlier output."""
    lines = catalog_lines(spark, tables)
    day = _day(lines, feed_day)
    as_of = as_of or run_time_for(day)
    workdir = workdir or new_workspace(spark, "catalog-daily-load")
    return daily_load(
        spark, lines_of_day(lines, day), SPEC, as_of, previous=previous_rows(spark, tables),
        staging=f"{workdir}/staging", quarantine=f"{workdir}/quarantine", output=f"{workdir}/changes",
    )


def replay_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Change rows of the daily load of every feed day, chained day to day (lazy)."""
    lines = catalog_lines(spark, tables)
    good = validated_catalog(lines).where("good").select("feed_day", "line_id", *NAMES)
    # A day whose lines were all rejected has a run, too: it deletes every id.
    return backfill(good, SPEC, initial_previous=previous_rows(spark, tables), days=feed_days(lines))


def catalog_replay_all_days(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Run the daily load for every feed day in order and write each run's outputs.

    Each day's baseline is the current rows of the previous day's output; the
    first day's is the latest earlier output.  One run id per day; staging,
    quarantine and change rows are written under it.
    """
    workdir = workdir or new_workspace(spark, "catalog-replay")
    return replay_feed(spark, catalog_lines(spark, tables), SPEC, workdir, initial_previous=previous_rows(spark, tables))


def rerun_changes_from_staging(spark: SparkSession, tables: str, staging: str, output: str, feed_day=None, as_of=None) -> DataFrame:
    """Rebuild one feed day's change output from its staged rows (Parquet staging)."""
    from .daily import rerun_changes_from_staging as rerun

    lines = catalog_lines(spark, tables)
    day = _day(lines, feed_day)
    as_of = as_of or run_time_for(day)
    return rerun(spark, SPEC, as_of, previous=previous_rows(spark, tables), staging=staging, output=output)


# ------------------------------------------------- reports over the replay


def change_counts_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Change rows of each daily run by kind."""
    ch = replay_changes(spark, tables)
    is_open = F.col("valid_to") == open_end()
    return ch.groupBy("run_day").agg(
        F.count_if(F.col("op") == "I").alias("inserts"),
        F.count_if((F.col("op") == "U") & is_open).alias("open_updates"),
        F.count_if((F.col("op") == "U") & (F.col("valid_to") == F.col("valid_from"))).alias("closed_rows"),
        F.count_if(F.col("op") == "D").alias("deletes"),
        F.count(F.lit(1)).alias("rows"),
    )


def unchanged_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Matched ids per run, and how many of them carried no real change."""
    ch = replay_changes(spark, tables)
    vals = F.struct("prod", "desc", "price")
    open_u = (F.col("op") == "U") & (F.col("valid_to") == open_end())
    closed = (F.col("op") == "U") & (F.col("valid_to") == F.col("valid_from"))
    per_id = ch.groupBy("run_day", "id").agg(
        F.count_if(open_u).alias("opens"),
        F.count_if(closed).alias("closes"),
        F.max(F.when(open_u, vals)).alias("open_vals"),
        F.max(F.when(closed, vals)).alias("closed_vals"),
    )
    matched = (F.col("opens") > 0) & (F.col("closes") > 0)
    unchanged = matched & (F.col("closes") == 1) & (F.col("open_vals") == F.col("closed_vals"))
    return per_id.groupBy("run_day").agg(
        F.count_if(matched).alias("matched"), F.count_if(unchanged).alias("unchanged")
    )


def rejected_key_deletes(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: deleted ids, and those deleted only because all their lines were rejected; zeros for a run without deletes."""
    lines = catalog_lines(spark, tables)
    ch = replay_changes(spark, tables)
    deleted = ch.where(F.col("op") == "D").select("run_day", "id").distinct()
    v = validated_catalog(lines)
    rejected = (
        v.where(~F.col("good"))
        .select(F.col("feed_day").alias("run_day"), first_field("line").alias("id"))
        .distinct()
        .withColumn("_rej", F.lit(True))
    )
    counts = deleted.join(rejected, ["run_day", "id"], "left").groupBy("run_day").agg(
        F.count(F.lit(1)).alias("deleted_ids"), F.count("_rej").alias("rejected_ids")
    )
    return lines.select(F.col("feed_day").alias("run_day")).distinct().join(counts, "run_day", "left").fillna(0)


def catalog_state_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue as the change feed says it stood after each daily run."""
    ch = replay_changes(spark, tables)
    return (
        ch.where((F.col("valid_to") == open_end()) & (F.col("op") != "D"))
        .select(F.col("run_day").alias("as_of_day"), *NAMES)
        .distinct()
    )


def skip_unchanged_changes(spark: SparkSession, tables: str, feed_day=None, as_of=None) -> DataFrame:
    """The daily load without the rows of matched ids whose values did not change.

    An id is skipped when it has exactly one previous row and today's texts
    equal it; ids with several previous rows or any difference keep all rows.
    """
    _, today, day = _today(spark, tables, feed_day)
    as_of = as_of or run_time_for(day)
    prev = previous_rows(spark, tables)
    changes = scd2_changes(prev, today, ["id"], as_of, NAMES)
    single = prev.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n = 1").select("id")
    unchanged = (
        prev.join(single, "id", "left_semi")
        .join(today.select(*NAMES), NAMES, "left_semi")
        .select("id")
        .withColumn("_same", F.lit(True))
    )
    return changes.join(unchanged, "id", "left").where(F.col("_same").isNull()).drop("_same")


def scd2_history_table(spark: SparkSession, tables: str) -> DataFrame:
    """A true history of catalogue versions over the feed window.

    Versions start from the latest earlier output's current rows (with their
    own start times).  On each run day an open version closes when its id is
    absent or its texts differ from today's row, and a row unlike every open
    version of its id opens a new version at the run time.  Computed from the
    per-day deduplicated rows in one pass: a version is a run of consecutive
    feed days with equal texts.
    """
    lines = catalog_lines(spark, tables)
    v = validated_catalog(lines)
    today = dedup_catalog(v).select("feed_day", *NAMES)
    days = [r[0] for r in lines.select("feed_day").distinct().orderBy("feed_day").collect()]
    index = F.create_map(*[x for i, d in enumerate(days) for x in (F.lit(d), F.lit(i))])
    first_run = F.lit(run_time_for(days[0]).isoformat(sep=" ")).cast("timestamp_ntz")

    changes = latest_run(parse_change_lines(read_table(spark, tables, "change_lines")))
    initial = (
        changes.where((F.col("valid_to") == open_end()) & (F.col("op") != "D"))
        .groupBy(*NAMES)
        .agg(F.min("valid_from").alias("start"))
    )

    present = today.withColumn("d", F.element_at(index, F.col("feed_day")))
    w = Window.partitionBy("id").orderBy("d")
    prev_d = F.lag("d").over(w)
    prev_vals = F.lag(F.struct("prod", "desc", "price")).over(w)
    starts = present.withColumn(
        "_new", (prev_d.isNull() | (prev_d != F.col("d") - 1) | (prev_vals != F.struct("prod", "desc", "price"))).cast("int")
    )
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = runs.groupBy("id", "_run", "prod", "desc", "price").agg(F.min("d").alias("d0"), F.max("d").alias("d1"))

    # A version that starts on the first day continues an equal initial version.
    cont = versions.where("d0 = 0").join(initial, NAMES, "inner").select(*NAMES, F.lit(True).alias("_cont"), "start")
    versions = versions.join(cont, NAMES, "left")
    days_arr = F.array(*[F.lit(run_time_for(d).isoformat(sep=" ")).cast("timestamp_ntz") for d in days])
    last = len(days) - 1
    valid_from = F.when(F.col("_cont") & (F.col("d0") == 0), F.col("start")).otherwise(F.element_at(days_arr, F.col("d0") + 1))
    valid_to = F.when(F.col("d1") == last, open_end()).otherwise(F.element_at(days_arr, F.col("d1") + 2))
    opened = versions.select(*NAMES, valid_from.alias("valid_from"), valid_to.alias("valid_to"))

    closed_initial = initial.join(cont.select(*NAMES), NAMES, "left_anti").select(
        *NAMES, F.col("start").alias("valid_from"), first_run.alias("valid_to")
    )
    out = opened.unionByName(closed_initial)
    return out.withColumn("is_current", F.col("valid_to") == open_end())


def merge_changes_into_current(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Keep a current-state table by upserting each day's change rows.

    Each day's merge writes a new version of the table; a version counts once
    Spark has committed it, so a day applies fully or not at all.
    """
    from .current import CurrentTable

    workdir = workdir or new_workspace(spark, "catalog-current")
    table = CurrentTable(spark, f"{workdir}/current", keys=["id"], columns=NAMES)
    start = previous_rows(spark, tables)
    changes = latest_run(parse_change_lines(read_table(spark, tables, "change_lines")))
    started = changes.where((F.col("valid_to") == open_end()) & (F.col("op") != "D")).groupBy(*NAMES).agg(
        F.max("valid_from").alias("updated_at")
    )
    table.initialise(start.join(started, NAMES, "left"))
    replay = replay_changes(spark, tables).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r[0] for r in replay.select("run_day").distinct().orderBy("run_day").collect()]
        for d in days:
            table.merge(replay.where(F.col("run_day") == F.lit(d)), version=d.strftime("%Y%m%d"))
    finally:
        replay.unpersist()
    return table.read()
