"""Jobs of the typed Parquet catalogue deliveries (``catalog_snapshots``).

Deliveries carry typed columns ``id int, prod string, desc string, price
double`` per ``snapshot_day``; ``(file_name, row_no)`` is the file order.  A
row is bad when ``id`` is NULL or ``price`` is NULL, NaN or infinite; NULL
text is allowed and negative prices pass.  Rejected rows are quarantined as
one line of JSON text with their reasons.  The previous output is the typed
change table ``change_log``; ids compare as integers.

Before any row is read, the delivered file schema is compared with the
declared spec: a missing column would otherwise silently read as NULL.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.times import open_end, run_id_column, run_id_of, run_time_column, run_time_for
from ..operators.changes import initial_load, scd2_changes
from ..operators.dedup import dedup_by_key
from ..operators.render import json_line
from ..operators.validate import validate_typed_rows
from ..sources.changes import latest_run
from ..sources.deliveries import delivered_days
from ..sources.files import new_workspace
from ..sources.lines import read_table
from ..sources.parquet import delivery_report, read_parquet
from ..sources.runs import read_staged, write_run, write_runs
from ..spec import CATALOG_SPEC, Spec, parse_type_word
from .daily import backfill
from .reports import consecutive_day_pairs

SPEC = CATALOG_SPEC
NAMES = SPEC.names
ORDER = ["file_name", "row_no"]

def snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet(spark, f"{tables.rstrip('/')}/catalog_snapshots.parquet", SPEC)


def validated_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return validate_typed_rows(snapshots(spark, tables), SPEC)


def deliveries_with_lines(rows: DataFrame) -> DataFrame:
    """Validated deliveries as ``daily.load_validated`` takes them: each row's ``line`` is its JSON text."""
    return validate_typed_rows(rows, SPEC).withColumn("line", json_line(NAMES))


def previous_log_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Current rows of the latest run of the typed change output."""
    log = latest_run(read_table(spark, tables, "change_log"))
    return log.where((F.col("valid_to") == open_end()) & (F.col("op") != "D")).select(*NAMES).distinct()


def _first_snapshot_day(df: DataFrame):
    return df.agg(F.min("snapshot_day")).first()[0]


def quarantine_lines(bad: DataFrame) -> DataFrame:
    return bad.select("file_name", "row_no", "snapshot_day", "errors", json_line(NAMES).alias("line"))


def _write_day(spark, good: DataFrame, bad: DataFrame, changes: DataFrame, workdir: str, run_id: str) -> None:
    write_run(good.select(*ORDER, *NAMES), f"{workdir}/staging", run_id, "parquet")
    q = quarantine_lines(bad)
    record = F.concat(F.col("line"), F.lit(",error,"), F.array_join("errors", "|")).alias("value")
    write_run(q.select(record), f"{workdir}/quarantine", run_id, "text")
    write_run(changes.select(*NAMES, "valid_from", "valid_to", "op"), f"{workdir}/changes", run_id, "parquet")


def snapshot_first_load(spark: SparkSession, tables: str, snapshot_day=None, as_of=None, workdir: str | None = None) -> DataFrame:
    """First load of the typed deliveries: quarantine bad rows, stamp good ones 'I'."""
    v = validated_snapshots(spark, tables)
    day = snapshot_day or _first_snapshot_day(v)
    as_of = as_of or run_time_for(day)
    workdir = workdir or new_workspace(spark, "snapshot-first-load")
    rows = v.where(F.col("snapshot_day") == F.lit(day)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = rows.where("good"), rows.where(~F.col("good"))
        changes = initial_load(good, as_of, [*ORDER, *NAMES])
        _write_day(spark, good, bad, changes, workdir, run_id_of(as_of))
    finally:
        rows.unpersist()
    staged = read_staged(spark, f"{workdir}/staging", run_id_of(as_of), "parquet")
    return initial_load(staged, as_of, [*ORDER, *NAMES])


def snapshot_daily_load(spark: SparkSession, tables: str, snapshot_day=None, as_of=None, workdir: str | None = None) -> DataFrame:
    """Daily change capture of one snapshot day against the latest typed output."""
    v = validated_snapshots(spark, tables)
    day = snapshot_day or _first_snapshot_day(v)
    as_of = as_of or run_time_for(day)
    workdir = workdir or new_workspace(spark, "snapshot-daily-load")
    run_id = run_id_of(as_of)
    rows = v.where(F.col("snapshot_day") == F.lit(day)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = rows.where("good"), rows.where(~F.col("good"))
        today = dedup_by_key(good.select(*ORDER, *NAMES), ["id"], ORDER)
        changes = scd2_changes(previous_log_rows(spark, tables), today, ["id"], as_of, NAMES)
        _write_day(spark, good, bad, changes, workdir, run_id)
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{workdir}/changes/run_id={run_id}")


def snapshot_replay_all_days(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Change capture of every snapshot day in order, chained day to day."""
    return replay_snapshots(spark, snapshots(spark, tables), previous_log_rows(spark, tables), workdir)


def snapshot_first_load_then_daily(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """A fresh deployment: the first snapshot day loaded as it is, then change capture of every later day."""
    return replay_snapshots(spark, snapshots(spark, tables), None, workdir)


def load_snapshot_files(spark: SparkSession, landing: str, spec: Spec, previous: DataFrame | None, workdir: str | None = None) -> DataFrame:
    """Load typed deliveries from the Parquet files below ``<landing>/<day>``, without the days on which a file departs from the spec.

    Every file's own schema is checked before any row is read.  A refused day
    has no run, and the next day is compared with the last sound one.  The
    file and column that caused a refusal are listed under
    ``<workdir>/refused``.  Raises when no day is sound.
    """
    workdir = workdir or new_workspace(spark, "snapshot-files")
    faults = [(day, *column) for day in delivered_days(spark, landing) for column in delivery_report(spark, f"{landing}/{day}", spec) if not column[3]]
    columns = "snapshot_day date, column_name string, type_word string, found_type string, ok boolean, file string"
    spark.createDataFrame(faults, columns).drop("ok").write.parquet(f"{workdir}/refused")
    sound = [f"{landing}/{day}" for day in delivered_days(spark, landing) if day not in {fault[0] for fault in faults}]
    if not sound:
        raise ValueError(f"no day under {landing} fits the spec")
    # The order of the files decides nothing: columns that only some of them hold are not read.
    fields = [f"`{name}` {parse_type_word(word).spark_type().simpleString()}" for name, word in spec.columns]
    rows = spark.read.schema(", ".join(["snapshot_day date", "file_name string", "row_no int", *fields])).parquet(*sound)
    return replay_snapshots(spark, rows, previous, workdir)


def replay_snapshots(spark: SparkSession, raw: DataFrame, previous: DataFrame | None, workdir: str | None = None) -> DataFrame:
    """One run per ``snapshot_day`` of ``raw``, in order; the first is compared with ``previous``, or a first load without it."""
    days = [r[0] for r in raw.select("snapshot_day").distinct().orderBy("snapshot_day").collect()]
    v = validate_typed_rows(raw, SPEC).persist(StorageLevel.MEMORY_AND_DISK)
    workdir = workdir or new_workspace(spark, "snapshot-replay")
    try:
        run_ids = [run_id_of(run_time_for(d)) for d in days]
        run_col = run_id_column(run_time_column("snapshot_day")).alias("run_id")
        good, bad = v.where("good"), v.where(~F.col("good"))
        write_runs(spark, good.select(run_col, *ORDER, *NAMES), f"{workdir}/staging", "parquet", run_ids)
        q = quarantine_lines(bad)
        record = F.concat(F.col("line"), F.lit(",error,"), F.array_join("errors", "|")).alias("value")
        write_runs(spark, q.select(run_col, record), f"{workdir}/quarantine", "text", run_ids)
        changes = backfill(
            good.select("snapshot_day", *ORDER, *NAMES), SPEC, day_col="snapshot_day", order_by=ORDER,
            initial_previous=previous, days=days,
        )
        write_runs(spark, changes.withColumn("run_id", run_id_column(F.col("valid_from"))), f"{workdir}/changes", "parquet", run_ids)
    finally:
        v.unpersist()
    written = spark.read.parquet(f"{workdir}/changes")
    return written.select("run_day", *NAMES, "valid_from", "valid_to", "op")


def quarantine_json_lines(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Bad delivery rows as JSON text with their reasons, written per run."""
    raw = snapshots(spark, tables)
    days = [r[0] for r in raw.select("snapshot_day").distinct().collect()]
    bad = quarantine_lines(validate_typed_rows(raw, SPEC).where(~F.col("good")))
    workdir = workdir or new_workspace(spark, "snapshot-quarantine")
    record = F.concat(F.col("line"), F.lit(",error,"), F.array_join("errors", "|")).alias("value")
    write_runs(
        spark, bad.select(run_id_column(run_time_column("snapshot_day")).alias("run_id"), record),
        f"{workdir}/quarantine", "text", [run_id_of(run_time_for(d)) for d in days],
    )
    return bad


def snapshot_price_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Ids whose price changed from one snapshot day to the next."""
    v = validated_snapshots(spark, tables).where("good")
    today = dedup_by_key(v.select("snapshot_day", *ORDER, "id", "price"), ["id"], ORDER, by=["snapshot_day"])
    pairs = consecutive_day_pairs(today, "id", ["price"], "snapshot_day")
    pct = F.when(F.col("old_price") == 0, None).otherwise((F.col("new_price") - F.col("old_price")) / F.col("old_price") * 100)
    return pairs.where(F.col("old_price") != F.col("new_price")).select(
        "snapshot_day", "id", "old_price", "new_price", pct.alias("pct_change")
    )


def snapshot_schema_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each declared column of the deliveries: found type and whether it fits."""
    from ..spec import spec_from_table

    spec = spec_from_table(read_table(spark, tables, "column_specs"), "catalog_snapshots")
    report = delivery_report(spark, f"{tables.rstrip('/')}/catalog_snapshots.parquet", spec)
    return spark.createDataFrame(
        [column[:4] for column in report], "column_name string, type_word string, found_type string, ok boolean"
    )


def snapshot_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per snapshot day: rows, NULLs per column, odd prices, repeated ids."""
    df = snapshots(spark, tables)
    price = F.col("price")
    nonfinite = F.isnan(price) | (F.abs(price) == float("inf"))
    return df.groupBy("snapshot_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.col("prod").isNull()).alias("null_prod"),
        F.count_if(F.col("desc").isNull()).alias("null_desc"),
        F.count_if(price.isNull()).alias("null_price"),
        F.count_if(price.isNotNull() & nonfinite).alias("nonfinite_price"),
        F.count_if(price.isNotNull() & ~nonfinite & (price < 0)).alias("negative_price"),
        (F.count("id") - F.count_distinct("id")).alias("repeated_ids"),
    )
