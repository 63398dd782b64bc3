"""Structured Streaming versions of validation and monitoring.

Each job reads a feed's line table as a stream, keeps its progress in a
checkpoint folder and writes to sinks that survive a restart without losing
or repeating lines:

* stateless jobs (alerts, typed quarantine) use Spark's file sink, which
  commits each micro-batch through its own log;
* jobs with several outputs or whole-table results use ``foreachBatch``,
  writing each batch under ``batch_id=<n>``.  A replayed batch reads the
  same offsets, so a batch folder that was committed is skipped, and a half
  written one is ignored and written again beside it.

Run with ``availableNow`` the jobs process what has arrived and stop, which
is how they are scheduled in batch pipelines and how the tests drive them;
``continuous=True`` keeps them running with a processing-time trigger and
returns the running query in place of its results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import run_day_of, run_id_of, run_time_for
from ..operators.changes import scd2_changes
from ..operators.dedup import dedup_by_key
from ..operators.validate import quarantine_record, validate_lines, with_field_columns
from ..plans.current import CurrentTable
from ..sources.files import committed, committed_dirs, finished_attempt, list_dirs, new_workspace, next_attempt
from ..sources.runs import run_path
from ..spec import CATALOG_SPEC, TYPED_SPEC

NAMES = CATALOG_SPEC.names

#: Folders among which deduplicated lines are spread by file name.
FILE_BUCKETS = 64

#: Size of the files that one micro-batch reads.
BATCH_BYTES = 512 << 20


def read_stream(spark: SparkSession, tables: str, name: str, max_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """A line table read as a stream of its files (schema taken from the table).

    A micro-batch takes files up to ``max_bytes``, one at least; with None, all
    that have arrived.  Each batch has costs of its own, whatever it holds, so
    many small files must not mean many batches.
    """
    path = f"{tables.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # A one-character glob lets the stream watch a single file as well as a folder.
    watched = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(watched)


def _run(writer, checkpoint: str, continuous: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime="1 minute") if continuous else writer.trigger(availableNow=True)
    query = writer.start()
    if not continuous:
        query.awaitTermination()
    return query


def batch_writer(root: str, outputs, cached: bool = True):
    """A ``foreachBatch`` function writing each output under ``batch_id=<n>``.

    ``outputs`` maps a sub-folder to ``(build, fmt, partition_by)`` where
    ``build`` turns the batch frame into the rows to write.  ``cached`` keeps the
    batch at hand for several outputs; a single one reads it just as well once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if cached:
            batch = batch.persist()
        try:
            for name, (build, fmt, partition_by) in outputs.items():
                path = f"{root}/{name}/batch_id={batch_id}"
                if finished_attempt(spark, path):
                    continue
                w = build(batch).write.mode("errorifexists").format(fmt)
                if partition_by:
                    w = w.partitionBy(*partition_by)
                w.save(next_attempt(spark, path))
        finally:
            if cached:
                batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All committed batch folders of a ``batch_writer`` output."""
    batches = committed_dirs(spark, path, "batch_id=")
    if not batches:
        raise FileNotFoundError(f"no committed batches under {path}")
    return spark.read.option("basePath", path).format(fmt).load([f"{path}/{d}" for d in batches])


def _validated(stream: DataFrame, spec) -> DataFrame:
    return validate_lines(stream, spec)


def stream_validate_catalog(spark: SparkSession, tables: str, workdir: str | None = None, continuous: bool = False) -> DataFrame | StreamingQuery:
    """Validate arriving catalogue lines; append staging, quarantine and verdicts."""
    workdir = workdir or new_workspace(spark, "stream-validate")
    v = _validated(read_stream(spark, tables, "catalog_lines"), CATALOG_SPEC)
    outputs = {
        "staging": (lambda b: b.where("good").select(F.col("feed_day").cast("string").alias("feed_day"), F.col("line").alias("value")), "text", ["feed_day"]),
        "quarantine": (
            lambda b: b.where(~F.col("good")).select(F.col("feed_day").cast("string").alias("feed_day"), quarantine_record(F.col("line"), F.col("errors")).alias("value")),
            "text",
            ["feed_day"],
        ),
        "verdicts": (lambda b: b.select("line_id", "feed_day", "good", "errors"), "parquet", []),
    }
    query = _run(v.writeStream.foreachBatch(batch_writer(workdir, outputs)), f"{workdir}/_checkpoint", continuous)
    if continuous:
        return query
    return read_batches(spark, f"{workdir}/verdicts").select("line_id", "feed_day", "good", "errors")


def stream_quality_windows(spark: SparkSession, tables: str, workdir: str | None = None, continuous: bool = False) -> DataFrame | StreamingQuery:
    """Arriving and rejected lines per hour of arrival, with no lateness cut-off."""
    workdir = workdir or new_workspace(spark, "stream-windows")
    v = _validated(read_stream(spark, tables, "catalog_lines"), CATALOG_SPEC).where(F.col("received_at").isNotNull())
    # Windows over the wall-clock arrival time, aligned to the hour in any session zone.
    counts = v.groupBy(F.window(F.col("received_at"), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("good")).alias("bad_lines")
    )
    outputs = {
        "windows": (
            lambda b: b.select(F.col("w.start").alias("window_start"), "lines", "bad_lines"),
            "parquet",
            [],
        )
    }
    query = _run(counts.writeStream.outputMode("complete").foreachBatch(batch_writer(workdir, outputs)), f"{workdir}/_checkpoint", continuous)
    if continuous:
        return query
    # Complete mode rewrites the whole table each batch: the latest batch holds the result.
    path = f"{workdir}/windows"
    latest = max((d for d in list_dirs(spark, path) if committed(spark, f"{path}/{d}")), key=lambda d: [int(n) for n in d.split("=")[1].split("-")])
    return spark.read.parquet(f"{path}/{latest}")


def stream_dedup_redeliveries(spark: SparkSession, tables: str, workdir: str | None = None, continuous: bool = False) -> DataFrame | StreamingQuery:
    """Pass on only the first delivery of each (file_name, line_no).

    Within a batch the smallest ``line_id`` wins; a key already passed on by
    an earlier batch is dropped, also when the copy comes days later or under
    another feed day.  A batch takes all files that have arrived, so the choice
    does not depend on their order.  The rows passed on are kept in buckets of
    file names, and each batch looks up only the buckets of its own files.
    """
    workdir = workdir or new_workspace(spark, "stream-dedup")
    out = f"{workdir}/firsts"
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(FILE_BUCKETS)).cast("int").alias("bucket")
    stream = read_stream(spark, tables, "catalog_lines", max_bytes=None).select("file_name", "line_no", "line_id", "feed_day", "line", bucket)

    def first_deliveries(batch: DataFrame) -> DataFrame:
        firsts = dedup_by_key(batch, ["file_name", "line_no"], ["line_id"])
        try:
            seen = read_batches(batch.sparkSession, out)
        except FileNotFoundError:
            return firsts
        buckets = [r[0] for r in batch.select("bucket").distinct().collect()]
        seen = seen.where(F.col("bucket").isin(buckets)).select("file_name", "line_no")
        # Never broadcast: the keys passed on so far grow with the history, and would all go through the driver.
        return firsts.join(seen.hint("merge"), ["file_name", "line_no"], "left_anti")

    writer = batch_writer(workdir, {"firsts": (first_deliveries, "parquet", ["bucket"])}, cached=False)
    query = _run(stream.writeStream.foreachBatch(writer), f"{workdir}/_checkpoint", continuous)
    if continuous:
        return query
    return read_batches(spark, out).select("file_name", "line_no", "line_id", "feed_day", "line")


def stream_late_line_alerts(spark: SparkSession, tables: str, workdir: str | None = None, continuous: bool = False) -> DataFrame | StreamingQuery:
    """An alert for every catalogue line arriving after its feed day's deadline."""
    workdir = workdir or new_workspace(spark, "stream-late")
    deadline = F.date_add("feed_day", 2).cast("timestamp_ntz")
    late = read_stream(spark, tables, "catalog_lines").where(F.col("received_at") > deadline)
    # Whole minutes between wall-clock times: no session zone or DST shift involved.
    alerts = late.select(
        "line_id", "feed_day", "file_name", "received_at",
        F.timestamp_diff("MINUTE", deadline, F.col("received_at")).cast("bigint").alias("minutes_late"),
    )
    query = _run(alerts.writeStream.format("parquet").option("path", f"{workdir}/alerts"), f"{workdir}/_checkpoint", continuous)
    if continuous:
        return query
    return spark.read.parquet(f"{workdir}/alerts")


def stream_typed_quarantine(spark: SparkSession, tables: str, workdir: str | None = None, continuous: bool = False) -> DataFrame | StreamingQuery:
    """Quarantine records of arriving typed-feed lines that fail their checks."""
    workdir = workdir or new_workspace(spark, "stream-typed")
    v = _validated(read_stream(spark, tables, "typed_lines"), TYPED_SPEC)
    bad = v.where(~F.col("good")).select(
        "line_id", "feed_day", "errors", quarantine_record(F.col("line"), F.col("errors")).alias("record")
    )
    query = _run(bad.writeStream.format("parquet").option("path", f"{workdir}/quarantine"), f"{workdir}/_checkpoint", continuous)
    if continuous:
        return query
    return spark.read.parquet(f"{workdir}/quarantine")


def stream_daily_changes(spark: SparkSession, tables: str, workdir: str | None = None, continuous: bool = False) -> DataFrame | StreamingQuery:
    """Change capture on the arriving catalogue stream, one run per completed day.

    Arriving lines are validated and their good rows staged per feed day.  A
    day is complete once a line has arrived after its delivery deadline
    (D + 2 days); complete days are then run in order: deduplicated by file
    order, diffed against the current-state table, written under their run
    id, and merged into the current state.  Lines of a day that arrive after
    its run are late and do not change it.  Output: ``run_day`` and the
    change rows of every run so far.
    """
    from ..plans.catalog import previous_rows

    workdir = workdir or new_workspace(spark, "stream-changes")
    staging, changes_root = f"{workdir}/staging", f"{workdir}/changes"
    current = CurrentTable(spark, f"{workdir}/current", keys=["id"], columns=NAMES)
    if not current.versions():
        current.initialise(previous_rows(spark, tables).withColumn("updated_at", F.lit(None).cast("timestamp_ntz")))

    def good_rows(batch: DataFrame) -> DataFrame:
        return with_field_columns(_validated(batch, CATALOG_SPEC), CATALOG_SPEC).where("good").select("feed_day", "line_id", *NAMES)

    def staged_days(sp) -> list[dt.date]:
        """Feed days staged so far, from the partition folders (no data scan)."""
        days = set()
        for batch in list_dirs(sp, f"{staging}/rows"):
            for part in list_dirs(sp, f"{staging}/rows/{batch}"):
                if part.startswith("feed_day="):
                    days.add(dt.date.fromisoformat(part.split("=", 1)[1]))
        return sorted(days)

    def process(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        batch_writer(staging, {"rows": (good_rows, "parquet", ["feed_day"])})(batch, batch_id)
        arrivals = batch.agg(F.max("received_at")).first()[0]
        for day in staged_days(sp):
            # The write and the merge each have their own marker: a stop between them is made up for.
            run, version = run_path(changes_root, run_id_of(run_time_for(day))), day.strftime("%Y%m%d")
            written = finished_attempt(sp, run)
            if written is None:
                deadline = dt.datetime.combine(day + dt.timedelta(days=2), dt.time())
                if arrivals is None or arrivals <= deadline:
                    continue
                rows = read_batches(sp, f"{staging}/rows").where(F.col("feed_day") == F.lit(day))
                today = dedup_by_key(rows.select("line_id", *NAMES), ["id"], ["line_id"])
                written = next_attempt(sp, run)
                scd2_changes(current.read().select(*NAMES), today, ["id"], run_time_for(day), NAMES).write.mode("errorifexists").parquet(written)
            if not current.has(version):
                current.merge(sp.read.parquet(written), version=version)

    query = _run(read_stream(spark, tables, "catalog_lines").writeStream.foreachBatch(process), f"{workdir}/_checkpoint", continuous)
    if continuous:
        return query
    runs = [f"{changes_root}/{d}" for d in list_dirs(spark, changes_root) if committed(spark, f"{changes_root}/{d}")]
    if not runs:
        return spark.createDataFrame([], "run_day date, id string, prod string, desc string, price string, valid_from timestamp_ntz, valid_to timestamp_ntz, op string")
    out = spark.read.option("basePath", changes_root).parquet(*runs).withColumn("run_id", F.substring("run_id", 1, 19))
    return out.select(run_day_of("run_id").alias("run_day"), *NAMES, "valid_from", "valid_to", "op")

