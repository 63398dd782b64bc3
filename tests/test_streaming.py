"""Streaming jobs end where the batch jobs do, and a restart repeats nothing."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapshift.plans import catalog, checks
from snapshift.sources.files import list_dirs
from snapshift.streaming import monitors


def test_stream_validation_equals_batch(spark, tables, workdir):
    got = {r.line_id: (r.good, tuple(r.errors)) for r in monitors.stream_validate_catalog(spark, tables, workdir=workdir).collect()}
    want = {r.line_id: (r.good, tuple(r.errors)) for r in catalog.validate_catalog_lines(spark, tables).collect()}
    assert got == want
    # A restart on the same checkpoint finds nothing new and writes nothing twice.
    again = monitors.stream_validate_catalog(spark, tables, workdir=workdir)
    assert again.count() == len(want)
    staged = spark.read.text(f"{workdir}/staging").count()
    assert staged == sum(1 for g, _ in want.values() if g)


def test_stream_typed_quarantine_equals_batch(spark, tables, workdir):
    got = {r.line_id for r in monitors.stream_typed_quarantine(spark, tables, workdir=workdir).collect()}
    want = {r.line_id for r in checks.validate_typed_lines(spark, tables).collect() if not r.good}
    assert got == want


def test_stream_dedup_keeps_first_delivery(spark, tables, workdir):
    got = {(r.file_name, r.line_no): r.line_id for r in monitors.stream_dedup_redeliveries(spark, tables, workdir=workdir).collect()}
    lines = catalog.catalog_lines(spark, tables).collect()
    want = {}
    for r in lines:
        k = (r.file_name, r.line_no)
        want[k] = min(want.get(k, r.line_id), r.line_id)
    assert got == want


def test_stream_windows_and_alerts(spark, tables, workdir):
    lines = catalog.catalog_lines(spark, tables).collect()
    windows = {r.window_start: r.lines for r in monitors.stream_quality_windows(spark, tables, workdir=workdir + "/w").collect()}
    want = Counter(r.received_at.replace(minute=0, second=0, microsecond=0) for r in lines if r.received_at is not None)
    assert windows == dict(want)
    alerts = {r.line_id: r.minutes_late for r in monitors.stream_late_line_alerts(spark, tables, workdir=workdir + "/a").collect()}
    for r in lines:
        deadline = dt.datetime.combine(r.feed_day + dt.timedelta(days=2), dt.time())
        if r.received_at is not None and r.received_at > deadline:
            assert alerts[r.line_id] == int((r.received_at - deadline).total_seconds() // 60)
        else:
            assert r.line_id not in alerts


def split_into_files(spark, tables, to):
    catalog.catalog_lines(spark, tables).repartition(6).write.parquet(f"{to}/catalog_lines.parquet")
    spark.read.parquet(f"{tables}/change_lines.parquet").write.parquet(f"{to}/change_lines.parquet")


def test_small_files_share_a_batch(spark, tables, workdir):
    split_into_files(spark, tables, workdir)
    want = Counter(tuple(r) for r in monitors.stream_quality_windows(spark, tables).collect())
    assert Counter(tuple(r) for r in monitors.stream_quality_windows(spark, workdir, workdir=f"{workdir}/w").collect()) == want
    assert list_dirs(spark, f"{workdir}/w/windows") == ["batch_id=0"]


def test_first_delivery_is_found_across_small_files(spark, tables, workdir):
    split_into_files(spark, tables, workdir)
    want = Counter(tuple(r) for r in monitors.stream_dedup_redeliveries(spark, tables).collect())
    assert Counter(tuple(r) for r in monitors.stream_dedup_redeliveries(spark, workdir, workdir=f"{workdir}/w").collect()) == want
    assert list_dirs(spark, f"{workdir}/w/firsts") == ["batch_id=0"]


def test_daily_changes_take_a_day_from_all_its_small_files(spark, tables, workdir):
    split_into_files(spark, tables, workdir)
    want = Counter(tuple(r) for r in monitors.stream_daily_changes(spark, tables).collect())
    assert Counter(tuple(r) for r in monitors.stream_daily_changes(spark, workdir).collect()) == want


def test_stream_daily_changes_match_the_replay_for_emitted_days(spark, tables, workdir):
    from pyspark.sql import functions as F

    streamed = monitors.stream_daily_changes(spark, tables, workdir=workdir)
    days = sorted(r[0] for r in streamed.select("run_day").distinct().collect())
    assert days, "at least one day completes within the window"
    replay = catalog.replay_changes(spark, tables).where(F.col("run_day").isin(days))
    cols = streamed.columns
    assert Counter(tuple(r) for r in streamed.select(*cols).collect()) == Counter(tuple(r) for r in replay.select(*cols).collect())


def test_stream_dedup_restart_repeats_nothing(spark, tables, workdir):
    first = monitors.stream_dedup_redeliveries(spark, tables, workdir=workdir).count()
    again = monitors.stream_dedup_redeliveries(spark, tables, workdir=workdir)
    assert again.count() == first
    assert again.select("file_name", "line_no").distinct().count() == first


def test_stream_dedup_drops_copies_under_another_day(spark, workdir):
    """A made-up file that comes again after a restart, filed under the next day and with one line more."""
    columns = "line_id bigint, feed_day date, file_name string, line_no int, received_at timestamp_ntz, line string"

    def arrive(*rows):
        rows = [(i, dt.date(2026, 5, day), "a.csv", number, None, "x") for i, day, number in rows]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{workdir}/catalog_lines.parquet")

    found = lambda: sorted(r.line_id for r in monitors.stream_dedup_redeliveries(spark, workdir, workdir=f"{workdir}/w").collect())
    arrive((2, 1, 1), (1, 1, 1), (3, 1, 2))
    assert found() == [1, 3]
    arrive((4, 2, 1), (5, 2, 2), (6, 2, 3))
    assert found() == [1, 3, 6]
    assert found() == [1, 3, 6]


def arrive_in_turn(spark, workdir, *files):
    """Made-up deliveries of one file: each is stored as a table file of (line_id, line_no) pairs."""
    columns = "line_id bigint, feed_day date, file_name string, line_no int, received_at timestamp_ntz, line string"
    for lines in files:
        rows = [(i, dt.date(2026, 5, 1), "a.csv", number, None, "x") for i, number in lines]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{workdir}/catalog_lines.parquet")


def test_first_delivery_does_not_depend_on_the_order_of_large_files(spark, workdir, monkeypatch):
    monkeypatch.setattr(monitors.read_stream, "__defaults__", (1,))  # every file is a large one
    arrive_in_turn(spark, workdir, [(4, 1), (5, 2)], [(1, 1), (2, 2), (3, 3)])
    assert sorted(r.line_id for r in monitors.stream_dedup_redeliveries(spark, workdir).collect()) == [1, 2, 3]


def test_keys_passed_on_are_not_broadcast(spark, workdir, monkeypatch):
    plans, batch_writer = [], monitors.batch_writer

    def watched_writer(root, outputs, **options):
        build, *how = outputs["firsts"]

        def watched(batch):
            rows = build(batch)
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return rows

        return batch_writer(root, {"firsts": (watched, *how)}, **options)

    monkeypatch.setattr(monitors, "batch_writer", watched_writer)
    for lines in [(1, 1), (2, 2)], [(3, 1), (4, 3)]:
        arrive_in_turn(spark, workdir, lines)
        found = sorted(r.line_id for r in monitors.stream_dedup_redeliveries(spark, workdir, workdir=f"{workdir}/w").collect())
    assert found == [1, 2, 4]
    assert len(plans) == 2 and "LeftAnti" in plans[1] and "Broadcast" not in plans[1]


def test_daily_changes_survive_restarts(spark, tables, workdir, monkeypatch):
    """Files that arrive between calls, and a stop between writing a day's changes and merging them."""
    from snapshift.plans.current import CurrentTable

    lines = spark.read.parquet(f"{tables}/catalog_lines.parquet")
    whole = f"{workdir}/tables"
    days = [r[0] for r in lines.select("feed_day").distinct().orderBy("feed_day").collect()]
    for name in ("change_lines", "column_specs"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{whole}/{name}.parquet")

    def arrive(some):
        lines.where(F.col("feed_day").isin(some)).coalesce(1).write.mode("append").parquet(f"{whole}/catalog_lines.parquet")

    arrive(days[:5])
    first = monitors.stream_daily_changes(spark, whole, workdir=f"{workdir}/w").select("run_day").distinct().count()
    arrive(days[5:])
    merge, stops = CurrentTable.merge, []

    def stop_once(self, changes, version):
        if not stops:
            stops.append(version)
            raise RuntimeError("stopped before the merge")
        merge(self, changes, version)

    monkeypatch.setattr(CurrentTable, "merge", stop_once)
    with pytest.raises(Exception, match="stopped before the merge"):
        monitors.stream_daily_changes(spark, whole, workdir=f"{workdir}/w")
    resumed = monitors.stream_daily_changes(spark, whole, workdir=f"{workdir}/w")
    table = CurrentTable(spark, f"{workdir}/w/current", keys=["id"], columns=monitors.NAMES)
    run_days = resumed.select("run_day").distinct().count()
    assert stops and run_days > first and len(table.versions()) == run_days + 1


def test_continuous_mode_returns_the_running_query(spark, tables, workdir):
    query = monitors.stream_late_line_alerts(spark, tables, workdir=workdir, continuous=True)
    try:
        assert query.isActive
    finally:
        query.stop()
