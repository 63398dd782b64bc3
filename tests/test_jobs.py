"""The daily job through real files: outputs per run, refusals, reruns.

The feed lines in these tests are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from snapshift.plans import catalog
from snapshift.plans.current import CurrentTable
from snapshift.plans.daily import daily_load, prepare_lines, rerun_changes_from_staging
from snapshift.sources.changes import read_previous
from snapshift.sources.files import committed
from snapshift.sources.lines import FILE_ORDER, read_lines
from snapshift.sources.runs import run_path, stage_lines, write_run, write_runs
from snapshift.spec import CATALOG_SPEC

T1 = dt.datetime(2026, 5, 2, 2)
T2 = dt.datetime(2026, 5, 3, 2)
NAMES = CATALOG_SPEC.names


def frame(spark, texts, start=0):
    return spark.createDataFrame([(start + i, t) for i, t in enumerate(texts)], "line_id bigint, line string")


def test_two_day_job_through_files(spark, workdir):
    day1 = frame(spark, ["40,oolong,loose leaf,8.50", "x9,mint,bag,2.10", "42,assam,tin,19,,", "43,rooibos,bag,1.2345"])
    kw = dict(staging=f"{workdir}/staging", quarantine=f"{workdir}/quarantine", output=f"{workdir}/out", staging_format="text")
    first = daily_load(spark, day1, CATALOG_SPEC, T1, previous=None, **kw)
    assert sorted(r.id for r in first.collect()) == ["40", "42"]
    quarantine = sorted(r.value for r in spark.read.text(f"{workdir}/quarantine/run_id=2026_05_02_02_00_00").collect())
    assert quarantine == ["43,rooibos,bag,1.2345,error,price-double DataTypeError", "x9,mint,bag,2.10,error,id-int DataTypeError"]
    staged = sorted(r.value for r in spark.read.text(f"{workdir}/staging/run_id=2026_05_02_02_00_00").collect())
    assert staged == ["40,oolong,loose leaf,8.50", "42,assam,tin,19,,"]  # staged lines unchanged
    written = sorted(r.value for r in spark.read.text(f"{workdir}/out/run_id=2026_05_02_02_00_00").collect())
    assert written[1] == "42,assam,tin,19,2026-05-02_02:00:00,9999-12-31 23:59:59,I"  # rebuilt from columns

    previous = read_previous(spark, f"{workdir}/out")
    day2 = frame(spark, ["42,assam,tin,18.75", "51,maté,tin,6.5", "52,chai,,7"], start=10)
    second = daily_load(spark, day2, CATALOG_SPEC, T2, previous=previous, **kw)
    assert second.count() == 2 + 2 + 2  # two inserts, one matched id, one deleted id

    # Refuse to overwrite an existing run; earlier runs stay readable.
    with pytest.raises(AnalysisException):
        daily_load(spark, day2, CATALOG_SPEC, T2, previous=previous, **kw)
    assert spark.read.text(f"{workdir}/out/run_id=2026_05_02_02_00_00").count() == 2


def test_previous_path_matching_nothing_is_an_error(spark, workdir):
    with pytest.raises(AnalysisException):
        read_previous(spark, f"{workdir}/does-not-exist").collect()


def test_unknown_formats_raise_before_any_job(spark, workdir):
    with pytest.raises(ValueError):
        daily_load(spark, frame(spark, ["1,a,b,1.0"]), CATALOG_SPEC, T1, previous=None,
                   staging=workdir, quarantine=workdir, output=workdir, output_format="csv")


def test_parquet_in_and_out(spark, workdir):
    day1 = frame(spark, ["8,kettle,steel,12.20", "9,urn,copper,1e3"])
    kw = dict(staging=f"{workdir}/s", quarantine=f"{workdir}/q", output=f"{workdir}/o",
              staging_format="parquet", output_format="parquet", typed=True)
    out = daily_load(spark, day1, CATALOG_SPEC, T1, previous=None, **kw)
    assert dict(out.select("id", "price").collect()) == {8: 12.2, 9: 1000.0}
    staged = spark.read.parquet(f"{workdir}/s/run_id=2026_05_02_02_00_00")
    assert sorted(staged.columns) == sorted(["line_id", *NAMES])


def test_rerun_from_staging_replaces_partial_output_once(spark, workdir):
    lines = frame(spark, ["1,cup,blue,1.00", "1,cup,blue,2.00", "2,bowl,red,3.00"])
    v = prepare_lines(lines, CATALOG_SPEC)
    run = "2026_05_02_02_00_00"
    stage_lines(v.where("good"), f"{workdir}/staging", run, "parquet", ["line_id", *NAMES])
    previous = spark.createDataFrame([("2", "bowl", "red", "3.00")], "id string, prod string, desc string, price string")
    # An earlier attempt that stopped after writing some lines, never committed.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.createDataFrame([("junk",)], "value string").write.text(f"{workdir}/out/run_id={run}")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    other = write_run(spark.createDataFrame([("kept",)], "value string"), f"{workdir}/out", "2026_05_01_02_00_00", "text")

    first = rerun_changes_from_staging(spark, CATALOG_SPEC, T1, previous=previous, staging=f"{workdir}/staging", output=f"{workdir}/out")
    again = rerun_changes_from_staging(spark, CATALOG_SPEC, T1, previous=previous, staging=f"{workdir}/staging", output=f"{workdir}/out")
    want = {("1", "1.00", "I"), ("2", "3.00", "U")}
    assert {(r.id, r.price, r.op) for r in first.collect() if r.valid_to.year == 9999 and r.op != "D"} == want
    assert first.count() == again.count() == 3
    assert [r.value for r in spark.read.text(other).collect()] == ["kept"]


def test_raw_text_source_keeps_file_order(spark, workdir):
    path = os.path.join(workdir.replace("file:", ""), "raw")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "day.csv"), "w") as f:
        f.write("1,first,d,1.00\n1,second,d,2.00\n2,x,d,3.00\n")
    df = read_lines(spark, path)
    from snapshift.operators.dedup import dedup_by_key

    good = prepare_lines(df, CATALOG_SPEC).where("good")
    kept = dedup_by_key(good.select(*FILE_ORDER, *NAMES), ["id"], FILE_ORDER)
    assert dict(kept.select("id", "prod").collect()) == {"1": "first", "2": "x"}


def test_current_table_versions(spark, workdir):
    table = CurrentTable(spark, f"{workdir}/current", keys=["id"], columns=["id", "v"])
    table.initialise(spark.createDataFrame([("1", "a", None), ("2", "b", None)], "id string, v string, updated_at timestamp_ntz"))
    changes = spark.createDataFrame(
        [("1", "z", "U"), ("2", "b", "D"), ("3", "c", "I")], "id string, v string, op string"
    ).withColumns({"valid_from": F.lit("2026-05-02 02:00:00").cast("timestamp_ntz"),
                   "valid_to": F.when(F.col("op") == "D", F.lit("9999-12-31 23:59:59")).otherwise(F.lit("9999-12-31 23:59:59")).cast("timestamp_ntz")})
    table.merge(changes, version="20260501")
    assert sorted((r.id, r.v) for r in table.read().collect()) == [("1", "z"), ("3", "c")]
    assert table.versions() == ["00000000", "20260501"]


def test_catalog_first_load_writes_every_output(spark, tables, workdir):
    rows = catalog.catalog_first_load(spark, tables, workdir=workdir)
    assert rows.count() > 0
    for part in ("staging", "quarantine", "changes"):
        assert spark.read.text(f"{workdir}/{part}").count() > 0


def _rows(df, cols):
    from collections import Counter

    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_typed_daily_load_equals_the_replays_second_day(spark, tables):
    from snapshift.plans import typed

    replay = typed.typed_replay_all_days(spark, tables)
    second = sorted(r[0] for r in replay.select("run_day").distinct().collect())[1]
    daily = typed.typed_daily_load(spark, tables)
    cols = [c for c in daily.columns]
    assert _rows(daily, cols) == _rows(replay.where(F.col("run_day") == second), cols)


def test_stock_daily_load_equals_the_replays_second_day(spark, tables):
    from snapshift.plans import typed

    replay = typed.stock_replay_all_days(spark, tables)
    second = sorted(r[0] for r in replay.select("run_day").distinct().collect())[1]
    daily = typed.stock_daily_load(spark, tables)
    cols = [c for c in daily.columns]
    assert _rows(daily, cols) == _rows(replay.where(F.col("run_day") == second), cols)


def test_file_quality_report_counts(spark, tables):
    from collections import Counter

    from snapshift.plans import checks, reports

    verdicts = {(r.feed, r.line_id): r.good for r in checks.spec_driven_validation(spark, tables).collect()}
    want_lines, want_bad = Counter(), Counter()
    for feed, table in checks.FEEDS.items():
        for r in spark.read.parquet(f"{tables}/{table}.parquet").select("line_id", "file_name").collect():
            want_lines[(feed, r.file_name)] += 1
            want_bad[(feed, r.file_name)] += not verdicts[(feed, r.line_id)]
    got = {(r.feed, r.file_name): (r.lines, r.bad_lines) for r in reports.file_quality_report(spark, tables).collect()}
    assert got == {k: (want_lines[k], want_bad[k]) for k in want_lines}


def test_single_file_outputs(spark, workdir):
    import glob

    day1 = frame(spark, ["1,p1,d1,12.23", "2,p2,d2,12.23", "3d,p3,d3,12.23"]).repartition(3)
    kw = dict(staging=f"{workdir}/s", quarantine=f"{workdir}/q", output=f"{workdir}/o", single_file=True)
    daily_load(spark, day1, CATALOG_SPEC, T1, previous=None, **kw)
    for part in ("s", "q", "o"):
        files = glob.glob(f"{workdir.replace('file:', '')}/{part}/run_id=2026_05_02_02_00_00/part-*")
        assert len(files) == 1, part


def test_previous_output_uses_only_the_latest_run(spark, workdir):
    rows = [("1", "a", "d", "1.00"), ("2", "b", "d", "2.00")]
    out = f"{workdir}/changes"
    day1 = daily_load(spark, frame(spark, [",".join(r) for r in rows]), CATALOG_SPEC, T1, previous=None,
                      staging=f"{workdir}/s", quarantine=f"{workdir}/q", output=out, output_format="parquet")
    assert day1.count() == 2
    daily_load(spark, frame(spark, ["1,a,d,1.50"], start=10), CATALOG_SPEC, T2, previous=read_previous(spark, out, "parquet"),
               staging=f"{workdir}/s", quarantine=f"{workdir}/q", output=out, output_format="parquet")
    current = sorted(tuple(r) for r in read_previous(spark, out, "parquet").collect())
    assert current == [("1", "a", "d", "1.50")]


def test_only_finished_runs_are_a_baseline(spark, workdir):
    """A newer run folder without its marker belongs to a stopped run."""
    rows = spark.createDataFrame([("1", "a", "2026_05_02_02_00_00"), ("2", "b", "2026_05_02_02_00_00"), ("3", "c", "2026_05_03_02_00_00")], "id string, v string, run_id string")
    runs = ["2026_05_02_02_00_00", "2026_05_03_02_00_00"]
    write_runs(spark, rows, workdir, "parquet", runs)
    assert all(committed(spark, run_path(workdir, r)) for r in runs)
    path = run_path(workdir, "2026_05_04_02_00_00")
    write_run(rows.limit(1).select("id", "v"), workdir, "2026_05_04_02_00_00", "parquet")
    os.remove(os.path.join(path.removeprefix("file:"), "_SUCCESS"))  # as if the write had stopped
    assert [r.id for r in read_previous(spark, workdir, "parquet", ["id", "v"]).collect()] == ["3"]


def test_a_backfilled_run_has_few_files(spark, workdir):
    rows = spark.range(4000).repartition(16).select("id", F.when(F.col("id") % 2 == 0, "2026_05_02_02_00_00").otherwise("2026_05_03_02_00_00").alias("run_id"))
    write_runs(spark, rows, workdir, "parquet", ["2026_05_02_02_00_00", "2026_05_03_02_00_00"])
    files = spark.read.parquet(workdir).select(F.input_file_name()).distinct().count()
    assert files <= 4


def test_a_carriage_return_survives_text_outputs(spark, workdir):
    kw = dict(staging=f"{workdir}/s", quarantine=f"{workdir}/q", output=f"{workdir}/o")
    out = daily_load(spark, frame(spark, ["1,a,two\rparts,1.00", "2,b,c,2.00"]), CATALOG_SPEC, T1, previous=None, **kw)
    assert out.count() == 2
    assert {r.desc for r in read_previous(spark, f"{workdir}/o").collect()} == {"two\rparts", "c"}


def test_two_days_of_delivered_files(spark, workdir):
    """Raw text files from reading to the second day's changes, in file order."""
    folder = workdir.replace("file:", "")
    for day, content in {"day-1": "40,oolong,leaf,8.50\n40,oolong,leaf,9.00\n41,sencha,,30\nx,bad,,1\n", "day-2": "41,sencha,,31\n45,genmaicha,bag,4\n41,sencha,,32\n"}.items():
        os.makedirs(f"{folder}/{day}")
        with open(f"{folder}/{day}/stock.csv", "w") as f:
            f.write(content)
    kw = dict(staging=f"{workdir}/s", quarantine=f"{workdir}/q", output=f"{workdir}/o", order_by=FILE_ORDER)
    daily_load(spark, read_lines(spark, f"{workdir}/day-1"), CATALOG_SPEC, T1, previous=None, **kw)
    second = daily_load(spark, read_lines(spark, f"{workdir}/day-2"), CATALOG_SPEC, T2, previous=read_previous(spark, f"{workdir}/o"), **kw)
    opened = {(r.id, r.price, r.op) for r in second.collect() if r.valid_to.year == 9999}
    assert {("41", "31", "U"), ("45", "4", "I")} <= opened and {(i, op) for i, _, op in opened} == {("41", "U"), ("45", "I"), ("40", "D")}


def test_a_stopped_daily_load_restarts_under_its_own_id(spark, workdir):
    kw = dict(staging=f"{workdir}/s", quarantine=f"{workdir}/q", output=f"{workdir}/o")
    lines, run = frame(spark, ["1,cup,blue,1.00", "x,cup,blue,1.00"]), "2026_05_02_02_00_00"
    write_run(spark.createDataFrame([("1,cup,blue,1.00",)], "value string"), kw["staging"], run, "text")
    write_run(spark.createDataFrame([("half a li",)], "value string"), kw["quarantine"], run, "text")
    os.remove(run_path(kw["quarantine"], run).removeprefix("file:") + "/_SUCCESS")  # as if the run had stopped here
    with pytest.raises(AnalysisException):
        daily_load(spark, lines, CATALOG_SPEC, T1, previous=None, **kw)
    out = daily_load(spark, lines, CATALOG_SPEC, T1, previous=None, restart=True, **kw)
    assert [(r.id, r.op) for r in out.collect()] == [("1", "I")]
    assert spark.read.text(run_path(kw["quarantine"], run) + "-2").first()[0] == "x,cup,blue,1.00,error,id-int DataTypeError"
    assert [r.id for r in read_previous(spark, kw["output"]).collect()] == ["1"]
