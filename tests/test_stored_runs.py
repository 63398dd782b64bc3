"""Jobs over stored runs and delivered files.  All lines are made up for the tests."""

import datetime as dt
import os

import pytest

from snapshift.plans import outputs
from snapshift.plans.daily import daily_load, replay_feed
from snapshift.plans.feeds import load_feeds
from snapshift.plans.history import versions_of_runs
from snapshift.plans.recovery import readmit_quarantined, stage_checked_lines
from snapshift.sources.changes import read_previous
from snapshift.sources.files import shared_dir
from snapshift.sources.parquet import read_parquet
from snapshift.sources.runs import read_staged, run_path
from snapshift.spec import CATALOG_SPEC, Spec

RUNS = [f"2026_05_0{d}_02_00_00" for d in range(2, 6)]


def lines_of(spark, days: dict[int, list[str]]):
    rows = [(100 * d + i, dt.date(2026, 5, d), line) for d, lines in days.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, feed_day date, line string")


def unmark(folder: str) -> None:
    """Take the marker of a finished write away, as if it had stopped."""
    os.remove(folder.removeprefix("file://") + "/_SUCCESS")


def test_the_shared_folder_names_its_file_system(spark):
    assert shared_dir(spark).startswith("file:///")


def test_exported_and_rendered_runs_are_baselines(spark, tables, workdir):
    outputs.export_changes_parquet(spark, tables, f"{workdir}/exported")
    outputs.render_change_lines_table(spark, tables, workdir)
    assert read_previous(spark, f"{workdir}/exported", "parquet").count() > 0
    assert read_previous(spark, f"{workdir}/changes").count() > 0


def test_a_late_restart_ignores_later_runs(spark, workdir):
    lines = lines_of(spark, {1: ["1,a,x,1"], 2: ["1,a,x,2"], 3: ["9,z,x,3"]})
    replay_feed(spark, lines, CATALOG_SPEC, workdir)
    baseline = lambda before: [r.price for r in read_previous(spark, f"{workdir}/changes", before=before).collect()]
    assert [baseline(r) for r in (RUNS[1], RUNS[2], None)] == [["1"], ["2"], ["3"]]
    with pytest.raises(FileNotFoundError):
        baseline(RUNS[0])


def test_a_stopped_replay_is_finished(spark, workdir):
    lines = lines_of(spark, {1: ["1,a,x,1", "bad"], 2: ["1,a,x,2"], 3: ["x,y"]})
    want = sorted(map(tuple, replay_feed(spark, lines, CATALOG_SPEC, workdir).collect()))
    unmark(run_path(f"{workdir}/changes", RUNS[1]))
    with pytest.raises(FileExistsError):
        replay_feed(spark, lines, CATALOG_SPEC, workdir)
    for _ in range(2):
        assert sorted(map(tuple, replay_feed(spark, lines, CATALOG_SPEC, workdir, restart=True).collect())) == want
    assert {r[-1] for r in want if r[0] == dt.date(2026, 5, 3)} == {"D", "U"}  # a day of rejected lines deletes every id


def test_redelivered_files_replace_their_former_copies(spark, workdir):
    folder = workdir.removeprefix("file://")
    files = {
        "2026-05-01/1/b+ c.csv": "1,second,x,1\n2,two,x,1\n",
        "2026-05-01/1/a.csv": "1,old,x,1\n7,dropped,x,1\n",
        "2026-05-01/2/a.csv": "1,first,x,1\r\n3,thr\ree,x,1\n",
        "2026-05-02/1/b.csv": "1,b,x,1\n",
        "2026-05-02/1/a.csv": "x\n1,a,x,1\n1,c,x,1\n",
    }
    for name, text in files.items():
        path = f"{folder}/landing/catalog/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(text)
    specs = spark.createDataFrame([("catalog", i, n, w, 1 if n == "id" else None) for i, (n, w) in enumerate(CATALOG_SPEC.columns)],
                                  "feed string, position int, column_name string, type_word string, key_order int")
    with pytest.raises(ValueError):
        load_feeds(spark, f"{workdir}/landing", specs, ["stock"], f"{workdir}/runs")
    found = load_feeds(spark, f"{workdir}/landing", specs, ["catalog"], f"{workdir}/runs").collect()
    assert sorted(r.fields[1] for r in found if r.run_day.day == 1) == ["first", "second", "two"]
    second = sorted((r.fields[1], r.op, r.valid_to.year) for r in found if r.run_day.day == 2)
    assert second == [("a", "U", 9999), ("first", "U", 2026), ("second", "U", 2026), ("two", "D", 9999), ("two", "U", 2026)]


def test_lines_are_readmitted_once(spark, workdir):
    lines = lines_of(spark, {1: ["1,a,x,cheap", "2,b,x,2", "short"], 2: ["3,c,x,dear"]})
    stage_checked_lines(spark, lines, CATALOG_SPEC, workdir)
    mended = Spec.of([(n, "string" if n == "price" else w) for n, w in CATALOG_SPEC.columns], ["id"])
    verdicts = lambda runs=None: sorted((r.line_id, r.readmitted, len(r.errors)) for r in readmit_quarantined(spark, mended, workdir, runs).collect())
    staged = lambda run: sorted((r.line_id, r.line) for r in read_staged(spark, f"{workdir}/staging", run, "parquet").collect())
    assert verdicts([RUNS[0]]) == [(100, True, 0), (102, False, 1)]
    assert staged(RUNS[0]) == [(100, "1,a,x,cheap"), (101, "2,b,x,2")]
    # The recovery stopped before its quarantine part was complete: nothing is admitted twice.
    unmark(run_path(f"{workdir}/quarantine", RUNS[0] + "+1"))
    assert verdicts([RUNS[0]]) == [(100, True, 0), (102, False, 1)]
    assert verdicts() == [(102, False, 1), (200, True, 0)]
    assert staged(RUNS[0]) == [(100, "1,a,x,cheap"), (101, "2,b,x,2")]
    assert staged(RUNS[1]) == [(200, "3,c,x,dear")]


def test_versions_follow_series_of_runs(spark):
    states = {"a": [0, 1, 3], "b": [1], "c": [2, 3]}
    rows = [(RUNS[i], v, v) for v, runs in states.items() for i in runs]
    changes = spark.createDataFrame(rows, "run_id string, id string, prod string").selectExpr(
        "*", "timestamp_ntz'9999-12-31 23:59:59' AS valid_to", "'I' AS op")
    found = sorted((r.id, r.valid_from.day, r.valid_to.day) for r in versions_of_runs(changes, ["id", "prod"]).collect())
    assert found == [("a", 2, 4), ("a", 5, 31), ("b", 3, 4), ("c", 4, 31)]


def test_every_delivered_file_must_fit_the_spec(spark, workdir):
    row = spark.createDataFrame([(1, "a", "x", 1.0, "extra")], "id int, prod string, desc string, price double, more string")
    row.write.parquet(f"{workdir}/good/file=1 a")
    row.drop("more").write.parquet(f"{workdir}/good/file=2")
    assert read_parquet(spark, f"{workdir}/good", CATALOG_SPEC).count() == 2
    for name, odd in {"lacking": row.drop("price"), "text": row.withColumn("price", row.price.cast("string"))}.items():
        for order in ("13", "31"):
            row.write.parquet(f"{workdir}/{name}{order}/file={order[0]}")
            odd.write.parquet(f"{workdir}/{name}{order}/file={order[1]}")
            with pytest.raises(ValueError, match=f"file={order[1]}.*price is {'missing' if name == 'lacking' else 'string'}"):
                read_parquet(spark, f"{workdir}/{name}{order}", CATALOG_SPEC)
