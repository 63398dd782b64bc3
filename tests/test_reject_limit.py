"""A delivery with too many rejected lines is kept, but reports no changes.  Its lines are made up for the test."""

import datetime as dt

import pytest

from snapshift.plans.daily import TooManyRejected, daily_load, replay_feed, rerun_changes_from_staging
from snapshift.sources.changes import read_previous
from snapshift.sources.files import exists
from snapshift.spec import CATALOG_SPEC

DAYS = [dt.date(2026, 5, d) for d in (1, 2, 3)]
SOUND = ["1,mint,bag,2.10", "2,assam,tin,19", "3,rooibos,bag,1.20", "4,oolong,loose,8.50", "5;sencha;bag;3.00"]
BROKEN = ["1,mint,bag,2.10", "2;assam;tin;19", "3;rooibos;bag;1.20", "4,oolong,loose,8.50"]


def lines(spark, *days):
    rows = [(i, day, line) for day, texts in zip(DAYS, days) for i, line in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, feed_day date, line string")


def test_a_broken_delivery_writes_no_changes_until_it_is_released(spark, workdir):
    places = dict(staging=f"{workdir}/staging", output=f"{workdir}/changes")
    load = dict(**places, quarantine=f"{workdir}/quarantine", most_rejected=0.2)
    first, second = dt.datetime(2026, 5, 2, 2), dt.datetime(2026, 5, 3, 2)
    assert daily_load(spark, lines(spark, SOUND), CATALOG_SPEC, first, previous=None, **load).count() == 4  # one in five may be bad
    previous = read_previous(spark, places["output"])
    with pytest.raises(TooManyRejected, match="2 of 4 lines"):
        daily_load(spark, lines(spark, BROKEN), CATALOG_SPEC, second, previous=previous, **load)
    assert spark.read.text(f"{workdir}/quarantine/run_id=2026_05_03_02_00_00").count() == 2
    assert not exists(spark, f"{workdir}/changes/run_id=2026_05_03_02_00_00")
    released = rerun_changes_from_staging(spark, CATALOG_SPEC, second, previous=previous, **places)
    assert sorted(r.id for r in released.where("op = 'D'").collect()) == ["2", "3"]


def test_a_delivery_without_lines_is_refused(spark, workdir):
    with pytest.raises(TooManyRejected, match="0 of 0 lines"):
        daily_load(
            spark, lines(spark, []), CATALOG_SPEC, dt.datetime(2026, 5, 2, 2), previous=None, most_rejected=0.5,
            staging=f"{workdir}/staging", quarantine=f"{workdir}/quarantine", output=f"{workdir}/changes",
        )


def test_a_held_day_is_skipped_and_reported(spark, workdir):
    changes = replay_feed(spark, lines(spark, SOUND, BROKEN, SOUND[1:]), CATALOG_SPEC, workdir, most_rejected=0.25)
    assert {r.run_day for r in changes.collect()} == {DAYS[0], DAYS[2]}
    assert [r.id for r in changes.where("op = 'D'").collect()] == ["1"]
    assert [(r.feed_day, r.lines, r.rejected, r.share) for r in spark.read.parquet(f"{workdir}/held").collect()] == [(DAYS[1], 4, 2, 0.5)]
    assert spark.read.text(f"{workdir}/quarantine/run_id=2026_05_03_02_00_00").count() == 2


def test_nothing_is_loaded_when_every_day_is_held(spark, workdir):
    changes = replay_feed(spark, lines(spark, BROKEN, BROKEN), CATALOG_SPEC, workdir, most_rejected=0.25)
    assert changes.columns == ["run_day", *CATALOG_SPEC.names, "valid_from", "valid_to", "op"] and changes.count() == 0
    assert not exists(spark, f"{workdir}/changes")
