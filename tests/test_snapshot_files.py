"""Typed deliveries, made up for the test, of which one file lacks a column."""

import datetime as dt

import pytest

from snapshift.plans.snapshots import load_snapshot_files
from snapshift.spec import CATALOG_SPEC


def test_a_day_with_a_faulty_file_is_refused(spark, workdir):
    def deliver(day, row, *without):
        columns = "snapshot_day date, file_name string, row_no int, id int, prod string, desc string, price double"
        rows = spark.createDataFrame([(dt.date(2026, 5, day), "a", row, row, "mint", None, 2.5)], columns)
        rows.drop(*without).coalesce(1).write.mode("append").parquet(f"{workdir}/landing/2026-05-0{day}")

    deliver(1, 1)
    deliver(2, 1)
    deliver(2, 2, "price")
    with pytest.raises(ValueError, match="no day"):
        load_snapshot_files(spark, f"{workdir}/nothing", CATALOG_SPEC, None, f"{workdir}/none")
    deliver(3, 3)
    changes = load_snapshot_files(spark, f"{workdir}/landing", CATALOG_SPEC, None, f"{workdir}/runs")
    assert sorted((r.run_day.day, r.id, r.op) for r in changes.collect()) == [(1, 1, "I"), (3, 1, "D"), (3, 1, "U"), (3, 3, "I")]
    refused = spark.read.parquet(f"{workdir}/runs/refused").collect()
    assert [(r.snapshot_day.day, r.column_name, r.found_type) for r in refused] == [(2, "price", None)] and "2026-05-02" in refused[0].file
