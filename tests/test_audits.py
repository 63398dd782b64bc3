"""Audits that find nothing in sound data, run on broken inputs made up for the test."""

import pytest

from snapshift.plans.checks import audit_specs
from snapshift.plans.outputs import integrity_problems
from snapshift.sources.parquet import read_parquet
from snapshift.spec import CATALOG_SPEC

SPEC_SCHEMA = "feed string, position int, column_name string, type_word string, key_order int"


def test_spec_audit_finds_every_kind_of_problem(spark):
    rows = [
        ("good", 0, "id", "int", 1), ("good", 1, "v", "date<yyyy-MM-dd>", None), ("good", 1, "v", "date<yyyy-MM-dd>", None),
        ("dups", 0, "a", "int", 1), ("dups", 0, "b", "int", None), ("dups", 1, "a", "string", None),
        ("gaps", 0, "a", "int", 2), ("gaps", 2, "b", "string", None),
        ("nokey", 0, "a", "int", None),
        ("pattern", 0, "a", "int", 1), ("pattern", 1, "d", "date<>", None), ("pattern", 2, "t", "timestamp<yyyy-MM-dd'T>", None),
    ]
    got = sorted(tuple(r) for r in audit_specs(spark.createDataFrame(rows, SPEC_SCHEMA)).collect())
    assert got == sorted([
        ("dups", "a", "duplicate position"), ("dups", "b", "duplicate position"), ("dups", "a", "duplicate column"),
        ("gaps", None, "position gap"), ("gaps", None, "key gap"),
        ("nokey", None, "no key column"),
        ("pattern", "d", "bad pattern"), ("pattern", "t", "bad pattern"),
    ])


def test_integrity_problems(spark):
    lines = [
        ("1,a,b,1.00,2026-05-01_02:00:00,9999-12-31 23:59:59,I",),
        ("1,a,b,1.00,2026-05-01_02:00:00,9999-12-31 23:59:59,I",),
        ("1,a,b,1.00",),
        ("2,a,b,1.00,2026-05-01_02:00:00,9999-12-31 23:59:59,X",),
        ("3,a,b,1.00,2026-13-01_02:00:00,9999-12-31 23:59:59,U",),
        ("4,a,b,1.00,2026-05-02_02:00:00,2026-05-01_02:00:00,U",),
        ("4,a,b,1.00,2026-05-02_02:00:00,2026-05-01_02:00:00,U",),
    ]
    got = sorted(tuple(r) for r in integrity_problems(spark.createDataFrame(lines, "line string")).collect())
    assert got == sorted([
        ("1,a,b,1.00", "short line"),
        ("2,a,b,1.00,2026-05-01_02:00:00,9999-12-31 23:59:59,X", "bad flag"),
        ("3,a,b,1.00,2026-13-01_02:00:00,9999-12-31 23:59:59,U", "bad time"),
        ("4,a,b,1.00,2026-05-02_02:00:00,2026-05-01_02:00:00,U", "ends before start"),
    ])


def test_delivery_with_a_missing_or_mistyped_column_is_refused_before_reading(spark, workdir):
    spark.createDataFrame([(1, "p", 1.0)], "id int, prod string, price double").write.parquet(f"{workdir}/missing")
    with pytest.raises(ValueError, match="desc"):
        read_parquet(spark, f"{workdir}/missing", CATALOG_SPEC)
    spark.createDataFrame([("1", "p", "d", 1.0)], "id string, prod string, desc string, price double").write.parquet(f"{workdir}/mistyped")
    with pytest.raises(ValueError, match="id"):
        read_parquet(spark, f"{workdir}/mistyped", CATALOG_SPEC)


def test_rendering_refuses_text_the_line_format_cannot_carry(spark, workdir):
    import datetime as dt

    from snapshift.functions.render import plain_double_text
    from snapshift.operators.render import render_change_lines

    t = dt.datetime(2026, 5, 2, 2)
    rows = spark.createDataFrame(
        [(1, "a,b", "d", 1.0, t, dt.datetime(9999, 12, 31, 23, 59, 59), "I")],
        "id int, prod string, desc string, price double, valid_from timestamp_ntz, valid_to timestamp_ntz, op string",
    )
    with pytest.raises(Exception, match="comma or line break"):
        render_change_lines(rows, ["id", "prod", "desc", "price"]).write.text(f"{workdir}/refused")
    values = spark.createDataFrame([(12.0,), (12345678.9,), (0.1,), (-25.24,), (1e-5,)], "v double")
    got = [r[0] for r in values.select(plain_double_text("v")).collect()]
    assert got == ["12.0", "12345678.9", "0.1", "-25.24", "0.00001"]


def test_export_refuses_an_existing_run(spark, tables, workdir):
    from snapshift.plans.outputs import export_changes_parquet

    export_changes_parquet(spark, tables, output=f"{workdir}/exported").count()
    with pytest.raises(FileExistsError):
        export_changes_parquet(spark, tables, output=f"{workdir}/exported")


def test_spec_audit_sql_agrees_on_broken_specs(spark):
    import duckdb
    import pandas as pd

    from snapshift.plans.reference import reference_sql

    # Made-up broken specs, as in the test above.
    rows = [
        ("good", 0, "id", "int", 1), ("good", 1, "v", "date<yyyy-MM-dd>", None),
        ("dups", 0, "a", "int", 1), ("dups", 0, "b", "int", None), ("dups", 1, "a", "string", None),
        ("gaps", 0, "a", "int", 2), ("gaps", 2, "b", "string", None),
        ("nokey", 0, "a", "int", None),
        ("pattern", 0, "a", "int", 1), ("pattern", 1, "d", "date<>", None), ("pattern", 2, "t", "timestamp<yyyy-MM-dd'T>", None),
    ]
    con = duckdb.connect()
    column_specs = pd.DataFrame(rows, columns=["feed", "position", "column_name", "type_word", "key_order"]).astype({"key_order": "Int64"})
    con.register("column_specs", column_specs)
    want = sorted(tuple(r) for r in con.execute(reference_sql("spec_audit")).fetchall())
    got = sorted(tuple(r) for r in audit_specs(spark.createDataFrame(rows, SPEC_SCHEMA)).collect())
    assert got == want


def test_baseline_integrity_sql_agrees_on_broken_lines(spark):
    import duckdb
    import pandas as pd

    from snapshift.plans.outputs import integrity_problems
    from snapshift.plans.reference import reference_sql

    # Made-up change lines of one run, with every kind of problem.
    lines = [
        "1,a,b,1.00,2026-05-01_02:00:00,9999-12-31 23:59:59,I",
        "1,a,b,1.00",
        "2,a,b,1.00,2026-05-01_02:00:00,9999-12-31 23:59:59,X",
        "3,a,b,1.00,2026-13-01_02:00:00,9999-12-31 23:59:59,U",
        "4,a,b,1.00,2026-05-02_02:00:00,2026-05-01_02:00:00,U",
        "4,a,b,1.00,2026-05-02_02:00:00,2026-05-01_02:00:00,U",
    ]
    con = duckdb.connect()
    con.register("change_lines", pd.DataFrame({"run_id": ["2026_05_02_02_00_00"] * len(lines), "line": lines}))
    want = sorted(tuple(r) for r in con.execute(reference_sql("baseline_integrity")).fetchall())
    got = sorted(tuple(r) for r in integrity_problems(spark.createDataFrame([(x,) for x in lines], "line string")).collect())
    assert got == want and len(got) == 4
