"""Physical plan properties the jobs rely on at scale."""

import datetime as dt

from snapshift.operators.changes import scd2_changes
from snapshift.operators.dedup import dedup_by_key
from snapshift.plans import catalog
from snapshift.spec import CATALOG_SPEC


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_capture_has_no_full_outer_join_and_no_python(spark, tables):
    v = catalog.validated_catalog(catalog.catalog_lines(spark, tables))
    today = dedup_by_key(v.where("good").select("line_id", *CATALOG_SPEC.names), ["id"], ["line_id"])
    prev = catalog.previous_rows(spark, tables)
    plan = plan_text(scd2_changes(prev, today, ["id"], dt.datetime(2026, 5, 2, 2), CATALOG_SPEC.names))
    assert "FullOuter" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_limits_groups_before_the_shuffle(spark, tables):
    plan = plan_text(catalog.dedup_catalog_day(spark, tables))
    # The partial limit runs in the map tasks, before the exchange on the key.
    assert "row_number(), 1, Partial" in plan


def test_day_filter_and_columns_reach_the_scan(spark, tables):
    df = catalog.new_keys(spark, tables, feed_day="2026-05-01")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(feed_day), EqualTo(feed_day,2026-05-01)]" in plan
    assert "ReadSchema: struct<line_id:bigint,feed_day:date,line:string>" in plan


def test_validation_filters_do_not_repeat_the_checks(spark, tables):
    v = catalog.validated_catalog(catalog.catalog_lines(spark, tables)).where("good")
    plan = plan_text(v)
    # The split runs once per line, inside the generator, not in pushed-down filters.
    assert plan.count("split(rtrim") == 1


def test_field_reports_read_their_table_once(spark, tables):
    from snapshift.plans import checks

    plan = checks.digit_rule_check(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_only_differing_pairs_are_folded(spark, tables):
    from snapshift.plans import reports

    plan = reports.cosmetic_changes(spark, tables)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("translate" in line for line in joins)


def test_filtered_change_lines_are_split_once(spark, tables):
    from snapshift.plans import catalog

    plan = catalog.previous_rows(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
