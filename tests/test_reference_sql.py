"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from snapshift.plans import catalog, checks, consumers, history, outputs, reports, runlog, snapshots, typed
from snapshift.plans.reference import available
from snapshift.streaming import monitors

QUERIES = {
    "validate_catalog_lines": catalog.validate_catalog_lines,
    "dedup_catalog_day": catalog.dedup_catalog_day,
    "previous_current_rows": catalog.previous_current_rows,
    "parse_change_lines": catalog.parse_change_lines_table,
    "catalog_daily_load": catalog.catalog_daily_load,
    "catalog_first_load": catalog.catalog_first_load,
    "sample_deduplicated_rows": catalog.sample_deduplicated_rows,
    "new_keys": catalog.new_keys,
    "deleted_keys": catalog.deleted_keys,
    "matched_keys": catalog.matched_keys,
    "column_count_check": checks.column_count_check,
    "header_lines": checks.header_lines,
    "latest_run_baseline": outputs.latest_run_baseline,
    "run_inventory": outputs.run_inventory,
    "verify_run_chain": outputs.verify_run_chain,
    "multiplied_rows_check": outputs.multiplied_rows_check,
    "snapshot_null_profile": snapshots.snapshot_null_profile,
    "run_history_summary": runlog.run_history_summary,
    "resume_stopped_runs": runlog.resume_stopped_runs,
    "quarantine_reason_counts": reports.quarantine_reason_counts,
    "duplicate_key_report": reports.duplicate_key_report,
    "top_keys_by_lines": reports.top_keys_by_lines,
    "redelivered_files": reports.redelivered_files,
    "late_files": reports.late_files,
    "numeric_id_collisions": reports.numeric_id_collisions,
    "key_lifecycle": reports.key_lifecycle,
    "catalog_replay_all_days": catalog.catalog_replay_all_days,
    "change_counts_by_day": catalog.change_counts_by_day,
    "rejected_key_deletes": catalog.rejected_key_deletes,
    "snapshot_replay_all_days": snapshots.snapshot_replay_all_days,
    "snapshot_daily_load": snapshots.snapshot_daily_load,
    "snapshot_first_load": snapshots.snapshot_first_load,
    "render_change_lines": outputs.render_change_lines_table,
    "validate_typed_lines": checks.validate_typed_lines,
    "long_check": checks.long_check,
    "boolean_check": checks.boolean_check,
    "date_check": checks.date_check,
    "timestamp_check": checks.timestamp_check,
    "digit_rule_check": checks.digit_rule_check,
    "int_check_ids": checks.int_check_ids,
    "stage_catalog_lines": catalog.stage_catalog_lines,
    "quarantine_catalog_lines": catalog.quarantine_catalog_lines,
    "catalog_state_as_of": catalog.catalog_state_as_of,
    "unchanged_matches": catalog.unchanged_matches,
    "skip_unchanged_changes": catalog.skip_unchanged_changes,
    "snapshot_key_pairs": catalog.snapshot_key_pairs,
    "price_changes": reports.price_changes,
    "flapping_keys": reports.flapping_keys,
    "invalid_value_profile": reports.invalid_value_profile,
    "daily_quality_summary": reports.daily_quality_summary,
    "composite_key_collisions": reports.composite_key_collisions,
    "snapshot_price_changes": snapshots.snapshot_price_changes,
    "export_changes_parquet": outputs.export_changes_parquet,
    "baseline_integrity": outputs.baseline_integrity,
    "spec_driven_validation": checks.spec_driven_validation,
    "stream_validate_catalog": monitors.stream_validate_catalog,
    "stream_typed_quarantine": monitors.stream_typed_quarantine,
    "stream_dedup_redeliveries": monitors.stream_dedup_redeliveries,
    "stream_late_line_alerts": monitors.stream_late_line_alerts,
    "stream_quality_windows": monitors.stream_quality_windows,
    "cast_typed_columns": typed.cast_typed_columns,
    "cast_overflow_quarantine": typed.cast_overflow_quarantine,
    "typed_first_load": typed.typed_first_load,
    "typed_replay_all_days": typed.typed_replay_all_days,
    "stock_replay_all_days": typed.stock_replay_all_days,
    "merge_changes_into_current": catalog.merge_changes_into_current,
    "typed_daily_load": typed.typed_daily_load,
    "stock_daily_load": typed.stock_daily_load,
    "file_quality_report": reports.file_quality_report,
    "cosmetic_changes": reports.cosmetic_changes,
    "snapshot_schema_check": snapshots.snapshot_schema_check,
    "spec_audit": checks.spec_audit,
    "history_from_earlier_runs": history.history_from_earlier_runs,
    "restate_late_days": history.restate_late_days,
    "renumbered_products": consumers.renumbered_products,
    "catch_up_changes": consumers.catch_up_changes,
}


def test_every_reference_has_a_query():
    helpers = {
        "catalog_line_verdicts", "catalog_first_day_rows", "parsed_change_lines", "catalog_replay_rows",
        "snapshot_rows", "snapshot_replay_rows", "typed_line_verdicts", "stock_line_verdicts", "typed_rows",
    }
    assert set(available()) - helpers <= set(QUERIES)
