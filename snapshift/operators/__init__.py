"""DataFrame operators: validation, deduplication, change capture, rendering."""

from .changes import current_rows, initial_load, key_pairs, scd2_changes
from .dedup import dedup_by_key
from .render import json_line, render_change_lines
from .skew import hot_keys_of, salted_left_join
from .validate import (
    convert_columns,
    quarantine_record,
    split_valid,
    validate_lines,
    validate_typed_rows,
    with_field_columns,
)

__all__ = [
    "convert_columns",
    "current_rows",
    "hot_keys_of",
    "dedup_by_key",
    "initial_load",
    "json_line",
    "key_pairs",
    "quarantine_record",
    "render_change_lines",
    "salted_left_join",
    "scd2_changes",
    "split_valid",
    "validate_lines",
    "validate_typed_rows",
    "with_field_columns",
]
