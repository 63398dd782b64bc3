"""Column expressions: field splitting, type checks, conversions, times, rendering."""

from .checks import (
    COUNT_REASON,
    check_for,
    is_boolean_word,
    is_int_text,
    is_long_text,
    parses_under,
    passes_digit_rule,
    pattern_shape,
    reason,
)
from .convert import conversion_fails, convert
from .fields import field, field_count, first_field, split_fields, split_fields_quoted
from .render import field_text, guard_plain_text, join_line, plain_double_text
from .times import (
    OPEN_END_TEXT,
    as_time,
    format_legacy_time,
    open_end,
    parse_legacy_time,
    run_id_column,
    run_id_of,
    run_time_column,
    run_time_for,
)

__all__ = [
    "COUNT_REASON",
    "OPEN_END_TEXT",
    "as_time",
    "check_for",
    "conversion_fails",
    "convert",
    "field",
    "field_count",
    "field_text",
    "first_field",
    "format_legacy_time",
    "guard_plain_text",
    "is_boolean_word",
    "is_int_text",
    "is_long_text",
    "join_line",
    "open_end",
    "parse_legacy_time",
    "parses_under",
    "passes_digit_rule",
    "pattern_shape",
    "plain_double_text",
    "reason",
    "run_id_column",
    "run_id_of",
    "run_time_column",
    "run_time_for",
    "split_fields",
    "split_fields_quoted",
]
