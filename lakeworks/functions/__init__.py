"""Column expressions used by the jobs; all are native Spark expressions."""

from lakeworks.functions.nested import (
    array_count,
    array_weighted_sum,
    flatten_struct_columns,
)
from lakeworks.functions.temporal import (
    LOG_TIMESTAMP_FORMATS,
    hour_start,
    hours_between,
    month_start,
    ntz_micros,
    parse_iso_wall_clock,
    parse_timestamp,
    utc_wall_clock,
)
from lakeworks.functions.text import (
    NULL_TOKENS,
    normalize_email,
    normalize_id,
    normalize_status,
    null_tokens_to_null,
    parse_decimal_text,
    parse_number,
    split_words,
    strip_unicode_space,
)

__all__ = [
    "LOG_TIMESTAMP_FORMATS",
    "NULL_TOKENS",
    "array_count",
    "array_weighted_sum",
    "flatten_struct_columns",
    "hour_start",
    "hours_between",
    "month_start",
    "normalize_email",
    "normalize_id",
    "normalize_status",
    "ntz_micros",
    "null_tokens_to_null",
    "parse_decimal_text",
    "parse_iso_wall_clock",
    "parse_number",
    "parse_timestamp",
    "split_words",
    "strip_unicode_space",
    "utc_wall_clock",
]
