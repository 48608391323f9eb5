"""Column expressions: text clean-up, lenient parsing, calendar parts and formatting."""

from vitrine.functions.text import (
    NA_TOKENS,
    WHITE_SPACE,
    COUNTRY_FIXES,
    na_to_null,
    strip_text,
    normalize_email,
    map_values,
    blank_to_null,
)
from vitrine.functions.parsing import (
    parse_timestamp,
    parse_number,
    parse_id,
    is_integer_literal,
)
from vitrine.functions.calendar import calendar_parts, month_label, month_start
from vitrine.functions.formatting import (
    seconds_between,
    format_timestamp,
    iso_timestamp,
    csv_timestamp,
    format_money,
    safe_ratio,
)

__all__ = [
    "NA_TOKENS",
    "WHITE_SPACE",
    "COUNTRY_FIXES",
    "na_to_null",
    "strip_text",
    "normalize_email",
    "map_values",
    "blank_to_null",
    "parse_timestamp",
    "parse_number",
    "parse_id",
    "is_integer_literal",
    "calendar_parts",
    "month_label",
    "month_start",
    "seconds_between",
    "format_timestamp",
    "iso_timestamp",
    "csv_timestamp",
    "format_money",
    "safe_ratio",
]
