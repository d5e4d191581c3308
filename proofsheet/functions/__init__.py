"""Column helpers. Every one is a native Spark expression, so it stays inside
whole-stage code generation; none calls back into Python."""

from proofsheet.functions.dates import (
    parse_sale_date, parse_us_date, utc_date, utc_midnight_millis,
)
from proofsheet.functions.numbers import (
    parse_close, parse_decimal_text, parse_double_text, parse_integer_text,
    truncate_whole,
)
from proofsheet.functions.text import (
    csv_field, decimal_text, join_csv_fields, join_plain_fields, normalize_key, quote_count,
    split_outside_quotes, strip_cr, strip_quotes, unquote_csv_field,
)

__all__ = [
    "parse_sale_date", "parse_us_date", "utc_date", "utc_midnight_millis",
    "parse_close", "parse_decimal_text", "parse_double_text", "parse_integer_text",
    "truncate_whole", "csv_field", "decimal_text", "join_csv_fields", "join_plain_fields",
    "normalize_key", "quote_count", "split_outside_quotes", "strip_cr",
    "strip_quotes", "unquote_csv_field",
]
