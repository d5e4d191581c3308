"""Number parsing with explicit accepted forms.

Spark's casts accept more than the inputs allow (``NaN``, ``1e3``, blanks
around digits), so each parser checks the text's form before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]*)?$"
_INTEGER_TEXT = r"^-?[0-9]+$"
_MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
_DOUBLE_TEXT = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"
_CLOSE_TEXT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def truncate_whole(s: Column, type_name: str = "int") -> Column:
    """Decimal text such as ``1234.0`` truncated toward zero to a whole
    number; empty or unreadable text (``N/A``) gives null."""
    whole = F.regexp_extract(s, r"^(-?[0-9]+)", 1)
    return F.when(s.rlike(_DECIMAL_TEXT), whole.try_cast(type_name))


def parse_integer_text(s: Column, type_name: str = "int") -> Column:
    """Whole-number text only (``abc`` or ``1.5`` give null)."""
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast(type_name))


def parse_decimal_text(s: Column, precision: int = 18, scale: int = 2) -> Column:
    """Money text of digits with at most two decimals; ``$`` does not convert."""
    return F.when(s.rlike(_MONEY_TEXT), s.try_cast(f"decimal({precision},{scale})"))


def parse_double_text(s: Column) -> Column:
    """Plain decimal or scientific notation; ``NaN`` and ``Infinity`` give null."""
    return F.when(s.rlike(_DOUBLE_TEXT), s.try_cast("double"))


def parse_close(text: Column, is_json_number: Column) -> Column:
    """A quote's close: digits with an optional point and ``$`` signs
    anywhere, or a JSON number. Thousands separators do not convert."""
    bare = F.translate(text, "$", "")
    ok = F.when(is_json_number, text.rlike(_JSON_NUMBER)).otherwise(bare.rlike(_CLOSE_TEXT))
    return F.when(ok, bare.try_cast("double"))
