"""Text helpers: quote handling, key normalisation and line rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma followed, up to the end of the text, by an even number of double
# quotes lies outside any quoted field.
COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'


def strip_quotes(s: Column) -> Column:
    """Remove every double quote, embedded ones too; nothing else changes."""
    return F.translate(s, '"', "")


def normalize_key(s: Column) -> Column:
    """Quotes removed, blanks trimmed at both ends, upper-cased."""
    return F.upper(F.trim(strip_quotes(s)))


def strip_cr(s: Column) -> Column:
    """Drop one carriage return ending a line."""
    return F.regexp_replace(s, r"\r\z", "")


def quote_count(s: Column) -> Column:
    """Number of double-quote characters in a text."""
    return F.length(s) - F.length(F.replace(s, F.lit('"'), F.lit("")))


def split_outside_quotes(s: Column) -> Column:
    """Split at commas outside quotes, keeping quotes and empty pieces."""
    return F.split(s, COMMA_OUTSIDE_QUOTES, -1)


def unquote_csv_field(field: Column) -> Column:
    """CSV field text: a field wrapped in quotes loses them and its doubled
    quotes become single; an empty field is null."""
    quoted = field.rlike(r'(?s)^".*"\z') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, 2_147_483_647), F.lit('""'), F.lit('"'))
    inner = F.regexp_replace(inner, r'"\z', "")
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def csv_field(value: Column) -> Column:
    """Render one CSV field: null is empty; a field holding a comma, quote or
    line break is wrapped in quotes with inner quotes doubled."""
    text = value.cast("string")
    needs = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def join_csv_fields(cols: list[Column]) -> Column:
    """One quoted CSV line from several columns."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def join_plain_fields(cols: list[Column], sep: str = ",") -> Column:
    """Fields joined without quoting; a null is an empty field, so the
    number of separators never changes."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def decimal_text(value: Column) -> Column:
    """A double as plain decimal text that reads back to the same value.

    Spark renders doubles with the shortest round-trip digits, switching to
    an exponent outside [1e-3, 1e7); there the point is moved in those digits.
    """
    text = value.cast("string")
    part = lambda k: F.regexp_extract(text, r"\A-?(\d)\.(\d+)E(-?\d+)\z", k)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.concat(part(1), F.when(part(2) != "0", part(2)).otherwise(""))
    whole = part(3).try_cast("int") + 1  # digits before the point
    padded = F.concat(digits, F.repeat(F.lit("0"), whole - F.length(digits)))
    rest = F.substring(padded, whole + 1, F.length(padded))
    large = F.concat(F.substring(padded, F.lit(1), whole), F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    moved = F.concat(sign, F.when(whole > 0, large).otherwise(small))
    return F.when(text.contains("E"), moved).otherwise(text)
