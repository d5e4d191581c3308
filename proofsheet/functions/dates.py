"""Date parsing and rendering, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
_US_DAY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_MICROS_PER_DAY = 86_400_000_000


def parse_us_date(s: Column) -> Column:
    """``M/D/YYYY`` with one- or two-digit month and day; null unless it is a
    real calendar day (``02/30/2020`` gives null)."""
    return F.when(s.rlike(_US_DAY), F.try_to_date(s, "M/d/yyyy"))


def parse_sale_date(s: Column) -> Column:
    """A sales date: ``YYYY-MM-DD`` with an optional time part, or
    ``M/D/YYYY``. Impossible calendar days and junk give null."""
    iso = F.when(s.rlike(_ISO_DAY), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
    return F.coalesce(iso, parse_us_date(s))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight_millis(d: Column) -> Column:
    """Epoch milliseconds of a date's UTC midnight."""
    return F.unix_date(d).cast("long") * F.lit(86_400_000)
