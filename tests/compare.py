"""Helpers to compare a Spark result with expected rows, order ignored."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    """Rows normalised for comparison (floats to 9 significant digits)."""
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = rows_of(actual), rows_of(expected)
    if a == e:
        return
    missing = [r for r in e if r not in a][:5]
    extra = [r for r in a if r not in e][:5]
    raise AssertionError(f"{context}: {len(a)} rows vs {len(e)} expected; "
                         f"missing {missing}; extra {extra}")
