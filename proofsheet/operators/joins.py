"""Joins against lookup tables, broadcast only behind a size check."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Lookups up to this many rows are broadcast to every task; larger ones go
# through a shuffle join that adaptive execution plans from real sizes.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count runs once on the (small) lookup side. Beyond the limit the
    frame is returned unchanged, so the join falls back to a sort-merge or
    shuffled hash join instead of shipping an unbounded table to executors.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("lookup of %d rows exceeds the broadcast limit; using a shuffle join", n)
    return df


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | list[str],
                how: str = "inner", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Many-to-one join of a large table to a lookup with unique keys."""
    return df.join(broadcast_if_small(lookup, max_rows), on, how)
