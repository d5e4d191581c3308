"""One row per key: the latest version of a record, or the last lookup line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    Rows that tie on key and order are identical by the feed's promise, so
    any of them may stand for the group. Planned as ``row_number() = 1``:
    Spark inserts a partial group limit before the shuffle, so repeated keys
    inside one input split are thinned map-side, and the hash exchange on the
    key spreads work evenly because invoice keys are near-unique.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def last_line_wins(df: DataFrame, key: str, value: str, order_col: str) -> DataFrame:
    """One row per ``key`` with the ``value`` of its highest ``order_col``.

    A plain aggregate (``max_by``) with map-side partial aggregation, so the
    shuffle carries at most one row per key per input split.
    """
    return df.groupBy(key).agg(F.max_by(value, order_col).alias(value))
