"""Exact medians of groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, group: str, value: str, span: Column, out: str) -> DataFrame:
    """``group`` and ``out``, the median of its ``value``; the mean of the middle two for an even number.

    ``span`` is a whole number that never falls as the value grows, such as its
    floor. Equal values are counted first. The counts of a group's spans, a small
    table, tell which of them hold the middle, and only their values are ordered.
    """
    counted = df.groupBy(group, value).agg(F.count("*").alias("_n")).withColumn("_span", span)
    by_span = Window.partitionBy(group).orderBy("_span").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (counted.groupBy(group, "_span").agg(F.sum("_n").alias("_rows"))
             .withColumn("_end", F.sum("_rows").over(by_span)).withColumn("_start", F.col("_end") - F.col("_rows"))
             .withColumn("_all", F.sum("_rows").over(Window.partitionBy(group)))
             # Places of the middle two, from 1; the same one twice for an odd number.
             .withColumn("_low", F.floor((F.col("_all") + 1) / 2)).withColumn("_high", F.floor(F.col("_all") / 2) + 1))
    held = lambda place: (F.col("_start") < F.col(place)) & (F.col(place) <= F.col("_end"))
    middle = spans.filter(held("_low") | held("_high")).select(group, "_span", "_start", "_low", "_high")
    by_value = Window.partitionBy(group, "_span").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (counted.join(middle, [group, "_span"]).withColumn("_end", F.col("_start") + F.sum("_n").over(by_value))
              .withColumn("_start", F.col("_end") - F.col("_n")))
    return placed.groupBy(group).agg(
        ((F.max(F.when(held("_low"), F.col(value))) + F.max(F.when(held("_high"), F.col(value)))) / 2).alias(out))
