"""Every version of each invoice line, with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofsheet.schemas import FEED_COLUMNS, SALES_COLUMNS


def revisions(feed: DataFrame) -> DataFrame:
    """One row per version: its columns, ``valid_from``, ``valid_to`` (null for
    the last) and ``seen_at``, all times at which it was fetched.

    A version begins with an invoice's first fetch and with each fetch that
    differs from the one before; values that return begin a new one. Copies of
    a fetch are combined before the shuffle, so a line sent very often is no
    large group. Rows are dealt by invoice alone, which suits every later step,
    so they are shuffled once.
    """
    key = "invoice_item_number"
    row = F.struct(*[c for c in FEED_COLUMNS if c != key])
    fetched = (feed.groupBy(key).agg(F.collect_set(row).alias("_fetched")).select(key, F.inline("_fetched"))
               .dropDuplicates([key, "fetched_at"]))
    in_order = Window.partitionBy(key).orderBy("fetched_at")
    values = F.struct(*SALES_COLUMNS)
    numbered = (fetched.withColumn("_begins", ~values.eqNullSafe(F.lag(values).over(in_order)))
                .withColumn("_version", F.sum(F.col("_begins").cast("int")).over(in_order)))
    seen = numbered.withColumn("seen_at", F.collect_list("fetched_at").over(Window.partitionBy(key, "_version")))
    return seen.filter("_begins").select(
        *SALES_COLUMNS, F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_order).alias("valid_to"), "seen_at")


def fetches(versions: DataFrame) -> DataFrame:
    """The fetched rows, without copies, that a history was made from.

    A row fetched late may fall inside a version and split it, so a history
    needs all of them to grow."""
    return versions.select(*SALES_COLUMNS, F.explode("seen_at").alias("fetched_at"))
