"""Feed health reports: data checks, repeated deliveries and arrival lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofsheet.functions import parse_sale_date, strip_quotes, utc_date
from proofsheet.operators import broadcast_if_small
from proofsheet.schemas import FEED_COLUMNS

# The checks of the validation report, in report order.
CHECKS = ["date_unparsable", "category_missing", "category_unknown", "amount_missing",
          "volume_missing", "bottles_negative", "repeated_invoice"]


def validation_report(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Failing feed rows (repeats included) per check, every check listed.

    All checks are one aggregate of conditional counts; ``repeated_invoice``
    (rows beyond the first per invoice) is rows minus distinct invoices,
    planned as a two-level aggregate combined map-side. The lookup keys are
    joined as a size-checked broadcast, so the feed is never shuffled for it.
    """
    keys = (lookup.select(F.col("category_name").alias("_key")).distinct()
            .withColumn("_known", F.lit(True)))
    rows = (feed.select("invoice_item_number", "date", "category_name", "sale_dollars",
                        "volume_sold_liters", "bottles_sold")
            .withColumn("_key", strip_quotes(F.col("category_name")))
            .join(broadcast_if_small(keys), "_key", "left"))

    def failing(cond):
        return F.count(F.when(cond, 1))

    counts = rows.agg(
        failing(parse_sale_date(F.col("date")).isNull()).alias("date_unparsable"),
        failing(F.col("category_name").isNull()).alias("category_missing"),
        failing(F.col("category_name").isNotNull() & F.col("_known").isNull())
        .alias("category_unknown"),
        failing(F.col("sale_dollars").isNull()).alias("amount_missing"),
        failing(F.col("volume_sold_liters").isNull()).alias("volume_missing"),
        failing(F.col("bottles_sold") < 0).alias("bottles_negative"),
        (F.count("*") - F.count_distinct("invoice_item_number")).alias("repeated_invoice"))
    stack = ", ".join(f"'{c}', {c}" for c in CHECKS)
    return counts.selectExpr(f"stack({len(CHECKS)}, {stack}) AS (check, failing_rows)")


def _digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of the named columns. Nulls equal each other, as do 0.0 and -0.0."""
    zero = F.lit(0.0)
    double = {name for name, kind in df.dtypes if kind == "double"}
    return F.unhex(F.sha2(F.to_json(F.struct(*[
        F.when(F.col(c) == zero, zero).otherwise(F.col(c)).alias(c) if c in double else F.col(c)
        for c in columns])), 256))


def duplicate_invoices(feed: DataFrame) -> DataFrame:
    """Invoice lines delivered two or more times: copies, distinct fetch
    times, first and last fetch, and whether any two copies differ in a
    column other than ``fetched_at`` (nulls equal to each other).

    Contents are compared by digest, so no whole row is shuffled. Copies of a
    fetch are combined before the shuffle: an invoice delivered a huge number
    of times leaves each task as a handful of rows.
    """
    key = "invoice_item_number"
    content = _digest(feed, [c for c in FEED_COLUMNS if c not in (key, "fetched_at")])
    fetches = (feed.select(key, "fetched_at", content.alias("_content")).groupBy(key, "fetched_at")
               .agg(F.count("*").alias("_n"), F.min("_content").alias("_lo"), F.max("_content").alias("_hi")))
    return (fetches.groupBy(key)
            .agg(F.sum("_n").cast("long").alias("copies"),
                 F.count("*").alias("fetches"),
                 F.min("fetched_at").alias("first_fetched"),
                 F.max("fetched_at").alias("last_fetched"),
                 (F.min("_lo") != F.max("_hi")).alias("changed"))
            .filter(F.col("copies") >= 2))


LAG_BUCKETS = [("0-10", 10), ("11-30", 30), ("31-90", 90), ("91-365", 365)]


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Rows and distinct invoices per (sale year, lag bucket), the lag being
    whole days from the sale day to the UTC date of the fetch."""
    day = parse_sale_date(F.col("date"))
    lag = F.datediff(utc_date(F.col("fetched_at")), F.col("_day"))
    bucket = F.lit("366+")
    for name, upper in reversed(LAG_BUCKETS):
        bucket = F.when(F.col("_lag") <= upper, F.lit(name)).otherwise(bucket)
    return (feed.select("invoice_item_number", "fetched_at", day.alias("_day"))
            .filter(F.col("_day").isNotNull())
            .withColumn("_lag", lag)
            .groupBy(F.year("_day").alias("sale_year"), bucket.alias("lag_bucket"))
            .agg(F.count("*").alias("rows"),
                 F.count_distinct("invoice_item_number").alias("invoices")))
