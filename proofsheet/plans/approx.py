"""Approximate aggregates for monitoring at scale.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): each task
builds one small sketch per group, and only sketches cross the shuffle, never
the distinct values. In its coupon phase the sketch holds the hashes
themselves, so groups with few distinct values are counted exactly.
Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary), exact while
a group holds fewer values than its accuracy buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofsheet.functions import utc_date
from proofsheet.plans.sales import category_key, dated

# log2 of the HLL register count: about 0.8% relative standard error.
HLL_LG_K = 14
# Rank error of percentile_approx is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str) -> Column:
    """Estimated distinct values of ``col`` from an HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def distinct_stores_by_category(current: DataFrame) -> DataFrame:
    """Estimated distinct stores per (year, category key)."""
    return (dated(current)
            .groupBy(F.year("sale_date").alias("year"), category_key().alias("category_name"))
            .agg(approx_distinct("store_number").alias("stores")))


def daily_invoices(feed: DataFrame) -> DataFrame:
    """Rows (exact) and estimated distinct invoices per UTC fetch date."""
    return (feed.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date"))
            .agg(F.count("*").alias("rows"),
                 approx_distinct("invoice_item_number").alias("invoices")))


def quantiles(df: DataFrame, key: str, value: str, probs: dict[str, float],
              count_name: str) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key`` plus the exact count."""
    names = list(probs)
    q = F.percentile_approx(value, [probs[n] for n in names], QUANTILE_ACCURACY)
    return (df.groupBy(key)
            .agg(F.count("*").alias(count_name), q.alias("_q"))
            .select(key, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def city_consumption_quantiles(daily: DataFrame) -> DataFrame:
    """p50, p90 and p99 of daily pure alcohol per city (null city excluded)."""
    return quantiles(daily.filter(F.col("city").isNotNull()), "city",
                     "total_alcohol_consumption", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "days")


def drawdown_quantiles(drawdown: DataFrame) -> DataFrame:
    """p05, p25 and p50 of drawdown per symbol."""
    return quantiles(drawdown, "symbol", "lrc", {"p05": 0.05, "p25": 0.25, "p50": 0.5}, "rows")
