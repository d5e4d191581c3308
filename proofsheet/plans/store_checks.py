"""Checks on what single stores buy: returned items and unusual months."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofsheet.plans.sales import dated
from proofsheet.schemas import MONEY_TOTAL

# Months before a month that say what is normal for it.
USUAL_MONTHS = 12


def trace_returns(current: DataFrame) -> DataFrame:
    """Each returned item with the purchase it most likely reverses.

    That is the store's latest purchase of the item up to the day of the return,
    the greatest invoice id deciding within a day; null if there was none.
    ``net_bottles`` is what the store kept of the item by the end of that day.

    Sales are first summed to one row per store, item and day. So a window sees
    the days of an item in a store, however many lines they hold.
    """
    item = ["store_number", "item_number"]
    lines = dated(current).select(*item, "sale_date", "invoice_item_number", F.col("bottles_sold").cast("long").alias("bottles"))
    purchase = F.when(F.col("bottles") > 0, F.struct(F.col("invoice_item_number").alias("invoice"), F.col("sale_date").alias("day"), "bottles"))
    days = lines.groupBy(*item, "sale_date").agg(F.max(purchase).alias("_purchase"), F.sum("bottles").alias("_bottles"))
    so_far = Window.partitionBy(*item).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select(*item, "sale_date", F.last("_purchase", ignorenulls=True).over(so_far).alias("_purchase"),
                       F.sum("_bottles").over(so_far).alias("net_bottles"))
    returns = lines.filter(F.col("bottles") < 0)
    return returns.join(days, [*item, "sale_date"]).select(
        "invoice_item_number", *item, F.col("sale_date").alias("return_date"), (-F.col("bottles")).alias("bottles_returned"),
        F.col("_purchase.invoice").alias("purchase_invoice"), F.col("_purchase.day").alias("purchase_date"),
        F.col("_purchase.bottles").alias("bottles_purchased"), F.date_diff("sale_date", "_purchase.day").alias("days_held"), "net_bottles")


def _median_of_year(amounts: Column) -> Column:
    """Exact median of an array of twelve decimals; null for a shorter one."""
    ordered = F.sort_array(amounts)
    return (F.get(ordered, USUAL_MONTHS // 2 - 1) + F.get(ordered, USUAL_MONTHS // 2)) * F.lit(Decimal("0.5"))


def unusual_store_months(current: DataFrame, factor: float = 5) -> DataFrame:
    """Months in which a store bought far more or less than is normal for it.

    Normal is the median of the twelve months before; a month is unusual if it
    is farther from that than ``factor`` times the median distance of those
    months. Months without a sale count as 0 from a store's first sale to the
    last month of all sales. Amounts stay decimal, so nothing is rounded before
    it is compared.
    """
    if factor <= 0:
        raise ValueError("factor must be above 0")
    monthly = (dated(current).groupBy("store_number", F.trunc("sale_date", "month").alias("month"))
               .agg(F.sum("sale_dollars").alias("dollars")))
    last = monthly.agg(F.max("month")).scalar()
    every = (monthly.groupBy("store_number").agg(F.min("month").alias("_first"))
             .select("store_number", F.explode(F.sequence("_first", last, F.expr("interval 1 month"))).alias("month")))
    filled = every.join(monthly, ["store_number", "month"], "left").withColumn(
        "dollars", F.coalesce("dollars", F.lit(0).cast(monthly.schema["dollars"].dataType)))
    before = Window.partitionBy("store_number").orderBy("month").rowsBetween(-USUAL_MONTHS, -1)
    # Behind one-row generators, so that Spark doesn't work out a median again wherever it is used.
    once = lambda value, name: F.explode(F.array(value)).alias(name)
    judged = (filled.withColumn("_before", F.collect_list("dollars").over(before)).filter(F.size("_before") == USUAL_MONTHS)
              .select("*", once(_median_of_year(F.col("_before")), "normal_dollars"))
              .select("*", once(_median_of_year(F.transform("_before", lambda x: F.abs(x - F.col("normal_dollars")))), "spread"))
              .withColumn("_off", F.col("dollars") - F.col("normal_dollars")))
    unusual = (F.col("spread") > 0) & (F.abs("_off") > F.lit(Decimal(str(factor))) * F.col("spread"))
    return judged.filter(unusual).select(
        "store_number", "month", F.col("dollars").cast(MONEY_TOTAL).alias("dollars"),
        F.col("normal_dollars").cast("decimal(38,3)").alias("normal_dollars"), F.col("spread").cast("decimal(38,4)").alias("spread"),
        (F.col("_off").cast("double") / F.col("spread").cast("double")).alias("score"))
