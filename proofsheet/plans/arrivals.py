"""What recent months will come to once late sales rows have arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofsheet.functions import parse_sale_date, utc_date
from proofsheet.schemas import MONEY_TOTAL

MONTHS = 12


def _share_arrived(delays: DataFrame, ages: DataFrame) -> DataFrame:
    """``age`` and ``arrived``: the share of a day's sales known ``age`` days later.

    ``delays`` counts sales (``n``) by ``delay``, the days until they were known,
    and by ``age``, the days that have passed since. Recent days can't show long
    delays yet. So each delay is judged by the days that are old enough for it:
    of their sales known within j days, which share took exactly j? What is
    known at an age is what none of the longer delays takes away.
    """
    none = F.lit(0).cast("long")
    counted = delays.select(F.inline(F.array(
        F.struct(F.col("delay").alias("day"), F.col("n").alias("took"), F.col("n").alias("within")),
        F.struct((F.col("age") + 1).alias("day"), none.alias("took"), (-F.col("n")).alias("within")))))
    steps = (counted.unionByName(ages.select((F.col("age") + 1).alias("day"), none.alias("took"), none.alias("within")))
             .groupBy("day").agg(F.sum("took").alias("took"), F.sum("within").alias("within")))
    upward = Window.partitionBy().orderBy("day")  # one row per day of delay
    kept = 1 - F.coalesce(F.try_divide("took", F.sum("within").over(upward)), F.lit(0.0))
    longer = upward.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    kept_log = F.when(F.col("_kept") > 0, F.log("_kept")).otherwise(F.lit(float("-inf")))
    return steps.withColumn("_kept", kept).select((F.col("day") - 1).alias("age"), F.exp(F.sum(kept_log).over(longer)).alias("arrived"))


def estimate_incomplete_months(feed: DataFrame, as_of: str) -> DataFrame:
    """Dollars known by the end of the UTC day ``as_of`` for each of the twelve
    months up to then, and an estimate of what they will come to.

    Only rows fetched by then are used. To what is known of a day, the estimate
    adds the share still to come of a usual day: the same weekdays of these
    months, each counted by the share of it that has arrived. A day with few or
    no rows yet thus needs no division by a tiny share. Days after ``as_of``
    are not part of a month.
    """
    last = dt.date.fromisoformat(as_of)
    midnight = dt.datetime(last.year, last.month, last.day, tzinfo=dt.UTC) + dt.timedelta(1)
    today = F.lit(last)
    known = feed.filter(F.col("fetched_at") < F.timestamp_micros(F.lit(int(midnight.timestamp()) * 1_000_000)))
    sales = (known.groupBy("invoice_item_number")
             .agg(F.max_by(F.struct("date", "sale_dollars"), "fetched_at").alias("_latest"), F.min("fetched_at").alias("_first"))
             .select(parse_sale_date(F.col("_latest.date")).alias("day"), F.col("_latest.sale_dollars").alias("dollars"), "_first")
             .filter(F.col("day") <= today))
    age = F.date_diff(today, "day")
    daily = (sales.groupBy("day", F.greatest(F.date_diff(utc_date(F.col("_first")), "day"), F.lit(0)).alias("delay"))
             .agg(F.count("*").alias("n"), F.sum("dollars").alias("dollars")))

    first = F.add_months(F.trunc(today, "month"), 1 - MONTHS)
    calendar = feed.sparkSession.range(1).select(F.explode(F.sequence(first, today)).alias("day")).withColumn("age", age)
    arrived = _share_arrived(daily.select("delay", age.alias("age"), "n"), calendar)
    so_far = daily.groupBy("day").agg(F.sum("dollars").alias("dollars"))
    days = calendar.join(arrived, "age").join(so_far, "day", "left").withColumn("dollars", F.coalesce("dollars", F.lit(0).cast(MONEY_TOTAL)))
    weekday = Window.partitionBy(F.dayofweek("day"))
    usual = F.coalesce(F.try_divide(F.sum(F.col("dollars").cast("double")).over(weekday), F.sum("arrived").over(weekday)), F.lit(0.0))
    return (days.withColumn("_to_come", (1 - F.col("arrived")) * usual).groupBy(F.trunc("day", "month").alias("month"))
            .agg(F.sum("dollars").cast(MONEY_TOTAL).alias("dollars_so_far"), F.sum("_to_come").alias("_to_come"))
            .select("month", "dollars_so_far", (F.col("dollars_so_far").cast("double") + F.col("_to_come")).alias("estimated_dollars")))
