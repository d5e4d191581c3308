"""Structured Streaming jobs over the sales feed.

The feed arrives as files of fetched rows. Each micro-batch is merged into
stored tables through ``foreachBatch`` under the replay-safe protocol of
:mod:`proofsheet.streaming.state`, and Spark's checkpoint records which
files were consumed, so a stopped job resumes without loss or double
counting.

Stored tables:

* the **current sales table**: one row per invoice, partitioned by invoice
  range (the invoice id without its last digits). Invoice ids grow over
  time, so a batch of new fetches touches few partitions, and a re-fetch of
  an invoice always lands in the partition of its earlier version.
* **totals tables**: running aggregates kept as sums plus a row count, so a
  re-fetched row is applied as "minus the old version, plus the new one";
  a group whose count falls to zero is left out when read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofsheet.functions import parse_sale_date
from proofsheet.plans import sales as sales_plans
from proofsheet.schemas import FEED_COLUMNS, MONEY_TOTAL
from proofsheet.streaming.state import PartitionedTable, apply_batch, batch_key, distinct_values

# Digits dropped from an invoice id to name its range partition.
RANGE_DIGITS = 5


def invoice_range(invoice: Column, digits: int = RANGE_DIGITS) -> Column:
    """The invoice id without its last ``digits`` characters, prefixed so the
    partition value is never empty (Spark stores an empty one as null)."""
    head = F.left(invoice, F.greatest(F.length(invoice) - F.lit(digits), F.lit(0)))
    return F.concat(F.lit("r"), head)


def feed_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """Fetched feed rows as a stream of Parquet files from ``source``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def run_stream(stream: DataFrame, checkpoint: str, handler, available_now: bool = True):
    """Start ``handler(batch_df, batch_id)`` over a stream and, with
    ``available_now``, wait until every available file is processed."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query


@dataclass
class FeedTables:
    """The stored tables of the feed jobs under one base folder."""
    spark: SparkSession
    base: str
    feed_schema: T.StructType

    @property
    def current(self) -> PartitionedTable:
        schema = T.StructType(list(self.feed_schema.fields)
                              + [T.StructField("_range", T.StringType())])
        return PartitionedTable(self.spark, f"{self.base}/current_sales", schema, "_range")

    @property
    def daily_totals(self) -> PartitionedTable:
        schema = T.StructType([
            T.StructField("purchase_date", T.DateType()), T.StructField("city", T.StringType()),
            T.StructField("alcohol", T.DoubleType()), T.StructField("dollars", MONEY_TOTAL),
            T.StructField("rows", T.LongType()), T.StructField("_month", T.DateType())])
        return PartitionedTable(self.spark, f"{self.base}/daily_totals", schema, "_month")

    @property
    def category_totals(self) -> PartitionedTable:
        schema = T.StructType([
            T.StructField("category_name", T.StringType()), T.StructField("rows", T.LongType()),
            T.StructField("_part", T.IntegerType())])
        return PartitionedTable(self.spark, f"{self.base}/category_totals", schema, "_part")

    @property
    def daily_updates(self) -> PartitionedTable:
        schema = T.StructType([
            T.StructField("purchase_date", T.DateType()), T.StructField("city", T.StringType()),
            T.StructField("alcohol", T.DoubleType()), T.StructField("dollars", MONEY_TOTAL),
            T.StructField("rows", T.LongType()), T.StructField("batch", T.LongType())])
        return PartitionedTable(self.spark, f"{self.base}/daily_updates", schema, "batch")

    @property
    def dropped(self) -> PartitionedTable:
        schema = T.StructType([T.StructField("rows", T.LongType()),
                               T.StructField("batch", T.LongType())])
        return PartitionedTable(self.spark, f"{self.base}/dropped_late", schema, "batch")


@dataclass
class MergedBatch:
    """One batch merged into the current table."""
    current_update: DataFrame   # new contents of the touched partitions
    replaced_old: DataFrame     # earlier versions that the batch replaces
    replaced_new: DataFrame     # the versions that replace them (or are new)


def merge_feed_batch(tables: FeedTables, batch: DataFrame) -> MergedBatch:
    """Merge a batch into the current table, latest fetch winning.

    Only partitions (invoice ranges) touched by the batch are read and
    rewritten. Also returns which stored versions the batch replaces, so
    running totals can subtract them.
    """
    table = tables.current
    latest = sales_plans.current_sales(batch).withColumn(
        "_range", invoice_range(F.col("invoice_item_number")))
    touched = distinct_values(latest, "_range")
    stored = table.read_partitions(touched)
    merged = sales_plans.current_sales(stored.unionByName(latest.select(*FEED_COLUMNS, "_range"),
                                                          allowMissingColumns=True))
    merged = merged.withColumn("_range", invoice_range(F.col("invoice_item_number")))
    old = stored.alias("o")
    new = latest.alias("n")
    pairs = new.join(old, F.col("n.invoice_item_number") == F.col("o.invoice_item_number"), "left")
    wins = F.col("o.fetched_at").isNull() | (F.col("n.fetched_at") > F.col("o.fetched_at"))
    winners = pairs.filter(wins)
    replaced_new = winners.select("n.*").drop("_range")
    replaced_old = (winners.filter(F.col("o.invoice_item_number").isNotNull())
                    .select("o.*").drop("_range"))
    return MergedBatch(merged, replaced_old, replaced_new)


def _signed_daily(rows: DataFrame, lookup: DataFrame, sign: int) -> DataFrame:
    enriched = sales_plans.enrich_sales(rows, lookup).rows
    return enriched.select("purchase_date", "city",
                           (F.col("pure_alcohol_volume") * F.lit(float(sign))).alias("alcohol"),
                           (F.col("price").cast(MONEY_TOTAL) * F.lit(sign)).alias("dollars"),
                           F.lit(sign).cast("long").alias("rows"))


def daily_totals_update(tables: FeedTables, merged: MergedBatch,
                        lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New contents of the month partitions the batch's changes touch, and
    the updated groups alone (the batch's emitted changes)."""
    deltas = (_signed_daily(merged.replaced_new, lookup, 1)
              .unionByName(_signed_daily(merged.replaced_old, lookup, -1))
              .withColumn("_month", F.trunc("purchase_date", "month")))
    months = distinct_values(deltas, "_month")
    stored = tables.daily_totals.read_partitions(months)
    totals = (stored.unionByName(deltas)
              .groupBy("_month", "purchase_date", "city")
              .agg(F.sum("alcohol").alias("alcohol"),
                   F.sum("dollars").cast(MONEY_TOTAL).alias("dollars"),
                   F.sum("rows").alias("rows")))
    keys = deltas.select("purchase_date", "city").distinct().alias("k")
    t = totals.alias("t")
    same = ((F.col("t.purchase_date") == F.col("k.purchase_date"))
            & F.col("t.city").eqNullSafe(F.col("k.city")))
    changed = t.join(keys, same, "left_semi").drop("_month")
    return totals, changed


def category_totals_update(tables: FeedTables, merged: MergedBatch) -> DataFrame:
    """New category counts after the batch's changes (one small partition)."""
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(sales_plans.category_key().alias("category_name"),
                           F.lit(sign).cast("long").alias("rows"))
    deltas = signed(merged.replaced_new, 1).unionByName(signed(merged.replaced_old, -1))
    stored = tables.category_totals.read().drop("_part")
    return (stored.unionByName(deltas).groupBy("category_name")
            .agg(F.sum("rows").alias("rows")).withColumn("_part", F.lit(0)))


def late_filter(batch: DataFrame, lateness_days: int) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows on time and rows dropped: a row is dropped
    when its date does not parse or it was fetched at or after UTC midnight
    of its sale day plus ``lateness_days``."""
    day = parse_sale_date(F.col("date"))
    limit_micros = (F.unix_date(day).cast("long") + F.lit(lateness_days)) * F.lit(86_400_000_000)
    on_time = day.isNotNull() & (F.unix_micros(F.col("fetched_at")) < limit_micros)
    flagged = batch.withColumn("_on_time", on_time)
    return (flagged.filter("_on_time").drop("_on_time"),
            flagged.filter(~F.col("_on_time")).drop("_on_time"))


# --- reading results -----------------------------------------------------------

def current_table(tables: FeedTables) -> DataFrame:
    """The current sales table as stored."""
    return tables.current.read().select(*FEED_COLUMNS)


def daily_consumption_table(tables: FeedTables) -> DataFrame:
    """Daily city consumption from the running totals."""
    t = tables.daily_totals.read().filter(F.col("rows") > 0)
    return t.select("purchase_date", "city", F.col("alcohol").alias("total_alcohol_consumption"),
                    F.try_divide(F.col("alcohol"), F.col("dollars").cast("double"))
                    .alias("avg_alcohol_price"))


def category_counts_table(tables: FeedTables) -> DataFrame:
    """Category counts from the running totals."""
    return (tables.category_totals.read().filter(F.col("rows") > 0)
            .select("category_name", F.col("rows").alias("row_count")))


def dropped_late_rows(tables: FeedTables) -> DataFrame:
    """Rows dropped as too late, per batch."""
    return tables.dropped.read()


# --- the streaming jobs ----------------------------------------------------------

def land_sales(spark: SparkSession, stream: DataFrame, base: str, checkpoint: str,
               available_now: bool = True):
    """Merge the feed stream into the current sales table."""
    tables = FeedTables(spark, base, _feed_schema(stream))

    def handle(batch: DataFrame, batch_id: int) -> None:
        def plan():
            merged = merge_feed_batch(tables, batch)
            return [(tables.current, merged.current_update)]
        apply_batch(spark, base, batch_key(spark, checkpoint, batch_id), plan)
    return run_stream(stream, checkpoint, handle, available_now)


def daily_city_consumption(spark: SparkSession, stream: DataFrame, lookup: DataFrame,
                           base: str, checkpoint: str, lateness_days: int | None = None,
                           available_now: bool = True):
    """Keep daily city consumption current as feed rows arrive; each batch
    also records its updated groups under ``base/updates``. With
    ``lateness_days``, rows fetched too long after their sale day are
    dropped first and counted per batch."""
    tables = FeedTables(spark, base, _feed_schema(stream))

    def handle(batch: DataFrame, batch_id: int) -> None:
        def plan():
            rows, late = batch, None
            if lateness_days is not None:
                rows, late = late_filter(batch, lateness_days)
            merged = merge_feed_batch(tables, rows)
            totals, changed = daily_totals_update(tables, merged, lookup)
            updates = [(tables.current, merged.current_update),
                       (tables.daily_totals, totals),
                       (tables.daily_updates,
                        changed.withColumn("batch", F.lit(batch_id).cast("long")))]
            if late is not None:
                dropped = late.agg(F.count("*").alias("rows")).withColumn(
                    "batch", F.lit(batch_id).cast("long"))
                updates.append((tables.dropped, dropped))
            return updates
        apply_batch(spark, base, batch_key(spark, checkpoint, batch_id), plan)
    return run_stream(stream, checkpoint, handle, available_now)


def category_counts(spark: SparkSession, stream: DataFrame, base: str, checkpoint: str,
                    available_now: bool = True):
    """Keep the count of current sales per category as the feed streams in."""
    tables = FeedTables(spark, base, _feed_schema(stream))

    def handle(batch: DataFrame, batch_id: int) -> None:
        def plan():
            merged = merge_feed_batch(tables, batch)
            return [(tables.current, merged.current_update),
                    (tables.category_totals, category_totals_update(tables, merged))]
        apply_batch(spark, base, batch_key(spark, checkpoint, batch_id), plan)
    return run_stream(stream, checkpoint, handle, available_now)


def _feed_schema(stream: DataFrame) -> T.StructType:
    return T.StructType([stream.schema[c] for c in FEED_COLUMNS])
