"""Drawdown kept current as quote lines stream in, late quotes included.

Valid quotes are stored per symbol bucket; each batch rewrites only the
buckets it touches, recomputing the drawdown of their symbols from the full
stored series, so a quote that arrives late (an older date) corrects every
window it falls into. Invalid lines are quarantined per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofsheet.plans.quotes import DEFAULT_N, price_drawdown
from proofsheet.sources.quotes import classify_quote_lines
from proofsheet.streaming.feed import run_stream
from proofsheet.streaming.state import PartitionedTable, apply_batch, batch_key, distinct_values

SYMBOL_BUCKETS = 256


def symbol_bucket(buckets: int = SYMBOL_BUCKETS):
    return F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int")


@dataclass
class QuoteTables:
    spark: SparkSession
    base: str

    @property
    def quotes(self) -> PartitionedTable:
        schema = T.StructType([
            T.StructField("line_id", T.LongType()), T.StructField("symbol", T.StringType()),
            T.StructField("date", T.DateType()), T.StructField("close", T.DoubleType()),
            T.StructField("_bucket", T.IntegerType())])
        return PartitionedTable(self.spark, f"{self.base}/quotes", schema, "_bucket")

    @property
    def drawdown(self) -> PartitionedTable:
        schema = T.StructType([
            T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()),
            T.StructField("lrc", T.DoubleType()), T.StructField("_bucket", T.IntegerType())])
        return PartitionedTable(self.spark, f"{self.base}/drawdown", schema, "_bucket")

    @property
    def quarantine(self) -> PartitionedTable:
        schema = T.StructType([
            T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType()),
            T.StructField("reason", T.StringType()), T.StructField("batch", T.LongType())])
        return PartitionedTable(self.spark, f"{self.base}/quarantine", schema, "batch")


def quote_lines_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Quote lines ``(line_id, file_name, line)`` as a stream of Parquet files."""
    schema = "line_id bigint, file_name string, line string"
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def price_drawdown_stream(spark: SparkSession, stream: DataFrame, base: str, checkpoint: str,
                          n: int = DEFAULT_N, available_now: bool = True):
    """Keep ``base/drawdown`` equal to the drawdown over all lines so far."""
    tables = QuoteTables(spark, base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(spark, checkpoint, batch_id)

        def drawdown() -> DataFrame:
            # Read back from staging: the series are then put together once for both tables.
            return price_drawdown(tables.quotes.staged(key), n).withColumn("_bucket", symbol_bucket())

        def plan():
            classified = classify_quote_lines(batch)
            bad = (classified.filter(F.col("reason").isNotNull())
                   .select("line_id", "line", "reason", F.lit(batch_id).cast("long").alias("batch")))
            valid = (classified.filter(F.col("reason").isNull())
                     .select("line_id", "symbol", "date", "close")
                     .withColumn("_bucket", symbol_bucket()))
            touched = distinct_values(valid, "_bucket")
            series = (tables.quotes.read_partitions(touched).unionByName(valid)
                      .dropDuplicates(["line_id"]))
            return [(tables.quotes, series), (tables.drawdown, drawdown),
                    (tables.quarantine, bad)]
        apply_batch(spark, base, key, plan)
    return run_stream(stream, checkpoint, handle, available_now)


def drawdown_table(spark: SparkSession, base: str) -> DataFrame:
    return QuoteTables(spark, base).drawdown.read().select("symbol", "date", "lrc")


def quarantine_table(spark: SparkSession, base: str) -> DataFrame:
    return QuoteTables(spark, base).quarantine.read()
