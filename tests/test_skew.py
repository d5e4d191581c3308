"""Long series split over tasks give the same windows as one task per key."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from proofsheet import jobs
from proofsheet.operators.windows import positions_in_order, previous_in_order, rolling_max_by_rows
from tests.compare import assert_same_rows


def test_positions_follow_order_for_a_dominant_key(spark):
    # One key holds most rows, made up for this test.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("HOT")).otherwise(F.concat(F.lit("K"), F.col("id") % 7))
        .alias("k"), ((F.col("id") * 7919) % 5003).alias("v"), F.col("id").alias("t"))
    got = positions_in_order(df, "k", ["v", "t"])
    ranked = df.withColumn("_expected",
                           F.row_number().over(Window.partitionBy("k").orderBy("v", "t")))
    joined = got.join(ranked, ["k", "v", "t"])
    assert joined.filter(F.col("_pos") != F.col("_expected")).count() == 0
    assert joined.count() == 5000


def test_rolling_max_by_rows_small_buckets(spark):
    df = spark.createDataFrame([("A", i, float((i * 37) % 11)) for i in range(40)],
                               "k string, t int, v double")
    split = rolling_max_by_rows(df, "k", ["t"], "v", 4, rows_per_task=5)
    w = Window.partitionBy("k").orderBy("t")
    whole = df.select("*", F.row_number().over(w).cast("long").alias("position"),
                      F.max("v").over(w.rowsBetween(-3, 0)).alias("rolling_high"))
    assert_same_rows(split.select("k", "t", "position", "rolling_high").collect(),
                     whole.select("k", "t", "position", "rolling_high").collect())


@pytest.mark.parametrize("block_rows", [1, 3, 100])
def test_previous_value_equals_lag(spark, block_rows):
    df = spark.range(60).selectExpr("id % 2 AS a", "id * id AS t", "id * 7 % 11 AS v")
    got = previous_in_order(df, ["a"], "t", "v", "before", block_rows)
    lag = df.withColumn("before", F.lag("v").over(Window.partitionBy("a").orderBy("t")))
    assert_same_rows(got.collect(), lag.collect(), f"block_rows={block_rows}")


@pytest.mark.parametrize("block_rows", [1, 2, 7, 1000])
def test_forward_fill_same_at_any_block_size(spark, sf001, block_rows):
    from proofsheet.plans import reports
    from proofsheet.sources.tables import Tables
    cells = Tables(spark, sf001).report_cells
    split = reports.with_state(cells, block_rows).select("file_name", "row_idx", "state")
    whole = jobs.forward_fill_state(spark, sf001)
    assert_same_rows(split.collect(), whole.collect(), f"block_rows={block_rows}")
