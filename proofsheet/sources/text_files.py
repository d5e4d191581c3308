"""Raw text files (CSV exports, JSON-lines quotes, crime text) as line tables.

``spark.read.text`` splits large files across tasks but does not number
lines. Line numbers are rebuilt in two levels so no file is read by one
task: each input split (file, byte offset of the split) counts its lines,
a small per-file running sum over the splits gives each split's first line
number, and lines are numbered inside their split in read order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(line_id, file_name, line_no, line)`` for every line of the files;
    ``line_no`` counts from 1 within each file."""
    raw = (spark.read.text(paths)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_pos"),
                   F.col("value").alias("line")))
    w_split = Window.partitionBy("file_name", "_split").orderBy("_pos")
    local = raw.withColumn("_n", F.row_number().over(w_split))
    prior = (Window.partitionBy("file_name").orderBy("_split")
             .rowsBetween(Window.unboundedPreceding, -1))
    splits = (local.groupBy("file_name", "_split").agg(F.count("*").alias("_lines"))
              .withColumn("_first", F.coalesce(F.sum("_lines").over(prior), F.lit(0)))
              .drop("_lines"))
    # The file list is as small as the input listing Spark already holds on
    # the driver, so numbering files in one ordered pass is cheap.
    files = (raw.select("file_name").distinct()
             .withColumn("_file", F.row_number().over(Window.orderBy("file_name")).cast("long")))
    numbered = (local.join(splits, ["file_name", "_split"])
                .join(F.broadcast(files), "file_name")
                .withColumn("line_no", (F.col("_first") + F.col("_n")).cast("int")))
    line_id = F.shiftleft(F.col("_file"), 32) + F.col("line_no")
    return numbered.select(line_id.alias("line_id"), "file_name", "line_no", "line")
