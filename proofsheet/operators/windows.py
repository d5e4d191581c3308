"""Ordered computations: rolling maxima, drawdown, forward fill and the
record numbering of multi-line CSV text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The floor of a rolling high: the smallest positive double, so an all-zero
# window still divides and reports a full -100 percent drop.
MIN_HIGH = 4.9e-324

# Lines per block when numbering CSV records: each block is one window task,
# so a single huge export file is still spread over many tasks.
DEFAULT_BLOCK_LINES = 1 << 16


def rolling_max(value: str, partition: list[str], order: list[Column], n: int) -> Column:
    """Largest ``value`` over the row and up to ``n - 1`` rows before it."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(-(n - 1), 0)
    return F.max(value).over(w)


def rolling_drawdown(close: Column, high: Column) -> Column:
    """Percent the close lies below the rolling high, never above zero:
    ``min(0, (close - high) / high) * 100`` with the high floored at
    :data:`MIN_HIGH`."""
    floored = F.greatest(high, F.lit(MIN_HIGH))
    return F.least(F.lit(0.0), (close - floored) / floored) * F.lit(100.0)


def forward_fill(value: Column, partition: list[str], order: list[str]) -> Column:
    """The last non-null, non-empty ``value`` at or before each row."""
    w = (Window.partitionBy(*partition).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.last(F.nullif(value, F.lit("")), ignorenulls=True).over(w)


def running_record_ids(lines: DataFrame, file_cols: list[str], quotes: Column, line_no: str = "line_no",
                       block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Number the CSV records that physical lines belong to.

    A line starts a record when the double quotes on all earlier lines of its
    file number even. ``quotes`` counts them. Adds ``quotes``, ``starts_record``,
    ``record_no`` (starting lines at or before the line, minus one, so the
    header is record 0), and ``in_quotes`` (the line begins inside a quoted
    field). File columns and line numbers must not be null.

    The running sums are split in two levels so no file is ever one task:
    lines are windowed per ``(file, block)``, computing their in-block quote
    prefix and start counts for both possible entry parities; a small table of
    per-block totals is then scanned per file to find each block's entry
    parity and start offset, and joined back. The answer does not depend on
    ``block_lines``. Quotes are counted after the lines are dealt into blocks:
    both levels then need the same columns of the same rows, and Spark reads and
    shuffles the lines once for the two.
    """
    if block_lines < 1:
        raise ValueError("block_lines must be at least 1")
    block = F.floor((F.col(line_no) - 1) / F.lit(block_lines)).cast("long")
    part = [*file_cols, "_block"]
    w_line = Window.partitionBy(*part).orderBy(line_no)
    before = w_line.rowsBetween(Window.unboundedPreceding, -1)
    upto = w_line.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    known = lines.withColumn("_block", block)
    for name in part:
        known = known.filter(F.col(name).isNotNull())
    local = (known.repartition(*part).withColumn("quotes", quotes)
             .withColumn("_pre", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
             .withColumn("_s0", (F.col("_pre") == 0).cast("long"))
             .withColumn("_s1", (F.col("_pre") == 1).cast("long"))
             .withColumn("_c0", F.sum("_s0").over(upto))
             .withColumn("_c1", F.sum("_s1").over(upto)))

    w_block = Window.partitionBy(*file_cols).orderBy("_block")
    prior = w_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (local.groupBy(*part)
              .agg(F.sum("quotes").alias("_bq"), F.sum("_s0").alias("_b0"),
                   F.sum("_s1").alias("_b1"))
              .withColumn("_entry", F.coalesce(F.sum("_bq").over(prior), F.lit(0)) % 2)
              .withColumn("_bstarts", F.when(F.col("_entry") == 0, F.col("_b0"))
                          .otherwise(F.col("_b1")))
              .withColumn("_offset", F.coalesce(F.sum("_bstarts").over(prior), F.lit(0)))
              .select(*part, "_entry", "_offset"))

    even = F.col("_entry") == 0
    return (local.join(blocks, part, "inner")
            .withColumn("starts_record", F.when(even, F.col("_s0") == 1)
                        .otherwise(F.col("_s1") == 1))
            .withColumn("in_quotes", ~F.col("starts_record"))
            .withColumn("record_no", F.col("_offset")
                        + F.when(even, F.col("_c0")).otherwise(F.col("_c1")) - 1)
            .drop("_block", "_pre", "_s0", "_s1", "_c0", "_c1", "_entry", "_offset"))


# Rows of a series that one window task takes.
SERIES_BUCKET_ROWS = 1 << 17


def positions_in_order(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``_pos``: 1-based position of each row within its ``key`` in ``order``.

    ``order`` must be total, and neither the key nor the first order column
    (such as a date) null. Rows are numbered within each value of that column;
    a running sum over the counts of these values, a small table, gives where
    each starts. So no task holds a whole series. The counts are taken from the
    numbered rows and both uses filter alike, so Spark reads ``df`` once.
    """
    step = [key, order[0]]
    prior = Window.partitionBy(key).orderBy(order[0]).rowsBetween(Window.unboundedPreceding, -1)
    known = df.filter(F.col(key).isNotNull() & F.col(order[0]).isNotNull())
    numbered = known.withColumn("_at", F.row_number().over(Window.partitionBy(*step).orderBy(*order)))
    starts = (numbered.groupBy(*step).agg(F.max("_at").alias("_rows"))
              .select(*step, F.coalesce(F.sum("_rows").over(prior), F.lit(0)).alias("_start")))
    return numbered.join(starts, step).withColumn("_pos", F.col("_start") + F.col("_at")).drop("_start", "_at")


def rolling_max_by_rows(df: DataFrame, key: str, order: list[str], value: str, n: int,
                        rows_per_task: int = SERIES_BUCKET_ROWS) -> DataFrame:
    """Add ``position`` (from 1 per key in ``order``) and ``rolling_high``
    (largest ``value`` over the row and up to ``n - 1`` rows before it).

    A series is cut into buckets of ``rows_per_task`` rows, or ``n`` if that is
    more. The last ``n - 1`` rows of a bucket also go to the next one, so a
    window per bucket sees every row's full frame.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    size = max(rows_per_task, n)
    own = F.floor((F.col("_pos") - 1) / size).cast("long")
    needed_next = (F.col("_pos") - 1) % size >= size - (n - 1)
    rows = positions_in_order(df, key, order).withColumn(
        "_bucket", F.explode(F.when(needed_next, F.array(own, own + 1)).otherwise(F.array(own))))
    w = Window.partitionBy(key, "_bucket").orderBy("_pos").rowsBetween(-(n - 1), 0)
    return (rows.withColumn("rolling_high", F.max(value).over(w))
            .filter(F.col("_bucket") == own)
            .withColumnRenamed("_pos", "position").drop("_bucket"))


def previous_in_order(df: DataFrame, keys: list[str], order: str, value: str,
                      out: str = "_prev", block_rows: int = SERIES_BUCKET_ROWS) -> DataFrame:
    """Add ``out``: the non-null ``value`` of the row before each row within
    ``keys`` in ``order`` (a unique whole number); null on a group's first row.

    Rows look back inside blocks of ``block_rows`` numbers; the first row of a
    block takes the last value of the group's block before it.
    """
    part = [*keys, "_block"]
    blocked = df.withColumn("_block", F.floor(F.col(order) / block_rows).cast("long"))
    lasts = (blocked.groupBy(*part).agg(F.max_by(value, order).alias("_last"))
             .select(*part, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_block")).alias("_carried")))
    before = F.lag(value).over(Window.partitionBy(*part).orderBy(order))
    return (blocked.withColumn("_before", before).join(lasts, part, "left")
            .withColumn(out, F.coalesce("_before", "_carried")).drop("_block", "_before", "_carried"))


# Rows per block when carrying a label down a sheet.
DEFAULT_FILL_ROWS = 1 << 16


def forward_fill_blocks(df: DataFrame, value: Column, partition: list[str], order: str,
                        out: str, block_rows: int = DEFAULT_FILL_ROWS) -> DataFrame:
    """Add ``out``: the last non-null, non-empty ``value`` at or before each
    row within ``partition`` in ``order`` (an integer row index).

    Two levels, so a very long sheet is never one task: rows are filled
    inside blocks of ``block_rows``; each block's last label is carried to
    later blocks by a window over the small per-block table, joined back,
    and used where a row has no label inside its own block yet.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be at least 1")
    labelled = (df.withColumn("_label", F.nullif(value, F.lit("")))
                .withColumn("_fblock", F.floor(F.col(order) / F.lit(block_rows)).cast("long")))
    part = [*partition, "_fblock"]
    w_in = (Window.partitionBy(*part).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = labelled.withColumn("_local", F.last("_label", ignorenulls=True).over(w_in))
    prior = (Window.partitionBy(*partition).orderBy("_fblock")
             .rowsBetween(Window.unboundedPreceding, -1))
    labelled_at = F.when(F.col("_label").isNotNull(), F.col(order))
    blocks = (labelled.groupBy(*part).agg(F.max_by("_label", labelled_at).alias("_last"))
              .withColumn("_carried", F.last("_last", ignorenulls=True).over(prior))
              .select(*part, "_carried"))
    return (local.join(blocks, part, "left")
            .withColumn(out, F.coalesce("_local", "_carried"))
            .drop("_label", "_fblock", "_local", "_carried"))
