"""Text renderings of job results, as the project's consumers read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofsheet.functions import csv_field, decimal_text


def category_count_lines(counts: DataFrame) -> DataFrame:
    """``category<TAB>count`` lines (a null category as empty text), with
    the key kept as ``_key`` for byte-order sorting on write."""
    key = F.coalesce(F.col("category_name"), F.lit(""))
    return counts.select(key.alias("_key"),
                         F.concat(key, F.lit("\t"), F.col("row_count").cast("string"))
                         .alias("line"))


def enriched_lines(enriched: DataFrame) -> DataFrame:
    """One CSV line per enriched sale: date, city, price with two decimals,
    pure alcohol as round-trip decimal text, store name; fields quoted only
    when they hold a comma, quote or line break; null empty."""
    fields = [F.date_format("purchase_date", "yyyy-MM-dd"), F.col("city"),
              F.col("price").cast("decimal(18,2)").cast("string"),
              decimal_text(F.col("pure_alcohol_volume")), F.col("store_name")]
    return enriched.select("invoice_item_number",
                           F.concat_ws(",", *[csv_field(f) for f in fields]).alias("line"))


def drawdown_lines(keyed: DataFrame) -> DataFrame:
    """``symbol:millis<TAB>lrc`` lines from ``(key_text, lrc)`` rows."""
    return keyed.select("key_text",
                        F.concat(F.col("key_text"), F.lit("\t"), decimal_text(F.col("lrc")))
                        .alias("line"))
