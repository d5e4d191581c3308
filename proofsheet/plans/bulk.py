"""Jobs over bulk CSV exports (loose files held as lines, or zipped)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofsheet.functions import (
    parse_decimal_text, parse_double_text, parse_us_date, split_outside_quotes, strip_quotes,
)
from proofsheet.operators import broadcast_if_small
from proofsheet.operators.windows import DEFAULT_BLOCK_LINES
from proofsheet.plans.sales import resolve_strength
from proofsheet.sources.archives import csv_member_lines
from proofsheet.sources.csv_records import (
    TypedRecords, csv_records, number_lines, raw_field, type_sales_records,
)
from proofsheet.schemas import N_SALES_FIELDS

FILE = ["file_name"]


def record_ids(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Every physical line with the record it belongs to."""
    return (number_lines(lines, FILE, block_lines)
            .select("line_id", "file_name", "line_no", "record_no", "starts_record"))


def repair_records(lines: DataFrame, joiner: str = "",
                   block_lines: int = DEFAULT_BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """One text line per data record, lines joined with ``joiner``.

    Returns ``(records, quarantine)``: records of exactly 24 fields as
    ``(file_name, first_line_no, record)``; the rest with their width.
    """
    recs = csv_records(lines, FILE, joiner, block_lines)
    ok = F.col("n_fields") == N_SALES_FIELDS
    good = recs.filter(ok).select("file_name", "first_line_no", "record")
    bad = (recs.filter(~ok)
           .select("file_name", "first_line_no",
                   F.concat(F.lit("wrong_width:"), F.col("n_fields").cast("string")).alias("reason")))
    return good, bad


def split_fields(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Raw fields of single-line records: lines that start a record, hold an
    even number of quotes and are not their file's first line."""
    numbered = number_lines(lines, FILE, block_lines)
    even = (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2 == 0
    fields = split_outside_quotes(F.col("line"))
    return (numbered.filter(F.col("starts_record") & (F.col("record_no") > 0) & even)
            .select("line_id", fields.alias("fields"), F.size(fields).alias("n_fields")))


def load_sales_csv(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> TypedRecords:
    """Typed sales rows from export files, with ``file_name``. A line break
    inside a quoted field reads as one line feed."""
    recs = csv_records(lines, FILE, "\n", block_lines)
    return type_sales_records(recs, FILE)


def category_counts_from_csv(lines: DataFrame,
                             block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Records per parsed category name among 24-field records; an empty
    category is one null group. Other fields are not checked."""
    recs = csv_records(lines, FILE, "\n", block_lines)
    return (recs.filter(F.col("n_fields") == N_SALES_FIELDS)
            .groupBy(raw_field(11).alias("category_name"))
            .agg(F.count("*").alias("row_count")))


def enrich_sales_from_csv(lines: DataFrame, lookup: DataFrame,
                          block_lines: int = DEFAULT_BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """The enrichment job on raw export files.

    24-field records match the resolved lookup on the parsed category
    exactly. Matched records need a ``M/D/YYYY`` date, a money amount and a
    volume; otherwise they are quarantined. Returns ``(rows, quarantine)``.
    """
    recs = csv_records(lines, FILE, "\n", block_lines)
    width_ok = F.col("n_fields") == N_SALES_FIELDS
    wrong = (recs.filter(~width_ok)
             .select("file_name", "first_line_no",
                     F.concat(F.lit("wrong_width:"), F.col("n_fields").cast("string"))
                     .alias("reason")))
    strength = resolve_strength(lookup).withColumnRenamed("category_name", "_key")
    parsed = recs.filter(width_ok).select(
        "file_name", "first_line_no",
        raw_field(0).alias("invoice_item_number"), raw_field(1).alias("_date"),
        raw_field(3).alias("_store"), raw_field(5).alias("city"),
        raw_field(11).alias("_key"), raw_field(21).alias("_dollars"),
        raw_field(22).alias("_liters"))
    matched = (parsed.join(broadcast_if_small(strength), "_key", "inner")
               .withColumn("purchase_date", parse_us_date(F.col("_date")))
               .withColumn("price", parse_decimal_text(F.col("_dollars")))
               .withColumn("_volume", parse_double_text(F.col("_liters"))))
    reason = (F.when(F.col("purchase_date").isNull(), F.lit("date_unparsable"))
              .when(F.col("price").isNull(), F.lit("amount_unparsable"))
              .when(F.col("_volume").isNull(), F.lit("volume_unparsable")))
    staged = matched.withColumn("reason", reason)
    rows = (staged.filter(F.col("reason").isNull())
            .select("file_name", "invoice_item_number", "purchase_date", "city", "price",
                    (F.col("_volume") * F.col("percent").cast("double")).alias("pure_alcohol_volume"),
                    strip_quotes(F.col("_store")).alias("store_name")))
    bad = staged.filter(F.col("reason").isNotNull()).select("file_name", "first_line_no", "reason")
    return rows, wrong.unionByName(bad)


ARCHIVE_MEMBER = ["archive_name", "member_name"]


def ingest_sales_archives(archives: DataFrame,
                          block_lines: int = DEFAULT_BLOCK_LINES) -> TypedRecords:
    """Typed sales rows from every ``.csv`` member of every archive, with
    ``archive_name`` and ``member_name``; each member's header is skipped
    and malformed records are quarantined with archive, member and reason."""
    recs = csv_records(csv_member_lines(archives), ARCHIVE_MEMBER, "\n", block_lines)
    return type_sales_records(recs, ARCHIVE_MEMBER)
