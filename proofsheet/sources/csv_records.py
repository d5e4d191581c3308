"""Bulk CSV export text, held as one row per physical line, to records.

Export files quote fields holding commas, quotes or line breaks, so one
record may span several physical lines. Lines are numbered into records by
a distributed running count of quote characters
(:func:`proofsheet.operators.running_record_ids`), grouped into record text,
parsed with Spark's CSV parser and converted with explicit per-column rules.
Nothing here reads a whole file in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofsheet.functions import (
    parse_decimal_text, parse_double_text, parse_integer_text, parse_us_date, quote_count,
    strip_cr,
)
from proofsheet.operators.windows import DEFAULT_BLOCK_LINES, running_record_ids
from proofsheet.schemas import N_SALES_FIELDS, SALES_FIELDS


def number_lines(lines: DataFrame, file_cols: list[str],
                 block_lines: int = DEFAULT_BLOCK_LINES, keep_quotes: bool = False) -> DataFrame:
    """Physical lines with a trailing carriage return dropped, plus
    ``starts_record`` and ``record_no`` (0 for the header record)."""
    numbered = running_record_ids(lines, file_cols, quote_count(F.col("line")), "line_no", block_lines)
    numbered = numbered.withColumn("line", strip_cr(F.col("line")))
    return numbered if keep_quotes else numbered.drop("quotes")


def commas_outside_quotes(line: Column, in_quotes: Column) -> Column:
    """Commas of a physical line that lie outside quoted fields, given
    whether the line begins inside one: pieces between quote characters
    alternate between outside and inside."""
    pieces = F.split(line, '"', -1)
    start = in_quotes.cast("int")
    return F.aggregate(
        F.sequence(F.lit(0), F.size(pieces) - 1), F.lit(0),
        lambda acc, k: acc + F.when((k + start) % 2 == 0,
                                    F.length(F.get(pieces, k))
                                    - F.length(F.replace(F.get(pieces, k), F.lit(","), F.lit(""))))
        .otherwise(F.lit(0)))


def assemble_records(numbered: DataFrame, file_cols: list[str], joiner: str = "",
                     n_columns: int | None = None) -> DataFrame:
    """One row per record: ``first_line_no``, ``n_fields`` and its lines
    joined with ``joiner`` in line order.

    A line that starts a record and holds an even number of quotes is a
    whole record by itself (the next line starts the next one), so it is
    passed through as is. For multi-line records the width is first summed
    from each line's commas outside quotes, a plain aggregate; with
    ``n_columns`` only records of that width have their lines collected
    (others keep a null ``record``), so a stray quote that runs to the end
    of a file never gathers the file into one group. ``numbered`` must carry
    ``quotes`` (``number_lines(keep_quotes=True)``).
    """
    whole = F.col("starts_record") & (F.col("quotes") % 2 == 0)
    single = numbered.filter(whole).select(
        *file_cols, "record_no", F.col("line_no").alias("first_line_no"),
        F.col("line").alias("record"))
    single = single.withColumn("n_fields", field_count(F.col("record")))
    keys = [*file_cols, "record_no"]
    # The width is a window sum over the record's lines (its rows spill to
    # disk if a record is huge); the aggregate that follows reuses the same
    # partitioning and collects lines only for records of the wanted width.
    width = (F.sum(commas_outside_quotes(F.col("line"), F.col("in_quotes")))
             .over(Window.partitionBy(*keys)) + 1).cast("int")
    wanted = F.lit(True) if n_columns is None else F.col("n_fields") == n_columns
    multi = (numbered.filter(~whole).withColumn("n_fields", width)
             .groupBy(*keys)
             .agg(F.min("line_no").alias("first_line_no"), F.first("n_fields").alias("n_fields"),
                  F.array_sort(F.collect_list(F.when(wanted, F.struct("line_no", "line"))))
                  .alias("_lines")))
    ok = F.lit(True) if n_columns is None else F.col("n_fields") == n_columns
    multi = multi.select(*keys, "first_line_no",
                         F.when(ok, F.array_join(F.transform("_lines", lambda x: x["line"]),
                                                 joiner)).alias("record"),
                         "n_fields")
    return single.unionByName(multi)


_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def field_count(record: Column) -> Column:
    """Fields of a CSV record under double-quote quoting: commas left after
    removing every quoted section, plus one (linear in the record length)."""
    bare = F.regexp_replace(record, r'"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def csv_records(lines: DataFrame, file_cols: list[str], joiner: str = "",
                block_lines: int = DEFAULT_BLOCK_LINES,
                n_columns: int = N_SALES_FIELDS) -> DataFrame:
    """Data records of CSV files held as lines: the header record and blank
    records dropped; ``n_fields`` counts fields under double-quote quoting.
    Records of ``n_columns`` fields carry their text and ``_values``, the
    parsed fields as text (quotes removed, doubled quotes single, empty
    fields null); records of another width carry only their position and
    width."""
    numbered = number_lines(lines, file_cols, block_lines, keep_quotes=True)
    records = assemble_records(numbered, file_cols, joiner, n_columns)
    ddl = ", ".join(f"_f{i} string" for i in range(n_columns))
    values = F.from_csv(F.col("record"), ddl, _CSV_OPTIONS)
    # The parsed struct comes out of a one-element generator: filters on the
    # typed fields above it cannot be pushed below it, so Catalyst never
    # copies the parse into those filters.
    return (records.filter((F.col("record_no") > 0)
                           & (F.col("record").isNull() | (F.col("record") != "")))
            .select("*", F.explode(F.array(values)).alias("_values")))


def raw_field(i: int) -> Column:
    """Field ``i`` (0-based) of a record as text, empty as null."""
    v = F.col("_values")[f"_f{i}"]
    return F.when(v != "", v)


def _convert(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.DateType):
        return parse_us_date(raw)
    if isinstance(dtype, T.IntegerType):
        return parse_integer_text(raw, "int")
    if isinstance(dtype, T.LongType):
        return parse_integer_text(raw, "bigint")
    if isinstance(dtype, T.DecimalType):
        return parse_decimal_text(raw, dtype.precision, dtype.scale)
    if isinstance(dtype, T.DoubleType):
        return parse_double_text(raw)
    raise TypeError(f"no conversion for {dtype}")


@dataclass
class TypedRecords:
    """Converted sales records and the records set aside with a reason."""
    rows: DataFrame
    quarantine: DataFrame


def type_sales_records(records: DataFrame, keep: list[str]) -> TypedRecords:
    """Convert 24-field records to typed sales rows.

    Dates are ``M/D/YYYY``; integer columns whole numbers; money decimals
    with at most two places (``$12.00`` does not convert); volumes doubles;
    an empty field is null. Records of another width, or with a non-empty
    field that does not convert, are quarantined with the first reason.
    """
    raws = {name: raw_field(i) for i, (name, _) in enumerate(SALES_FIELDS)}
    typed = F.struct(*[_convert(raws[name], dtype).alias(name) for name, dtype in SALES_FIELDS],
                     *[raws[name].isNotNull().alias(f"_has_{name}") for name, _ in SALES_FIELDS])
    # Converted once, behind a generator, so the quarantine filter and the
    # output read the same values instead of converting twice.
    staged = records.select(*keep, "first_line_no", "n_fields",
                            F.explode(F.array(typed)).alias("_t"))
    t = F.col("_t")
    width_bad = F.col("n_fields") != N_SALES_FIELDS
    field_reason = F.coalesce(*[F.when(t[f"_has_{n}"] & t[n].isNull(), F.lit(f"bad_{n}"))
                                for n, dtype in SALES_FIELDS
                                if not isinstance(dtype, T.StringType)])
    reason = F.when(width_bad, F.concat(F.lit("wrong_width:"), F.col("n_fields").cast("string"))
                    ).otherwise(field_reason)
    staged = staged.withColumn("reason", reason)
    rows = (staged.filter(F.col("reason").isNull())
            .select(*keep, *[t[name].alias(name) for name, _ in SALES_FIELDS]))
    quarantine = (staged.filter(F.col("reason").isNotNull())
                  .select(*keep, "first_line_no", "reason"))
    return TypedRecords(rows, quarantine)
