"""Readers for delimited and JSON-lines files with an explicit schema.

Schemas are always given, never inferred. Malformed rows are either kept
aside with a reason or turned into nulls, as each reader documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofsheet.functions import truncate_whole
from proofsheet.sources.text_files import read_lines

_CORRUPT = "_corrupt_record"


@dataclass
class Scan:
    """Rows that fit the schema, and the raw lines that did not."""
    rows: DataFrame
    rejected: DataFrame


def scan_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType,
             header: bool = True) -> Scan:
    """Comma-separated files read by position with double-quote quoting
    (``""`` inside quotes is one quote; quoted fields may hold line breaks).
    Each file's first line is skipped when ``header``. Records that do not
    hold exactly the schema's number of fields, or whose fields do not
    convert, are rejected with their text."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    raw = (spark.read.schema(with_corrupt)
           .option("header", header).option("escape", '"').option("multiLine", True)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _CORRUPT)
           .option("enforceSchema", True)
           .csv(paths))
    return _split_scan(raw, schema)


def _split_scan(raw: DataFrame, schema: T.StructType) -> Scan:
    names = [f.name for f in schema.fields]
    raw = raw.select(*raw.columns, F.col("_metadata.file_path").alias("_file"))
    # Spark refuses scans that read only the corrupt-record column, which a
    # pruned query (a count, say) would do. Tying the test to the text of every
    # parsed field (always true, but not folded away by the optimizer) keeps
    # all fields in the scan, so the parser also checks every record's width
    # whatever is selected later.
    every_field = F.length(F.concat_ws("", *[F.col(n).cast("string") for n in names])) >= 0
    bad = F.col(_CORRUPT).isNotNull() & every_field
    return Scan(raw.filter(~bad).select(*names),
                raw.filter(bad).select(F.col("_file").alias("file_name"),
                                       F.col(_CORRUPT).alias("record"), *names))


def scan_json_lines(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> Scan:
    """One JSON object per line; listed keys as typed (text keys as text),
    other keys ignored. Lines that are not JSON objects are rejected."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    raw = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", _CORRUPT).json(paths))
    return _split_scan(raw, schema)


def scan_delimited(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                   sep: str = ",") -> DataFrame:
    """Delimited text with no header and no quoting. Missing, empty or
    unconvertible fields are null; extra fields are ignored. Integer columns
    accept decimal text such as ``1234.0`` (truncated toward zero)."""
    parts = F.split(F.col("value"), rf"\Q{sep}\E", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        text = F.nullif(F.get(parts, i), F.lit(""))
        kind = field.dataType
        if isinstance(kind, (T.IntegerType, T.LongType, T.ShortType)):
            cols.append(truncate_whole(text, kind.simpleString()).alias(field.name))
        elif isinstance(kind, T.StringType):
            cols.append(text.alias(field.name))
        else:
            cols.append(text.try_cast(kind).alias(field.name))
    return spark.read.text(paths).select(*cols)


def scan_lookup(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A ``key,percent`` lookup file with its line order kept as
    ``line_no`` (later lines are meant to win)."""
    lines = read_lines(spark, paths).filter(F.col("line") != "")
    parts = F.split(F.col("line"), ",", -1)
    return lines.select(F.col("line_no"), F.get(parts, 0).alias("category_name"),
                        truncate_whole(F.trim(F.get(parts, 1))).alias("percent"))
