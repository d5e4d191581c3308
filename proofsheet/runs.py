"""Production runs: jobs that read inputs, write outputs and keep quarantines.

Each run writes into a fresh folder under its output base (earlier runs
stay), or lands rows into a table by replacing whole partitions, so a rerun
after a failure leaves the same result. ``python -m proofsheet`` exposes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofsheet.plans import bulk, crime, exports, history, quotes, reports, sales, segments
from proofsheet.session import ensure_checkpoint_dir, scratch_path
from proofsheet.sinks.days import land_days
from proofsheet.sinks.text import land_partitions, land_text_partitions, new_run_folder
from proofsheet.sources import archives, workbooks
from proofsheet.sources import quotes as quote_source
from proofsheet.sources.tables import Tables
from proofsheet.sources.text_files import read_lines
from proofsheet.streaming import feed as feed_stream
from proofsheet.streaming.state import PartitionedTable, apply_batch


class IncompleteRangeError(RuntimeError):
    """A range load received fewer rows than the range count promised."""


def _write_lines(lines: DataFrame, path: str, sort_key: str | None = None) -> None:
    out = lines.orderBy(sort_key) if sort_key else lines
    out.select("line").write.mode("errorifexists").text(path)


def _write_csv(df: DataFrame, path: str) -> None:
    # Outer blanks are part of a value: "ALDER " and "ALDER" are two cities.
    keep_blanks = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("errorifexists").options(header=False, escape='"', **keep_blanks).csv(path)


def enrich(spark: SparkSession, data_dir: str, output_base: str, fail_fast: bool = False) -> str:
    """Enrich current sales; write rows as CSV lines and the quarantine with
    reasons into a new run folder. With ``fail_fast`` any bad matched sale
    raises before anything is written."""
    t = Tables(spark, data_dir)
    current = sales.current_sales(t.liquor_sales)
    run = new_run_folder(output_base)
    if fail_fast:
        rows = sales.enrich_sales_fail_fast(current, t.strength_lookup)
        _write_lines(exports.enriched_lines(rows), f"{run}/enriched")
        return run
    result = sales.enrich_sales(current, t.strength_lookup)
    _write_lines(exports.enriched_lines(result.rows), f"{run}/enriched")
    result.quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    return run


def category_counts(spark: SparkSession, data_dir: str, output_base: str) -> str:
    """``category<TAB>count`` lines in key byte order, in a new run folder."""
    counts = sales.count_categories(sales.current_sales(Tables(spark, data_dir).liquor_sales))
    run = new_run_folder(output_base)
    _write_lines(exports.category_count_lines(counts), f"{run}/counts", "_key")
    return run


def daily_city_consumption(spark: SparkSession, data_dir: str, output_base: str) -> str:
    """Daily city consumption as headerless CSV in a new run folder."""
    t = Tables(spark, data_dir)
    enriched = sales.enrich_sales(sales.current_sales(t.liquor_sales), t.strength_lookup).rows
    run = new_run_folder(output_base)
    _write_csv(sales.daily_city_consumption(enriched), f"{run}/daily")
    return run


def consumption_vs_crime(spark: SparkSession, data_dir: str, output_base: str) -> str:
    """The crime comparison on landed crime text, as headerless CSV."""
    t = Tables(spark, data_dir)
    enriched = sales.enrich_sales(sales.current_sales(t.liquor_sales), t.strength_lookup).rows
    typed = crime.crime_keyed(crime.parse_crime_lines(t.crime_lines))
    run = new_run_folder(output_base)
    _write_csv(crime.consumption_vs_crime(sales.yearly_city_consumption(enriched), typed),
               f"{run}/comparison")
    return run


def price_drawdown(spark: SparkSession, inputs: list[str], output_base: str, n: int = 25) -> str:
    """Drawdown from JSON-lines quote files: export lines sorted by key, and
    the quarantined lines with reasons, in a new run folder."""
    lines = read_lines(spark, inputs)
    classified = quote_source.classify_quote_lines(lines)
    valid = classified.filter("reason IS NULL").select("line_id", "symbol", "date", "close")
    keyed = quotes.drawdown_key_lines(quotes.price_drawdown(valid, n))
    run = new_run_folder(output_base)
    _write_lines(exports.drawdown_lines(keyed), f"{run}/drawdown", "key_text")
    (classified.filter("reason IS NOT NULL").select("file_name", "line_no", "line", "reason")
     .write.mode("errorifexists").parquet(f"{run}/quarantine"))
    return run


def load_sales_csv(spark: SparkSession, inputs: list[str], output_base: str) -> str:
    """Typed sales rows from raw export files, and malformed records with
    file, first line and reason."""
    result = bulk.load_sales_csv(read_lines(spark, inputs))
    run = new_run_folder(output_base)
    result.rows.write.mode("errorifexists").parquet(f"{run}/sales")
    result.quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    return run


def repair_sales_csv(spark: SparkSession, inputs: list[str], output_base: str,
                     joiner: str = "") -> str:
    """One line per record from raw export files; wrong-width records
    quarantined with file and first line."""
    good, bad = bulk.repair_records(read_lines(spark, inputs), joiner)
    run = new_run_folder(output_base)
    good.orderBy("file_name", "first_line_no").select(F.col("record").alias("line")) \
        .write.mode("errorifexists").text(f"{run}/records")
    bad.write.mode("errorifexists").parquet(f"{run}/quarantine")
    return run


def ingest_crime_reports(spark: SparkSession, workbook_paths: str | list[str], crime_table: str,
                         crime_text: str, section: str = reports.DEFAULT_SECTION) -> None:
    """Import workbooks into the crime table (partitioned by year, a rerun
    replaces a year) and write each year's comma-separated text."""
    rows = reports.crime_reports(workbooks.read_workbooks(spark, workbook_paths), section)
    land_partitions(rows, crime_table, ["year"])
    landed = spark.read.parquet(crime_table)
    land_text_partitions(reports.crime_text_lines(landed, keep_year=True), crime_text, ["year"])


def consumption_vs_reported_crime(spark: SparkSession, data_dir: str, crime_table: str,
                                  output_base: str) -> str:
    """The comparison against crime rows already landed by year."""
    t = Tables(spark, data_dir)
    enriched = sales.enrich_sales(sales.current_sales(t.liquor_sales), t.strength_lookup).rows
    landed = crime.crime_keyed(spark.read.parquet(crime_table))
    run = new_run_folder(output_base)
    _write_csv(crime.consumption_vs_crime(sales.yearly_city_consumption(enriched), landed),
               f"{run}/comparison")
    return run


def ingest_sales_archives(spark: SparkSession, archive_paths: str | list[str], sales_table: str,
                          quarantine_base: str) -> str:
    """Land typed rows of every archive's CSV members into the sales table
    (one partition per archive, replaced on rerun); quarantine the rest."""
    result = bulk.ingest_sales_archives(archives.read_archive_files(spark, archive_paths))
    land_partitions(result.rows, sales_table, ["archive_name"])
    run = new_run_folder(quarantine_base)
    result.quarantine.write.mode("errorifexists").parquet(run)
    return run


def ingest_sales_range(spark: SparkSession, feed: DataFrame, start: str, end: str,
                       sales_table: str) -> int:
    """Load ``[start, end]`` of the feed into the sales table, replacing all
    its days, also those that have become empty; :func:`proofsheet.sinks.days.read_days`
    reads it. The range is counted first. The fetched rows are staged, and fewer
    than counted fail the load before the table changes."""
    expected = sales.count_in_date_range(feed, start, end).first()["row_count"]
    staged = scratch_path(spark, "range-load")
    sales.range_rows(feed, start, end).drop("purchase_date").write.parquet(staged)
    fetched = spark.read.parquet(staged)
    got = fetched.count()
    if got < expected:
        raise IncompleteRangeError(f"{start}..{end}: counted {expected} rows, fetched {got}")
    land_days(sales.range_load(fetched, start, end), sales_table, "purchase_date", start, end)
    return got


def upsert_sales(spark: SparkSession, batch: DataFrame, tables_base: str, batch_id: int) -> bool:
    """Merge one batch of fetched rows into the stored current table; the
    batch id makes a rerun after a stop a no-op."""
    tables = feed_stream.FeedTables(spark, tables_base, batch.schema)

    def plan():
        merged = feed_stream.merge_feed_batch(tables, batch)
        return [(tables.current, merged.current_update)]
    return apply_batch(spark, tables_base, batch_id, plan)


def revision_table(spark: SparkSession, feed: DataFrame, tables_base: str) -> PartitionedTable:
    """The stored history of ``feed``: its versions, by range of invoices."""
    schema = history.revisions(feed).withColumn("_range", F.lit("")).schema
    return PartitionedTable(spark, f"{tables_base}/sales_revisions", schema, "_range")


def add_to_history(spark: SparkSession, batch: DataFrame, tables_base: str, batch_id: int) -> bool:
    """Add fetched rows to the stored history, closing the versions they replace.

    Batches may come in any order and more than once. Only ranges of invoices
    that the batch touches are read and written again."""
    table = revision_table(spark, batch, tables_base)

    def plan():
        span = feed_stream.invoice_range(F.col("invoice_item_number"))
        touched = batch.select(span.alias("_range")).distinct()
        stored = history.fetches(table.read().join(touched, "_range", "left_semi"))
        merged = history.revisions(stored.unionByName(batch.select(stored.columns)))
        return [(table, merged.withColumn("_range", span))]
    return apply_batch(spark, f"{tables_base}/sales_revisions_batches", batch_id, plan)


def store_segments(spark: SparkSession, data_dir: str, output_base: str, k: int = 6) -> str:
    """Each store's segment, and each segment's profile (mean share per
    category), in a new run folder."""
    ensure_checkpoint_dir(spark)
    mixes = segments.category_mixes(sales.current_sales(Tables(spark, data_dir).liquor_sales)).checkpoint()
    grouped = segments.group_stores(mixes, k)
    run = new_run_folder(output_base)
    segments.store_segments(mixes, grouped).write.mode("errorifexists").parquet(f"{run}/stores")
    segments.segment_profiles(mixes, grouped).write.mode("errorifexists").parquet(f"{run}/profiles")
    return run
