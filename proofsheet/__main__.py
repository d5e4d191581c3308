"""Command line: ``python -m proofsheet <run> [options]``.

Examples::

    python -m proofsheet enrich --data-dir /data/landed --out /data/runs/enriched
    python -m proofsheet category-counts --data-dir /data/landed --out /data/runs/counts
    python -m proofsheet price-drawdown --input /data/quotes/*.jsonl --out /data/runs/lrc --n 25
    python -m proofsheet load-sales-csv --input /data/bulk/*.csv --out /data/runs/bulk
    python -m proofsheet ingest-crime-reports --input '/data/reports/*.xlsx' \\
        --crime-table /data/crime --crime-text /data/crime_text
    python -m proofsheet ingest-sales-range --data-dir /data/landed --start 2023-01-01 \\
        --end 2023-01-31 --sales-table /data/sales
    python -m proofsheet land-sales --source /data/feed_files --tables /data/state \\
        --checkpoint /shared/ckpt/land-sales [--continuous]
    python -m proofsheet daily-consumption-stream --source /data/feed_files --data-dir /data/landed \\
        --tables /data/state --checkpoint /shared/ckpt/daily [--lateness-days 30]
"""

from __future__ import annotations

import argparse

from proofsheet import runs
from proofsheet.session import build_session
from proofsheet.sources.tables import Tables
from proofsheet.streaming import feed as feed_stream
from proofsheet.streaming import quotes as quote_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="proofsheet")
    parser.add_argument("run", choices=[
        "enrich", "enrich-fail-fast", "category-counts", "daily-city-consumption",
        "consumption-vs-crime", "price-drawdown", "load-sales-csv", "repair-sales-csv",
        "ingest-crime-reports", "ingest-sales-archives", "ingest-sales-range", "land-sales",
        "daily-consumption-stream", "category-counts-stream", "price-drawdown-stream"])
    parser.add_argument("--data-dir", help="folder of landed Parquet tables")
    parser.add_argument("--input", nargs="*", default=[], help="raw input files or globs")
    parser.add_argument("--out", help="output base folder (a new run folder is made in it)")
    parser.add_argument("--n", type=int, default=25, help="window rows for the drawdown")
    parser.add_argument("--joiner", default="", help="text joining the lines of a record")
    parser.add_argument("--crime-table")
    parser.add_argument("--crime-text")
    parser.add_argument("--sales-table")
    parser.add_argument("--section", default="HEARTLAND")
    parser.add_argument("--start")
    parser.add_argument("--end")
    parser.add_argument("--source", help="folder where new feed or quote files arrive")
    parser.add_argument("--tables", help="folder of the stream's stored tables")
    parser.add_argument("--checkpoint", help="streaming checkpoint on shared storage")
    parser.add_argument("--lateness-days", type=int)
    parser.add_argument("--continuous", action="store_true",
                        help="keep running instead of stopping when caught up")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"proofsheet-{args.run}")
    if args.run == "enrich":
        print(runs.enrich(spark, args.data_dir, args.out))
    elif args.run == "enrich-fail-fast":
        print(runs.enrich(spark, args.data_dir, args.out, fail_fast=True))
    elif args.run == "category-counts":
        print(runs.category_counts(spark, args.data_dir, args.out))
    elif args.run == "daily-city-consumption":
        print(runs.daily_city_consumption(spark, args.data_dir, args.out))
    elif args.run == "consumption-vs-crime":
        print(runs.consumption_vs_crime(spark, args.data_dir, args.out))
    elif args.run == "price-drawdown":
        print(runs.price_drawdown(spark, args.input, args.out, args.n))
    elif args.run == "load-sales-csv":
        print(runs.load_sales_csv(spark, args.input, args.out))
    elif args.run == "repair-sales-csv":
        print(runs.repair_sales_csv(spark, args.input, args.out, args.joiner))
    elif args.run == "ingest-crime-reports":
        runs.ingest_crime_reports(spark, args.input, args.crime_table, args.crime_text, args.section)
    elif args.run == "ingest-sales-archives":
        print(runs.ingest_sales_archives(spark, args.input, args.sales_table, args.out))
    elif args.run == "ingest-sales-range":
        feed = Tables(spark, args.data_dir).liquor_sales
        print(runs.ingest_sales_range(spark, feed, args.start, args.end, args.sales_table))
    elif args.run == "price-drawdown-stream":
        stream = quote_stream.quote_lines_stream(spark, args.source)
        query = quote_stream.price_drawdown_stream(spark, stream, args.tables, args.checkpoint,
                                                   args.n, not args.continuous)
        _wait(query, args.continuous)
    else:
        schema = Tables(spark, args.data_dir).liquor_sales.schema if args.data_dir else None
        stream = feed_stream.feed_stream(spark, args.source,
                                         schema or spark.read.parquet(args.source).schema)
        once = not args.continuous
        if args.run == "land-sales":
            query = feed_stream.land_sales(spark, stream, args.tables, args.checkpoint, once)
        elif args.run == "daily-consumption-stream":
            lookup = Tables(spark, args.data_dir).strength_lookup
            query = feed_stream.daily_city_consumption(spark, stream, lookup, args.tables,
                                                       args.checkpoint, args.lateness_days, once)
        else:
            query = feed_stream.category_counts(spark, stream, args.tables, args.checkpoint, once)
        _wait(query, args.continuous)


def _wait(query, continuous: bool) -> None:
    if continuous:
        query.awaitTermination()


if __name__ == "__main__":
    main()
