"""Entry points: each job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of landed Parquet tables (see
:mod:`proofsheet.sources.tables`). Jobs only declare the plan; nothing is
collected to the driver. Parameters carry the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proofsheet.plans import approx as approx_plans
from proofsheet.plans import arrivals
from proofsheet.plans import baskets as basket_plans
from proofsheet.plans import bulk as bulk_plans
from proofsheet.plans import crime as crime_plans
from proofsheet.plans import crime_checks
from proofsheet.plans import demand as demand_plans
from proofsheet.plans import exports as export_plans
from proofsheet.plans import history
from proofsheet.plans import places as place_plans
from proofsheet.plans import quality as quality_plans
from proofsheet.plans import quotes as quote_plans
from proofsheet.plans import reports as report_plans
from proofsheet.plans import sales as sales_plans
from proofsheet.plans import segments, store_checks, suggestions
from proofsheet.session import ensure_checkpoint_dir
from proofsheet.sources import archives as archive_source
from proofsheet.sources import quotes as quote_source
from proofsheet.sources.tables import Tables


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_plans.current_sales(Tables(spark, data_dir).liquor_sales)


def _enriched(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales_plans.enrich_sales(sales_plans.current_sales(t.liquor_sales),
                                    t.strength_lookup, keep=keep).rows


def _crime(spark: SparkSession, data_dir: str) -> DataFrame:
    return crime_plans.parse_crime_lines(Tables(spark, data_dir).crime_lines)


def _parsed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_source.parse_quote_lines(Tables(spark, data_dir).quote_lines)


# --- sales ------------------------------------------------------------------

def upsert_sales_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current sales table: latest fetch per invoice line."""
    return _current(spark, data_dir)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales per category name (quotes removed)."""
    return sales_plans.count_categories(_current(spark, data_dir))


def resolve_strength_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One percent per lookup category, the later line winning."""
    return sales_plans.resolve_strength(Tables(spark, data_dir).strength_lookup)


def strength_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup categories defined on several lines, winner and losers."""
    return sales_plans.strength_conflicts(Tables(spark, data_dir).strength_lookup)


def sales_known_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales whose category is in the strength lookup."""
    t = Tables(spark, data_dir)
    return sales_plans.known_category_sales(sales_plans.current_sales(t.liquor_sales),
                                            t.strength_lookup)


def unknown_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales categories missing from the lookup and the volume lost."""
    t = Tables(spark, data_dir)
    return sales_plans.unknown_category_report(sales_plans.current_sales(t.liquor_sales),
                                               t.strength_lookup)


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales with strength and pure alcohol volume."""
    return _enriched(spark, data_dir)


def enrich_sales_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment matching upper-cased, trimmed categories on both sides."""
    t = Tables(spark, data_dir)
    return sales_plans.enrich_sales(sales_plans.current_sales(t.liquor_sales),
                                    t.strength_lookup, normalize=True).rows


def enrich_sales_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment that raises when any matched sale is unusable."""
    t = Tables(spark, data_dir)
    return sales_plans.enrich_sales_fail_fast(sales_plans.current_sales(t.liquor_sales),
                                              t.strength_lookup)


def daily_city_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pure alcohol and alcohol per dollar per day and city."""
    return sales_plans.daily_city_consumption(_enriched(spark, data_dir))


def yearly_city_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pure alcohol per calendar year and city."""
    return sales_plans.yearly_city_consumption(_enriched(spark, data_dir))


def monthly_city_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pure alcohol, dollars and their ratio per month and city."""
    return sales_plans.monthly_city_consumption(_enriched(spark, data_dir))


def county_year_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pure alcohol and dollars per county and year."""
    return sales_plans.county_year_consumption(
        _enriched(spark, data_dir, keep=("county_number",)))


def top_cities_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k cities with the most pure alcohol per year."""
    return sales_plans.top_cities_per_year(_enriched(spark, data_dir), k)


def category_year_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, bottles, liters and dollars per category and year."""
    return sales_plans.category_year_volume(_current(spark, data_dir))


def store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollars, bottles and liters per store and day."""
    return sales_plans.store_daily_totals(_current(spark, data_dir))


def vendor_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume totals and store reach per vendor and year."""
    return sales_plans.vendor_year_sales(_current(spark, data_dir))


def top_items_per_category(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k best-selling items by bottles per category and year."""
    return sales_plans.top_items_per_category(_current(spark, data_dir), k)


def sales_in_date_range(spark: SparkSession, data_dir: str, start: str = "2015-01-01",
                        end: str = "2015-12-31") -> DataFrame:
    """Current sales with a sale day in ``[start, end]``."""
    return sales_plans.sales_in_date_range(_current(spark, data_dir), start, end)


def count_in_date_range(spark: SparkSession, data_dir: str, start: str = "2015-01-01",
                        end: str = "2015-12-31") -> DataFrame:
    """Feed rows and distinct invoices with a sale day in ``[start, end]``."""
    return sales_plans.count_in_date_range(Tables(spark, data_dir).liquor_sales, start, end)


# --- crime ------------------------------------------------------------------

def crime_rows_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed crime text lines as typed rows."""
    return _crime(spark, data_dir)


def crime_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime rates per 100 residents per city and year."""
    return crime_plans.crime_rates(_crime(spark, data_dir))


def consumption_vs_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly pure alcohol per resident against crime rates."""
    yearly = sales_plans.yearly_city_consumption(_enriched(spark, data_dir))
    return crime_plans.consumption_vs_crime(
        yearly, crime_plans.crime_keyed(_crime(spark, data_dir)))


def consumption_vs_crime_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crime comparison with cities trimmed and upper-cased on both sides."""
    t = Tables(spark, data_dir)
    enriched = sales_plans.enrich_sales(sales_plans.current_sales(t.liquor_sales),
                                        t.strength_lookup, normalize=True).rows
    yearly = sales_plans.yearly_city_consumption(enriched)
    crime = crime_plans.crime_keyed(crime_plans.parse_crime_lines(t.crime_lines), normalize=True)
    return crime_plans.consumption_vs_crime(yearly, crime)


def city_year_sales_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales dollars and bottles per resident per city and year."""
    return crime_plans.sales_per_capita(_current(spark, data_dir), _crime(spark, data_dir))


def crime_city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-years present only in sales or only in crime figures."""
    return crime_plans.city_coverage(_current(spark, data_dir), _crime(spark, data_dir))


# --- quotes -----------------------------------------------------------------

def quote_lines_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quote lines as typed rows."""
    return _parsed_quotes(spark, data_dir)


def quote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid quote lines with one reason each."""
    return quote_source.quarantine_quote_lines(Tables(spark, data_dir).quote_lines)


def price_drawdown(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Percent below the rolling n-row high, per symbol."""
    return quote_plans.price_drawdown(_parsed_quotes(spark, data_dir), n)


def rolling_high(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Rolling n-row high per quote, warm-up rows included."""
    return quote_plans.rolling_high(_parsed_quotes(spark, data_dir), n).select(
        "line_id", "symbol", "date", "close", "position", "rolling_high", "full_window")


def max_drawdown_per_symbol(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Deepest drawdown per symbol and when it happened."""
    return quote_plans.max_drawdown(price_drawdown(spark, data_dir, n))


def quote_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, gaps, repeats and out-of-order lines per quote series."""
    t = Tables(spark, data_dir)
    classified = quote_source.classify_quote_lines(t.quote_lines)
    valid = classified.filter("reason IS NULL").select("line_id", "file_name", "symbol",
                                                       "date", "close")
    return quote_plans.series_summary(valid)


def export_drawdown_lines(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Drawdown rows keyed as ``symbol:epoch-millis``, sorted by that key
    in byte order as they are written."""
    return quote_plans.drawdown_key_lines(price_drawdown(spark, data_dir, n)).orderBy("key_text")


# --- bulk CSV lines and archives --------------------------------------------

def csv_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every physical CSV line with the record it belongs to."""
    return bulk_plans.record_ids(Tables(spark, data_dir).sales_csv_lines)


def repair_sales_csv(spark: SparkSession, data_dir: str, joiner: str = "") -> DataFrame:
    """One text line per 24-field CSV record."""
    return bulk_plans.repair_records(Tables(spark, data_dir).sales_csv_lines, joiner)[0]


def split_sales_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields of single-line CSV records."""
    return bulk_plans.split_fields(Tables(spark, data_dir).sales_csv_lines)


def load_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales rows from the bulk CSV export files."""
    return bulk_plans.load_sales_csv(Tables(spark, data_dir).sales_csv_lines).rows


def category_counts_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per category name in the bulk CSV export files."""
    return bulk_plans.category_counts_from_csv(Tables(spark, data_dir).sales_csv_lines)


def enrich_sales_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment job run on the bulk CSV export files."""
    t = Tables(spark, data_dir)
    return bulk_plans.enrich_sales_from_csv(t.sales_csv_lines, t.strength_lookup)[0]


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file member of every sales archive, as data."""
    return archive_source.expand_archives(Tables(spark, data_dir).sales_archives)


def archive_member_lines(spark: SparkSession, data_dir: str,
                         member: str = "export/liquor_sales.csv") -> DataFrame:
    """Text lines of one named member of each sales archive."""
    return archive_source.member_lines(Tables(spark, data_dir).sales_archives, member)


def ingest_sales_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales rows from the CSV members of the sales archives."""
    return bulk_plans.ingest_sales_archives(Tables(spark, data_dir).sales_archives).rows


# --- crime workbooks ----------------------------------------------------------

def forward_fill_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sheet row with the last state label above it."""
    return report_plans.with_state(Tables(spark, data_dir).report_cells).select(
        "file_name", "row_idx", "state")


def filter_report_section(spark: SparkSession, data_dir: str,
                          section: str = report_plans.DEFAULT_SECTION) -> DataFrame:
    """Rows of one state section, without the state cell."""
    return report_plans.filter_section(Tables(spark, data_dir).report_cells, section)


def drop_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows without blank, continuation and header rows."""
    return report_plans.drop_header_rows(Tables(spark, data_dir).report_cells)


def ingest_sectioned_report(spark: SparkSession, data_dir: str,
                            section: str = report_plans.DEFAULT_SECTION) -> DataFrame:
    """National workbooks (2020 on) to crime rows of one state."""
    return report_plans.sectioned_report(Tables(spark, data_dir).report_cells, section)


def ingest_flat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-state workbooks (before 2020) to crime rows."""
    return report_plans.flat_report(Tables(spark, data_dir).report_cells)


def ingest_crime_reports(spark: SparkSession, data_dir: str,
                         section: str = report_plans.DEFAULT_SECTION) -> DataFrame:
    """Every crime workbook to crime rows, layout chosen by year."""
    return report_plans.crime_reports(Tables(spark, data_dir).report_cells, section)


def export_crime_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported crime rows as the comma-separated text the comparison reads."""
    return report_plans.crime_text_lines(ingest_crime_reports(spark, data_dir))


def consumption_vs_reported_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crime comparison with crime rows imported from the workbooks."""
    yearly = sales_plans.yearly_city_consumption(_enriched(spark, data_dir))
    crime = crime_plans.crime_keyed(ingest_crime_reports(spark, data_dir))
    return crime_plans.consumption_vs_crime(yearly, crime)


# --- feed quality -------------------------------------------------------------

def sales_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing feed rows per data check."""
    t = Tables(spark, data_dir)
    return quality_plans.validation_report(t.liquor_sales, t.strength_lookup)


def duplicate_invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines delivered more than once, and whether copies disagree."""
    return quality_plans.duplicate_invoices(Tables(spark, data_dir).liquor_sales)


def late_sales_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows by days between sale day and fetch."""
    return quality_plans.late_arrivals(Tables(spark, data_dir).liquor_sales)


# --- exports --------------------------------------------------------------------

def export_category_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category counts as ``category<TAB>count`` lines, in byte order of the
    category (a range-partitioned sort, not a single task)."""
    lines = export_plans.category_count_lines(category_counts(spark, data_dir))
    return lines.orderBy("_key").select("line")


def export_enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales as quoted comma-separated lines."""
    return export_plans.enriched_lines(_enriched(spark, data_dir))


# --- approximate monitoring -----------------------------------------------------

def approx_distinct_stores_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct stores per category and year."""
    return approx_plans.distinct_stores_by_category(_current(spark, data_dir))


def approx_daily_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct invoices per UTC fetch day."""
    return approx_plans.daily_invoices(Tables(spark, data_dir).liquor_sales)


def approx_city_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of daily pure alcohol per city."""
    return approx_plans.city_consumption_quantiles(daily_city_consumption(spark, data_dir))


def approx_drawdown_quantiles(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Approximate quantiles of drawdown per symbol."""
    return approx_plans.drawdown_quantiles(price_drawdown(spark, data_dir, n))


# --- combined sources and range loads -------------------------------------------

def union_sales_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed, bulk CSV and archive sales in one typed table."""
    t = Tables(spark, data_dir)
    return sales_plans.union_sources(
        sales_plans.current_sales(t.liquor_sales),
        bulk_plans.load_sales_csv(t.sales_csv_lines).rows,
        bulk_plans.ingest_sales_archives(t.sales_archives).rows)


def ingest_sales_range(spark: SparkSession, data_dir: str, start: str = "2015-01-01",
                       end: str = "2015-12-31") -> DataFrame:
    """One inclusive date range of the feed, latest fetch per invoice."""
    return sales_plans.range_load(Tables(spark, data_dir).liquor_sales, start, end)


# --- further analyses -------------------------------------------------------------

def store_share_of_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's share of its city's yearly pure alcohol."""
    return sales_plans.store_share_of_city(_enriched(spark, data_dir, keep=("store_number",)))


def crime_rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of violent and property crime rates per city."""
    return crime_plans.rate_trends(_crime(spark, data_dir))


def items_ordered_together(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of items that stores order on the same day more often than chance."""
    return basket_plans.items_ordered_together(_current(spark, data_dir), min_orders)


def store_neighbourhood(spark: SparkSession, data_dir: str, radius_km: float = 10.0) -> DataFrame:
    """Stores near each store, the nearest one, and what they sell."""
    places = place_plans.store_places(Tables(spark, data_dir).liquor_sales)
    return place_plans.store_neighbourhood(_current(spark, data_dir), places, radius_km)


def drawdown_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells below the highest close so far, their depth and recovery."""
    return quote_plans.drawdown_recoveries(_parsed_quotes(spark, data_dir))


def forecast_category_demand(spark: SparkSession, data_dir: str, start: str = "2023-01-01") -> DataFrame:
    """Liters that each category will sell in each of the twelve months from ``start``."""
    return demand_plans.forecast_category_demand(_current(spark, data_dir), start)


def consumption_crime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely consumption per resident and each crime rate move together."""
    return crime_checks.consumption_crime_correlation(consumption_vs_crime(spark, data_dir))


def reconcile_crime_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-years and figures on which landed crime text and workbooks disagree."""
    return crime_checks.reconcile_crime_sources(_crime(spark, data_dir), ingest_crime_reports(spark, data_dir))


def rate_trends_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year crime rates per city from the workbooks, across the change of their layout."""
    return crime_checks.yearly_rate_changes(ingest_crime_reports(spark, data_dir))


def trace_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each returned item with the purchase it most likely reverses."""
    return store_checks.trace_returns(_current(spark, data_dir))


def unusual_store_months(spark: SparkSession, data_dir: str, factor: float = 5) -> DataFrame:
    """Months in which a store bought far more or less than is normal for it."""
    return store_checks.unusual_store_months(_current(spark, data_dir), factor)


def returns_after_drawdown(spark: SparkSession, data_dir: str, n: int = 25, horizon: int = 25) -> DataFrame:
    """How closes moved after a drop, by its depth."""
    return quote_plans.returns_after_drawdown(_parsed_quotes(spark, data_dir), n, horizon)


def sales_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each invoice line with the time it held."""
    return history.revisions(Tables(spark, data_dir).liquor_sales).drop("seen_at")


def estimate_incomplete_months(spark: SparkSession, data_dir: str, as_of: str = "2022-12-31") -> DataFrame:
    """What each of the last twelve months will come to once late rows have arrived."""
    return arrivals.estimate_incomplete_months(Tables(spark, data_dir).liquor_sales, as_of)


def suggest_items_to_stores(spark: SparkSession, data_dir: str, start: str = "2023-01-01", k: int = 10) -> DataFrame:
    """Items that each store hasn't bought yet but is likely to."""
    return suggestions.suggest_items(_current(spark, data_dir), start, k)


def store_segments(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Stores grouped by what they sell, with their distance from the group's profile.

    The mixes, a few rows per store, are read many times and so kept in ``spark.checkpoint.dir``."""
    ensure_checkpoint_dir(spark)
    mixes = segments.category_mixes(_current(spark, data_dir)).checkpoint()
    return segments.store_segments(mixes, segments.group_stores(mixes, k))
