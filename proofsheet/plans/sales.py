"""Sales jobs over the feed: the current table, enrichment and totals.

"Current sales" are the latest fetched version of every invoice line; every
job below starts from them unless it says otherwise. Money stays decimal,
counts are 64-bit, and pure alcohol is litres times whole percent - it is
*not* divided by 100, so its unit is centilitres of ethanol.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofsheet.functions import normalize_key, parse_sale_date, strip_quotes
from proofsheet.operators import (
    broadcast_if_small, last_line_wins, latest_per_key, top_k_per_group,
)
from proofsheet.schemas import FEED_COLUMNS, MONEY_TOTAL, SALES_COLUMNS


# --- current table ---------------------------------------------------------

def current_sales(feed: DataFrame) -> DataFrame:
    """One row per ``invoice_item_number``: the one with the latest
    ``fetched_at``; exact repeats collapse. All columns as given."""
    return latest_per_key(feed.select(*FEED_COLUMNS), "invoice_item_number", "fetched_at")


def upsert_sales(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of fetched rows into a stored current table.

    The merge keeps, per invoice, the row with the greatest ``fetched_at``
    across both sides, so it is order-independent and idempotent: replaying a
    batch, or applying batches in any order, gives the same table, and a row
    never replaces one fetched later.
    """
    rows = batch.select(*FEED_COLUMNS)
    if stored is not None:
        rows = stored.select(*FEED_COLUMNS).unionByName(rows)
    return current_sales(rows)


# --- strength lookup -------------------------------------------------------

def resolve_strength(lookup: DataFrame, normalize: bool = False) -> DataFrame:
    """One percent per category, the line with the highest ``line_no``
    winning. Keys compare exactly unless ``normalize`` (quotes removed,
    trimmed, upper-cased)."""
    keyed = lookup
    if normalize:
        keyed = lookup.withColumn("category_name", normalize_key(F.col("category_name")))
    return last_line_wins(keyed.select("category_name", "percent", "line_no"),
                          "category_name", "percent", "line_no")


def strength_conflicts(lookup: DataFrame) -> DataFrame:
    """Categories defined on two or more lines: the winning percent (highest
    line) and the losing ones in line order, repeats kept."""
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "percent")))
    return (lookup.groupBy("category_name")
            .agg(F.count("*").alias("line_count"),
                 F.count_distinct("percent").alias("distinct_percents"),
                 F.max_by("percent", "line_no").alias("winning_percent"),
                 ordered.alias("_lines"))
            .filter(F.col("line_count") >= 2)
            .select("category_name", "line_count", "distinct_percents", "winning_percent",
                    F.transform(F.slice("_lines", 1, F.size("_lines") - 1),
                                lambda x: x["percent"]).alias("losing_percents")))


def category_key(normalize: bool = False) -> Column:
    """The sales category as matched to the lookup."""
    name = F.col("category_name")
    return normalize_key(name) if normalize else strip_quotes(name)


def known_category_sales(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Current sales whose category (quotes removed) is exactly a lookup key.
    A semi join against distinct keys, so duplicate lookup lines never
    duplicate a sale."""
    keys = lookup.select(F.col("category_name").alias("_key")).distinct()
    return (current.withColumn("_key", category_key())
            .join(broadcast_if_small(keys), "_key", "left_semi")
            .drop("_key"))


def unknown_category_report(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sales categories the lookup misses, with the volume lost with them.
    ``upper_known`` tells whether a trimmed, upper-cased match exists."""
    exact = lookup.select(F.col("category_name").alias("category_name")).distinct()
    upper = lookup.select(normalize_key(F.col("category_name")).alias("_norm")).distinct()
    per_key = (current.withColumn("category_name", category_key())
               .filter(F.col("category_name").isNotNull())
               .groupBy("category_name")
               .agg(F.count("*").alias("row_count"),
                    F.sum("volume_sold_liters").alias("liters"),
                    F.sum("sale_dollars").cast(MONEY_TOTAL).alias("dollars")))
    return (per_key.join(broadcast_if_small(exact), "category_name", "left_anti")
            .withColumn("_norm", normalize_key(F.col("category_name")))
            .join(broadcast_if_small(upper.withColumn("upper_known", F.lit(True))),
                  "_norm", "left")
            .select("category_name", "row_count", "liters", "dollars",
                    F.coalesce("upper_known", F.lit(False)).alias("upper_known")))


# --- enrichment ------------------------------------------------------------

@dataclass
class Enrichment:
    """Enriched rows and the matched sales set aside with a reason."""
    rows: DataFrame
    quarantine: DataFrame


def enrich_sales(current: DataFrame, lookup: DataFrame, normalize: bool = False,
                 keep: tuple[str, ...] = ()) -> Enrichment:
    """Attach alcohol strength and pure alcohol volume to current sales.

    Sales match the resolved lookup on the category with quotes removed
    (exactly, or normalised on both sides). Unmatched and null categories
    drop silently. Matched sales with an unparsable date or a null amount or
    volume are quarantined. ``price`` is the line total; pure alcohol is
    litres times percent. ``keep`` carries extra current-sale columns along.

    The resolved lookup is broadcast behind a row-count check, so the sales
    side is never shuffled for the join.
    """
    strength = resolve_strength(lookup, normalize).withColumnRenamed("category_name", "_key")
    matched = (current.withColumn("_key", category_key(normalize))
               .join(broadcast_if_small(strength), "_key", "inner")
               .withColumn("purchase_date", parse_sale_date(F.col("date"))))
    reason = (F.when(F.col("purchase_date").isNull(), F.lit("date_unparsable"))
              .when(F.col("sale_dollars").isNull(), F.lit("amount_missing"))
              .when(F.col("volume_sold_liters").isNull(), F.lit("volume_missing")))
    city = F.col("city")
    if normalize:
        city = F.upper(F.trim(city))
    rows = (matched.filter(reason.isNull())
            .select("invoice_item_number", "purchase_date", city.alias("city"),
                    F.col("sale_dollars").alias("price"),
                    (F.col("volume_sold_liters") * F.col("percent").cast("double"))
                    .alias("pure_alcohol_volume"),
                    strip_quotes(F.col("store_name")).alias("store_name"),
                    *keep))
    quarantine = (matched.withColumn("reason", reason)
                  .filter(F.col("reason").isNotNull())
                  .select("invoice_item_number", "date", "sale_dollars",
                          "volume_sold_liters", "reason"))
    return Enrichment(rows, quarantine)


class BadSalesError(ValueError):
    """Raised by fail-fast enrichment when a matched sale is unusable."""


def enrich_sales_fail_fast(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Enrichment under the strict rule: any matched sale with a bad date,
    amount or volume stops the job before anything is written."""
    result = enrich_sales(current, lookup)
    bad = result.quarantine.select("invoice_item_number", "reason").limit(5).collect()
    if bad:
        names = ", ".join(f"{r.invoice_item_number} ({r.reason})" for r in bad)
        raise BadSalesError(f"matched sales failed validation: {names}")
    return result.rows


# --- totals over enriched sales -------------------------------------------

def daily_city_consumption(enriched: DataFrame) -> DataFrame:
    """Per (purchase_date, city): total pure alcohol, and pure alcohol per
    dollar (named ``avg_alcohol_price``; null when the dollars sum to 0)."""
    return (enriched.groupBy("purchase_date", "city")
            .agg(F.sum("pure_alcohol_volume").alias("total_alcohol_consumption"),
                 F.sum("price").alias("_dollars"))
            .select("purchase_date", "city", "total_alcohol_consumption",
                    F.try_divide(F.col("total_alcohol_consumption"),
                                 F.col("_dollars").cast("double")).alias("avg_alcohol_price")))


def yearly_city_consumption(enriched: DataFrame) -> DataFrame:
    """Per (calendar year, city): total pure alcohol and enriched sales."""
    return (enriched.groupBy(F.year("purchase_date").alias("year"), "city")
            .agg(F.sum("pure_alcohol_volume").alias("total_pure_alcohol_volume"),
                 F.count("*").alias("sales_rows")))


def monthly_city_consumption(enriched: DataFrame) -> DataFrame:
    """Per (first day of month, city): pure alcohol, dollars, and their ratio."""
    return (enriched.groupBy(F.trunc("purchase_date", "month").alias("month"), "city")
            .agg(F.sum("pure_alcohol_volume").alias("pure_alcohol"),
                 F.sum("price").cast(MONEY_TOTAL).alias("dollars"))
            .withColumn("alcohol_per_dollar",
                        F.try_divide(F.col("pure_alcohol"), F.col("dollars").cast("double"))))


def county_year_consumption(enriched: DataFrame) -> DataFrame:
    """Per (county_number, year): pure alcohol, dollars and enriched lines.
    Expects ``county_number`` carried through enrichment."""
    return (enriched.groupBy("county_number", F.year("purchase_date").alias("year"))
            .agg(F.sum("pure_alcohol_volume").alias("pure_alcohol"),
                 F.sum("price").cast(MONEY_TOTAL).alias("dollars"),
                 F.count("*").alias("lines")))


def top_cities_per_year(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the most pure alcohol per year (ties by city)."""
    totals = (enriched.filter(F.col("city").isNotNull())
              .groupBy(F.year("purchase_date").alias("year"), "city")
              .agg(F.sum("pure_alcohol_volume").alias("total_pure_alcohol_volume")))
    ranked = top_k_per_group(totals, ["year"],
                             [F.col("total_pure_alcohol_volume").desc(), F.col("city").asc()], k)
    return ranked.select("year", "rank", "city", "total_pure_alcohol_volume")


# --- totals over current sales --------------------------------------------

def dated(current: DataFrame, name: str = "sale_date") -> DataFrame:
    """Current sales with a parsable date, the parsed day added as ``name``."""
    return (current.withColumn(name, parse_sale_date(F.col("date")))
            .filter(F.col(name).isNotNull()))


def _volume_totals() -> list[Column]:
    return [F.count("*").alias("lines"),
            F.sum("bottles_sold").cast("long").alias("bottles"),
            F.sum("volume_sold_liters").alias("liters"),
            F.sum("sale_dollars").cast(MONEY_TOTAL).alias("dollars")]


def count_categories(current: DataFrame) -> DataFrame:
    """Rows per category key (quotes removed, nothing else changed; null is
    one group). Partial counts are combined map-side before the shuffle."""
    return current.groupBy(category_key().alias("category_name")).agg(
        F.count("*").alias("row_count"))


def category_year_volume(current: DataFrame) -> DataFrame:
    """Lines, bottles, liters and dollars per (year, category key)."""
    return (dated(current).groupBy(F.year("sale_date").alias("year"),
                                   category_key().alias("category_name"))
            .agg(*_volume_totals()))


def store_daily_totals(current: DataFrame) -> DataFrame:
    """Lines, bottles, liters and dollars per (store, sale day)."""
    return (dated(current).groupBy("store_number", "sale_date")
            .agg(*_volume_totals())
            .select("store_number", "sale_date", "lines", "bottles", "liters", "dollars"))


def vendor_year_sales(current: DataFrame) -> DataFrame:
    """Per (vendor_number, year): volume totals and distinct stores reached.

    The exact distinct count is planned as a two-level aggregate (distinct
    (vendor, year, store) first), which keeps the work spread even when one
    vendor dominates.
    """
    return (dated(current).groupBy("vendor_number", F.year("sale_date").alias("year"))
            .agg(*_volume_totals(), F.count_distinct("store_number").alias("stores"))
            .select("vendor_number", "year", "lines", "bottles", "liters", "dollars", "stores"))


def top_items_per_category(current: DataFrame, k: int = 5) -> DataFrame:
    """The k items with the most bottles per (year, category), ties by item."""
    totals = (dated(current).filter(F.col("category_name").isNotNull())
              .groupBy(F.year("sale_date").alias("year"),
                       category_key().alias("category_name"), "item_number")
              .agg(F.sum("bottles_sold").cast("long").alias("bottles"),
                   F.sum("sale_dollars").cast(MONEY_TOTAL).alias("dollars")))
    ranked = top_k_per_group(totals, ["year", "category_name"],
                             [F.col("bottles").desc(), F.col("item_number").asc()], k)
    return ranked.select("year", "category_name", "rank", "item_number", "bottles", "dollars")


def sales_in_date_range(current: DataFrame, start: str, end: str) -> DataFrame:
    """Current sales whose parsed day lies in ``[start, end]``."""
    day = parse_sale_date(F.col("date"))
    return (current.withColumn("sale_date", day)
            .filter(F.col("sale_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))))


def count_in_date_range(feed: DataFrame, start: str, end: str) -> DataFrame:
    """Feed rows (repeats included) and distinct invoices in ``[start, end]``."""
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    rows = feed.select("invoice_item_number", parse_sale_date(F.col("date")).alias("d"))
    return (rows.filter(F.col("d").between(lo, hi))
            .agg(F.count("*").alias("row_count"),
                 F.count_distinct("invoice_item_number").alias("distinct_invoices"))
            .select(lo.alias("start"), hi.alias("end"), "row_count", "distinct_invoices"))


# --- combined sources and range loads -------------------------------------

def union_sources(feed_current: DataFrame, bulk: DataFrame, archive: DataFrame) -> DataFrame:
    """Feed (``source`` 'feed'), bulk CSV ('bulk') and archive ('archive')
    rows in one typed table, matched by column name, duplicates kept. Feed
    dates are parsed; ``fetched_at`` is dropped."""
    feed = (feed_current.withColumn("date", parse_sale_date(F.col("date")))
            .select(F.lit("feed").alias("source"), *SALES_COLUMNS))
    parts = [feed,
             bulk.select(F.lit("bulk").alias("source"), *SALES_COLUMNS),
             archive.select(F.lit("archive").alias("source"), *SALES_COLUMNS)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def range_rows(feed: DataFrame, start: str, end: str) -> DataFrame:
    """Feed rows whose parsed sale day lies in ``[start, end]``, with the
    day as ``purchase_date``; the range filter is applied before the
    per-invoice shuffle."""
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    return (feed.select(*FEED_COLUMNS)
            .withColumn("purchase_date", parse_sale_date(F.col("date")))
            .filter(F.col("purchase_date").between(lo, hi)))


def range_load(feed: DataFrame, start: str, end: str) -> DataFrame:
    """One range load: per invoice in the range, the latest fetched row."""
    return latest_per_key(range_rows(feed, start, end), "invoice_item_number", "fetched_at")


def store_share_of_city(enriched: DataFrame) -> DataFrame:
    """Each store's pure alcohol per (year, city) and its share of the city's
    total, showing how far single large stores drive a city's consumption.

    Stores are summed first (a combinable aggregate, so a dominant store is
    pre-aggregated map-side); the city total is a window over the stores of
    one city-year, a group bounded by the number of stores in a city.
    """
    per_store = (enriched.filter(F.col("city").isNotNull())
                 .groupBy(F.year("purchase_date").alias("year"), "city", "store_number")
                 .agg(F.sum("pure_alcohol_volume").alias("pure_alcohol")))
    city_total = F.sum("pure_alcohol").over(Window.partitionBy("year", "city"))
    return (per_store.withColumn("city_pure_alcohol", city_total)
            .withColumn("share", F.try_divide(F.col("pure_alcohol"), F.col("city_pure_alcohol"))))
