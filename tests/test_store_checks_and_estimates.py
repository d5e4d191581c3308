"""Returns, unusual months, revisions, late sales, suggestions and segments
against plain versions on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from proofsheet import runs
from proofsheet.operators.medians import exact_medians
from proofsheet.plans import history, segments
from proofsheet.plans.arrivals import estimate_incomplete_months
from proofsheet.plans.sales import current_sales, dated
from proofsheet.plans.store_checks import trace_returns, unusual_store_months
from proofsheet.plans.suggestions import PRIOR_PURCHASES, suggest_items
from proofsheet.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.fixtures import T0, feed, sale


def test_returns_take_the_latest_purchase(spark):
    draw, rows, kept = random.Random(2), [], []
    for n in range(300):
        store, item, day, bottles = draw.randint(1, 4), draw.choice("ab"), draw.randint(1, 28), draw.choice([3, 1, 0, -1, -2, None])
        rows.append(sale(f"I{n:03}", f"2020-02-{day:02}", store, None, None, None, None, None, item=item, bottles=bottles))
        kept.append((f"I{n:03}", store, item, dt.date(2020, 2, day), bottles))
    rows.append(sale("X", "2020-02-30", 1, None, None, None, None, None, item="a", bottles=-1))
    rows.append(sale("NEVER", "2020-02-03", 9, None, None, None, None, None, item="a", bottles=-4))
    expected = [("NEVER", 9, "a", dt.date(2020, 2, 3), 4, None, None, None, None, -4)]
    for invoice, store, item, day, bottles in kept:
        if (bottles or 0) < 0:
            before = [r for r in kept if r[1:3] == (store, item) and r[3] <= day]
            found = max(((r[3], r[0], r[4]) for r in before if (r[4] or 0) > 0), default=(None, None, None))
            held = (day - found[0]).days if found[0] else None
            expected.append((invoice, store, item, day, -bottles, found[1], found[0], found[2], held, sum(r[4] or 0 for r in before)))
    assert_same_rows(trace_returns(feed(spark, rows)).collect(), expected)


def _months(rows):
    """Dollars by store and month, without gaps, as exact decimals."""
    totals = defaultdict(Decimal)
    for store, month, dollars in rows:
        totals[store, month] += dollars or 0
    last = max(month for _, month in totals)
    return {store: [totals.get((store, m), Decimal(0)) for m in range(min(m for s, m in totals if s == store), last + 1)]
            for store in {s for s, _ in totals}}, last


def test_unusual_months(spark):
    draw, made = random.Random(5), []
    for store in range(1, 7):
        for month in range(draw.randint(0, 9), 40):
            if draw.random() < .9:
                made.append((store, month, draw.choice([None, Decimal(draw.randint(9000, 11000)) / 100, Decimal(draw.randint(-500, 30000)) / 100])))
    made += [(7, month, Decimal("5.00")) for month in range(30)] + [(7, 31, Decimal("9.00"))]  # no spread
    as_rows = lambda rows: feed(spark, [sale(f"I{i}", f"{2018 + m // 12}-{m % 12 + 1:02}-07", s, None, None, None, d, None) for i, (s, m, d) in enumerate(rows)])
    expected, (series, last) = [], _months(made)
    for store, dollars in series.items():
        for at in range(12, len(dollars)):
            normal = statistics.median(dollars[at - 12:at])
            spread = statistics.median(abs(d - normal) for d in dollars[at - 12:at])
            if spread > 0 and abs(dollars[at] - normal) > Decimal("2.5") * spread:
                month = last - len(dollars) + 1 + at
                expected.append((store, dt.date(2018 + month // 12, month % 12 + 1, 1), dollars[at], normal, spread, float((dollars[at] - normal) / spread)))
    assert len(expected) > 10
    found = unusual_store_months(as_rows(made), 2.5).collect()
    assert_same_rows(found, expected)
    earlier = unusual_store_months(as_rows([r for r in made if r[1] < 30]), 2.5).collect()
    assert_same_rows(earlier, [r for r in found if r.month < dt.date(2020, 7, 1)])
    with pytest.raises(ValueError):
        unusual_store_months(as_rows(made), 0)


def test_medians_of_repeated_and_spread_values(spark):
    draw = random.Random(1)
    groups = {g: [draw.choice([0.0, 0.0, -3.5, draw.uniform(-20, 20), draw.gauss(0, .001)]) for _ in range(g)] for g in range(1, 40)}
    table = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, v double")
    for width in (1e-4, 1.0, 1000.0):
        found = exact_medians(table, "g", "v", F.floor(F.col("v") / width), "median").collect()
        assert_same_rows(found, [(g, statistics.median(values)) for g, values in groups.items()])


def _fetched_rows():
    draw = random.Random(3)
    fetches = [(n, hour, draw.choice([None, 1, 2])) for n in range(30) for hour in draw.sample(range(9), draw.randint(1, 6))]
    return [sale(f"I{n}", "2020-01-01", 1, None, None, None, None, None, bottles=bottles, fetched=T0 + dt.timedelta(hours=hour)) for n, hour, bottles in fetches]


def test_revisions_give_back_every_past_table(spark):
    rows = feed(spark, _fetched_rows() * 2)
    versions = history.revisions(rows).cache()
    for hour in range(-1, 10):
        moment = F.lit(T0 + dt.timedelta(hours=hour))
        held = versions.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        past = current_sales(rows.filter(F.col("fetched_at") <= moment))
        assert_same_rows(held.drop("valid_from", "valid_to", "seen_at").collect(), past.drop("fetched_at").collect(), str(hour))
    assert versions.filter("size(seen_at) > 1").count() > 5


def test_stored_history_grows_in_any_order(spark, tmp_path):
    rows = _fetched_rows()
    random.Random(7).shuffle(rows)
    for number, batch in enumerate([rows[:40], rows[40:], rows[20:60]]):
        assert runs.add_to_history(spark, feed(spark, batch), str(tmp_path), number)
    assert not runs.add_to_history(spark, feed(spark, rows), str(tmp_path), 0)
    stored = runs.revision_table(spark, feed(spark, rows), str(tmp_path)).read().drop("_range")
    as_sets = lambda table: [tuple(sorted(v) if isinstance(v, list) else v for v in row) for row in table.collect()]
    assert_same_rows(as_sets(stored), as_sets(history.revisions(feed(spark, rows))))


@pytest.mark.parametrize("as_of", ["2022-12-31", "2020-02-10"])
def test_estimates_come_closer_than_what_is_known(spark, data_root, as_of):
    table = Tables(spark, os.path.join(data_root, "sf0.01")).liquor_sales
    found = {r.month: r for r in estimate_incomplete_months(table, as_of).collect()}
    assert len(found) == 12
    final = (dated(current_sales(table)).filter(F.col("sale_date") <= F.lit(as_of).cast("date"))
             .groupBy(F.trunc("sale_date", "month").alias("month")).agg(F.sum("sale_dollars").alias("dollars")).collect())
    final = {r.month: float(r.dollars) for r in final}
    error = lambda column: sum((float(r[column]) - final[m]) ** 2 for m, r in found.items())
    assert error("estimated_dollars") < .5 * error("dollars_so_far")
    known = table.filter(F.col("fetched_at") < F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp"))
    assert_same_rows(estimate_incomplete_months(known, as_of).collect(), found.values())


def test_estimates_without_sales(spark):
    unusable = [sale("A", None, 1, None, None, None, "5.00", None), sale("B", "2030-01-01", 1, None, None, None, "5.00", None)]
    late = [sale("C", "2021-05-31", 1, None, None, None, None, None)]
    for rows in ([], unusable, late):
        found = estimate_incomplete_months(feed(spark, rows), "2021-06-30").collect()
        assert sorted(r.month for r in found) == [dt.date(2020 + (m > 5), (m + 6) % 12 + 1, 1) for m in range(12)]
        assert {(r.dollars_so_far, r.estimated_dollars) for r in found} == {(0, 0)}


def test_suggestions_are_the_best_of_all_items(spark):
    draw, made = random.Random(4), []
    for _ in range(900):
        item = min(draw.randint(0, 39), draw.randint(0, 39))
        made.append((min(draw.randint(1, 12), draw.randint(1, 12)), f"i{item:02}", [None, "RUM", "GIN", "RYE"][item % 4]))
    made += [(20, f"i{item:02}", [None, "RUM", "GIN", "RYE"][item % 4]) for item in range(36)]  # few left to suggest
    rows = [sale(f"I{n}", "2020-03-01", store, None, None, kind, None, None, item=item, bottles=1) for n, (store, item, kind) in enumerate(made)]
    ignored = [sale("L", "2021-01-01", 1, None, None, "RUM", None, None, item="new", bottles=1), sale("R", "2020-01-01", 1, None, None, "RUM", None, None, item="back", bottles=-1)]
    kinds = {item: kind for _, item, kind in made}
    expected = []
    for store in {m[0] for m in made}:
        own = [m for m in made if m[0] == store]
        scores = []
        for item in sorted(set(kinds) - {m[1] for m in own}):
            usual = sum(m[2] == kinds[item] for m in made) / len(made)
            taste = (sum(m[2] == kinds[item] for m in own) / usual + PRIOR_PURCHASES) / (len(own) + PRIOR_PURCHASES)
            scores.append((-taste * sum(m[1] == item for m in made), item))
        expected += [(store, rank, -score) for rank, (score, _) in enumerate(sorted(scores)[:5], 1)]
    found = suggest_items(feed(spark, rows + ignored), "2021-01-01", 5).collect()
    assert_same_rows([(r.store_number, r["rank"], r.score) for r in found], expected)
    assert not {(r.store_number, r.item_number) for r in found} & {m[:2] for m in made}
    assert len({(r.store_number, r.item_number) for r in found}) == len(found)


def _mixes(spark, stores):
    return spark.createDataFrame([(s, c, v) for s, mix in stores.items() for c, v in mix.items()], "store_number bigint, category_name string, share double")


def test_segments_are_nearest_profiles(spark):
    draw, stores = np.random.default_rng(2), {}
    for store in range(90):
        shares = draw.dirichlet(np.where(np.arange(5) == store % 3, 40, 1))
        stores[store] = dict(zip("ABCDE", map(float, shares), strict=True))
    mixes = _mixes(spark, stores)
    found = segments.store_segments(mixes, segments.group_stores(mixes, 3)).collect()
    assert len({(r.store_number % 3, r.segment) for r in found}) == 3 and {r.segment for r in found} == {1, 2, 3}
    shares = np.array([list(stores[r.store_number].values()) for r in found])
    own = np.array([r.segment for r in found])
    assert [r.distance for r in found] == pytest.approx([np.linalg.norm(x - shares[own == s].mean(0)) for x, s in zip(shares, own, strict=True)])


def test_few_different_mixes_are_segments(spark):
    mixes = _mixes(spark, {1: {"A": 1.0}, 2: {"A": .5, "B": .5}, 3: {"A": 1.0}, 4: {"B": .5, "A": .5}})
    found = {r.store_number: r for r in segments.store_segments(mixes, segments.group_stores(mixes, 6)).collect()}
    assert found[1].segment == found[3].segment != found[2].segment == found[4].segment
    assert {r.segment for r in found.values()} == {1, 2} and {r.distance for r in found.values()} == {0.0}


def test_mixes_ignore_case_and_blanks(spark):
    rows = [sale("1", None, 1, None, None, " Rum", None, 3.0), sale("2", None, 1, None, None, '"RUM"', None, None), sale("3", None, 1, None, None, "GIN", None, 1.0),
            sale("4", None, 1, None, None, None, None, 9.0), sale("5", None, 1, None, None, "RYE", None, -2.0), sale("6", None, 2, None, None, "RYE", None, 0.0)]
    assert_same_rows(segments.category_mixes(feed(spark, rows)).collect(), [(1, "RUM", .75), (1, "GIN", .25)])
