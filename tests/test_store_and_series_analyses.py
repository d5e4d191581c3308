"""Pairs of items, neighbours of stores and drawdown spells against plain versions
on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from proofsheet.plans.places import store_neighbourhood, store_places
from tests.compare import assert_same_rows
from tests.fixtures import T0, feed, sale


def _km(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = [tuple(map(math.radians, p)) for p in (a, b)]
    spot = lambda lon, lat: (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
    return 2 * 6371 * math.asin(min(1.0, math.dist(spot(lon_a, lat_a), spot(lon_b, lat_b)) / 2))


@pytest.mark.parametrize("radius", [0.5, 60.0, 4000.0, 30000.0])
def test_neighbours_match_all_pairs(spark, radius):
    draw, places = random.Random(9), {}
    for centre in ((179.9, 10), (-179.9, 10), (20, 89.9), (-160, 89.95), (30, -90), (5, 50), (0, 0)):
        for _ in range(9):
            lat = max(-90, min(90, centre[1] + draw.uniform(-.3, .3)))
            lon = (centre[0] + draw.uniform(-.3, .3) + 180) % 360 - 180
            places[len(places) + 1] = (round(lon, 4), round(lat, 4))
    places[100] = places[101] = places[1]
    rows, dollars = [], {}
    for store, (lon, lat) in places.items():
        dollars[store] = Decimal(draw.randint(-50, 900)) if store % 5 else Decimal(0)
        rows.append([sale(f"I{store}", None, store, None, None, None, dollars[store] if store % 5 else None, None), f"POINT ({lon} {lat})"])
    # Rows that don't place their store: older, malformed or off the globe.
    rows.append([sale("A", None, 1, None, None, None, None, None, fetched=T0 - dt.timedelta(1)), "POINT (1.0 1.0)"])
    rows += [[sale(f"B{i}", None, 1 + 299 * i, None, None, None, None, None, fetched=T0 + dt.timedelta(1)), text]
             for i, text in enumerate(["POINT (181.0 1.0)", "POINT (1.0 91.0)", "POINT(1.0 1.0)"])]
    table = feed(spark, [(*r[:7], place, *r[8:]) for r, place in rows])
    expected = []
    for a, at in places.items():
        near = {b: 0.0 if at == to else _km(at, to) for b, to in places.items() if b != a}
        near = {b: km for b, km in near.items() if km <= radius}
        expected.append((a, *map(float, at), len(near), round(min(near.values()), 5) if near else None, sum(dollars[b] for b in near)))
    found = store_neighbourhood(table, store_places(table), radius).collect()
    assert_same_rows([(*r[:4], None if r[4] is None else round(r[4], 5), r[5]) for r in found], expected)


def _spells(quotes):
    """Spells of one series of (date, close) in order."""
    found, high, spell = [], None, None
    for date, close in sorted(quotes):
        if high and close < high[1]:
            spell = spell or [date, *high, date, close, 0]
            if close < spell[4]:
                spell[3:5] = date, close
            spell[5] += 1
        else:
            if spell:
                found.append([*spell, date])
            high, spell = (date, close), None
    return found + ([[*spell, None]] if spell else [])
