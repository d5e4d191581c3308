"""Codes and codebooks against plain k-means over whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from proofsheet.llm.vector_codes import encode_vectors, nearest_entries

NAN, INF = float("nan"), float("inf")


def plain_codes(vectors, n_parts, entries, rounds):
    """Codes, errors and codebooks of (id, vector) rows in order of their ids."""
    whole = [[math.floor(256 * x) for x in v] for v in vectors]
    width = len(whole[0]) // n_parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(n_parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(n_parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for turn in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda k: (far(v[p], books[p][k]), k)) for p in range(n_parts)] for v in cut]
        if turn < rounds:
            for p in range(n_parts):
                for k in range(len(books[p])):
                    own = [v[p] for v, c in zip(cut, codes, strict=True) if c[p] == k]
                    if own:
                        books[p][k] = tuple(sum(x) // len(own) for x in zip(*own, strict=True))
    errors = [sum(far(v[p], books[p][c[p]]) for p in range(n_parts)) for v, c in zip(cut, codes, strict=True)]
    return ["".join(f"{k:02x}" for k in c) for c in codes], errors, books


@pytest.mark.parametrize("spread", [0.004, 0.3, 40.0])
def test_matches_plain_version(spark, spread):
    draw = random.Random(7)
    good = [[draw.gauss(0, spread) for _ in range(12)] for _ in range(400)]
    good[30:40] = good[10:20]
    bad = [None, [], [None] * 12, [NAN] * 12, [0.1] * 11 + [INF], [0.1] * 8]
    rows = [(i, v, None if i % 7 == 0 else i % 3, "x") for i, v in enumerate(good)] + [(900 + i, v, 1, None) for i, v in enumerate(bad)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    coded, books = encode_vectors(table, n_parts=4, entries=9, rounds=2)
    codes, errors, expected = plain_codes(good, 4, 9, 2)
    assert books.tolist() == [[list(e) for e in b] for b in expected]
    found = sorted(coded.collect())
    assert [r.id for r in found] == list(range(len(good)))
    assert [r.code for r in found] == codes
    assert [r.error for r in found] == errors


def test_nearest_entry_from_any_home():
    draw = np.random.default_rng(5)
    points, book = draw.integers(-9, 9, (500, 3)), draw.integers(-9, 9, (40, 3))
    book[7] = book[3]
    apart = ((points[:, None] - book) ** 2).sum(axis=2)
    for home in (np.zeros(500, np.int64), draw.integers(0, 40, 500), apart.argmin(axis=1)):
        entry, distance = nearest_entries(points, book, home)
        assert (entry == apart.argmin(axis=1)).all()
        assert (distance == apart.min(axis=1)).all()


def test_few_rows_and_huge_values(spark):
    schema = "vec_id long, embedding array<float>, label int"
    none, _ = encode_vectors(spark.createDataFrame([], schema))
    assert none.count() == 0
    twice = spark.createDataFrame([(None, [3e38] * 16, None), (5, [1.5] * 16, 1), (5, [1.5] * 16, 1)], schema)
    coded, books = encode_vectors(twice)
    assert books.shape == (16, 3, 1)
    assert sorted((r.id or -1, r.code, r.error) for r in coded.collect()) == [(-1, "02" * 16, 0), (5, "00" * 16, 0), (5, "00" * 16, 0)]
