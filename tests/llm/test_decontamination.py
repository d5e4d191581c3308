"""Benchmark phrases against a plain search, and the index by itself."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from proofsheet.llm.decontamination import decontaminate
from proofsheet.llm.fm_index import FMIndex
from tests.llm.reference import ODD_TEXTS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM = "What is the height of the tallest tower in the old town of Überlingen today"
ITEMS = [(1, ITEM), (2, "short item"), (3, None), (4, "... !"), (None, "nameless one"), (10, ITEM), (5, "a a a a a a a a a a a a")]


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, window=10):
    phrases = [(str(i), tuple(w[k:k + window])) for i, t in ITEMS if (w := split(t))
               for k in range(max(1, len(w) - window + 1))]
    for text in texts:
        own, hit, items = split(text), set(), set()
        for item, phrase in phrases:
            for i in range(len(own) - len(phrase) + 1):
                if tuple(own[i:i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    items |= {item} - {"None"}
        yield len(own), len(hit), tuple(sorted(items)), tuple(w for i, w in enumerate(own) if i not in hit)


@pytest.mark.parametrize("block_chars", [10**9, 60])
def test_matches_a_plain_search(spark, block_chars):
    texts = ODD_TEXTS + [
        f"Before. {ITEM.upper()}? After", ITEM[8:60] + " other", "SHORT, item; short-item!", "nameless one", "a " * 30,
        ITEM.replace("tower", "spire"), ITEM + " " + ITEM]
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = decontaminate(documents(spark, texts), benchmark, block_chars=block_chars).collect()
    # The Ü of the upper-cased item stays as it is, so both spellings differ from ü.
    got = Counter((r.n_words, r.n_hit, tuple(r["items"]), tuple(split(r.text))) for r in rows)
    assert got == Counter(expected(texts))
    assert all(r.contaminated == (r.n_hit > 0) for r in rows)


def test_empty_benchmark_and_empty_documents(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert {r.text for r in decontaminate(documents(spark, ODD_TEXTS), benchmark).collect()} == set(ODD_TEXTS)
    assert decontaminate(documents(spark, ["x"]).limit(0), spark.createDataFrame(ITEMS, "item_id long, text string")).count() == 0


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(3)
    for size, kinds in ((1, 1), (40, 2), (500, 3), (2000, 40)):
        symbols = draw.integers(1, kinds + 1, size)
        phrases = draw.integers(1, kinds + 2, (50, 3))
        which, position = FMIndex(symbols).search(phrases)
        wanted = {(p, i) for p, phrase in enumerate(phrases) for i in range(size - 2) if (symbols[i:i + 3] == phrase).all()}
        assert set(zip(which.tolist(), position.tolist(), strict=True)) == wanted
        assert len(which) == len(wanted)
