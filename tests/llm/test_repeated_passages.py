"""Repeated passages against a count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from proofsheet.llm.repeated_passages import levels, remove_repeated_passages
from tests.llm.reference import ODD_TEXTS, documents, words


def expected(texts, window):
    split = [words(t) for t in texts]
    count = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    for own in split:
        gone = {i + k for i in range(len(own) - window + 1) if count[tuple(own[i:i + window])] > 1 for k in range(window)}
        yield len(own), len(gone), tuple(w for i, w in enumerate(own) if i not in gone)


@pytest.mark.parametrize("window", [3, 20, 35])
def test_matches_a_count_of_all_windows(spark, window):
    draw = random.Random(window)
    make = lambda n, of=5000: [f"w{draw.randrange(of)}" for _ in range(n)]
    shared, nearly = make(60), make(34)
    texts = ODD_TEXTS + [
        " ".join(make(50) + shared + make(20)), " ".join(make(9) + shared[5:] + make(3)), "\n".join(shared[:41]),
        " ".join(make(10) + nearly + make(10)), " ".join(make(10) + nearly + make(10)),
        " ".join(["same"] * 90), " ".join(make(300, of=2)), " ".join(shared) + ".", " ".join(make(80)), None]
    texts += [texts[-2]] * 7
    rows = remove_repeated_passages(documents(spark, texts), window, chunks=5).collect()
    got = Counter((r.n_words, r.n_removed, tuple(words(r.text))) for r in rows)
    assert got == Counter(expected(texts, window))


def test_kept_text_stays_as_it_is(spark):
    rows = remove_repeated_passages(documents(spark, ["a  b\n\nc ", None]), 2).collect()
    assert {r.text for r in rows} == {"a  b\n\nc ", None}
    assert rows[0].asDict().keys() == {"doc_id", "text", "lang", "source", "n_words", "n_removed"}


def test_levels_double():
    assert levels(35) == [9, 18, 35]
    assert levels(3) == [3]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, ["x"]).limit(0)).count() == 0
