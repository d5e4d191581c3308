"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from proofsheet.llm.dart_minhash import signatures
from proofsheet.llm.near_duplicates import connected, group_near_duplicates, keep_one_of_each
from tests.llm.reference import ODD_TEXTS, documents, words


def shingle_set(text):
    own = words(text)
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def expected(texts):
    """Sets of row numbers that belong together."""
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return {frozenset(i for i, g in enumerate(group) if g == k) for k in group}


def test_groups_match_all_pairs(spark):
    draw = random.Random(5)
    make = lambda n: [f"w{draw.randrange(9999)}" for _ in range(n)]
    texts = [*ODD_TEXTS, "  ", ""]
    for size, edits in ((200, 2), (200, 4), (60, 1), (400, 30)):
        base = make(size)
        for _ in range(40):  # many near copies that differ from each other
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(size)] = make(1)[0]
            texts.append(" ".join(copy))
    texts += texts[20:24] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = group_near_duplicates(docs).collect()
    found = {}
    for r in rows:
        found.setdefault(r.class_id, set()).add(r.doc_id)
    assert {frozenset(x) for x in found.values()} == expected(texts)
    assert all(k == min(v) for k, v in found.items())
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == sorted(found)


def test_odd_rows_and_empty_table(spark):
    docs = documents(spark, ODD_TEXTS)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sum(r.text == "one two" for r in kept.collect()) == 1
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_connected_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in connected(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


@pytest.mark.parametrize("weighted", [False, True])
def test_agreement_is_weighted_similarity(weighted):
    draw = np.random.default_rng(1)
    hashes = draw.integers(0, 2**63, 300).astype(np.uint64)
    one, other = draw.uniform(0.2, 4, 300), draw.uniform(0.2, 4, 300)
    if not weighted:
        one, other = (one > 1).astype(float), (other > 1).astype(float)
    pick = [one > 0, other > 0]
    owner = np.repeat([0, 1], [pick[0].sum(), pick[1].sum()])
    weights = np.concatenate([one[pick[0]], other[pick[1]]])
    a, b = signatures(np.concatenate([hashes[pick[0]], hashes[pick[1]]]), owner, 2, 4000, weights if weighted else None)
    assert (a == b).mean() == pytest.approx(np.minimum(one, other).sum() / np.maximum(one, other).sum(), abs=0.04)
