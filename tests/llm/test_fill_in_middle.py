"""Cuts and forms against a plain version, and the exact way back."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from proofsheet.llm.fill_in_middle import ClassCounts, fill_in_middle, restore
from tests.llm.reference import ODD_TEXTS, documents

STARTS = {"character": r"(?s).", "word": r"(?<![^ \t-\r])[^ \t-\r]", "line": r"(?s)(?:(?<=\n)|\A)."}


def rearranged(key, text, unit):
    """(text, form, units, prefix units, middle units) by regular expressions."""
    if text is None:
        return None, "plain", 0, None, None
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    starts = [m.start() for m in re.finditer(STARTS[unit], text)]
    n = len(starts)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return text, "plain", n, None, None
    a, b = sorted(d % (n + 1) for d in draws[:2])
    x, y = ([*starts, len(text)][k] for k in (a, b))
    prefix, middle, suffix = "<P>" + text[:x], "<M>" + text[x:y], "<S>" + text[y:]
    if draws[3] % 100 < 20:
        return suffix + prefix + middle, "spm", n, a, b - a
    return prefix + suffix + middle, "psm", n, a, b - a


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_matches_plain_version(spark, unit):
    draw = random.Random(3)
    texts = [*ODD_TEXTS, "a <P> mark", "<S><M>", "<<P", "\n\nx\n", "word " * 400_000, "<S", ">"]
    texts += ["".join(draw.choice("ab é漢𝒳\n\t<PSM>") for _ in range(draw.randint(1, 60))) for _ in range(200)]
    docs = documents(spark, texts).withColumn("fim", F.lit("gives way")).withColumn("form", F.lit(0))
    rows = fill_in_middle(docs, unit).withColumn("back", restore(F.col("fim.text"), F.col("fim.form"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row.fim) == rearranged(row.doc_id, row.text, unit)
        assert row.back == row.text
    assert {r.fim.form for r in rows} == {"plain", "psm", "spm"}


def test_counts_of_each_class():
    classes = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    counts, places = ClassCounts(classes, 3), np.arange(1001)
    for symbol in range(8):
        assert counts.rank(symbol, places).tolist() == [0, *np.cumsum(classes == symbol)]


def test_empty_table(spark):
    assert fill_in_middle(documents(spark, ["x"]).limit(0)).count() == 0
