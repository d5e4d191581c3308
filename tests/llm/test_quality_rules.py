"""Counts of the quality rules against plain Python."""

from __future__ import annotations

import random
from collections import Counter

from proofsheet.llm import quality_rules
from tests.llm.reference import ODD_TEXTS, documents, words


def expected(text):
    own, text = words(text), text or ""
    windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if words(x)]
    return (len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated), len(own) < 50 or 100 * len(repeated) > 50 * len(own))


def test_counts_match_plain_python(spark):
    draw = random.Random(1)
    texts = ODD_TEXTS + [" ".join(draw.choice("abcdefgh" * 3 + "\n#") * draw.randint(1, 2) for _ in range(n)) for n in (3, 60, 200, 700)]
    rows = quality_rules.apply_rules(documents(spark, texts)).collect()
    got = Counter((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows)
    assert got == Counter(map(expected, texts))
    assert not any(r.kept for r in rows if r.base_failed)


def test_equal_hashes_are_no_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality_rules.F, "xxhash64", lambda *columns: quality_rules.F.lit(0).cast("long"))
    texts = [" ".join(f"w{i}" for i in range(60)), "a b c d a b c e b c d"]
    rows = quality_rules.measure(documents(spark, texts)).collect()
    assert {r.text: r.n_repeat_words for r in rows} == {text: expected(text)[4] for text in texts}


def test_verdict_does_not_depend_on_order(spark):
    good = " ".join(f"word{i} goes{i} on." for i in range(40))
    texts = [good, good.upper(), " ".join(w + "%%%" for w in good.split()), "\n".join(f"| {i} |" for i in range(90))]
    measured = quality_rules.measure(documents(spark, texts))
    rules = quality_rules.default_rules()
    assert sorted(quality_rules.order_rules(measured, rules)) == sorted(rules)
    kept = {r.text: r.kept for r in quality_rules.apply_rules(documents(spark, texts)).collect()}
    assert [kept[t] for t in texts] == [True, False, False, False]


def test_empty_table(spark):
    assert quality_rules.apply_rules(documents(spark, ["x"]).limit(0)).count() == 0
