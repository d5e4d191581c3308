"""Water-filling and the words taken per source."""

from __future__ import annotations

import random

import pytest

from proofsheet.llm.source_mix import mix_sources, repetitions, water_fill
from tests.llm.reference import ODD_TEXTS, documents, words


def test_excess_goes_to_the_others_by_weight():
    assert water_fill([10, 100, 100], [5, 2, 1], 210, 3).tolist() == [30, 120, 60]
    assert water_fill([10, 10], [1, 1], 100, 3).tolist() == [30, 30]
    assert water_fill([0, 10], [5, 1], 10, 3).tolist() == [0, 10]
    assert water_fill([], [], 0).tolist() == []


def test_sources_reach_their_targets(spark):
    draw = random.Random(2)
    texts = ODD_TEXTS + [" ".join("w" * draw.randint(1, 9) for _ in range(draw.randint(1, 90))) for _ in range(150)]
    docs = documents(spark, texts)
    mixed = mix_sources(docs, (5, 2, 1), seed=4)
    rows = mixed.collect()
    assert len(rows) == len(texts)
    assert sorted(r.size for r in rows) == sorted(len(words(t)) for t in texts)
    total = sum(r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.taken for r in own) - target) <= 1
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    again = mix_sources(docs.repartition(5), (5, 2, 1), seed=4).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    copies = repetitions(mixed).collect()
    assert sum(len(words(r.text)) for r in copies) == sum(r.taken for r in rows)


def test_cut_text_stays_as_written(spark):
    text = " \tFirst  line,\r\n\n  \u00fcber \U0001f600\u00a0x\n\tlast word \n"
    rows = [(text, 6, taken) for taken in range(1, 8)]
    got = repetitions(spark.createDataFrame(rows, "text string, size long, taken long")).collect()
    ends = ["First", "line,", "\u00fcber", "\U0001f600\u00a0x", "last"]
    cut = [text[:text.index(end) + len(end)] for end in ends]
    assert [r.text for r in sorted(got, key=lambda r: (r.taken, r.epoch))] == [*cut, text, text, cut[0]]


def test_empty_table(spark):
    assert mix_sources(documents(spark, ["x"]).limit(0), (1,)).count() == 0
    assert mix_sources(documents(spark, [None, ""]), (1,)).agg({"taken": "sum"}).first()[0] == 0
